"""Group near-duplicate documents into connected components by fingerprint Hamming distance.

Fingerprints that differ in at most `d` bits match on at least one of `d + 1` bands. Each distinct
fingerprint is therefore exploded into one row per band and rotated to put that band first. The rows
are sorted by Gray rank and split into pages of bounded size, and each page is indexed and searched
within a task. When a band value spans several pages, as a hot key does, pairs of those pages are
searched too, unless their common bits (the roots of their indexes) rule out a match.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    max_by,
    min_by,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from cabinwise.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    union_components,
)
from cabinwise.llm.groups import (
    select_one_per_key,
    explode_salts,
    with_salt,
    salt_bitmask,
    with_group_aggregates,
)
from cabinwise.llm.simhash.fingerprints import compute_fingerprints
from cabinwise.llm.simhash.gray_index import find_close_pairs
from cabinwise.llm.text import map_texts, row_identity
from cabinwise.operators.arrays import to_numpy
from cabinwise.workspace import materialize_as_parquet, distribute_package

PAGE_ROWS = 1 << 18


def gray_rank(code: Column) -> Column:
    """Return the position of a code in the reflected Gray sequence as a signed integer."""
    return reduce(
        lambda rank, shift: rank.bitwiseXOR(shiftrightunsigned(rank, shift)),
        (1, 2, 4, 8, 16, 32),
        code,
    )


def _assign_pages(fingerprints: DataFrame, n_bands: int, page_rows: int) -> DataFrame:
    """Return one row per fingerprint and `band`, with its `code`, `value`, `rank` and `page`."""
    band_width = 64 // n_bands
    rotations = (
        shiftleft("fingerprint", shift).bitwiseOR(
            shiftrightunsigned("fingerprint", 64 - shift)
        )
        for shift in range(0, n_bands * band_width, band_width)
    )
    return materialize_as_parquet(
        fingerprints.select(
            "fingerprint", posexplode(array(*rotations)).alias("band", "code")
        )
        .withColumn("rank", gray_rank(col("code")))
        .repartitionByRange("band", "rank")
        .sortWithinPartitions("band", "rank")
        .withColumn("page", expr(f"monotonically_increasing_id() div {page_rows}"))
        .withColumn("value", shiftrightunsigned("code", 64 - band_width))
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Find the page pairs (`left`, `right`) that may have close codes for a `band` and `value`."""
    boundary_values = array_distinct(
        array(min_by("value", "rank"), max_by("value", "rank"))
    )
    page_boundaries = pages.groupBy("band", "page").agg(
        explode(boundary_values).alias("value")
    )
    common_bits = (
        pages.join(page_boundaries, ["band", "page", "value"])
        .groupBy("band", "value", "page")
        .agg(bit_and("code").alias("ones"), bitwise_not(bit_or("code")).alias("zeros"))
    )
    min_distance = expr(
        "bit_count((left_ones & right_zeros) | (left_zeros & right_ones))"
    )
    left, right = (
        common_bits.toDF("band", "value", side, f"{side}_ones", f"{side}_zeros")
        for side in ("left", "right")
    )
    return (
        left.join(right, ["band", "value"])
        .filter((col("left") < col("right")) & (min_distance <= max_distance))
        .select("band", "value", "left", "right")
    )


def _search(max_distance: int, table: pa.Table) -> pa.Table:
    """Return edges connecting all close codes within a page or across two, at most one per code."""
    table = table.sort_by("rank")
    codes = to_numpy(table["code"]).view(np.uint64)
    pages = to_numpy(table["page"])
    n_left = np.count_nonzero(pages == pages[0])
    right_codes = codes[n_left:] if n_left < len(codes) else None
    band_mask = (1 << 64) - (1 << 64 - 64 // (max_distance + 1))
    roots = np.arange(len(codes))
    for left, right in find_close_pairs(
        codes[:n_left], right_codes, max_distance, band_mask
    ):
        union_components(roots, left, right if right_codes is None else n_left + right)
    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    fingerprints = to_numpy(table["fingerprint"])
    return pa.table(
        {"node": fingerprints[non_roots], "root": fingerprints[roots[non_roots]]}
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Return edges that give the same connected components as the full set of close pairs.

    The input's `fingerprint` values must be distinct.
    """
    distribute_package(fingerprints.sparkSession)
    pages = _assign_pages(fingerprints, max_distance + 1, page_rows)
    within_page_rows = pages.withColumns({"left": col("page"), "right": col("page")})
    page_pairs = _find_candidate_page_pairs(pages, max_distance)
    exploded_pairs = page_pairs.withColumn("page", explode(array("left", "right")))
    return (
        within_page_rows.unionByName(
            pages.join(exploded_pairs, ["band", "page", "value"])
        )
        .select("band", "left", "right", "page", "rank", "code", "fingerprint")
        .groupBy("band", "left", "right")
        .applyInArrow(lambda table: _search(max_distance, table), EDGES_SCHEMA)
    )


def _fingerprint_rows(shingle_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    fingerprints = compute_fingerprints(batch["text"], shingle_words).view(np.int64)
    return batch.drop_columns("text").append_column(
        "fingerprint", pa.array(fingerprints)
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `fingerprint`, `salt` and near-duplicate `group`."""
    fingerprinted = map_texts(
        docs.select(*row_identity(), "text"),
        partial(_fingerprint_rows, shingle_words),
        "doc_id bigint, text_hash bigint, fingerprint bigint",
    )
    salted = with_salt(materialize_as_parquet(fingerprinted), "doc_id", "text_hash")
    fingerprints = materialize_as_parquet(
        salted.groupBy("fingerprint").agg(salt_bitmask())
    )
    roots = connected_components(link_fingerprints(fingerprints, max_distance))
    groups = fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).select("fingerprint", "salts", coalesce("root", "fingerprint").alias("group"))
    return salted.join(explode_salts(groups), ["fingerprint", "salt"])


def find_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, signed `fingerprint` and `component_id` for each (`doc_id`, `text`) row.

    Rows are connected if their fingerprints differ in at most `max_distance` bits. `component_id`
    is the smallest id in the connected component, and is null only if all its ids are null. Texts
    with no words, including nulls, have fingerprint zero and are matched like any other. Matching
    uses only the text, so rows with the same id are reported separately.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    component_id = F.min("doc_id").alias("component_id")
    return with_group_aggregates(grouped, "group", component_id).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row per component: the one with the smallest id, nulls last."""
    min_row = F.min(
        struct(isnull("doc_id"), struct("doc_id", "text_hash").alias("key"))
    )
    keys_to_keep = (
        _group_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(min_row["key"])
    )
    return select_one_per_key(docs, struct(*row_identity()), keys_to_keep.drop("group"))
