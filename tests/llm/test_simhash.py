"""Test SimHash fingerprints, the Gray-order index and grouping against reference implementations."""

import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64
from xxhash import xxh64_intdigest

from cabinwise.llm.components import connected_components
from cabinwise.llm.simhash import drop_near_copies, find_near_copies, link_fingerprints
from cabinwise.llm.simhash.fingerprints import compute_fingerprints
from cabinwise.llm.simhash.gray_index import build_index, find_close_pairs
from cabinwise.llm.simhash.grouping import gray_rank
from cabinwise.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    find_connected_components,
    generate_text,
    min_non_null,
    create_test_df,
    split_words,
)

BASE_TEXT = generate_text("base", 3000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "ONE",
    "a b",
    "a b c",
    "a a a a b",
    BASE_TEXT,
    BASE_TEXT + " more",
    BASE_TEXT.upper(),
]
ROWS = [
    *enumerate(
        [
            *TEXTS,
            generate_text(0, 70_000),
            *(generate_text(seed, 100, "bb") for seed in range(20)),
        ]
    ),
    *[(-1, "said twice")] * 2,
    *[(None, "no id at all")] * 2,
    (None, BASE_TEXT),
    (11, "shares its id"),
]


def plain_fingerprint(text):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints(count):
    """Generate distinct fingerprints within a few bits of cluster centres, skewed to one cluster."""
    rng = random.Random(4)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    centres += centres[-1:] * 20
    bit_flips = (rng.sample(range(64), rng.randrange(5)) for _ in range(count))
    return list(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


def test_fingerprints_match_bitwise_majority_of_shingle_hashes():
    assert compute_fingerprints(pa.array(TEXTS), 3).tolist() == list(
        map(plain_fingerprint, TEXTS)
    )


def test_gray_rank_inverts_gray_code(spark):
    ranks = spark.range(500).select(xxhash64("id").alias("rank"))
    gray_code = col("rank").bitwiseXOR(shiftrightunsigned("rank", 1))
    assert ranks.filter(gray_rank(gray_code) != col("rank")).isEmpty()


def test_index_stores_each_bit_once_per_root_to_leaf_path():
    codes = np.array([0b1000, 0b1001, 0b1011, 0b1110, 0b1111], np.uint64)
    levels = build_index(codes, depth=3)
    assert levels[0].pattern.tolist() == [0b1000]
    for leaf_index, code in enumerate(codes.tolist()):
        path = [(level, leaf_index >> 3 - depth) for depth, level in enumerate(levels)]
        assert sum(int(level.mask[node]) for level, node in path) == 2**64 - 1
        assert sum(int(level.pattern[node]) for level, node in path) == code


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_index_matches_brute_force_hamming_search(distance):
    codes = make_clustered_fingerprints(500)
    other_codes = codes[:37]

    def search_index(other_codes):
        batches = find_close_pairs(np.array(codes, np.uint64), other_codes, distance)
        return to_multiset(pair for batch in batches for pair in batch.T.tolist())

    def filter_by_distance(pairs):
        return to_multiset(
            (a, b) for a, b in pairs if (codes[a] ^ codes[b]).bit_count() <= distance
        )

    assert search_index(None) == filter_by_distance(combinations(range(len(codes)), 2))
    assert search_index(np.array(other_codes, np.uint64)) == filter_by_distance(
        product(range(len(codes)), range(37))
    )


@pytest.mark.parametrize("distance", [3, 4])
def test_small_page_size_preserves_connected_components(spark, distance):
    codes = sorted(
        np.array(make_clustered_fingerprints(500), np.uint64).view(np.int64).tolist()
    )
    roots = find_connected_components(
        len(codes), lambda a, b: ((codes[a] ^ codes[b]) % 2**64).bit_count() <= distance
    )
    edges = link_fingerprints(
        create_literal_table(spark, zip(codes), "fingerprint bigint"), distance, 16
    )
    expected = [
        (code, codes[root]) for code, root in zip(codes, roots) if code != codes[root]
    ]
    assert to_multiset(connected_components(edges)) == to_multiset(expected)


def test_groups_near_duplicates_and_keeps_one_complete_row_per_group(spark):
    codes = [plain_fingerprint(text) for _, text in ROWS]
    roots = find_connected_components(
        len(ROWS), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 3
    )
    min_id_by_root = {
        root: min_non_null(
            row[0] for row, row_root in zip(ROWS, roots) if row_root == root
        )
        for root in roots
    }
    docs = create_test_df(spark, ROWS)
    actual = [
        (doc_id, code % 2**64, min_id)
        for doc_id, code, min_id in find_near_copies(docs).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        zip((row[0] for row in ROWS), codes, map(min_id_by_root.get, roots))
    )
    assert roots[11] == roots[12] == roots[13]

    deduplicated = drop_near_copies(docs)
    assert deduplicated.columns == docs.columns and to_multiset(
        deduplicated
    ) <= to_multiset(docs)
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        zip(min_id_by_root.values())
    )


def test_empty_input_returns_no_near_duplicates(spark):
    assert find_near_copies(create_test_df(spark, [])).isEmpty()
