"""Read and write WARC archives, with one stream of records per task."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cabinwise.llm.groups import explode_salts, with_salt, salt_bitmask
from cabinwise.llm.sampling import bounded_sample
from cabinwise.llm.warc import frames
from cabinwise.llm.warc.records import format_record, parse_records
from cabinwise.operators.arrays import iter_tables
from cabinwise.sources import files
from cabinwise.sources.tables import write_table
from cabinwise.workspace import materialize_as_parquet, distribute_package

MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)
HEADER_BYTES = 400
ROWS_PER_BATCH = 256
BYTES_PER_BATCH = 8 << 20
# Ensures the dictionary is trained on record headers even if no page fits in the sample.
BLANK_PAGE = {
    "page_id": None,
    "url": None,
    "record_id": "",
    "payload": b"",
    "original": None,
}


def _with_record_ids(pages: DataFrame) -> DataFrame:
    """Return pages with a binary `payload`, its `content` hash and a deterministic `record_id`."""
    payload = coalesce("html", lit("")).cast("binary")
    digest = md5(to_json(struct("page_id", "url", "content")))
    urn = regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    return (
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumn("content", sha2("payload", 256))
        .withColumn("record_id", urn)
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, the record a duplicate page refers to (null if the page is not a revisit)."""
    pages = with_salt(pages, "page_id", "url")
    originals = (
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("original"),
            count("*").alias("copies"),
            salt_bitmask(),
        )
        .where(col("copies") > 1)
    )
    revisit_target = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    return pages.join(explode_salts(originals), ["content", "salt"], "left").select(
        "page_id", "url", "record_id", "payload", revisit_target.alias("original")
    )


def _build_dictionary(
    pages: DataFrame, date: str, dictionary_bytes: int, sample_bytes: int
) -> bytes:
    record_bytes = length("payload") + octet_length(concat_ws("", "url")) + HEADER_BYTES
    sample_key = struct("page_id", "url", "payload")
    sample = (
        bounded_sample(pages, sample_key, record_bytes, sample_bytes)
        .toArrow()
        .to_pylist()
    )
    records = sorted(
        format_record(BLANK_PAGE | page, date) for page in [BLANK_PAGE, *sample]
    )
    return frames.train_dictionary(records, dictionary_bytes)


def _write_partition(
    folder: str,
    date: str,
    dictionary: bytes,
    file_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write archives of about `file_bytes` each, using a hidden temporary name until complete."""
    filesystem, base_path = FileSystem.from_uri(folder)
    compressor = frames.record_compressor(dictionary)
    pages = (
        page
        for table in iter_tables(batches, ROWS_PER_BATCH)
        for page in table.to_pylist()
    )
    records = (compressor.compress(format_record(page, date)) for page in pages)
    for first_record in records:
        filename = f"pages-{uuid.uuid4().hex}.warc.zst"
        temp_path = f"{base_path}/_{filename}.open"
        n_records = 1
        with filesystem.open_output_stream(temp_path, compression=None) as archive:
            n_bytes = archive.write(frames.dictionary_frame(dictionary) + first_record)
            while n_bytes < file_bytes and (record := next(records, None)):
                n_bytes += archive.write(record)
                n_records += 1
        filesystem.move(temp_path, f"{base_path}/{filename}")
        yield pa.record_batch(
            [[f"{folder}/{filename}"], [n_records], [n_bytes]], schema=MANIFEST_SCHEMA
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    dictionary_bytes: int = 110 << 10,
    sample_bytes: int = 8 << 20,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Archive `page_id`, `url` and `html` in `folder` and return the manifest, one row per file.

    Every file starts with the same dictionary, trained on a hash-based sample of at most
    `sample_bytes`. The `manifest` table is written to the folder last and lists only committed
    files, excluding the output of failed tasks. Executors need PyArrow access to the folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID becomes
    a response record and the others become revisits. Null IDs sort lowest, and rows that tie for
    the largest ID are all responses. Null `html` is stored as an empty payload. Characters that
    are invalid in a URI are percent-encoded. Empty input produces no archives.
    """
    spark = pages.sparkSession
    distribute_package(spark)
    folder = files.ensure_directory(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages_with_ids = _with_record_ids(pages)
    dictionary = _build_dictionary(pages_with_ids, date, dictionary_bytes, sample_bytes)
    manifest = _with_originals(pages_with_ids, min_revisit_bytes).mapInArrow(
        partial(_write_partition, folder, date, dictionary, file_bytes),
        from_arrow_schema(MANIFEST_SCHEMA),
    )
    return write_table(manifest, folder, "manifest")


def _read_file(path: str, n_bytes: int) -> Iterator[pa.RecordBatch]:
    filesystem, file_path = FileSystem.from_uri(path)
    with filesystem.open_input_file(file_path) as archive:
        if archive.size() != n_bytes:
            raise ValueError(f"{path} has {archive.size()} bytes instead of {n_bytes}.")
        buffer, buffered_bytes = [], 0
        for record in parse_records(frames.open_decompressed(archive)):
            buffer.append(record)
            buffered_bytes += HEADER_BYTES + len(record["payload"] or b"")
            if buffered_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, RECORDS_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORDS_SCHEMA)


def _read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            yield from _read_file(**entry)


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read the files listed in `manifest` into a DataFrame with schema `RECORDS_SCHEMA`.

    Revisit records have no payload and reference their response through `original_id`. Corrupt
    files raise an error.
    """
    distribute_package(manifest.sparkSession)
    entries = manifest.select("path", "n_bytes").repartition(max(1, manifest.count()))
    return entries.mapInArrow(_read_partition, from_arrow_schema(RECORDS_SCHEMA))


def resolve_revisits(records: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Return each record's `page_id`, `url`, `record_type`, `refers_to` and payload-derived columns.

    `payload_exprs` maps output column names to expressions on `payload`. A revisit inherits these
    values from its response, whose page ID is `refers_to`. Only the derived values are shuffled,
    so request the payload itself only if it is needed.
    """
    payload_values = struct(*(expr.alias(name) for name, expr in payload_exprs.items()))
    materialized = materialize_as_parquet(
        records.withColumn("figures", payload_values).drop("payload")
    )
    responses = materialized.where(col("record_type") == "response")
    revisits = with_salt(
        materialized.where(col("record_type") == "revisit"), "record_id"
    ).drop("figures")
    response_lookup = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        "figures",
    ).distinct()
    originals = (
        revisits.groupBy("original_id")
        .agg(salt_bitmask())
        .join(response_lookup, "original_id")
    )
    resolved = revisits.join(explode_salts(originals), ["original_id", "salt"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "figures.*", "record_type", "refers_to", "url"
    )
