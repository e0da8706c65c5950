"""Pack documents into fixed-length training sequences by concatenating and splitting their tokens.

The first pass tokenizes each document and materializes it with its partition-local offset. Prefix
sums over the partition totals convert these to global token offsets, and the second pass splits at
multiples of the sequence length. Only the last sequence can need padding.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from cabinwise.llm.positions import with_positions
from cabinwise.llm.text import from_bytes, slice_batches
from cabinwise.llm.tokenizing import ID_TYPE, encoder_for
from cabinwise.workspace import materialize_as_parquet, distribute_package

TOKENIZED_SCHEMA = "doc_id bigint, local_offset bigint, doc_tokens bigint, ids binary"


def _tokenize_partition(
    definition: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_offset = 0
    for batch in slice_batches(batches):
        ids, offsets = encoder_for(definition.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "local_offset": batch_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": from_bytes(ids, offsets * ID_TYPE.itemsize, pa.binary()),
            }
        )
        batch_offset += len(ids)


def _split_at_sequence_boundaries(docs: DataFrame, sequence_length: int) -> DataFrame:
    first_seq_id = expr(f"position div {sequence_length}")
    last_seq_id = expr(f"(position + doc_tokens - 1) div {sequence_length}")
    seq_start = col("sequence_id") * sequence_length
    global_start = greatest("position", seq_start)
    global_end = least(col("position") + col("doc_tokens"), seq_start + sequence_length)
    start = global_start - col("position")
    length = global_end - global_start
    return docs.withColumn(
        "sequence_id", explode(sequence(first_seq_id, last_seq_id))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        substring("ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize).alias(
            "ids"
        ),
        "doc_tokens",
        "sequence_id",
        (global_start - seq_start).alias("offset"),
    )


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Tokenize and pack `docs` (`doc_id`, `text`) into sequences, returning one row per segment.

    A segment is `length` tokens from index `start` of a document with `doc_tokens` tokens, located
    at `offset` in sequence `sequence_id`. `ids` holds its token ids as little-endian 32-bit
    integers. Documents are sorted by `order` if given; otherwise they keep their input order,
    which avoids a shuffle.

    `end_id` is appended to every document, so a null or empty text yields only that token. Long
    texts span multiple sequences. All rows are packed, including those with null or duplicate ids.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    if order:
        docs = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    tokenized = (
        docs.select(col("doc_id").cast("long"), "text")
        .mapInArrow(partial(_tokenize_partition, definition, end_id), TOKENIZED_SCHEMA)
        .withColumn("part", spark_partition_id())
    )
    materialized = materialize_as_parquet(tokenized, compression="zstd")
    return _split_at_sequence_boundaries(
        with_positions(materialized, "doc_tokens"), sequence_length
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, padded `ids` and segment `boundaries`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    boundary = struct("offset", "length", "doc_id", "start").alias("boundary")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(boundary, "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    width = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(sequence_length)
    padded = rpad(
        ids, width * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        col("pieces.boundary").alias("boundaries"),
    )
