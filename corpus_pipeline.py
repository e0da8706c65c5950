"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last preserve the input columns, including extra ones; empty input yields empty output. Each
result is written to storage, so losing an executor only recomputes part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number, xxhash64

from cabinwise.llm import exact, language, mixing, packing, settings, simhash
from cabinwise.llm.tables import read_table
from cabinwise.sources.tables import write_table
from cabinwise.workspace import resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts it cannot identify.

    Null, empty and letterless texts are dropped. A null `lang` alone does not drop a row.
    """
    return language.drop_unidentified(docs, language.fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including identical rows, keeping the smallest ID (nulls last)."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest ID in each group (nulls last)."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source, null included, meets its share."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(settings.SOURCE_WEIGHTS)
    ).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences, ordered by hash to spread out repeats of a document."""
    doc_window = Window.partitionBy("doc_id", xxhash64("text")).orderBy("doc_id")
    numbered_df = docs.select(
        "doc_id", "text", row_number().over(doc_window).alias("repeat")
    )
    sort_keys = [xxhash64("doc_id", "text", "repeat")]
    return packing.pack(numbered_df, settings.default_tokenizer_file(), order=sort_keys)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to `documents`, write a table per stage, and return the final table."""
    output_path = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_path, name)
    return docs
