"""Fit a context tree per language and classify texts by shortest code length."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from cabinwise.llm.language.ppm import MAX_ORDER, ContextTree, extract_ngrams
from cabinwise.llm.parts import character_overlap_pattern, sum_over_chunks
from cabinwise.llm.sampling import bounded_sample
from cabinwise.llm.text import map_texts, segment_sums, make_text_udf
from cabinwise.operators.arrays import to_numpy

UNDETERMINED = "und"
NGRAM_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "gram": pa.int64(), "n": pa.int64()}
)
PREDICTION_SCHEMA = (
    "lang_pred string, score double, bits_per_byte double, has_letter boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        return sum_over_chunks(
            self._code_lengths, texts, character_overlap_pattern(self.order + 1)
        )

    def _code_lengths(self, texts: pa.Array) -> np.ndarray:
        ngrams, offsets = extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        sort_order = np.argsort(distinct)
        bits, lengths = np.empty(len(distinct)), []
        for tree in self.trees.values():
            bits[sort_order] = tree.code_lengths(distinct[sort_order])
            lengths.append(segment_sums(bits[indices], offsets))
        return np.column_stack(lengths)

    def judge(self, texts: pa.Array) -> pa.Array:
        """Predict the language of each text as a `PREDICTION_SCHEMA` struct."""
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if self.trees:
            texts_with_letters = texts.filter(has_letter)
            bits = self.code_lengths(texts_with_letters)
            min_bits = bits.min(axis=1)
            languages[has_letter] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[has_letter] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[has_letter] = (
                min_bits / pc.binary_length(texts_with_letters).to_numpy()
            )
        return pa.StructArray.from_arrays(
            [
                pa.array(languages, pa.string()),
                scores,
                pa.array(bits_per_byte, from_pandas=True),
                has_letter,
            ],
            ["lang_pred", "score", "bits_per_byte", "has_letter"],
        )


def _count_ngrams(order: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    count_batches = []
    for lang in batch["lang"].unique():
        ngrams, _ = extract_ngrams(
            batch["text"].filter(pc.equal(batch["lang"], lang)), order
        )
        ngrams, counts = np.unique(ngrams, return_counts=True)
        count_batches.append(
            pa.record_batch(
                [pa.repeat(lang, len(ngrams)), ngrams, counts], NGRAM_COUNTS_SCHEMA
            )
        )
    return pa.concat_batches(count_batches)


def fit_languages(
    docs: DataFrame, order: int = 3, max_fit_bytes: int = 32 << 20
) -> LanguageModel:
    """Fit a tree per `lang` on untruncated `text` values, with contexts of up to `order` bytes.

    Training uses at most `max_fit_bytes` of text, split equally across languages and sampled by a
    hash of `doc_id` and text. This bounds the model size to at most one entry per byte and depth.
    Rows without a language or a text are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
    labelled = docs.select("doc_id", "lang", "text").where(col("lang").isNotNull())
    bytes_per_lang = max_fit_bytes // max(labelled.select("lang").distinct().count(), 1)
    sample = bounded_sample(
        labelled,
        struct("doc_id", "text"),
        octet_length("text"),
        bytes_per_lang,
        col("lang"),
    )
    counts = (
        map_texts(
            sample, partial(_count_ngrams, order), "lang string, gram bigint, n bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            to_numpy(lang_counts["gram"]), to_numpy(lang_counts["n"]), order
        )
    return LanguageModel(order, trees)


def _make_prediction_udf(
    spark: SparkSession, model: LanguageModel
) -> Callable[[str], Column]:
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark, lambda texts: broadcast_model.value.judge(texts), PREDICTION_SCHEMA
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `bits_per_byte` for each row's full `text`.

    The score is the language's posterior probability under a uniform prior; ties are broken
    alphabetically. A text that is null or has no letters gets `und` with a score of 0, as does every
    text if the model has no languages. Rows with null or duplicate ids are scored normally. Very
    long texts are processed in chunks, which doesn't affect their code length.
    """
    prediction = _make_prediction_udf(docs.sparkSession, model)("text").alias("verdict")
    return (
        docs.select("doc_id", prediction)
        .select("doc_id", "verdict.*")
        .drop("has_letter")
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Filter to rows whose `text` is in one of the model's languages, leaving them unchanged.

    A text is dropped if it has no letters, if no language reaches `min_score`, or if the best one
    exceeds `max_bits_per_byte` (by default, the uncompressed size). If the model has no languages,
    every text with letters is kept.
    """
    prediction = _make_prediction_udf(docs.sparkSession, model)("text").alias("verdict")
    fails_threshold = (col("verdict.score") < min_score) | (
        col("verdict.bits_per_byte") > max_bits_per_byte
    )
    is_scored = col("verdict.bits_per_byte").isNotNull()
    return (
        docs.select(struct("*").alias("row"), prediction)
        .where(col("verdict.has_letter") & ~(is_scored & fails_threshold))
        .select("row.*")
    )
