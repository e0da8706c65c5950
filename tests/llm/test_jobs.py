"""Test the jobs and the end-to-end pipeline on sample corpora."""

import hashlib
import os

import duckdb
import pytest

import corpus_pipeline
from cabinwise.llm.tables import SCHEMAS
from cabinwise.sources.tables import create_literal_table, write_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    to_multiset,
    generate_text,
    create_test_df,
)


def write_documents(spark, output_dir, texts):
    rows = [(doc_id, text, "aa", "web", None) for doc_id, text in enumerate(texts)]
    write_table(
        create_literal_table(spark, rows, SCHEMAS["documents"]),
        str(output_dir),
        "documents",
    )
    return str(output_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    languages = enumerate([*SYLLABLES] * 10)
    clean_rows = [
        (i, generate_text(i, 2000, lang), lang, "ab"[i % 2], None)
        for i, lang in languages
    ]
    rows_to_drop = [
        *((100, text, None, None, 0) for text in EDGE_CASE_TEXTS[:4]),
        clean_rows[0],
        (None, clean_rows[1][1].replace(" ", "\n"), None, None, None),
        (102, clean_rows[2][1] + " le", "cc", "a", 5),
    ]
    docs = create_test_df(spark, clean_rows + rows_to_drop, SCHEMAS["documents"])
    results = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, results[-1] if results else docs, str(tmp_path))
        results.append(write_table(result, str(tmp_path), name))
    language_filtered, exact_deduplicated, near_deduplicated, mixed, packed = results
    assert all(df.columns == docs.columns for df in results[:-1])
    assert [language_filtered.count(), exact_deduplicated.count()] == [33, 31]
    assert to_multiset(row[:5] for row in near_deduplicated.collect()) == to_multiset(
        clean_rows
    )
    assert dict(mixed.groupBy("source").count().collect()) == {"a": 21, "b": 9}
    assert to_multiset(packed.filter("start = 0").select("doc_id")) == to_multiset(
        mixed.select("doc_id")
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [3, 4, 4, 5, None]),
        ("exact_dedup", [1, 3, 4, None]),
        ("simhash_near_dedup", [1, 3, 4, None]),
        ("mix_sources", [None, 1, 2, 3, 4, 4, 5, None]),
        ("packing", [None, 1, 2, 3, 4, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, expected
):
    texts = [
        None,
        None,
        "",
        generate_text(0, 150_000),
        *[generate_text(1, 30)] * 3,
        generate_text(2, 30),
    ]
    ids = [None, 1, 2, 3, 4, 4, 5, None]
    rows = [
        (doc_id, text, "aa" if doc_id == 3 else None, None, None)
        for doc_id, text in zip(ids, texts)
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(
        spark, create_test_df(spark, rows, SCHEMAS["documents"]), str(tmp_path)
    )
    documents = result.filter("start = 0") if name == "packing" else result
    assert to_multiset(documents.select("doc_id")) == to_multiset(zip(expected))


def test_pipeline_output_is_deterministic(spark, sample_dir):
    first, second = (
        to_multiset(corpus_pipeline.run(spark, sample_dir)) for _ in range(2)
    )
    assert first and first == second


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).isEmpty()
