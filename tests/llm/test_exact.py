"""Test exact deduplication against a pure-Python reference implementation."""

import re

import pytest
from pyspark.sql.functions import length

from cabinwise.llm.exact import drop_exact_duplicates, find_exact_duplicates, sha256
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    min_non_null,
    create_test_df,
)

LONG_TEXT = generate_text(0, 200_000)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *enumerate(
        [
            "a b",
            "a \n\tb",
            " a b",
            "a b ",
            "A b",
            LONG_TEXT,
            LONG_TEXT + "!",
            LONG_TEXT,
        ],
        start=10,
    ),
    *((doc_id, "hot") for doc_id in range(100, 400)),
    *[(-5, "twice")] * 2,
    *[(None, "no id")] * 2,
    (None, "a\tb"),
    (10, "the same id"),
]


def content(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def find_matching_doc_ids(text):
    return [doc_id for doc_id, normalized_text in NORMALIZED if normalized_text == text]


NORMALIZED = [(doc_id, content(text)) for doc_id, text in ROWS]


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: length(text) % 7], ids=["sha", "weak"]
)
def test_keeps_min_id_per_duplicate_group_regardless_of_digest(
    spark, many_partitions, digest
):
    groups = [(doc_id, find_matching_doc_ids(text)) for doc_id, text in NORMALIZED]
    expected = [
        (doc_id, min_non_null(ids), len(ids), doc_id == min_non_null(ids))
        for doc_id, ids in groups
    ]
    assert to_multiset(
        find_exact_duplicates(create_test_df(spark, ROWS), digest).drop("digest")
    ) == to_multiset(expected)


def test_keeps_one_complete_row_per_normalized_text(spark):
    docs = create_test_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns and to_multiset(
        deduplicated
    ) <= to_multiset(docs)
    assert to_multiset(
        (row.doc_id, content(row.text)) for row in deduplicated.collect()
    ) == to_multiset(
        {(min_non_null(find_matching_doc_ids(text)), text) for _, text in NORMALIZED}
    )


def test_empty_input_returns_no_duplicates(spark):
    assert (
        find_exact_duplicates(create_test_df(spark, [])).isEmpty()
        and drop_exact_duplicates(create_test_df(spark, [])).isEmpty()
    )
