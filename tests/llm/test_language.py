"""Test PPM code lengths against a reference coder and language identification on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cabinwise.llm.language import drop_unidentified, fit_languages, identify_languages
from cabinwise.llm.language.identification import LanguageModel
from cabinwise.llm.language.ppm import SYMBOL_BITS, ContextTree, extract_ngrams
from tests.llm.corpus import SYLLABLES, to_multiset, generate_text, create_test_df

SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (i, generate_text(i, 80, lang), lang) for i, lang in enumerate([*SYLLABLES] * 10)
]
TEXTS_WITHOUT_LETTERS = [None, "", " \n", "12 + 3 €", "\U0001f6eb"]


def build_context_tree(texts, order):
    return ContextTree(
        *np.unique(extract_ngrams(pa.array(texts), order)[0], return_counts=True), order
    )


def reference_code_length(training_texts, text, order):
    def iter_byte_contexts(text):
        symbols = (*["start"] * order, *text.encode())
        for pos in range(order, len(symbols)):
            yield symbols[pos], [
                symbols[pos - length : pos] for length in range(order, -1, -1)
            ]

    counts, bits = defaultdict(Counter), 0.0
    for byte, contexts in (
        pair for sample in training_texts for pair in iter_byte_contexts(sample)
    ):
        for context in contexts:
            counts[context][byte] += 1
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for symbol_counts in (
            counts[context] for context in contexts if context in counts
        ):
            total = len(symbol_counts) + sum(
                n for symbol, n in symbol_counts.items() if symbol not in excluded
            )
            bits -= math.log2(symbol_counts.get(byte, len(symbol_counts)) / total)
            if byte in symbol_counts:
                break
            excluded |= set(symbol_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference_ppm_with_escapes_and_exclusions(order):
    training_texts = [generate_text(seed, 50, "bb") for seed in range(4)]
    texts = [
        generate_text(9, 40, "bb"),
        "",
        generate_text(9, 40, "cc"),
        "g",
        "Ж語\x00",
        training_texts[0],
    ]
    model = LanguageModel(order, {"bb": build_context_tree(training_texts, order)})
    expected = [reference_code_length(training_texts, text, order) for text in texts]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts))[:, 0], expected)


def test_probabilities_sum_to_one_for_each_context():
    tree = build_context_tree([generate_text(0, 200, "cc")], 3)
    for context in extract_ngrams(pa.array(["eaument xq é"]), 2)[0]:
        bits = tree.code_lengths(context << SYMBOL_BITS | np.arange(256))
        assert np.exp2(-bits).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "dd"), (1, "", "dd"), (2, "Жизнь", None)]
    return fit_languages(create_test_df(spark, TRAINING_ROWS + invalid_rows, SCHEMA))


def test_identifies_language_of_held_out_docs_using_full_text(spark, model):
    labeled_rows = [
        (i, generate_text(-i, 5, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 20, 1)
    ]
    labeled_rows += [
        (
            None,
            generate_text(0, 2000, "aa") + " " + generate_text(0, 200_000, "bb"),
            "bb",
        )
    ] * 2
    rows = labeled_rows + [(0, text, "und") for text in TEXTS_WITHOUT_LETTERS]
    predictions = identify_languages(
        create_test_df(spark, [row[:2] for row in rows]), model
    ).collect()
    assert list(model.trees) == list(SYLLABLES)
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (doc_id, lang) for doc_id, _, lang in rows
    )
    for row in predictions:
        assert row.score == 0 if row.lang_pred == "und" else 0.99 < row.score <= 1


def test_drops_texts_with_unidentified_language(spark, model):
    docs = create_test_df(
        spark,
        enumerate([generate_text(-1, 30), "Жизнь прекрасна", *TEXTS_WITHOUT_LETTERS]),
    )
    assert (
        drop_unidentified(docs, model).collect() == docs.filter("doc_id = 0").collect()
    )


def test_breaks_language_ties_alphabetically(spark):
    docs = create_test_df(spark, [(1, "alike", "zz"), (2, "alike", "yy")], SCHEMA)
    predictions = identify_languages(docs, fit_languages(docs)).collect()
    assert {row[1:3] for row in predictions} == {("yy", 0.5)}


def test_max_fit_bytes_limits_training_data(spark, model):
    small_model = fit_languages(
        create_test_df(spark, TRAINING_ROWS, SCHEMA), max_fit_bytes=4500
    )
    held_out = pa.array([generate_text(-1, 500)])
    assert list(small_model.trees) == list(SYLLABLES)
    assert small_model.code_lengths(held_out).min() > model.code_lengths(held_out).min()


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = fit_languages(create_test_df(spark, [], SCHEMA))
    docs = create_test_df(spark, [(1, "word"), (2, "42")])
    assert {row[1:3] for row in identify_languages(docs, empty_model).collect()} == {
        ("und", 0)
    }
    assert [row.doc_id for row in drop_unidentified(docs, empty_model).collect()] == [1]
    assert identify_languages(create_test_df(spark, []), empty_model).isEmpty()
