"""Test secret patterns, randomness tests and false discovery rate control. All credentials are fake."""

import random
import re

import numpy as np
import pytest

from cabinwise.llm.secrets import find_secrets, randomness
from cabinwise.llm.secrets.scanning import P_RATIO, find_dismissal_thresholds
from cabinwise.sources.tables import create_literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, generate_text, create_test_df

HEX = "3f9a0c71d2e84b56a7c90e13"
KEY = "q7VbX2mKp9LzR4wYd8GcJ5nT"
NON_SECRET_TEXTS = """
    Donaudampfschifffahrtsgesellschaft getElementsByClassNameAndAttribute ANOTHER_LONG_CONSTANT_NAME
    docs/reference/Installation-Notes 12345678901234567890123456x abcdefghijklmnopqrstuvwxyz012345
    a1a1a1a1a1a1a1a1a1a1 internationalization2024 AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA1
"""


def reference_spans(text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_finds_patterns_in_full_text_with_code_point_offsets(spark):
    rng = random.Random(0)
    fragments = [
        "PassWord",
        "api_key",
        "token",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "abcde",
        "x",
        "AKIA",
        "ABCDEFGH",
        "é\U0001f6eb",
        HEX,
        HEX[:23],
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, f"{generate_text(0, 200_000, 'bb')} token = '{HEX}'"]
    rows = [*enumerate(texts), (None, HEX), (None, HEX)]
    actual = [
        (row.doc_id, *(tuple(span) for span in row.spans if span.kind != "random"))
        for row in find_secrets(create_test_df(spark, rows)).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *reference_spans(text)) for doc_id, text in rows
    )


def test_whole_match_starts_at_keyword_and_applies_min_length_to_value(spark):
    texts = [f'é API_KEY" : "{HEX}"', "password = abcde", f"secret={KEY}"]
    results = sorted(
        find_secrets(
            create_test_df(spark, enumerate(texts)), whole_matches=True
        ).collect()
    )
    assert [list(map(tuple, row.spans)) for row in results] == [
        [("assign", 2, 38), ("hex", 14, 38)],
        [],
        [("assign", 0, 31)],
    ]


def test_flags_random_tokens_and_ignores_non_secrets(spark):
    texts = [
        NON_SECRET_TEXTS,
        f"é {KEY}.",
        f"see/settings/overview/{KEY}",
        f"secret={KEY}",
        f"{KEY}+/A==",
    ]
    results = sorted(find_secrets(create_test_df(spark, enumerate(texts))).collect())
    random_tokens = [
        [text[start:end] for kind, start, end in row.spans if kind == "random"]
        for text, row in zip(texts, results)
    ]
    assert random_tokens == [[], [KEY], [KEY], [], [texts[-1]]]


@pytest.mark.parametrize("alphabet", randomness.ALPHABETS)
def test_random_keys_are_rarely_rejected(alphabet):
    rng = random.Random(1)
    keys = (
        "".join(rng.choices(alphabet, k=rng.choice([20, 32, 64]))) for _ in range(1000)
    )
    assert np.mean([randomness.p_value(key, alphabet) < 0.01 for key in keys]) < 0.03


def test_each_randomness_test_detects_its_target_pattern():
    ascending = list(range(16)) * 3
    alternating = [0, 15, 1, 14, 2, 13, 3, 12] * 6
    assert randomness.uniformity_test(ascending, range(16)) == 1
    assert randomness.uniformity_test([0, 1] * 24, range(16)) < 1e-9
    assert randomness.serial_correlation_test(ascending, 16) < 1e-5
    assert randomness.runs_test(alternating, 16) < 1e-9


@pytest.mark.parametrize(
    ("freedom", "quantile"), [(1, 3.8415), (2, 5.9915), (15, 24.9958)]
)
def test_chi_squared_survival_matches_five_percent_critical_values(freedom, quantile):
    assert randomness.chi_squared_survival(quantile, freedom) == pytest.approx(
        0.05, rel=1e-3
    )


def test_computes_benjamini_hochberg_threshold_per_length_class(spark):
    rng = random.Random(2)
    steps_by_class = {
        8: rng.choices(range(90), k=300),
        9: [0] * 200 + [60, 100],
        10: [1, 2, 3],
    }
    expected = {}
    for length_class, steps in steps_by_class.items():
        for rank, step in enumerate(sorted(steps, reverse=True), 1):
            if P_RATIO**step <= 0.01 * rank / len(steps):
                expected[length_class] = step
    rows = [
        (length_class, step)
        for length_class, steps in steps_by_class.items()
        for step in steps
    ]
    tokens = create_literal_table(spark, rows, "length_class bigint, step bigint")
    assert find_dismissal_thresholds(tokens, 0.01) == expected and set(expected) == {
        8,
        9,
    }


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(create_test_df(spark, [])).isEmpty()
