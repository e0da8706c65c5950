"""Test the FM-index and substring deduplication against brute-force reference implementations."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from cabinwise.llm.substrings import remove_repeats
from cabinwise.llm.substrings.fm_index import SEPARATOR, FmIndex
from cabinwise.llm.substrings.routing import route_passages
from cabinwise.llm.substrings.shards import search_shards
from cabinwise.llm.substrings.wavelet import WaveletTree
from cabinwise.llm.text import row_identity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    create_test_df,
    split_words,
)


def test_wavelet_tree_rank_matches_linear_scan_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    sequence = np.unique(rng.zipf(1.5, 20_000), return_inverse=True)[1]
    tree = WaveletTree(sequence)
    symbols = rng.integers(0, sequence.max() + 1, 500)
    positions = rng.integers(0, 20_001, 500)
    expected = [
        (sequence[:pos] == symbol).sum() for symbol, pos in zip(symbols, positions)
    ]
    assert tree.rank(symbols, positions).tolist() == expected
    probabilities = np.bincount(sequence) / len(sequence)
    assert tree.bits.nbytes * 8 / len(sequence) < 1.5 * (
        1 - probabilities @ np.log2(probabilities)
    )


def reference_matching_statistics(text, query, max_length):
    def longest_match_length(start):
        prefixes = (bytes(query[start : start + n]) for n in range(max_length + 1))
        return max(
            len(prefix)
            for prefix in prefixes
            if SEPARATOR not in prefix and prefix in bytes(text)
        )

    return list(map(longest_match_length, range(len(query))))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)), st.integers(1, 8))
def test_matching_statistics_return_longest_match_lengths(text, query, max_length):
    text = [*text, 1, 2, 3, SEPARATOR]
    actual = FmIndex(np.array(text), max_length).matching_statistics(
        np.array(query, int)
    )
    assert actual.tolist() == reference_matching_statistics(text, query, max_length)


def test_matching_statistics_handle_lane_boundaries_and_repetitive_text():
    rng = random.Random(2)
    text = [*rng.choices([1, 2, 3], k=3000), *[1] * 700, *[2, 3] * 200, SEPARATOR]
    query = [
        rng.randrange(4) if rng.random() < 0.02 else symbol for symbol in text[2200:]
    ]
    actual = FmIndex(np.array(text), 50).matching_statistics(np.array(query))
    assert actual.tolist() == reference_matching_statistics(text, query, 50)


def reference_trimmed_rows(rows, window_size):
    def build_ngrams(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_id_by_ngram = {}
    rows_with_id = [row for row in rows if row[0] is not None]
    for doc_id, text in sorted(rows_with_id, key=lambda row: -row[0]):
        min_id_by_ngram |= dict.fromkeys(build_ngrams(split_words(text)), doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(build_ngrams(words)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + window_size))
        remaining_words = (
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), frozenset(
            removed_positions
        ), " ".join(remaining_words)


def assert_trim_matches_reference(spark, rows, window_size, **options):
    def normalize_row(row):
        removed_positions = frozenset(
            pos for span in row.removed for pos in range(*span)
        )
        return *row[:3], removed_positions, " ".join(split_words(row.text))

    trimmed = remove_repeats(
        create_test_df(spark, rows), window_size, **options
    ).collect()
    assert to_multiset(map(normalize_row, trimmed)) == to_multiset(
        reference_trimmed_rows(rows, window_size)
    )
    return trimmed


def test_removes_only_duplicate_passages(spark, many_partitions):
    full_window = generate_text("a", 50)
    below_window = generate_text("b", 49)
    boilerplate = generate_text("c", 30)
    long_text = generate_text("d", 60_000)
    edited_text = " ".join(
        "changed" if i % 97 == 0 else word for i, word in enumerate(long_text.split())
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"x{i} {passage} y{i}"
            for passage in (full_window, below_window)
            for i in range(3)
        ),
        full_window.replace(" ", " \n\t"),
        full_window.upper(),
        f"{generate_text('e', 70)} " * 3,
        *(
            f"{generate_text(i // 2, 25)} {boilerplate} {generate_text(-1 - i, 25)}"
            for i in range(40)
        ),
        *[
            "same " * 300,
            "same " * 49,
            "same " * 500,
            long_text,
            edited_text,
            long_text,
        ],
    ]
    extra_rows = [(None, full_window), *[(-1, generate_text("f", 80))] * 2]
    extra_rows += [(-1, generate_text("g", 60)), (900, generate_text("g", 90))]
    trimmed = assert_trim_matches_reference(
        spark, [*enumerate(texts), *extra_rows], 50, shard_words=40_000
    )
    assert {row.text for row in trimmed if not row.n_removed} >= set(
        EDGE_CASE_TEXTS
    ) - {None}


def test_finds_all_repeats_in_random_text_with_small_vocabulary(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    assert_trim_matches_reference(spark, rows, 8, shard_words=5000)


def test_skewed_passage_queries_are_distributed_across_shards(spark):
    docs = create_test_df(
        spark, [(doc_id, generate_text("hot", 60)) for doc_id in range(1200)]
    )
    passages = docs.select(*row_identity(), lit(0).cast("long").alias("start"), "text")
    rows_per_shard = to_multiset(
        search_shards(route_passages(passages, 50, 17), 50, 8).select(
            spark_partition_id()
        )
    )
    assert rows_per_shard.total() == 1199 and max(rows_per_shard.values()) < 250


def test_empty_input_returns_no_repeats(spark):
    assert remove_repeats(create_test_df(spark, [])).isEmpty()


def test_texts_with_same_doc_id_are_trimmed_independently(spark):
    texts = [generate_text(seed, 60) for seed in range(1500)]
    rows = [
        *enumerate(texts),
        *((9999, f"{text} own{i}") for i, text in enumerate(texts)),
    ]
    trimmed = remove_repeats(create_test_df(spark, rows)).select("doc_id", "text")
    assert to_multiset(trimmed) == to_multiset(
        [*enumerate(texts), *((9999, f"own{i}") for i in range(1500))]
    )
