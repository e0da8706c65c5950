"""Test that sequence packing preserves the tokenizer's output exactly."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabinwise.llm.packing import assemble_sequences, pack
from cabinwise.llm.settings import default_tokenizer_file
from cabinwise.llm.tokenizing import ID_TYPE, CachingEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, generate_text, create_test_df

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "a",
    "It",
    "'s",
    "'",
    "7",
    "é",
    "!",
    "語",
]
TEXT_FRAGMENTS += [".", ",", ".\n", "\r", "<|endoftext|>"]
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 30_000),
            *(generate_text(i, i) for i in range(60)),
        ]
    ),
    *[(500, "twice over")] * 2,
    (None, "a row without an id"),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = Path(default_tokenizer_file()).with_name(request.param).read_text()
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(tokenizer_json)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids):
    return np.frombuffer(ids, ID_TYPE).tolist()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4))
def test_caching_encoder_matches_tokenizer(both_encoders, texts):
    tokenizer, encoder = both_encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_sequences_concatenate_documents_in_order(spark, tokenizer, many_partitions):
    segments = pack(
        create_test_df(spark, ROWS), default_tokenizer_file(), 100, order=["doc_id"]
    )
    sequences = sorted(assemble_sequences(segments, 100, pad_id=7).collect())
    expected_ids = [
        token_id
        for _, text in [ROWS[-1], *ROWS[:-1]]
        for token_id in [*encode_text(tokenizer, text), 0]
    ]
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert unpack_token_ids(b"".join(row.ids for row in sequences)) == expected_ids + [
        7
    ] * (-len(expected_ids) % 100)
    for row in sequences:
        expected_offsets = np.cumsum(
            [0, *(segment.length for segment in row.boundaries)]
        ).tolist()
        assert [
            *(segment.offset for segment in row.boundaries),
            row.n_tokens,
        ] == expected_offsets


def test_packing_without_shuffle_assigns_each_token_to_one_segment(spark, tokenizer):
    segments = pack(
        create_test_df(spark, ROWS, partitions=5), default_tokenizer_file(), 64
    ).collect()
    documents, position = [], 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert divmod(position, 64) == (segment.sequence_id, segment.offset)
        assert (
            0
            < segment.length
            == len(unpack_token_ids(segment.ids))
            <= 64 - segment.offset
        )
        if segment.start == 0:
            documents.append([segment.doc_id, segment.doc_tokens])
        assert segment.start == len(documents[-1]) - 2
        documents[-1] += unpack_token_ids(segment.ids)
        position += segment.length
    encoded = [(doc_id, encode_text(tokenizer, text)) for doc_id, text in ROWS]
    assert to_multiset(documents) == to_multiset(
        [doc_id, len(ids) + 1, *ids, 0] for doc_id, ids in encoded
    )


def test_final_sequence_with_power_of_two_length_is_not_padded(spark):
    segments = pack(
        create_test_df(spark, [(doc_id, None) for doc_id in range(4)]),
        default_tokenizer_file(),
        end_id=9,
    )
    assert unpack_token_ids(assemble_sequences(segments).first().ids) == [9] * 4


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack(create_test_df(spark, []), default_tokenizer_file(), order=["doc_id"])
    ).isEmpty()
