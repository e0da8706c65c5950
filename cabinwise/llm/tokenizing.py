"""Batch-encode texts to token ids using a vocabulary file from the `tokenizers` library."""

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cabinwise.llm.parts import needs_chunking, split_into_chunks
from cabinwise.llm.text import from_bytes, lengths_to_offsets, to_bytes

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 32

# After a letter or digit, each of these starts a new token.
WORD_DELIMITERS = " \n.,!?;:"
TOKEN_BOUNDARY_PATTERN = re.compile(f"(?<=[A-Za-z0-9])(?=[{WORD_DELIMITERS}])".encode())

_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_WORD_DELIMITER = np.array([chr(byte) in WORD_DELIMITERS for byte in range(256)])


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer splits regardless of context.

    These are at a delimiter that follows an ASCII letter or digit, at a space that precedes one, or
    just after a single newline that precedes one.
    """
    positions = np.flatnonzero(_IS_WORD_DELIMITER.take(data[1:-1])) + 1
    prev_byte = data[positions - 1]
    delimiter = data[positions]
    word_follows = _IS_ALPHANUMERIC[data[positions + 1]]
    ends_line = (
        (delimiter == ord("\n"))
        & (prev_byte > 0x20)
        & (prev_byte < 0x7F)
        & word_follows
    )
    ends_word = _IS_ALPHANUMERIC[prev_byte] | (delimiter == ord(" ")) & word_follows
    return np.concatenate([positions[ends_word], positions[ends_line] + 1])


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return True if no token can cross a boundary found by `_word_starts`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and all(
            set(token.content).isdisjoint(WORD_DELIMITERS) for token in added_tokens
        )
    )


class CachingEncoder:
    """Produces the same ids as the tokenizer, without special tokens, caching them per word."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _encodes_words_independently(self._tokenizer)
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Very long texts are chunked."""
        is_long = needs_chunking(texts)
        if not (self._by_words and is_long.any()):
            return self._encode_at_once(texts)
        ids, offsets = self._encode_at_once(pc.if_else(is_long, "", texts))
        ids_by_text = np.split(ids, offsets[1:-1])
        for row in np.flatnonzero(is_long):
            chunks = split_into_chunks(texts.slice(row, 1), TOKEN_BOUNDARY_PATTERN)
            ids_by_text[row] = np.concatenate(
                [self._encode_at_once(chunk)[0] for chunk, _ in chunks]
            )
        return np.concatenate(ids_by_text), lengths_to_offsets(
            list(map(len, ids_by_text))
        )

    def _encode_at_once(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[_word_starts(data)] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()
        encoded = self._encode_each(words.dictionary.to_numpy(zero_copy_only=False))
        ids, id_offsets = to_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_each(self, words: np.ndarray) -> list[bytes]:
        encoded = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        new_words = words[cache_misses].tolist()
        encodings = self._tokenizer.encode_batch_fast(
            new_words, add_special_tokens=False
        )
        has_capacity = len(self._remembered) < MAX_CACHED_WORDS
        for index, word, encoding in zip(cache_misses, new_words, encodings):
            encoded[index] = array("I", encoding.ids).tobytes()
            if has_capacity and len(word) <= MAX_CACHED_WORD_LENGTH:
                self._remembered[word] = encoded[index]
        return encoded


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return this worker's cached encoder. It uses one thread, as Spark runs a worker per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)
