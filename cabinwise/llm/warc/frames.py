"""Zstandard framing for `.warc.zst` files: a dictionary frame, then one frame per record."""

import io
import math
import struct
from typing import BinaryIO

import zstandard

# A skippable frame starts with a magic number and length; `DICTIONARY_MAGIC` marks the dictionary.
SKIPPABLE_HEADER = struct.Struct("<II")
DICTIONARY_MAGIC = 0x184D2A5D
COMPRESSION_LEVEL = 3
# Fix the segment and match lengths so the trainer skips its parameter search.
TRAINING_PARAMS = {"k": 1024, "d": 8, "split_point": 1.0}
MIN_TRAINING_SAMPLES = 16


def train_dictionary(records: list[bytes], size: int) -> bytes:
    """Train a compression dictionary of at most `size` bytes.

    Records are repeated as needed because the trainer fails with too few samples.
    """
    samples = records * math.ceil(MIN_TRAINING_SAMPLES / len(records))
    return zstandard.train_dictionary(
        size, samples, level=COMPRESSION_LEVEL, **TRAINING_PARAMS
    ).as_bytes()


def dictionary_frame(dictionary: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary


def record_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dict_data=zstd_dict, write_checksum=True
    )


def open_decompressed(archive: BinaryIO) -> BinaryIO:
    """Open a seekable archive as a decompressed stream. The dictionary may be compressed or absent."""
    magic, length = SKIPPABLE_HEADER.unpack(archive.read(SKIPPABLE_HEADER.size))
    zstd_dict = None
    if magic == DICTIONARY_MAGIC:
        dictionary = archive.read(length)
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.decompress(dictionary)
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    else:
        archive.seek(0)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstd_dict)
    return io.BufferedReader(
        decompressor.stream_reader(archive, read_across_frames=True)
    )
