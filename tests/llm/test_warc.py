"""Test WARC write/read round trips and the Zstandard frame layout. All pages are synthetic."""

import struct
from pathlib import Path
from urllib.parse import urlparse

import pytest
import zstandard
from pyspark.sql.functions import col

from cabinwise.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import to_multiset, generate_text, create_test_df

SCHEMA = "page_id bigint, url string, html string"
URL = "https://example.org/"
LARGE, SMALL = "é" * 500, "x" * 999
WARC_LIKE_PAYLOAD = "WARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"


def page(no):
    body = f'<html><nav><a href="/home">Home</a></nav><p>{generate_text(no, 60)}</p></html>'
    return no, f"{URL}{no}", body


def read_resolved_archives(manifest):
    return resolve_revisits(read_archives(manifest), html=col("payload").cast("string"))


def local(row):
    return Path(urlparse(row.path).path)


def test_pages_round_trip_and_duplicates_become_revisits_of_max_id(
    spark, tmp_path, many_partitions
):
    long_text = generate_text(0, 400_000)
    responses = [
        (1, None, ""),
        (2, URL, WARC_LIKE_PAYLOAD),
        (3, URL, SMALL),
        (4, URL, SMALL),
        (5, URL, long_text),
        (900, URL, LARGE),
        (900, URL, LARGE),
        (None, URL, "no id"),
        (6, "", "no address"),
    ]
    revisits = [(page_id, URL, LARGE) for page_id in [None, 7, 7, *range(100, 300)]]
    unsanitized_rows = [(8, "http://example.org/a b\r\nWARC-Type: é", None)]
    pages = create_test_df(spark, responses + revisits + unsanitized_rows, SCHEMA)
    assert to_multiset(
        read_resolved_archives(
            write_archives(pages, str(tmp_path), sample_bytes=50_000)
        )
    ) == to_multiset(
        [
            *(
                (page_id, html, "response", None, url)
                for page_id, url, html in responses
            ),
            *((page_id, html, "revisit", 900, url) for page_id, url, html in revisits),
            (
                8,
                "",
                "response",
                None,
                "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9",
            ),
        ]
    )


def test_archive_contains_dictionary_followed_by_one_frame_per_record(spark, tmp_path):
    pages = create_test_df(spark, map(page, range(600)), SCHEMA)
    manifest = write_archives(
        pages, str(tmp_path), dictionary_bytes=8000, file_bytes=30_000
    )
    manifest_rows = manifest.collect()
    assert len(manifest_rows) > 3 and sum(row.n_records for row in manifest_rows) == 600
    assert set(map(local, manifest_rows)) == set(tmp_path.glob("*.warc.zst*"))
    for row in manifest_rows:
        content = local(row).read_bytes()
        magic, dictionary_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8:][:dictionary_size])
        remaining = content[8 + dictionary_size :]
        assert magic == 0x184D2A5D and 0 < dictionary_size <= 8000
        compressed_size, records = len(remaining), []
        while remaining:
            assert (
                zstandard.get_frame_parameters(remaining).dict_id
                == dictionary.dict_id()
                != 0
            )
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
        assert len(records) == row.n_records
        assert all(
            record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            for record in records
        )
        assert compressed_size < 0.7 * sum(
            len(zstandard.compress(record)) for record in records
        )


@pytest.mark.parametrize("ending", [b"", bytes(30)], ids=["cut off", "overwritten"])
def test_corrupt_archive_raises_error(spark, tmp_path, ending):
    manifest = write_archives(create_test_df(spark, [page(1)], SCHEMA), str(tmp_path))
    archive = local(manifest.first())
    archive.write_bytes(archive.read_bytes()[:-30] + ending)
    with pytest.raises(Exception, match="bytes instead of|ZstdError"):
        read_archives(manifest).collect()


def test_ignores_orphan_file_from_failed_task(spark, tmp_path):
    manifest = write_archives(create_test_df(spark, [page(1)], SCHEMA), str(tmp_path))
    (tmp_path / "pages-lost.warc.zst").write_bytes(local(manifest.first()).read_bytes())
    assert read_archives(manifest).count() == 1


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert read_resolved_archives(
        write_archives(create_test_df(spark, [], SCHEMA), str(tmp_path))
    ).isEmpty()
    assert not list(tmp_path.glob("*.warc.zst"))
