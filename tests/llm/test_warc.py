"""Archives by round trip, and their index against sorting. The pages are made up for the tests."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, timestamp_seconds

from seqloom.llm.capture_index import build_capture_index, merge_runs, url_key
from seqloom.llm.warc import NO_URL, read_archives, write_archives
from seqloom.sources.location import Location
from tests.llm.corpora import collect_row_counts, table

HOT_URL_PAGES = [
    (n, f"http://www.example.org/#{n}", f"<p>{n % 50}</p>", 86400 * (n % 7))
    for n in range(90)
]
EDGE_CASE_PAGES = [
    (100, None, None, None),
    (101, "http://b.example.com/a b\r\nWARC-Type: forged", "", 5),
    (102, "http://[broken", "é\r\n\r\nWARC/1.1\r\n\r\n\0", 5),
    (103, "https://a.example.com/long", "ab" * 8_500_000, 5),
    *[(104, "https://a.example.com/twice", "twice", 5)] * 2,
    (None, "https://a.example.com/twice", "twice", 5),
    (-3, "https://a.example.com/twice", "negative", 5),
]


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id bigint, url string, html string, seconds bigint")


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = Location(spark, tmp_path_factory.mktemp("warc") / "archives")
    write_archives(
        make_pages_df(spark, HOT_URL_PAGES + EDGE_CASE_PAGES),
        archive_dir,
        timestamp_seconds("seconds"),
    )
    return archive_dir


def test_pages_round_trip_as_response_or_revisit_of_last_duplicate(archives):
    def build_expected_record(page_id, html):
        payload = (html or "").encode()
        canonical_id = max(
            row[0] or 0
            for row in HOT_URL_PAGES + EDGE_CASE_PAGES
            if (row[2] or "") == (html or "")
        )
        metadata = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        type_fields = (
            ("response", None, payload)
            if page_id == canonical_id
            else ("revisit", canonical_id, None)
        )
        return metadata + type_fields

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    records = collect_row_counts(read_archives(archives, payloads=True), *columns)
    assert records == Counter(
        build_expected_record(row[0], row[2]) for row in HOT_URL_PAGES + EDGE_CASE_PAGES
    )


def test_record_is_readable_by_offset_with_standard_gzip(archives):
    records = {row.page_id: row for row in read_archives(archives).collect()}
    record = records[89]
    content = Path(archives.path, record.archive).read_bytes()
    record_bytes = gzip.decompress(content[record.offset :][: record.length])
    assert record_bytes.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert record_bytes.endswith(
        b"\r\n\r\n<p>39</p>\r\n\r\n"
    ) and record_bytes in gzip.decompress(content)
    assert record.date == "1970-01-06T00:00:00Z"
    assert records[100].url == NO_URL
    assert records[101].url == "http://b.example.com/a%20b%0D%0AWARC-Type:%20forged"


def test_capture_index_is_sorted_when_hot_url_spans_range_partitions(archives):
    captures_df = read_archives(archives).withColumn("position", lit("clashes"))
    index = (
        build_capture_index(captures_df, range_captures=9).orderBy("position").collect()
    )
    sort_keys = [
        (row.url_key, row.date, row.page_id is not None, row.page_id) for row in index
    ]
    assert [row.position for row in index] == list(
        range(len(HOT_URL_PAGES + EDGE_CASE_PAGES))
    )
    assert sort_keys == sorted(sort_keys)
    for position, row in enumerate(index):
        assert row.version == sum(
            other.url_key == row.url_key for other in index[:position]
        )


def test_small_payloads_are_not_deduplicated_and_truncated_archive_raises(
    spark, folder
):
    duplicates_df = make_pages_df(spark, [(1, "u", "same", 0), (2, "u", "same", 0)])
    write_archives(duplicates_df, folder, revisit_bytes=5)
    assert collect_row_counts(read_archives(folder), "record_type") == {
        ("response",): 2
    }
    archive_bytes = max(
        (file.read_bytes() for file in Path(folder.path).glob("*.warc.gz")), key=len
    )
    # Truncate the archive to simulate corruption.
    Path(folder.path, "cut.warc.gz").write_bytes(archive_bytes[:-9])
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        read_archives(folder).collect()


def test_empty_table_produces_empty_index(spark, folder):
    write_archives(make_pages_df(spark, []), folder)
    assert build_capture_index(read_archives(folder)).isEmpty()


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://WWW.Example.org:443/A?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("Not an address", "not an address"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key
