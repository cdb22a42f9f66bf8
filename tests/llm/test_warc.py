"""Tests for WARC round trips and the merged capture index. All pages are synthetic."""

import gzip
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stopline.llm import queries
from stopline.llm.capture_index import summarize_capture_history, index_captures
from stopline.llm.loser_tree import merge
from stopline.llm.warc import read_archives, restore_pages, write_archives
from tests.faults import inject_task_failures
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    collect_sorted,
    read_sample_table,
    text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string, fetched timestamp"
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
NOON = datetime(2025, 1, 15, 12, 0, 0, 250)


def expected_records(pages) -> list[tuple]:
    records = []
    for page_id, html in pages:
        payload_bytes = len((html or "").encode())
        original_id = min(
            {other_id for other_id, other_html in pages if other_html == html} - {None},
            default=None,
        )
        type_and_reference = (
            ("revisit", original_id)
            if payload_bytes >= 100 and original_id != page_id
            else ("response", None)
        )
        records.append(
            (page_id, payload_bytes, sha256(html or ""), *type_and_reference)
        )
    return sort_rows(records)


def archive(spark, output_dir: Path, pages, **options) -> str:
    write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        str(output_dir),
        col("fetched"),
        **options,
    )
    return str(output_dir)


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge(runs)) == sorted(sum(runs, []))


def test_edge_case_pages_round_trip_despite_task_failures(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        "a\r\n\r\nWARC/1.1\r\n\r\n" * 9,
        text(1, 30_000),
    ] * 2
    pages = [(-i, f"http://a.test/{i}", html, NOON) for i, html in enumerate(htmls)]
    pages += [
        pages[-1],
        (None, "http://é.test/ x", "é" * 50, NOON),
        (None, "", "y" * 200, NOON),
    ]
    pages_df = spark.createDataFrame(
        pages + [(1, None, "", None), (2, "a\r\nb", "", NOON)], PAGES_SCHEMA
    )
    archive_dir = str(tmp_path / "odd pages")
    write_archives(
        with_conflicting_columns(inject_task_failures(pages_df, 1)),
        archive_dir,
        col("fetched"),
    )

    pages += [(1, "about:blank", "", datetime(1970, 1, 1)), (2, "a%0D%0Ab", "", NOON)]
    expected = expected_records([(page_id, html) for page_id, _, html, _ in pages])
    assert (
        collect_sorted(read_archives(spark, archive_dir), *RECORD_COLUMNS) == expected
    )
    expected_pages = [
        (page_id, url, fetched_at, html or "")
        for page_id, url, html, fetched_at in pages
    ]
    assert collect_sorted(restore_pages(spark, archive_dir)) == sort_rows(
        expected_pages
    )


def test_records_support_random_access_by_offset(spark, tmp_path):
    pages = [
        (page_id, "http://a.test/", text(page_id, 200), NOON) for page_id in range(60)
    ]
    captures = read_archives(
        spark, archive(spark, tmp_path, pages, archive_bytes=2_000)
    ).collect()
    assert len({capture.archive for capture in captures}) >= 20
    for capture in captures:
        content = (tmp_path / Path(capture.archive).name).read_bytes()
        record = gzip.decompress(content[capture.offset :][: capture.length])
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
        )
        assert b"\r\nWARC-Date: 2025-01-15T12:00:00.00025Z\r\n" in record
        assert record.endswith(f"\r\n\r\n{pages[capture.page_id][2]}\r\n\r\n".encode())


def test_non_empty_output_dir_and_truncated_archive_raise(spark, tmp_path):
    archive_dir = archive(spark, tmp_path, [(1, "http://a.test/", "page", NOON)])
    with pytest.raises(FileExistsError):
        archive(spark, tmp_path, [])
    (archive_path,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "cut.warc.gz").write_bytes(archive_path.read_bytes()[:-9])
    with pytest.raises(Exception, match="cut.warc.gz is damaged"):
        read_archives(spark, archive_dir).collect()


def test_index_sorts_all_captures_despite_url_skew(spark, tmp_path):
    rng = random.Random(0)
    urls = ["http://hot.test/"] * 6 + ["http://b.test/x", "https://www.b.test/x/"]
    urls += ["http://b.test/x/y", "http://b.test/x\0", "http://a.b.test/é", None]
    timestamps = [NOON - timedelta(days=999 * step) for step in range(30)]
    pages = [
        (page_id, rng.choice(urls), str(page_id % 3), rng.choice(timestamps))
        for page_id in range(600)
    ]
    captures_df = read_archives(spark, archive(spark, tmp_path, pages))
    index_df = index_captures(captures_df, captures_per_range=40)
    entries = index_df.orderBy("position").collect()
    assert [entry.position for entry in entries] == list(range(600))
    assert sorted(entry.page_id for entry in entries) == list(range(600))
    sort_keys = [(entry.url_key, entry.captured_at) for entry in entries]
    assert sort_keys == sorted(sort_keys)

    histories = summarize_capture_history(index_df).collect()
    assert len(histories) == 6
    for url_key, first_position, n_captures, n_versions, earliest, latest in histories:
        assert (
            sort_keys[first_position],
            sort_keys[first_position + n_captures - 1],
        ) == ((url_key, earliest), (url_key, latest))
        assert n_versions == 3


def test_sample_round_trips_through_archives(spark, sample_dir):
    expected = expected_records(
        read_sample_table(sample_dir, "pages", "page_id", "html")
    )
    assert (
        collect_sorted(queries.archived_pages(spark, sample_dir), *RECORD_COLUMNS)
        == expected
    )
