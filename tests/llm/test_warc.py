"""Test that WARC archives round-trip exactly and that the merged capture index matches a full sort."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PythonException

from ridetally.llm.capture_index import (
    build_capture_histories,
    loser_tree_merge,
    url_key,
)
from ridetally.llm.queries import archived_captures
from ridetally.llm.warc import read_archives, write_archives
from tests.llm import brute_force
from tests.llm.made_up import LONG, table
from tests.support.compare import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(html: dict[int, str | None]) -> list[tuple]:
    payloads = {page_id: (text or "").encode() for page_id, text in html.items()}
    originals = brute_force.find_revisited_pages(payloads)
    record_types = {
        page_id: "response" if original is None else "revisit"
        for page_id, original in originals.items()
    }
    return [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_types[page_id],
            originals[page_id],
        )
        for page_id, payload in payloads.items()
    ]


def test_sample_round_trips_through_archives(spark, sample_dir, sample_rows):
    expected = expected_records(
        {page["page_id"]: page["html"] for page in sample_rows("pages")}
    )
    assert_same_rows(
        archived_captures(spark, sample_dir).select(*RECORD_COLUMNS), expected
    )


def test_edge_case_pages_revisits_and_truncated_archive(spark, tmp_path):
    # A synthetic URL and payload that mimic WARC syntax.
    injection_url = "http://a.example/x y\r\nWARC-Type: revisit"
    injection_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    html = dict(
        enumerate(
            ["é" * 500] * 3
            + ["x" * 999] * 2
            + [None, "", injection_payload, LONG, LONG],
            -2,
        )
    )
    rows = [
        (page_id, injection_url if page_id % 2 else None, text, "", "")
        for page_id, text in html.items()
    ]
    pages_df = table(
        spark,
        [*rows, rows[0], (None, "u", "h", "", "")],
        f"{PAGE_SCHEMA}, date string, original string",
    )
    assert sum(
        row.records for row in write_archives(pages_df, str(tmp_path)).collect()
    ) == len(html)

    records = read_archives(spark, str(tmp_path)).collect()
    assert_same_rows(
        [[row[name] for name in RECORD_COLUMNS] for row in records],
        expected_records(html),
    )
    assert {row.url for row in records} == {
        "about:blank",
        "http://a.example/x%20y%0D%0AWARC-Type:%20revisit",
    }
    for row in records:
        assert row.payload == (
            None if row.record_type == "revisit" else (html[row.page_id] or "").encode()
        )
        archive = tmp_path / row.archive.rpartition("/")[2]
        member = gzip.decompress(
            archive.read_bytes()[row.offset : row.offset + row.length]
        )
        assert member.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )

    archive.write_bytes(archive.read_bytes()[:-3])
    with pytest.raises(PythonException, match="no whole record"):
        read_archives(spark, str(tmp_path)).collect()


def test_histories_stay_sorted_when_url_spans_multiple_runs_and_ranges(spark, tmp_path):
    rng = random.Random(13)
    base_time = datetime(2025, 3, 9, tzinfo=UTC)
    urls = [
        "http://www.hot.example/",
        "HTTPS://hot.example#top",
        *(f"http://s{n}.example/p" for n in range(3)),
    ]
    rows = [
        (
            page_id,
            rng.choice(urls),
            "<p>",
            base_time + timedelta(hours=rng.randrange(30)),
        )
        for page_id in range(-50, 350)
    ]
    write_archives(
        table(spark, rows, f"{PAGE_SCHEMA}, seen timestamp"),
        str(tmp_path),
        fetched_at="seen",
    )

    sorted_captures = sorted(
        (url_key(url), f"{fetched_at:%Y%m%d%H%M%S}", page_id)
        for page_id, url, _, fetched_at in rows
    )
    totals = Counter(key for key, *_ in sorted_captures)
    running_counts = Counter()
    expected = []
    for position, (key, timestamp, page_id) in enumerate(sorted_captures):
        running_counts[key] += 1
        expected.append(
            (position, key, timestamp, running_counts[key], totals[key], page_id)
        )
    histories_df = build_capture_histories(
        spark, str(tmp_path), run_captures=17, range_captures=30
    )
    assert_same_rows([row[:6] for row in histories_df.collect()], expected)


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 8, 33])
def test_loser_tree_merges_any_number_of_runs(runs):
    rng = random.Random(runs)
    sorted_runs = [
        sorted(rng.choices(["", *"abcdef"], k=rng.randrange(9))) for _ in range(runs)
    ]
    assert list(loser_tree_merge(sorted_runs)) == sorted(sum(sorted_runs, []))


def test_url_key_canonicalizes_urls():
    assert (
        url_key("HTTP://me@WWW.Example.org:80/A/?b=2&a=1#x") == "org,example)/a?a=1&b=2"
    )
    assert url_key("https://example.org:8443") == "org,example:8443)/"
    assert [url_key("no url"), url_key("")] == ["no%20url", "-"]


def test_handles_empty_table(spark, tmp_path):
    assert write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path)).isEmpty()
    assert build_capture_histories(spark, str(tmp_path)).isEmpty()
