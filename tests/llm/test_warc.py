"""Archives read back, revisits, and the order of the merged index."""

from __future__ import annotations

import hashlib
import random

import pytest

from concord.llm import warc
from concord.llm.warc import archive_pages, merge_runs, url_key

LONG = "<p>" + "é\r\n\r\nWARC/1.1 " * 20

# Made-up pages: copies, null and empty payloads, odd addresses, a repeated row.
PAGES = [
    (5, "http://a.example/x", LONG), (3, "http://b.example/", LONG), (3, "http://b.example/", LONG),
    (9, "http://A.example/x?q=1", LONG), (1, None, None), (2, "no url\r\nat all", ""),
    (4, "http://[bad", "short"), (6, "http://a.example/x", "short"), (None, "http://c.example", LONG),
]


def test_pages_survive_and_copies_refer_to_the_first(spark, tmp_path):
    pages = spark.createDataFrame(
        [(i, url, html, "old") for i, url, html in PAGES],
        "page_id long, url string, html string, payload_digest string").selectExpr(
        "*", "timestamp_seconds(coalesce(page_id, 0)) AS time")
    rows = archive_pages(pages, str(tmp_path / "archives")).collect()
    expected = []
    for i, _, html in PAGES:
        payload = (html or "").encode()
        copy = html == LONG and i != 3
        expected.append((i, len(payload), hashlib.sha256(payload).hexdigest(),
                         "revisit" if copy else "response", 3 if copy else None))
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"],
            r["refers_to"]) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    keys = [(r["url_key"], r["time"]) for r in rows]
    assert keys == sorted(keys)


def test_large_pages_are_spread_over_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 400_000)
    monkeypatch.setattr(warc, "BATCH_ENTRIES", 7)
    pages = spark.range(40).coalesce(1).selectExpr(
        "id AS page_id", "concat('http://a.example/', id) AS url",
        "repeat(concat(id, ' '), 30000) AS html", "timestamp_seconds(id) AS time")
    rows = archive_pages(pages, str(tmp_path / "archives")).collect()
    assert sorted(r["page_id"] for r in rows) == list(range(40))
    assert [r["url_key"] for r in rows] == sorted(r["url_key"] for r in rows)
    assert len({r["run"] for r in rows}) >= 8


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string, time timestamp")
    assert archive_pages(pages, str(tmp_path / "archives")).count() == 0


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_sorted_runs(k):
    chance = random.Random(k)
    runs = [sorted(chance.choices(range(50), k=chance.randint(0, 30))) for _ in range(k)]
    assert list(merge_runs(runs, key=lambda entry: entry)) == sorted(sum(runs, []))


def test_url_key_orders_by_domain():
    assert url_key("https://www.Example.org:80/A?b=C") == "org,example,www)/a?b=c"
