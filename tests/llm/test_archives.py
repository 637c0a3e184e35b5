"""Archives of web pages: the same pages come back, each payload stored once."""

import gzip
import hashlib

import pytest

from ordersync.llm import warc


@pytest.fixture(scope="module")
def pages():
    # Made-up pages: equal and short ones, blank lines as in record headers, odd addresses.
    long = "<p>" + "shared ün" * 40
    rows = [(i, f"http://example.org/{i}", f"<html>\r\n\r\n{i * 'x'}") for i in range(1, 150)]
    rows += [(i, "http://example.org/a b\r\nWARC-Type: ü", long) for i in range(500, 200, -3)]
    return rows + [(900, None, None), (901, "", ""), (902, "u", "short"), (903, "u", "short"), (904, "u", "y" * 3_000_000),
                   (905, "u", "z" * 100), (905, "u", "z" * 100), (906, "u", "z" * 100), (905, "u", "other " * 20), (None, "u", long)]


@pytest.fixture(scope="module")
def index(spark, pages, tmp_path_factory):
    table = spark.createDataFrame([(*r, "x") for r in pages], "page_id long, url string, html string, digest string").repartition(3)
    return warc.write_archives(table, f"file://{tmp_path_factory.mktemp('archives')}", file_bytes=20_000).cache()


def expected(pages):
    first = {}
    for i, _, html in pages:
        if html and len(html.encode()) >= 100 and i is not None:
            first[html] = min(i, first.get(html, i))
    rows = []
    for i, _, html in pages:
        data = (html or "").encode()
        to = first.get(html, i) if i is not None else None
        revisit = to != i
        rows.append(("revisit" if revisit else "response", None if i is None else str(i), str(to) if revisit else None,
                     len(data), hashlib.sha256(data).hexdigest(), None if revisit else data))
    return sorted(rows, key=str)


def test_every_page_comes_back(pages, index):
    for gap, most in ((0, 1), (64 << 10, 4 << 20)):
        got = [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in warc.read_records(index, gap, most).collect()]
        assert sorted(got, key=str) == expected(pages)


def test_selected_records_only(pages, index):
    some = index.where("page_id in ('3', '77', '904')")
    assert sorted(r["page_id"] for r in warc.read_records(some).collect()) == ["3", "77", "904"]
    assert {r["url"] for r in index.select("url").collect()} == {url for _, url, _ in pages}


def test_archives_are_plain_warc(index):
    files = {r["file"] for r in index.select("file").distinct().collect()}
    assert len(files) > 3
    records = sum(gzip.open(f.removeprefix("file://")).read().count(b"WARC/1.1\r\nWARC-Type: ") for f in files)
    assert records == index.count()


def test_no_pages(spark, tmp_path):
    none = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert none.count() == 0 and warc.read_records(none).count() == 0
