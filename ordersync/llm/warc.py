"""WARC archives of web pages, written and read on the executors through an index."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.llm.storage import Scratch

#: Payloads of fewer bytes are stored again: a reference would hardly be shorter.
LEAST_SHARED_BYTES = 100
#: An archive file is closed once it is this large.
FILE_BYTES = 1 << 30
#: Records this near to each other are fetched together, in reads of at most READ_BYTES (or one record).
GAP_BYTES, READ_BYTES = 64 << 10, 4 << 20

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"
_INDEX = "page_id string, url string, digest string, record_type string, file string, offset long, length long"
_RECORD = "record_type string, page_id string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _page_uri(page_id: str | None) -> str:
    return f"<{_PAGE}{quote(page_id, safe='')}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _page_id(uri: str | None) -> str | None:
    return unquote(uri[len(_PAGE) + 1 : -1]) if uri and uri.startswith(f"<{_PAGE}") else None


def record(page_id: str | None, url: str | None, payload: bytes, digest: str, first: str | None, date: str) -> bytes:
    """One gzip member with the record of a page; with `first`, a reference to that page's equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    name = _page_uri(page_id)
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        # Line breaks, blanks and letters outside ASCII would break the header.
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else name[1:-1],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if first is not None:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _page_uri(first)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> tuple:
    """(type, page, page referred to, payload bytes, payload digest, payload or None) of one record.

    A payload that doesn't match its length or digest is an error.
    """
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    refers_to = _page_id(fields.get("WARC-Refers-To"))
    if fields["WARC-Type"] == "revisit":
        return "revisit", _page_id(fields["WARC-Record-ID"]), refers_to, size, digest, None
    if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return "response", _page_id(fields["WARC-Record-ID"]), refers_to, size, digest, payload


def _with_first(pages: DataFrame) -> DataFrame:
    """page_id, url, html and digest, and in `first` the page that already holds the same payload."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = pages.where((F.octet_length("html") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull())
    shared = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    later = (large.select("page_id", "digest").join(shared.where("first < last"), "digest")
             .where("page_id > first").select("page_id", "digest", "first").distinct())
    return pages.join(later, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record for each page into compressed archives under `folder`; returns their index.

    `pages` has page_id, url and html; other columns are ignored.  A NULL html is
    empty, a record without url names its page as target.  Of pages with equal
    payloads of at least 100 bytes the one with the smallest page_id holds it and
    the others refer to it.  Rows that repeat a page_id with the same html are
    records of the same kind; pages without a page_id always hold their payload.
    An empty table gives an empty index.

    The index has page_id (as text), url, digest, record_type, file, offset and
    length.  `folder` is any location that pyarrow can open on all executors.
    A file is complete before its index rows leave the task.  A task that is
    repeated writes files of its own, and the index names only those of the
    attempt that counted.
    """
    written_at = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        rows, out, name, offset = [], None, "", 0
        for batch in batches:
            for page_id, url, html, digest, first in zip(*(batch.column(i) for i in range(5))):
                if out is None:
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                page_id, url, digest, first = (x.as_py() for x in (page_id, url, digest, first))
                member = record(page_id, url, html.as_buffer().to_pybytes(), digest, first, written_at)
                out.write(member)
                kind = "response" if first is None else "revisit"
                rows.append((page_id, url, digest, kind, f"{folder}/{name}", offset, len(member)))
                offset += len(member)
                if offset >= file_bytes:
                    out.close()
                    yield _table(rows, _INDEX)
                    rows, out = [], None
        if out is not None:
            out.close()
            yield _table(rows, _INDEX)

    columns = [F.col(c).cast("string").alias(c) for c in ("page_id", "url", "html", "digest", "first")]
    index = _with_first(pages).select(columns).mapInArrow(write, _INDEX)
    return Scratch(pages.sparkSession).keep(index, "index")


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    kinds = [types[field.split()[1]] for field in schema.split(", ")]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], _names(schema))


def read_records(index: DataFrame, gap: int = GAP_BYTES, most: int = READ_BYTES) -> DataFrame:
    """The records that rows of an archive index name, and nothing else of the archives.

    Returns record_type, page_id and refers_to (as text), payload_bytes and
    payload_digest of the whole payload, and payload (NULL where the record only
    refers to another).  Index rows are sorted by file and offset over all tasks,
    and neighbouring records are fetched in one read.  A repeated index row gives
    its record again; no rows give none.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
        """(file, end, records) for each read."""
        file, end, held = None, 0, []
        for batch in batches:
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (name != file or offset - end > gap or offset + length - held[0][0] > most):
                    yield file, end, held
                    held = []
                file, end = name, max(offset + length, end if held else 0)
                held.append((offset, length))
        if held:
            yield file, end, held

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for file, end, records in spans(batches):
            if file != opened:
                files, path = FileSystem.from_uri(file)
                opened, source = file, files.open_input_file(path)
            start = records[0][0]
            data = source.read_at(end - start, start)
            yield _table([parse_record(data[a - start : a - start + n]) for a, n in records], _RECORD)

    places = index.select("file", "offset", "length")
    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of `pages`, archived and read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    records = read_records(write_archives(pages, f"{Scratch(spark).root}/archives"))
    page_id, refers_to = (F.col(c).cast(pages.schema["page_id"].dataType).alias(c) for c in ("page_id", "refers_to"))
    return records.select(page_id, "payload_bytes", "payload_digest", "record_type", refers_to)
