"""Ask all other pieces of a corpus about the strings of one piece.

A corpus is cut into pieces of some megabytes.  Each piece sends its keys, packed
into one small block per bucket; a bucket sees all pieces' blocks and answers
each; the answers go back to the piece.  Only keys travel, not rows, and equal
keys of a piece travel once, so a key that a third of all documents share
costs one entry per piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.llm.storage import Scratch
from ordersync.llm.textarrays import PIECE_BYTES, pieces
from ordersync.llm.workers import lean

_ZSTD = "zstd"
BLOCK = "bucket int, piece long, step int, body binary"


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed string."""
    raw = b"".join(np.ascontiguousarray(x).tobytes() for x in arrays)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, _ZSTD, asbytes=True)


def unpack(body: bytes, *kinds: str | tuple[str, int]) -> list[np.ndarray]:
    """The arrays of a string: one item of each kind for each entry, a (kind, n) being a row of n."""
    raw = pa.decompress(body[8:], int.from_bytes(body[:8], "little"), _ZSTD, asbytes=True)
    widths = [np.dtype(k[0]).itemsize * k[1] if isinstance(k, tuple) else np.dtype(k).itemsize for k in kinds]
    n, at, found = len(raw) // sum(widths), 0, []
    for kind, width in zip(kinds, widths):
        one = np.frombuffer(raw, kind[0] if isinstance(kind, tuple) else kind, n * width // np.dtype(kind[0] if isinstance(kind, tuple) else kind).itemsize, at)
        found.append(one.reshape(n, -1) if isinstance(kind, tuple) else one)
        at += n * width
    return found


def cut_corpus(docs: DataFrame, scratch: Scratch, text: str = "text", limit: int = PIECE_BYTES) -> DataFrame:
    """The table as pieces (piece, body) of about `limit` bytes of text: rows with all their columns, compressed."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression=_ZSTD)
        for batch in batches:
            for part in pieces(batch.column(place), limit):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                    out.write_batch(batch.slice(part.start, len(part)))
                yield pa.record_batch([[number], pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["piece", "body"])
                number += 1

    return scratch.keep(docs.mapInArrow(lean(run), "piece long, body binary"), "pieces")


def rows_of(body: bytes) -> pa.RecordBatch:
    """The rows of a piece."""
    with pa.ipc.open_stream(body) as held:
        return held.read_next_batch()


def order_of(batch: pa.RecordBatch, key: str = "doc_id") -> np.ndarray:
    """Document ids as numbers to compare; a NULL id comes after all others."""
    return batch.column(batch.schema.names.index(key)).cast(pa.int64()).fill_null(2**63 - 1).to_numpy(zero_copy_only=False)


def blocks(piece: int, step: int, bucket: np.ndarray, make: Callable[[np.ndarray], bytes]) -> pa.RecordBatch:
    """One block for each bucket that has entries; `make` gets the entries' places."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    parts = np.split(order, cuts) if len(order) else []
    names = [int(bucket[p[0]]) for p in parts]
    bodies = pa.array([make(p) for p in parts], pa.binary())
    return pa.record_batch(
        [pa.array(names, pa.int32()), pa.array([piece] * len(parts), pa.int64()), pa.array([step] * len(parts), pa.int32()), bodies],
        ["bucket", "piece", "step", "body"],
    )


def restore(answers: dict[int, bytes], bucket: np.ndarray, kinds: tuple) -> list[np.ndarray]:
    """Answers in the order in which the piece has its entries."""
    order, found = np.argsort(bucket, kind="stable"), []
    parts = [unpack(answers[b], *kinds) for b in sorted(answers)]
    for i, kind in enumerate(kinds):
        whole = np.zeros(len(order), kind)
        if parts:
            whole[order] = np.concatenate([p[i] for p in parts])
        found.append(whole)
    return found


def seen_elsewhere(table: pa.Table) -> pa.Table:
    """For one bucket of blocks (key, least, most): is a key seen with several values, and with a lesser one?"""
    asked = [unpack(x, "u8", "i8", "i8") for x in table.column("body").to_pylist()]
    keys, least, most = (np.concatenate(x) for x in zip(*asked))
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    size = np.diff(np.append(starts, len(keys)))
    low = np.repeat(np.minimum.reduceat(least[order], starts), size)
    high = np.repeat(np.maximum.reduceat(most[order], starts), size)
    several, lesser = np.zeros(len(keys), "u1"), np.zeros(len(keys), "u1")
    several[order], lesser[order] = low < high, low < least[order]
    cuts = np.cumsum([len(x[0]) for x in asked])[:-1]
    bodies = [pack(a, b) for a, b in zip(np.split(several, cuts), np.split(lesser, cuts))]
    return table.set_column(table.schema.names.index("body"), "body", pa.array(bodies, pa.binary()))


def with_answers(
    corpus: DataFrame, answers: DataFrame, use: Callable[[int, pa.RecordBatch, dict[int, dict[int, bytes]]], pa.Table], schema
) -> DataFrame:
    """Apply `use` to each piece's number, rows and answers (by step and bucket)."""

    def run(piece: pa.Table, told: pa.Table) -> pa.Table:
        by_step: dict[int, dict[int, bytes]] = {}
        for row in told.select(["step", "bucket", "body"]).to_pylist():
            by_step.setdefault(row["step"], {})[row["bucket"]] = row["body"]
        return use(piece.column("piece")[0].as_py(), rows_of(piece.column("body")[0].as_py()), by_step)

    return corpus.groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(run, schema)


def bucket_count(corpus: DataFrame, share: int = 2) -> int:
    """Buckets so that one holds about as many keys as `share` pieces do."""
    return max(8, corpus.select(F.count("piece")).first()[0] // share)
