"""Repeated strings of a corpus by a common-prefix-aware distributed merge sort of suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersync.llm.exchange import (
    BLOCK, blocks, bucket_count, cut_corpus, order_of, pack, restore, rows_of, seen_elsewhere, unpack, with_answers,
)
from ordersync.llm.storage import Scratch
from ordersync.llm.textarrays import mix, pieces, prefix_sums, span_hashes

#: Bytes that a suffix must share with another one before it takes part in the sort.
PREFIX = 32


def front_code(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted equal-length strings as common prefixes with the string before, and the remaining bytes."""
    n, width = rows.shape
    shared = np.zeros(n, np.uint8)
    if n > 1:
        differ = rows[1:] != rows[:-1]
        shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return shared, rows[np.arange(width) >= shared[:, None]]


def front_decode(shared: np.ndarray, rest: bytes, width: int) -> list[bytes]:
    """The strings of `front_code`."""
    found, last, at = [], b"", 0
    for n in shared.tolist():
        last = last[:n] + rest[at : at + width - n]
        at += width - n
        found.append(last)
    return found


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of equal-length strings with a loser tree that knows common prefixes.

    Each run is its strings and their common prefixes with the string before.
    Returns the run of each string in merged order, and its common prefix with
    the one before.  Of two candidates the one that shares more with the last
    winner is smaller; only at equal lengths are bytes compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    strings = [iter(r[0]) for r in runs]
    shares = [iter(r[1]) for r in runs]
    head = [next(s, None) for s in strings] + [None] * (size - len(runs))
    for s in shares:
        next(s, None)
    common = [-1 if h is None else 0 for h in head]  # with the last winner; -1 once a run is empty
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser)"""
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        at = common[a]
        if at < 0:
            return a, b
        x, y = head[a], head[b]
        if x == y:
            common[b] = len(x)
            return a, b
        if x > y:
            a, b = b, a
        left = int.from_bytes(x[at:]) ^ int.from_bytes(y[at:])
        common[b] = len(x) - (left.bit_length() + 7) // 8
        return a, b

    level = list(range(size))
    while len(level) > 1:
        winners = []
        for i in range(0, len(level), 2):
            won, lost = play(level[i], level[i + 1])
            losers[(len(level) + i) // 2] = lost
            winners.append(won)
        level = winners
    winner = level[0]
    order, prefixes = [], []
    while common[winner] >= 0:
        order.append(winner)
        prefixes.append(common[winner])
        head[winner] = next(strings[winner], None)
        common[winner] = next(shares[winner], -1)
        node = (winner + size) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1
    return order, prefixes


def sorted_order(rows: np.ndarray) -> np.ndarray:
    """The order that sorts equal-length byte strings, eight bytes compared at a time."""
    words = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(">u8").astype(np.uint64)
    return np.lexsort(words.T[::-1])


@dataclass
class _Anchors:
    """Chosen suffixes of a piece, earliest document first."""

    data: np.ndarray
    offsets: np.ndarray
    at: np.ndarray
    doc: np.ndarray
    start: np.ndarray  # of the suffix in its document
    left: np.ndarray  # bytes before it that count
    right: np.ndarray  # bytes from it on that count
    key: np.ndarray  # hash of its first PREFIX bytes
    around: np.ndarray  # hash of all bytes that count


def _anchors(batch: pa.RecordBatch, text: int, length: int) -> _Anchors:
    """One suffix for each string of `length` bytes: its leftmost place with the least prefix hash.

    Equal strings choose the same place, so one suffix in tens is enough.
    """
    piece = next(pieces(batch.column(text), 1 << 62))
    data, offsets = piece.data, piece.offsets
    sums, reach = prefix_sums(data), length - PREFIX + 1
    p = np.arange(max(0, len(data) - PREFIX + 1), dtype=np.int32)
    least = span_hashes(sums, p, p + PREFIX)
    hashes, place, covered = least, p, 1
    while covered < reach:  # windows of growing size from two smaller ones
        step = min(covered, reach - covered)
        a, b = least[: len(least) - step], least[step:]
        later = b < a
        least, place = np.where(later, b, a), np.where(later, place[step:], place[: len(place) - step])
        covered += step
    chosen = np.zeros(len(data), bool)
    for a, b in zip(offsets[:-1], offsets[1:]):
        chosen[place[a : max(a, b - length + 1)]] = True
    at = np.flatnonzero(chosen)
    row = np.searchsorted(offsets, at, "right") - 1
    doc, start = order_of(batch)[row], at - offsets[row]
    order = np.lexsort([start, doc])
    at, row, doc, start = at[order], row[order], doc[order], start[order]
    left = np.minimum(length - PREFIX, start)
    right = np.minimum(length, offsets[row + 1] - at)
    around = mix(span_hashes(sums, at - left, at + right) + left.astype(np.uint64), 3)
    return _Anchors(data, offsets, at, doc, start, left, right, hashes[at], around)


def _bytes_from(a: _Anchors, i: np.ndarray, length: int) -> np.ndarray:
    """The first bytes of some suffixes, one row each; zeros after a document's end."""
    step = np.arange(length)
    return a.data[np.minimum(a.at[i][:, None] + step, len(a.data) - 1)] * (step < a.right[i][:, None])


def _bytes_before(a: _Anchors, i: np.ndarray, reach: int) -> np.ndarray:
    """The bytes before some suffixes, nearest first; zeros before a document's start."""
    step = np.arange(reach)
    return a.data[np.maximum(a.at[i][:, None] - 1 - step, 0)] * (step < a.left[i][:, None])


def _resolve(table: pa.Table, length: int) -> pa.Table:
    """For one bucket of sorted runs: how far each suffix's repeated strings begin before it, at least and most.

    A string begins `o` bytes before its suffix.  It is the same as another one
    if the suffixes share `length - o` bytes and the bytes before them share `o`.
    """
    reach = length - PREFIX
    runs, fields = [], []
    for body in table.column("body").to_pylist():
        size = int.from_bytes(body[:4], "little")
        one = unpack(body[4:size], "i8", "i8", "u1", "u1", "u1", ("u1", reach))
        runs.append((front_decode(one[4], unpack(body[size:], "u1")[0].tobytes(), length), one[4].tolist()))
        fields.append(one)
    order, prefixes = merge_runs(runs)
    sizes = [len(x[0]) for x in fields]
    base = np.concatenate([[0], np.cumsum(sizes)])
    run = np.array(order, np.int64)
    within = np.empty(len(run), np.int64)
    within[np.argsort(run, kind="stable")] = np.concatenate([np.arange(n) for n in sizes])
    merged = base[run] + within  # merged order of the entries
    doc, start, left, right, _, before = (np.concatenate(x)[merged] for x in zip(*fields))
    n, shared = len(merged), np.array(prefixes)
    age = np.empty(n, np.int64)
    age[np.lexsort([start, doc])] = np.arange(n)
    by_left = sorted_order(before)
    left_shared = front_code(before[by_left])[0]
    least, most = np.full(n, 255, np.uint8), np.zeros(n, np.uint8)
    for o in range(reach + 1):
        one = np.cumsum(shared < length - o)
        two = np.empty(n, np.int64)
        two[by_left] = np.cumsum(left_shared < o) if o else 0
        whole = np.flatnonzero((left >= o) & (right >= length - o))
        if len(whole) < 2:
            continue
        string = one[whole] * (n + 1) + two[whole]
        if n > 2_000_000:  # else the numbers below fit in 64 bits anyway
            string = np.unique(string, return_inverse=True)[1]
        both = np.sort(string * n + age[whole])
        again = both[1:][both[1:] // n == both[:-1] // n] % n
        hit = np.zeros(n, bool)
        hit[again] = True
        hit = hit[age]
        least[hit & (least == 255)] = o
        most[hit] = o
    answer_least, answer_most = np.empty(n, np.uint8), np.empty(n, np.uint8)
    answer_least[merged], answer_most[merged] = least, most
    bodies = [pack(a, b) for a, b in zip(np.split(answer_least, base[1:-1]), np.split(answer_most, base[1:-1]))]
    return table.set_column(table.schema.names.index("body"), "body", pa.array(bodies, pa.binary()))


def drop_repeated_strings(
    docs: DataFrame, length: int = 100, text: str = "text", whole_characters: bool = True, scratch: Scratch | None = None
) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts earlier.

    Texts are UTF-8 bytes.  Earlier is a smaller doc_id, or an earlier start in
    the same document; strings may overlap, never cross documents, and are
    judged on the input, not on what is left.  All rows and columns stay.  The
    text becomes what is left; n_bytes, n_removed and n_spans (removed runs) are
    added, and existing columns of these names are replaced.  A character that
    is removed in part is kept whole; without `whole_characters` the text column
    becomes binary and loses exactly the repeated bytes.

    NULL and empty texts become empty.  Rows with the same doc_id and the same
    text both keep it; a NULL doc_id comes after all others.

    Equal strings choose the same suffix in them.  Suffixes whose first bytes
    occur once are left out; the others are exchanged as sorted, front-coded runs,
    merged, and their common prefixes tell which strings repeat.
    """
    if not PREFIX < length < 255:
        raise ValueError(f"length must be over {PREFIX} and under 255")
    scratch = scratch or Scratch(docs.sparkSession)
    docs = docs.drop("n_bytes", "n_removed", "n_spans")
    place, reach = docs.columns.index(text), length - PREFIX
    corpus = cut_corpus(docs, scratch, text, 2 << 20)
    buckets = np.uint64(bucket_count(corpus, 4))

    def distinct(piece: int, a: _Anchors) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct prefixes, each anchor's place among them, and two names that differ if there are two anchors."""
        keys, at, count = np.unique(a.key, return_inverse=True, return_counts=True)
        name = np.full(len(keys), piece * 2, np.int64)
        return keys, at, name, name + (count > 1)

    def ask_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys, _, least, most = distinct(piece, _anchors(rows_of(body.as_py()), place, length))
                yield blocks(piece, 1, keys % buckets, lambda i: pack(keys[i], least[i], most[i]))

    def repeated(piece: int, a: _Anchors, told: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchors whose prefix occurs again; the first of each distinct surrounding, sorted; each one's place among these."""
        keys, at, _, _ = distinct(piece, a)
        several, _ = restore(told.get(1, {}), keys % buckets, ("u1", "u1"))
        some = np.flatnonzero(several[at]) if len(keys) else at
        _, first, which = np.unique(a.around[some], return_index=True, return_inverse=True)
        order = sorted_order(_bytes_from(a, some[first], length))
        return some, some[first][order], np.argsort(order)[which]

    def ask_suffixes(piece: int, batch: pa.RecordBatch, told: dict) -> pa.Table:
        a = _anchors(batch, place, length)
        _, first, _ = repeated(piece, a, told)

        def run(i: np.ndarray) -> bytes:
            """A sorted run: suffixes front-coded, with the bytes before them in reverse."""
            i = first[i]
            shared, rest = front_code(_bytes_from(a, i, length))
            fields = pack(a.doc[i], a.start[i], a.left[i].astype("u1"), a.right[i].astype("u1"), shared, _bytes_before(a, i, reach))
            return (4 + len(fields)).to_bytes(4, "little") + fields + pack(rest)

        return pa.Table.from_batches([blocks(piece, 2, a.key[first] % buckets, run)])

    def remove(piece: int, batch: pa.RecordBatch, told: dict) -> pa.Table:
        a = _anchors(batch, place, length)
        some, first, which = repeated(piece, a, told)
        least, most = restore(told.get(2, {}), a.key[first] % buckets, ("u1", "u1"))
        low, high = least[which], most[which]
        own = np.zeros(len(a.at), bool)
        own[first] = True
        later = ~own[some]  # the piece has the same surroundings earlier: all strings in them repeat
        low = np.where(later, np.maximum(0, length - a.right[some]), low)
        high = np.where(later, a.left[some], high)
        hit = low <= high
        edge = np.zeros(len(a.data) + 1, np.int64)
        np.add.at(edge, a.at[some][hit] - high[hit], 1)
        np.add.at(edge, a.at[some][hit] - low[hit] + length, -1)
        gone = np.cumsum(edge)[:-1] > 0
        if whole_characters and len(gone):
            lead = (a.data & 0xC0) != 0x80
            gone = np.logical_and.reduceat(gone, np.flatnonzero(lead))[np.cumsum(lead) - 1]
        before = np.concatenate([[False], gone[:-1]]) if len(gone) else gone
        before[a.offsets[:-1][a.offsets[:-1] < len(gone)]] = False
        count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[a.offsets])
        removed, spans = count(gone), count(gone & ~before)
        kept = np.concatenate([[0], np.cumsum(~gone)])[a.offsets]
        left = a.data[~gone].tobytes()
        texts = pa.array([left[x:y] for x, y in zip(kept[:-1], kept[1:])], pa.binary())
        columns = [(texts.cast(pa.string()) if whole_characters else texts) if i == place else c for i, c in enumerate(batch.columns)]
        return pa.table([*columns, np.diff(a.offsets), removed, spans], [*batch.schema.names, "n_bytes", "n_removed", "n_spans"])

    prefixes = corpus.mapInArrow(ask_prefixes, BLOCK).groupBy("bucket").applyInArrow(seen_elsewhere, BLOCK)
    prefixes = scratch.keep(prefixes, "prefixes")
    suffixes = with_answers(corpus, prefixes, ask_suffixes, BLOCK)
    strings = suffixes.groupBy("bucket").applyInArrow(lambda table: _resolve(table, length), BLOCK)
    kept = T.StringType() if whole_characters else T.BinaryType()
    fields = [T.StructField(f.name, kept) if f.name == text else f for f in docs.schema]
    added = [T.StructField(x, T.LongType()) for x in ("n_bytes", "n_removed", "n_spans")]
    return with_answers(corpus, prefixes.unionAll(strings), remove, T.StructType([*fields, *added]))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All `documents` without strings of 100 bytes that occur earlier; what is left is given as digests."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    left = drop_repeated_strings(docs, whole_characters=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
