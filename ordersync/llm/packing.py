"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import PurePath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.llm.textarrays import lower_ascii, pieces
from ordersync.llm.tokens import UnitCodes, distinct_units
from ordersync.llm.workers import lean

#: Text that the tokenizer gets at once; it takes many times as much memory.
TEXT_BYTES = 1 << 20

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# Byte classes: white space, letters, digits, other signs, and bytes of non-ASCII characters.
_SPACE, _LETTER, _DIGIT, _SIGN, _WIDE = range(5)
_CLASS = np.full(256, _SIGN, np.int8)
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[ord("a") : ord("z") + 1] = _CLASS[ord("A") : ord("Z") + 1] = _LETTER
_CLASS[ord("0") : ord("9") + 1] = _DIGIT
_CLASS[128:] = _WIDE


class WordTokenizer:
    """Exact ids of a lower-casing word tokenizer file, for whole columns at once.

    The tokenizer splits text into letter runs, digits, sign runs and English
    contractions, and never joins ASCII characters of two classes.  Units are
    cut only there; what touches a non-ASCII character stays in one unit.
    A text that holds a special token is a unit as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.bare = Tokenizer(self.full.model)  # plain lower-case letters need no normalising or splitting
        self.codes = UnitCodes(self._encode)

    def _encode(self, units: list[str]) -> list[bytes]:
        plain = [x.isascii() and x.isalpha() for x in units]
        encode = lambda t, xs: iter(t.encode_batch_fast(xs, add_special_tokens=False))
        bare = encode(self.bare, [x for x, p in zip(units, plain) if p])
        full = encode(self.full, [x for x, p in zip(units, plain) if not p])
        return [np.array(next(bare if p else full).ids, np.uint32).tobytes() for p in plain]

    def _with_special(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which rows hold a special token."""
        ends = np.ascontiguousarray(offsets, np.int64)
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
        found = [pc.match_substring(texts, token).to_numpy(zero_copy_only=False) for token in self.special]
        return np.logical_or.reduce(found) if found else np.zeros(len(texts), bool)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in order, and the place of each row's first id."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        kind = _CLASS[data]
        left, right = kind[:-1], kind[1:]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = (left != right) & (((left != _WIDE) & (right != _WIDE)) | (left == _SPACE) | (right == _SPACE))
        cut[1:-1] &= ~((data[:-1] == ord("'")) & (right == _LETTER))  # a contraction such as 's
        cut[offsets] = True
        starts = np.flatnonzero(cut[:-1])
        whole = self._with_special(data, offsets)
        if whole.any():
            starts = starts[~np.repeat(whole, np.diff(np.searchsorted(starts, offsets))) | np.isin(starts, offsets)]
        wide = np.add.reduceat((kind == _WIDE).astype(np.int32), starts) > 0
        wide |= whole[np.searchsorted(offsets, starts, "right") - 1]
        data = np.where(np.repeat(wide, np.diff(np.append(starts, len(data)))), data, lower_ascii(data)) if wide.any() else lower_ascii(data)
        return self.codes.ids(distinct_units(data, starts), np.searchsorted(starts, offsets))


class OpenWindows:
    """Bounded-space best-fit packing: at most `count` windows are open at a time.

    A document goes into the open window it fills best.  When none has room the
    fullest window is emitted, topped up with the document's first tokens if
    more than `slack` places would stay empty.
    """

    def __init__(self, length: int, count: int, slack: int):
        self.length, self.count, self.slack = length, count, slack
        self.open: list[tuple[int, list]] = []  # used places, pieces
        self.full: list[list] = []

    def add(self, doc: object, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while total - start >= self.length:
            self.full.append([(doc, start, ids[start : start + self.length], total)])
            start += self.length
        while start < total:
            need = total - start
            fits = [(used, i) for i, (used, _) in enumerate(self.open) if used + need <= self.length]
            if fits:
                used, i = max(fits)
                self.open[i][1].append((doc, start, ids[start:], total))
                self._put(i, used + need)
                return
            if len(self.open) < self.count:
                self.open.append((need, [(doc, start, ids[start:], total)]))
                return
            used, i = max((used, i) for i, (used, _) in enumerate(self.open))
            room = self.length - used
            if room > self.slack:
                self.open[i][1].append((doc, start, ids[start : start + room], total))
                start += room
            self.full.append(self.open.pop(i)[1])

    def _put(self, i: int, used: int) -> None:
        held = self.open.pop(i)[1]
        if used == self.length:
            self.full.append(held)
        else:
            self.open.append((used, held))

    def close(self) -> None:
        """Merge what is left into full windows; cut the rest at powers of two, which need no padding."""
        rest = [piece for _, held in self.open for piece in held]
        left = sum(len(ids) for _, _, ids, _ in rest)
        self.open, room = [], 0
        for doc, start, ids, total in rest:
            while len(ids):
                if not room:
                    room = min(self.length, 1 << (left.bit_length() - 1))
                    left -= room
                    self.full.append([])
                self.full[-1].append((doc, start, ids[:room], total))
                start, taken = start + min(room, len(ids)), min(room, len(ids))
                ids, room = ids[taken:], room - taken


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, windows: int = 64, slack: int = 32
) -> DataFrame:
    """Cut and pack the tokens of all documents into sequences of at most `length` tokens.

    Each document is its text's ids and one `end_id`; a NULL or empty text is
    `end_id` alone.  Returns one row per piece: where it starts in its document,
    its ids (unsigned 32-bit, little-endian), and its place in its sequence.
    Every id lies in exactly one piece; repeated rows are packed as often as
    they occur, a NULL doc_id stays NULL, and other columns are ignored.  An
    empty table gives no rows.

    Each task packs its own rows in one pass with `windows` open windows, so
    there is no shuffle and memory does not depend on the size of the input.
    `length` is a power of two.
    """
    if length & (length - 1) or length < 1:
        raise ValueError("length must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, packer = WordTokenizer(tokenizer_file), OpenWindows(length, windows, slack)
        end, sequence = np.array([end_id], np.uint32), TaskContext.get().partitionId() << 36

        def emit() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for held in packer.full:
                offset = 0
                for doc, start, ids, total in held:
                    rows.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            packer.full = []
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for piece in pieces(batch.column(1), TEXT_BYTES):
                ids, at = tokenizer(piece.data, piece.offsets)
                for i in range(len(piece)):
                    packer.add(keys[piece.start + i], np.concatenate([ids[at[i] : at[i + 1]], end]))
                yield emit()
        packer.close()
        yield emit()

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(lean(pack), PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the table `documents` into sequences of 2048 tokens; ids are given as a checksum."""
    path = str(PurePath(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
