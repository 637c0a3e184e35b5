"""SentencePiece encoding and decoding of whole text columns (merge-type vocabularies)."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from pathlib import PurePath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersync.llm.textarrays import pieces
from ordersync.llm.tokens import UnitCodes, distinct_units

SPACE = "▁"  # how the vocabulary writes a space


class MergeVocabulary:
    """The merges of a SentencePiece BPE model, run from a score-ordered agenda."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = p = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(p.get_piece_size())
        texts = [p.id_to_piece(i) for i in every]
        special = [p.is_control(i) or p.is_byte(i) or p.is_unknown(i) for i in every]
        self.piece_id = {x: i for i, x in enumerate(texts) if not special[i]}
        self.cost = {x: -p.get_score(i) for x, i in self.piece_id.items()}  # the agenda's order
        self.byte_id = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.codes = UnitCodes(self._encode_units)
        self.text_bytes = pa.array(
            [bytes([int(x[3:5], 16)]) if p.is_byte(i) else b"" if p.is_control(i) else b" \xe2\x81\x87 " if p.is_unknown(i) else x.replace(SPACE, " ").encode() for i, x in enumerate(texts)],
            pa.large_binary(),
        )

    def merge(self, text: str) -> list[int]:
        """Ids of one unit: always merge the adjacent pair with the best score, leftmost first."""
        size, cost = len(text), self.cost.get
        end = list(range(1, size + 1))  # where the symbol that starts here ends; 0 once it is merged away
        before = list(range(-1, size))  # where the symbol before this one starts
        agenda = [(c, i, i + 2) for i in range(size - 1) if (c := cost(text[i : i + 2])) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, stop = heapq.heappop(agenda)
            right = end[left]
            if not right or right >= stop or end[right] != stop:
                continue  # one of the two has been merged since
            end[left], end[right], before[stop] = stop, 0, left
            if stop < size and (c := cost(text[left : end[stop]])) is not None:
                heapq.heappush(agenda, (c, left, end[stop]))
            if left and (c := cost(text[before[left] : stop])) is not None:
                heapq.heappush(agenda, (c, before[left], stop))
        ids: list[int] = []
        start = 0
        while start < size:
            symbol, start = text[start : end[start]], end[start]
            i = self.piece_id.get(symbol)
            ids += [i] if i is not None else [self.byte_id[b] for b in symbol.encode()]
        return ids

    def _encode_units(self, units: list[str]) -> list[bytes]:
        own = [self.merge(x.replace(" ", SPACE)) for x in units]
        # The library puts a space before each text, which every unit here already has.
        library = self.library.encode([x[1:] for x in units], num_threads=1)
        if any(a != b and x != " " for a, b, x in zip(own, library, units, strict=True)):
            raise ValueError("the merges differ from the sentencepiece library's")
        return [np.array(x, np.int32).tobytes() for x in own]

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Ids of each text, piece by piece."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        texts = pc.replace_substring(texts, SPACE, " ")
        space, empty = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        # A text begins with one space more; an empty text has no ids.
        texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty))
        for piece in pieces(texts, 8 << 20):
            blank = piece.data == 32
            cut = np.zeros(len(blank) + 1, bool)
            cut[1:-1] = blank[1:] & ~blank[:-1]  # no token holds a space after another character
            cut[piece.offsets] = True
            starts = np.flatnonzero(cut[:-1])
            ids, at = self.codes.ids(distinct_units(piece.data, starts), np.searchsorted(starts, piece.offsets))
            yield pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.view(np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids; a NULL list gives an empty text."""
        ids = pc.fill_null(ids.cast(pa.large_list(pa.int32())), pa.scalar([], pa.large_list(pa.int32())))
        flat = self.text_bytes.take(ids.flatten())
        if not len(flat):
            return pa.array([""] * len(ids), pa.large_string())
        ends = np.frombuffer(flat.buffers()[1], np.int64)[: len(flat) + 1]
        at = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
        raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[at]), flat.buffers()[2]])
        try:
            texts = raw.cast(pa.large_string())
        except pa.ArrowInvalid:  # byte pieces that aren't whole characters: the library says what they become
            return pa.array(self.library.decode(ids.to_pylist()), pa.large_string())
        return pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)


def encode_texts(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column `ids`: each whole text's SentencePiece ids, as the library gives them.

    No begin or end ids and no sampling.  NULL and empty texts give an empty
    list.  All other columns and repeated rows stay as they are; an existing
    column named as `ids` is replaced.  Each distinct unit (a word with the
    spaces before it) is encoded once per piece of text and compared with the
    library's own ids; a difference is an error.
    """
    df = df.drop(ids) if ids != text else df
    schema = T.StructType([*df.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    place = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = MergeVocabulary(model_file)
        for batch in batches:
            start = 0
            for part in vocabulary.encode(batch.column(place)):
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(part)).columns, part], [*batch.schema.names, ids])
                start += len(part)

    return df.mapInArrow(run, schema)


def decode_ids(df: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column `text`: what the SentencePiece library decodes each list of ids to."""
    df = df.drop(text)
    schema = T.StructType([*df.schema.fields, T.StructField(text, T.StringType())])
    place = df.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = MergeVocabulary(model_file)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = vocabulary.decode(part.column(place)).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*batch.schema.names, text])

    return df.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of `documents`; ids and texts are given as digests."""
    path = str(PurePath(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs, path).drop("text"), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
