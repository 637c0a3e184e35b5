"""Passages of words that a document shares with an earlier one: seed and extend."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersync.llm.exchange import BLOCK, blocks, bucket_count, cut_corpus, order_of, pack, restore, rows_of, seen_elsewhere, with_answers
from ordersync.llm.storage import Scratch
from ordersync.llm.textarrays import mix, pieces, prefix_sums, span_hashes, words


@dataclass
class _Seeds:
    """The windows of a piece: start, document, seed and hash of each, and all its words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    at: np.ndarray
    doc: np.ndarray
    seed: np.ndarray
    window: np.ndarray


def _seeds(batch: pa.RecordBatch, text: int, length: int, seed_words: int) -> _Seeds:
    """Winnow: the seed of a window is the least of its `seed_words`-word hashes."""
    piece = next(pieces(batch.column(text), 1 << 62))
    starts, ends, first = words(piece)
    one = span_hashes(prefix_sums(piece.data), starts, ends)
    n = max(0, len(one) - length + 1)

    def runs(size: int, count: int) -> np.ndarray:
        total = np.zeros(max(0, count), np.uint64)
        for i in range(size):
            total = mix(total + one[i : i + len(total)], i)
        return total

    grams = runs(seed_words, len(one) - seed_words + 1)
    seed = grams[:n].copy()
    for i in range(1, length - seed_words + 1):
        np.minimum(seed, grams[i : i + n], out=seed)
    row = np.repeat(np.arange(len(piece)), np.diff(first))
    at = np.flatnonzero(row[:n] == row[length - 1 :]) if n else np.zeros(0, np.int64)
    return _Seeds(piece.data, starts, ends, first, at, order_of(batch)[row[at]], seed[at], runs(length, n)[at])


def _distinct(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of each key among them, and its smallest and largest document."""
    order = np.lexsort([doc, keys])
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    place = np.zeros(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], len(keys)) - 1 if len(keys) else starts
    return keys[order][starts], place, doc[order][starts], doc[order][stops]


def drop_shared_passages(
    docs: DataFrame, length: int = 13, seed_words: int = 5, text: str = "text", scratch: Scratch | None = None
) -> DataFrame:
    r"""Remove the words of passages that also start in a document with a smaller doc_id.

    Words are `[^\x20\x09-\x0D]+`, unchanged.  Every word covered by `length`
    consecutive words that a smaller doc_id has too is removed; passages are
    judged on the input, not on what is left.  All rows and columns stay; the
    text becomes its kept words, joined by single spaces, and the columns
    n_words and n_removed are added (existing ones of these names are replaced).

    NULL and empty texts have no words and become empty.  Rows with the same
    doc_id are one document; a NULL doc_id comes after all others.

    Documents meet on winnowed seeds of `seed_words` words.  A seed that several
    documents have is extended both ways: by every run of `length` words around
    it, compared by 64-bit hashes.  Overlapping runs make up the maximal
    repeats.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    place = docs.columns.index(text)
    corpus = cut_corpus(docs, scratch, text)
    buckets = np.uint64(bucket_count(corpus))

    def ask(piece: int, step: int, keys: np.ndarray, least: np.ndarray, most: np.ndarray) -> pa.RecordBatch:
        return blocks(piece, step, keys % buckets, lambda i: pack(keys[i], least[i], most[i]))

    def ask_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                seeds = _seeds(rows_of(body.as_py()), place, length, seed_words)
                keys, _, least, most = _distinct(seeds.seed, seeds.doc)
                yield ask(piece, 1, keys, least, most)

    def extended(seeds: _Seeds, told: dict) -> np.ndarray:
        """Which windows have a seed that several documents share."""
        keys, at, _, _ = _distinct(seeds.seed, seeds.doc)
        several, _ = restore(told.get(1, {}), keys % buckets, ("u1", "u1"))
        return np.flatnonzero(several[at]) if len(keys) else at

    def ask_windows(piece: int, batch: pa.RecordBatch, told: dict) -> pa.Table:
        seeds = _seeds(batch, place, length, seed_words)
        wide = extended(seeds, told)
        keys, _, least, most = _distinct(seeds.window[wide], seeds.doc[wide])
        return pa.Table.from_batches([ask(piece, 2, keys, least, most)])

    def remove(piece: int, batch: pa.RecordBatch, told: dict) -> pa.Table:
        seeds = _seeds(batch, place, length, seed_words)
        wide = extended(seeds, told)
        keys, at, least, _ = _distinct(seeds.window[wide], seeds.doc[wide])
        _, lesser = restore(told.get(2, {}), keys % buckets, ("u1", "u1"))
        again = wide[(lesser[at] > 0) | (seeds.doc[wide] > least[at])] if len(keys) else wide
        edge = np.zeros(len(seeds.starts) + 1, np.int64)
        np.add.at(edge, seeds.at[again], 1)
        np.add.at(edge, seeds.at[again] + length, -1)
        gone = np.cumsum(edge)[:-1] > 0
        texts, raw = [], seeds.data.tobytes()
        for a, b in zip(seeds.first[:-1], seeds.first[1:]):
            held = np.flatnonzero(~gone[a:b]) + a
            texts.append(b" ".join([raw[s:e] for s, e in zip(seeds.starts[held].tolist(), seeds.ends[held].tolist())]))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[seeds.first])
        columns = [pa.array(texts, pa.binary()).cast(pa.string()) if i == place else c for i, c in enumerate(batch.columns)]
        return pa.table([*columns, np.diff(seeds.first), removed], [*batch.schema.names, "n_words", "n_removed"])

    answer = lambda asked: asked.groupBy("bucket").applyInArrow(seen_elsewhere, BLOCK)
    about_seeds = scratch.keep(answer(corpus.mapInArrow(ask_seeds, BLOCK)), "seeds")
    about_windows = answer(with_answers(corpus, about_seeds, ask_windows, BLOCK))
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return with_answers(corpus, about_seeds.unionAll(about_windows), remove, schema)


def documents_without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All `documents` without passages of 13 words that an earlier one has; texts are given as digests."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return drop_shared_passages(docs).select("doc_id", "n_words", "n_removed", kept)
