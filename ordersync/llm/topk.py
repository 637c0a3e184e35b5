"""Exact top-k search over vectors by distributed histogram selection."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersync.llm.vectors import matrices

#: Queries that are sent to all rows at once.
QUERY_BLOCK = 8192
#: Bins of one histogram round.
BINS = 1024
_TILE_ROWS, _TILE_QUERIES = 4096, 512

ANSWERS = "query_id long, vec_id long, score long"


class _Block:
    """A bounded block of queries; `low` is a lower bound of each query's kth best score."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, scale: float):
        self.ids, self.vectors, self.k, self.scale = ids, np.floor(vectors * scale), k, scale
        self.low = np.full(len(ids), -np.inf)

    def tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Score every candidate for every query: (first query, candidate ids, scores)."""
        for batch in batches:
            for ids, matrix in matrices(batch.column(0), batch.column(1)):
                if matrix.shape[1] != self.vectors.shape[1]:
                    continue
                for i in range(0, len(ids), _TILE_ROWS):
                    rows, keys = np.floor(matrix[i : i + _TILE_ROWS] * self.scale), ids[i : i + _TILE_ROWS]
                    for q in range(0, len(self.ids), _TILE_QUERIES):
                        scores = rows @ self.vectors[q : q + _TILE_QUERIES].T
                        scores[keys[:, None] == self.ids[None, q : q + _TILE_QUERIES]] = -np.inf
                        yield q, keys, scores


def _histograms(rows: DataFrame, block: _Block, width: float) -> DataFrame:
    """(query, bin, n): scores in each bin of `width` from `low` up; the last bin holds all above.

    A task leaves out the bins below its own kth best score: the kth best of
    all rows can't lie there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = np.zeros((len(block.ids), BINS + 1), np.int32)
        floor = np.zeros(len(block.ids), np.int64)  # first bin that can hold the kth best
        for q, _, scores in block.tiles(batches):
            part = slice(q, q + scores.shape[1])
            row, col = np.nonzero(scores >= block.low[part] + width * floor[part])
            at = np.minimum((scores[row, col] - block.low[part][col]) // width, BINS).astype(np.int64)
            np.add.at(bins, (col + q, at), 1)
            enough = np.cumsum(bins[part, ::-1], axis=1) >= block.k
            floor[part] = np.where(enough.any(axis=1), BINS - enough.argmax(axis=1), floor[part])
        row, col = np.nonzero(bins)
        good = col >= floor[row]
        row, col = row[good], col[good]
        yield pa.record_batch([row, col, bins[row, col].astype(np.int64)], ["query", "bin", "n"])

    return rows.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))


def _locate(rows: DataFrame, block: _Block, bound: float) -> None:
    """Raise `low` to each query's kth best score, or leave it under all scores if there are fewer than k."""
    width = max(1.0, float(np.ceil((2 * bound + 1) / BINS)))
    block.low[:] = -bound
    while True:
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        kth = (
            _histograms(rows, block, width)
            .withColumn("total", F.sum("n").over(down))
            .where(F.col("total") >= block.k)
            .groupBy("query")
            .agg(F.max("bin").alias("bin"))
            .toPandas()
        )
        block.low[kth["query"].to_numpy(np.int64)] += width * kth["bin"].to_numpy(np.float64)
        if width == 1:
            return
        width = max(1.0, float(np.ceil(width / BINS)))


def _answers(rows: DataFrame, block: _Block) -> DataFrame:
    """Candidates that reach their query's kth best score; of ties each task sends the k smallest ids."""

    def best(found: list[np.ndarray]) -> list[np.ndarray]:
        query, ids, scores = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort([ids, -scores, query])
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[rank < block.k]
        return [(np.concatenate([x[0] for x in found])[order], ids[order], scores[order])]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for q, ids, scores in block.tiles(batches):
            row, col = np.nonzero(scores >= block.low[q : q + scores.shape[1]])
            found.append((col + q, ids[row], scores[row, col].astype(np.int64)))
            if sum(len(x[0]) for x in found) > 4 * block.k * len(block.ids):
                found = best(found)
        query, ids, scores = best(found)[0]
        yield pa.record_batch([block.ids[query], ids, scores], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(search, ANSWERS)


def _blocks(queries: DataFrame, k: int, scale: float) -> Iterator[_Block]:
    """The queries in blocks of bounded size, one number of components in each."""

    def block(held: list) -> Iterator[_Block]:
        ids, vectors = pa.array([x[0] for x in held], pa.int64()), pa.array([x[1] for x in held], pa.list_(pa.float64()))
        for keys, matrix in matrices(ids, vectors):
            if len(keys):
                yield _Block(keys, matrix, k, scale)

    held: list = []
    for row in queries.toLocalIterator():
        held.append(row)
        if len(held) == QUERY_BLOCK:
            yield from block(held)
            held = []
    yield from block(held)


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """The k best rows for each query by the inner product of floor(scale * x).

    Both tables have the columns (vec_id, embedding).  Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id, and a query with
    fewer than k candidates gets them all.  A row with the query's own id is no
    candidate.  Left out are NULL ids and vectors, empty vectors, and vectors
    with a NULL or a component that isn't finite; vectors of different lengths
    aren't compared.  Repeated query rows count once; repeated rows are
    candidates each.  An empty table gives no rows.

    Queries go to all rows in blocks of bounded size.  For each block, rounds of
    global score histograms find every kth best score exactly; then only rows
    that reach it are sorted, at most k for a query and task.
    """
    rows = rows.select("vec_id", "embedding")

    def norms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in matrices(batch.column(0), batch.column(1)):
                if len(matrix):
                    yield pa.record_batch([[float(np.linalg.norm(np.floor(matrix * scale), axis=1).max())]], ["norm"])

    longest = rows.mapInArrow(norms, "norm double").agg(F.max("norm")).first()[0] or 0.0
    parts = []
    for block in _blocks(queries.select("vec_id", "embedding").distinct(), k, scale):
        bound = np.ceil(longest * np.linalg.norm(block.vectors, axis=1).max()) + 1
        if bound >= 2**52:
            raise ValueError("scores of 2^52 and more aren't exact: choose a smaller scale")
        _locate(rows, block, bound)
        parts.append(_answers(rows, block))
    if not parts:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = reduce(DataFrame.unionAll, parts).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches in `embeddings` for every vector whose id is divisible by 100."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k(rows.where(F.col("vec_id") % 100 == 0), rows)
