"""Near-duplicate vectors through an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.llm.components import components
from ordersync.llm.storage import Scratch
from ordersync.llm.vectors import matrices

#: Vectors that the codebooks are fitted on, at most.  Every vector is indexed.
SAMPLE = 16_384
#: Vectors of a cell that the grid aims at, and of a block that one task compares.
CELL, BLOCK = 64, 2048
#: Most centroids of a half's codebook.
MOST_CENTROIDS = 1024


def _unit(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of length one, and which rows have a direction."""
    length = np.linalg.norm(matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True), 1e-300), axis=1)
    good = length > 0
    matrix = matrix[good] / np.abs(matrix[good]).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), good


def _distances(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (half**2).sum(axis=1)[:, None] - 2 * half @ book.T + (book**2).sum(axis=1)


def _codebook(half: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids of one half by k-means."""
    book = half[rng.choice(len(half), min(size, len(half)), replace=False)]
    for _ in range(8):
        nearest = _distances(half, book).argmin(axis=1)
        total, count = np.zeros_like(book), np.bincount(nearest, minlength=len(book))
        np.add.at(total, nearest, half)
        book = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], book)
    return book


class MultiIndex:
    """Two codebooks, one for each half of the vectors; their product is a grid of cells."""

    def __init__(self, sample: np.ndarray, centroids: int, cosine: float, recall: float):
        rng = np.random.default_rng(0)
        self.cut = (sample.shape[1] + 1) // 2
        self.books = [_codebook(half, centroids, rng) for half in (sample[:, : self.cut], sample[:, self.cut :])]
        # How far beyond its nearest cell a vector must look: measured on vectors
        # turned in random directions until they are just similar enough.
        noise = rng.standard_normal(sample.shape)
        noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-300)
        turned = cosine * sample + np.sqrt(1 - cosine**2) * noise
        cell, far = self.cells(turned), self.distances(sample)
        row = np.arange(len(sample))
        excess = sum(d[row, c] - d.min(axis=1) for d, c in zip(far, cell))
        self.reach = float(np.quantile(excess, recall)) + 1e-9

    def distances(self, unit: np.ndarray) -> list[np.ndarray]:
        return [_distances(h, b) for h, b in zip((unit[:, : self.cut], unit[:, self.cut :]), self.books)]

    def cells(self, unit: np.ndarray) -> list[np.ndarray]:
        return [d.argmin(axis=1) for d in self.distances(unit)]

    def visits(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) pairs: each row's cells in order of distance, until `reach`.

        Both halves' centroids are sorted by distance; the sequences are followed
        together, for all rows at once, as long as some row's next cell is near.
        """
        far = self.distances(unit)
        order = [d.argsort(axis=1) for d in far]
        over = [np.take_along_axis(d, o, 1) - d.min(axis=1, keepdims=True) for d, o in zip(far, order)]
        rows, cells = [], []
        for i in range(over[0].shape[1]):
            first = np.flatnonzero(over[0][:, i] <= self.reach)
            if not len(first):
                break
            for j in range(over[1].shape[1]):
                near = first[over[0][first, i] + over[1][first, j] <= self.reach]
                if not len(near):
                    break
                rows.append(near)
                cells.append(order[0][near, i] * len(self.books[1]) + order[1][near, j])
        return np.concatenate(rows), np.concatenate(cells)


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links between the indexed vectors and the visitors of one block: (id, n, low).

    `n` counts linked vectors with their copies; `low` is the smallest id that
    links inside the block lead to.
    """
    visitor = table.column("visitor").to_numpy()
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    unit = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(len(ids), -1)
    index, guests = np.flatnonzero(~visitor), np.flatnonzero(visitor)
    links = []
    for start in range(0, len(guests), 512):
        part = guests[start : start + 512]
        guest, own = np.nonzero((unit[part] @ unit[index].T >= cosine) & (ids[part][:, None] < ids[index]))
        links.append((part[guest], index[own]))
    a, b = (np.concatenate(x) for x in zip(*links)) if links else (index[:0], index[:0])
    names, place = np.unique(np.concatenate([ids[a], ids[b]]), return_inverse=True)
    left, right = place[: len(a)], place[len(a) :]
    n = np.bincount(left, copies[b], len(names)) + np.bincount(right, copies[a], len(names))
    low, before = np.arange(len(names)), None
    while before is None or (low != before).any():
        before = low.copy()
        least = np.minimum(low[left], low[right])
        np.minimum.at(low, left, least)
        np.minimum.at(low, right, least)
    return pa.table([names, n.astype(np.int64), names[low]], ["id", "n", "low"])


def near_vectors(rows: DataFrame, cosine: float = 0.95, recall: float = 0.999, scratch: Scratch | None = None) -> DataFrame:
    """Links between all vectors whose cosine, in double precision, is at least `cosine`.

    Takes the columns (vec_id, embedding); returns for each row vec_id, n_links
    (other rows it links with), component_id (the smallest vec_id that links
    lead to, its own included) and kept (whether that is its own).  Vectors that
    are NULL, empty or zero, or hold a NULL or a value that isn't finite, link
    with nothing; nor do rows without an id, or vectors of different lengths.
    Equal vectors are compared once, with their number of copies.

    All vectors are indexed in the cell of their nearest centroids and visit the
    nearest cells until pairs at the threshold are found with probability
    `recall`.  The codebooks are fitted on at most `SAMPLE` vectors.  Cells with
    many vectors are cut into blocks, compared in tasks of their own.
    """
    scratch = scratch or Scratch(rows.sparkSession)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")

    def unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, matrix in matrices(batch.column(0), batch.column(1)):
                unit, good = _unit(matrix)
                yield pa.record_batch([ids[good], pa.array([x.tobytes() for x in unit], pa.binary())], ["id", "unit"])

    every = scratch.keep(rows.mapInArrow(unit_rows, "id long, unit binary"), "units")
    groups = scratch.keep(every.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    linked = None
    for (size,) in groups.select(F.length("unit")).distinct().collect():
        same = groups.where(F.length("unit") == size)
        found = _links(same, same.count(), cosine, recall)
        linked = found if linked is None else linked.unionAll(found)
    if linked is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    linked = scratch.keep(linked, "links")
    same_id = every.join(groups.withColumnRenamed("id", "first"), "unit").where("id <> first").select("id", "first")
    edges = linked.select(F.col("id").alias("a"), F.col("low").alias("b")).unionAll(same_id.toDF("a", "b"))
    group = components(edges, scratch)
    counts = groups.join(linked.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
    counts = counts.select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    per_id = every.join(counts, "unit").groupBy("id").agg(F.max("n_links").alias("n_links")).join(group, "id", "left")
    # An id that occurs twice counts for the row whose vector can link.
    found = rows.select("vec_id").join(per_id.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    found = found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(groups: DataFrame, count: int, cosine: float, recall: float) -> DataFrame:
    """(id, n, low) from every block in which the id has links."""
    sample = groups.orderBy(F.xxhash64("unit")).limit(SAMPLE).select("unit").toPandas()["unit"]
    sample = np.frombuffer(b"".join(sample), np.float64).reshape(len(sample), -1)
    index = MultiIndex(sample, int(np.clip(np.ceil(np.sqrt(count / CELL)), 1, MOST_CENTROIDS)), cosine, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2048) for i in range(0, len(batch), 2048)):
                unit = np.frombuffer(b"".join(part.column("unit").to_pylist()), np.float64).reshape(len(part), -1)
                own = index.cells(unit)
                own = own[0] * len(index.books[1]) + own[1]
                row, cell = index.visits(unit)
                row, cell = np.append(np.arange(len(part)), row), np.append(own, cell)
                visitor = np.arange(len(row)) >= len(part)
                taken = part.take(pa.array(row))
                yield pa.record_batch([cell, visitor, *(taken.column(c) for c in ("id", "copies", "unit"))], ["cell", "visitor", "id", "copies", "unit"])

    placed = groups.mapInArrow(place, "cell long, visitor boolean, id long, copies long, unit binary")
    # Cells with many rows are cut into blocks of both kinds; every pair of blocks is a group of its own.
    sizes = groups.mapInArrow(place, placed.schema).groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.join(sizes, "cell").select("*", own.alias("own"), other.alias("other"))
    a, b = F.when(F.col("visitor"), F.col("other")).otherwise(F.col("own")), F.when(F.col("visitor"), F.col("own")).otherwise(F.col("other"))
    blocks = placed.select("cell", a.alias("a"), b.alias("b"), "visitor", "id", "copies", "unit").groupBy("cell", "a", "b")
    return blocks.applyInArrow(lambda table: _compare(table, cosine), "id long, n long, low long")


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all rows of `embeddings` at a cosine of 0.95 and more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
