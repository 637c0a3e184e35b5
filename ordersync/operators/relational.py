"""Generic relational helpers: surrogate ids and first row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_id(existing: DataFrame, col: str = "id") -> int:
    """Largest stored id (0 for an empty table); one scalar to the driver."""
    v = existing.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def assign_ids(rows: DataFrame, order_cols: list[str], base: int,
               id_col: str = "id") -> DataFrame:
    """Give each row the id ``base + rank``, rank following ``order_cols``.

    ``order_cols`` must identify a row.  The result depends only on the
    rows, never on partitioning: rows are range-partitioned on the order
    columns (a distributed sort), each range partition counts its rows, and
    the running offsets of those counts - one number per partition, a
    bounded list - are broadcast back so each row adds its rank within its
    partition.  The partitioned rows are checkpointed so both uses see the
    same ranges.
    """
    spark = rows.sparkSession
    ranged = (rows.repartitionByRange(*order_cols)
              .withColumn("_pid", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = sorted((r["_pid"], r["_n"]) for r in
                    ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    off = spark.createDataFrame(offsets, "_pid int, _off long")
    rank = F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols))
    return (ranged.join(F.broadcast(off), "_pid")
            .withColumn(id_col, (F.lit(base) + F.col("_off") + rank).cast("long"))
            .drop("_pid", "_off"))


def group_rank(rows: DataFrame, group_cols: list[str], order_cols: list[str],
               rank_col: str = "rank") -> DataFrame:
    """``row_number()`` within each group, without putting a group in one task.

    Rows are range-partitioned on ``group_cols`` and the first of ``order_cols``
    (so a hot group spans several partitions, and only those short columns are
    sampled for the ranges; ties stay together), each (group, partition) piece counts its rows,
    the running offset of each piece within its group is a window over those
    counts (one row per piece), and each row adds its rank within its piece.
    ``group_cols + order_cols`` must identify a row.
    """
    ranged = (rows.repartitionByRange(*group_cols, order_cols[0]).withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    pieces = ranged.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(*group_cols, "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_pid", *group_cols).orderBy(*order_cols))
    return (ranged.join(offsets, group_cols + ["_pid"])
            .withColumn(rank_col, (F.col("_off") + local).cast("int"))
            .drop("_pid", "_off"))
