"""Surrogate ids do not depend on partitioning."""

from pyspark.sql import functions as F

from ordersync.operators.relational import assign_ids


def test_assign_ids_stable_across_partitionings(spark):
    codes = spark.range(0, 500).select(F.format_string("C%04d", (F.col("id") * 7919) % 500).alias("code"))
    a = {r["code"]: r["id"] for r in assign_ids(codes.repartition(1), ["code"], 1000).collect()}
    b = {r["code"]: r["id"] for r in assign_ids(codes.repartition(7), ["code"], 1000).collect()}
    assert a == b
    ordered = [a[c] for c in sorted(a)]
    assert ordered == list(range(1001, 1501))


def test_group_rank_splits_hot_groups(spark):
    from pyspark.sql import Window
    from ordersync.operators.relational import group_rank
    # one group holds most rows, as a hot key would
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 8, F.lit("HOT")).otherwise(F.format_string("G%d", F.col("id") % 37)).alias("g"),
        ((F.col("id") * 7919) % 3000).alias("o"))
    got = {(r["g"], r["o"]): r["rank"] for r in group_rank(rows.repartition(5), ["g"], ["o"]).collect()}
    want = {(r["g"], r["o"]): r["rn"] for r in rows.withColumn(
        "rn", F.row_number().over(Window.partitionBy("g").orderBy("o"))).collect()}
    assert got == want
