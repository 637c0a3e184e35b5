"""Column helpers on small made-up values."""

import datetime as dt
from decimal import Decimal


from ordersync.functions import guard_quantity, line_number_int, norm_key, remap_location, ts_lit
from ordersync.operators.reports import request_paths


def test_norm_key_and_line_numbers(spark):
    df = spark.createDataFrame([("so1  ", "01"), ("SO1", " 7 "), (" so1", "x9"), (None, None)], "k string, n string")
    got = [(r["k"], r["n"]) for r in df.select(norm_key("k").alias("k"), line_number_int("n").alias("n")).collect()]
    assert got == [("SO1", 1), ("SO1", 7), (" SO1", None), (None, None)]


def test_guard_quantity_keeps_old_below_worked(spark):
    rows = [(Decimal("5"), Decimal("9"), None), (Decimal("5"), Decimal("2"), Decimal("3")),
            (Decimal("5"), None, Decimal("0")), (Decimal("5"), Decimal("-1"), None)]
    df = spark.createDataFrame(rows, "old decimal(19,5), new decimal(19,5), worked decimal(19,5)")
    got = [r["q"] for r in df.select(guard_quantity("old", "new", "worked").alias("q")).collect()]
    assert got == [Decimal("9.00000"), Decimal("5.00000"), Decimal("5.00000"), Decimal("5.00000")]


def test_remap_location_is_exact(spark):
    df = spark.createDataFrame([("CPTM",), ("cptm",), ("WH02",), (None,)], "w string")
    assert [r["w"] for r in df.select(remap_location("w").alias("w")).collect()] == ["CPTB", "cptm", "WH02", None]


def test_timestamp_literal_ignores_time_zones(spark):
    at = dt.datetime(2025, 1, 1, 0, 0, 0)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(ts_lit(at).alias("t")).first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == at


def test_request_paths_encode_keys(spark):
    df = spark.createDataFrame([("order", "SO 1"), ("item", "A+B/C"), ("job", "SO1_2")], "resource string, key string")
    got = {r["key"]: (r["method"], r["path"]) for r in request_paths(df).collect()}
    assert got == {"SO 1": ("GET", "/Sales%20Order/SO%201"), "A+B/C": ("GET", "/Stock%20Item/A%2BB%2FC"),
                   "SO1_2": ("GET", "/Job/SO1_2")}
