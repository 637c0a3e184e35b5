"""Streams fed in several micro-batches, in shuffled landing order, end with
the same rows as the batch queries over the whole table, and a restart from
the checkpoint adds nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ordersync.operators import payloads as P
from ordersync.operators import replies as R
from ordersync.plans import sync as S
from ordersync.sources import tables as T
from ordersync.sources.logs import payload_log_rows
from ordersync.streaming import streams as ST
from tests.helpers import rows_of_spark


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    """A copy of the sf0.001 tables whose replies land as four files in random order."""
    d = tempfile.mkdtemp(prefix="ordersync-stream-")
    T.read_responses(spark, sf0001).repartition(4, F.rand(7)).write.parquet(f"{d}/responses.parquet")
    for t in ("master_items", "doc_headers", "doc_lines"):
        T.read_table(spark, sf0001, t).write.parquet(f"{d}/{t}.parquet")
    return d


def fresh_root():
    return tempfile.mkdtemp(prefix="ordersync-stream-root-")


def test_latest_responses_stream(spark, landed):
    root = fresh_root()
    got = ST.stream_latest_responses(spark, landed, max_files=1, root=root)
    want = R.latest_responses(T.read_responses(spark, landed))
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))
    assert len(ST._versions(spark, root)) >= 2          # really several batches
    again = ST.stream_latest_responses(spark, landed, max_files=1, root=root)
    assert rows_of_spark(again) == rows_of_spark(got)


def test_acknowledged_jobs_stream(spark, landed):
    got = ST.stream_acknowledged_jobs(spark, landed, max_files=1, root=fresh_root())
    want = R.acknowledged_jobs(T.read_responses(spark, landed))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_failure_counts_stream(spark, landed):
    got = ST.stream_failure_counts(spark, landed, max_files=1, root=fresh_root())
    want = (R.distinct_replies(T.read_responses(spark, landed))
            .groupBy("resource", F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("replies"),
                 F.count(F.when(~F.col("status").eqNullSafe(200), 1)).alias("failed")))
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_payload_log_stream(spark, landed):
    root = fresh_root()
    got = ST.stream_payload_log(spark, landed, max_files=1, root=root)
    want = payload_log_rows(T.read_responses(spark, landed)).drop("row_id")
    assert rows_of_spark(got) == rows_of_spark(want)
    assert rows_of_spark(ST.stream_payload_log(spark, landed, max_files=1, root=root)) == rows_of_spark(got)


def test_item_master_stream(spark, landed):
    got = ST.stream_item_master(spark, landed, max_files=1, root=fresh_root())
    state = T.read_state(spark, landed)
    want = S.sync_items(state, T.read_responses(spark, landed)).state.items
    stored_max = state.items.agg(F.max("id")).first()[0]
    cols = [c for c in got.columns if c != "id"]
    assert rows_of_spark(got.filter(F.col("id") <= stored_max)) == rows_of_spark(want.filter(F.col("id") <= stored_max))
    assert rows_of_spark(got.filter(F.col("id") > stored_max).select(*cols)) == \
        rows_of_spark(want.filter(F.col("id") > stored_max).select(*cols))
    assert got.select("id").distinct().count() == got.count()


def test_new_order_admission_stream(spark, landed):
    got = ST.stream_new_order_admission(spark, landed, max_files=1, root=fresh_root())
    numbers = [r["number"] for r in got.collect()]
    assert len(numbers) == len(set(numbers))
    resp = T.read_responses(spark, landed)
    whole = ST._admission(R.latest_responses(resp), T.read_table(spark, landed, "doc_headers"),
                          spark.createDataFrame([], "number string"))
    assert {r["number"] for r in whole.collect()} <= set(numbers)


def test_stream_sync_admits_each_order_once(spark, landed):
    root = fresh_root()
    ST.stream_sync(spark, landed, max_files=2, root=root)
    admitted = ST.read_all(spark, root, "admitted", "number string, batch_id bigint")
    numbers = [r["number"] for r in admitted.collect()]
    assert numbers and len(numbers) == len(set(numbers))
    state = ST.read_latest_version(spark, root)
    heads = {r["n"] for r in state["doc_headers"].select(F.upper(F.rtrim("number")).alias("n")).collect()}
    stored = {r["n"] for r in T.read_table(spark, landed, "doc_headers")
              .select(F.upper(F.rtrim("number")).alias("n")).collect()}
    # every admitted order with lines now has a header; stored headers are kept
    assert stored <= heads
    with_lines = {r["number"] for r in P.parse_order_headers(T.read_responses(spark, landed))
                  .filter(F.col("line_count") > 0).collect()}
    assert {n for n in numbers if n in with_lines} <= heads
    # a restart finds nothing new to admit
    ST.stream_sync(spark, landed, max_files=2, root=root)
    assert ST.read_all(spark, root, "admitted", "number string, batch_id bigint").count() == len(numbers)
