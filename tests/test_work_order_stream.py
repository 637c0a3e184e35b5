"""New work orders from replies that land in any order (all rows made up)."""

import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from ordersync.plans import queries as Q
from ordersync.sources import tables as T
from ordersync.streaming import streams as ST
from tests import builders as B
from tests.helpers import diff, rows_of_spark


def job(number, code, quantity):
    return {"job": {"job_no": number, "job_description": code, "active": True, "warehouse_code": "WH02",
                    "stock_code": code, "quantity": quantity}}


def recipe(**required):
    lines = [{"stock_code": c, "quantity_required": q} for c, q in required.items()]
    return {"stock_recipe": {"recipe_yield": 1, "recipe_lines": lines}}


@pytest.fixture
def folder(spark):
    d = tempfile.mkdtemp(prefix="ordersync-work-orders-")
    stored = B.state(spark, [B.item(1, "BED", "MATT"), B.item(2, "FOAM"), B.item(3, "SPRING")],
                     [B.header(7, "SO9_1", "WORKORDER")], [])
    for name, df in stored.tables().items():
        df.write.parquet(f"{d}/{name}.parquet")
    return d


def land(spark, folder, rows):
    B.responses(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/responses.parquet")


def lines(df):
    return {(r["number"], r["line_number"], r["type"], r["item_id"], float(r["qty"])) for r in df.collect()}


WANT = {("SO1_1", "0", "OUTPUT", 1, 2.0), ("SO1_1", "1", "INPUT", 2, 6.0)}
PARTS = [B.reply("job_ack", "SO1_1", "{}"), B.reply("job", "SO1_1", job("SO1_1", "BED", 2), minutes=1),
         B.reply("recipe", "BED", recipe(FOAM=3), minutes=2)]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_any_landing_order(spark, folder, order):
    root = tempfile.mkdtemp(prefix="ordersync-work-orders-root-")
    for n, at in enumerate(order):
        land(spark, folder, [PARTS[at]])
        got = ST.stream_work_orders(spark, folder, root=root)  # stops after each batch and starts again
        assert lines(got) == (WANT if n == 2 else set())


def test_newer_replies_restate_lines(spark, folder):
    root = tempfile.mkdtemp(prefix="ordersync-work-orders-root-")
    second = [B.reply("job_ack", "SO2_1", "{}"), B.reply("job", "SO2_1", job("SO2_1", "BED", 1)),
              B.reply("job_ack", "SO9_1", "{}"), B.reply("job", "SO9_1", job("SO9_1", "BED", 1))]  # stored before
    land(spark, folder, PARTS + second)
    two = WANT | {("SO2_1", "0", "OUTPUT", 1, 1.0), ("SO2_1", "1", "INPUT", 2, 3.0)}
    assert lines(ST.stream_work_orders(spark, folder, root=root)) == two
    land(spark, folder, [PARTS[0], B.reply("recipe", "BED", recipe(FOAM=9), minutes=1)])  # a repeat, and an older recipe
    assert lines(ST.stream_work_orders(spark, folder, root=root)) == two
    land(spark, folder, [B.reply("recipe", "BED", recipe(SPRING=1), minutes=9), B.reply("job_ack", "SO2_1", None, 500, minutes=9)])
    assert lines(ST.stream_work_orders(spark, folder, root=root)) == {
        ("SO1_1", "0", "OUTPUT", 1, 2.0), ("SO1_1", "1", "INPUT", 3, 2.0)}
    heads = ST.stated_rows(spark, root, "headers", "number string, type string")
    assert [tuple(r) for r in heads.collect()] == [("SO1_1", "WORKORDER")]


def test_equals_the_batch_queries(spark, sf0001):
    d = tempfile.mkdtemp(prefix="ordersync-work-orders-")
    replies = T.read_responses(spark, sf0001)
    replies.repartition(3, F.rand(5)).write.parquet(f"{d}/responses.parquet")
    for t in ("master_items", "doc_headers"):
        T.read_table(spark, sf0001, t).write.parquet(f"{d}/{t}.parquet")
    got = ST.stream_work_orders(spark, d, max_files=1, root=tempfile.mkdtemp(prefix="ordersync-work-orders-root-"))
    new = Q.upsert_work_order_headers(spark, sf0001).filter("id IS NULL").select("number")
    new = [r["number"].rstrip().upper() for r in new.collect()]
    want = (Q.insert_component_lines(spark, sf0001)
            .unionByName(Q.insert_output_line(spark, sf0001), allowMissingColumns=True)
            .filter(F.col("number").isin(new)).select(got.columns))
    a, b = rows_of_spark(got), rows_of_spark(want)
    assert a == b and a, diff(a, b)
