"""Whole syncs over the sf0.001 tables: they converge, and the chain only
touches the orders it admits."""

from pyspark.sql import functions as F

from ordersync.functions import norm_key
from ordersync.operators import payloads as P
from ordersync.operators import reports as RP
from ordersync.plans import pipelines as PL
from ordersync.sources import tables as T


def test_fixpoint_and_settle_converge(spark, sf0001):
    for run in (PL.order_resync_fixpoint, PL.work_order_settle):
        rows = run(spark, sf0001).orderBy("pass").collect()
        assert rows[-1]["settled"] and not any(r["settled"] for r in rows[:-1])


def test_new_orders_chain_touches_only_new_orders(spark, sf0001):
    resp, state = T.read_responses(spark, sf0001), T.read_state(spark, sf0001)
    out = PL.run_new_orders(state, resp, PL.DEFAULT_NOW, PL.CFG, T.new_run_dir(spark, "chain-test"))
    docs = out["orders"]["doc_headers"]
    fresh = RP.new_orders(P.distinct_references(P.parse_order_report(resp)), state.documents)
    valid = P.parse_order_headers(resp, replies=P.order_replies(resp).filter(F.col("reason").isNull()))
    expect_new = fresh.join(valid.filter(F.col("line_count") > 0), "number", "left_semi")
    added = docs.join(state.documents.select("id"), "id", "left_anti")
    assert {r["n"] for r in added.select(norm_key("number").alias("n")).collect()} == \
        {r["number"] for r in expect_new.collect()}
    # stored headers that were not reported as new keep every column
    old = state.documents.join(fresh.withColumnRenamed("number", "_n"),
                               norm_key(state.documents["number"]) == F.col("_n"), "left_anti")
    assert old.exceptAll(docs.select(*old.columns)).count() == 0
    # work orders only for acknowledged messages of this run
    wo = out["work_orders"]["doc_headers"].join(docs.select("id"), "id", "left_anti")
    sent = {r["key"] for r in out["orders"]["outbox"].collect()}
    assert {r["n"] for r in wo.select(norm_key("number").alias("n")).collect()} <= sent
