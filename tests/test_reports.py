"""Approximate reports against exact brute-force values, the category
classifier on held-out labels, and idempotent publishing."""

import os

from pyspark.sql import functions as F

from ordersync.functions import norm_key
from ordersync.operators import classifier as C
from ordersync.operators import payloads as P
from ordersync.operators import reports as RP
from ordersync.plans import pipelines as PL
from ordersync.plans import queries as Q
from ordersync.sources import tables as T
from tests.conftest import data_root


def test_approx_distinct_open_orders_within_5_percent(spark, sf001):
    rows = P.parse_order_report(T.read_responses(spark, sf001))
    got = {r["day"]: r["estimate"] for r in RP.approx_distinct_open_orders_daily(rows).collect()}
    exact = {r["day"]: r["n"] for r in rows.filter(F.col("reference").isNotNull())
             .groupBy(F.to_date("received_at").alias("day"))
             .agg(F.count_distinct(norm_key("reference")).alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_distinct_customers_within_5_percent(spark, sf001):
    heads = P.parse_order_headers(T.read_responses(spark, sf001))
    got = {r["warehouse_code"]: r["estimate"] for r in RP.approx_distinct_customers_per_warehouse(heads).collect()}
    exact = {r["warehouse_code"]: r["n"] for r in heads.groupBy("warehouse_code")
             .agg(F.count_distinct("customer_account_code").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_bounds(spark, sf001):
    resp = T.read_responses(spark, sf001)
    items = T.read_table(spark, sf001, "master_items")
    got = RP.line_quantity_quantiles(P.explode_order_lines(resp), items).collect()
    lines = P.explode_order_lines(resp).filter(F.col("ordered") > 0).withColumn("code", norm_key("stock_code"))
    cats = (items.groupBy(norm_key("code").alias("code")).agg(F.min(F.struct("id", "category")).alias("c"))
            .select("code", F.col("c.category").alias("category")))
    values = {}
    for r in lines.join(cats, "code", "left").select(F.coalesce("category", F.lit("UNKNOWN")).alias("c"), "ordered").collect():
        values.setdefault(r["c"], []).append(r["ordered"])
    for r in got:
        v = sorted(values[r["category"]])
        n = len(v)
        assert r["lines"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_are_exact(spark, sf001):
    resp = T.read_responses(spark, sf001)
    got = {(r["resource"], r["key_norm"]): r["estimate"] for r in RP.heavy_hitter_keys(resp).collect()}
    n = resp.count()
    exact = {(r["resource"], r["k"]): r["c"] for r in resp.groupBy("resource", norm_key("key").alias("k"))
             .count().withColumnRenamed("count", "c").collect()}
    assert got == {k: c for k, c in exact.items() if c > 0.01 * n}


def test_classifier_held_out_accuracy(spark):
    for folder in ("sf0.01", "sf0.1"):
        d = os.path.join(data_root(), folder)
        resp, items = T.read_responses(spark, d), T.read_table(spark, d, "master_items")
        pred = C.item_category_classifier(resp, items)
        lab = C.labelled_items(resp, items).select("id", "label", "category")
        j = pred.join(lab, "id")
        assert j.filter(~(F.col("category").isNull() | (F.col("category") == "OLD"))).count() == 0
        assert pred.count() == items.filter(F.col("category").isNull() | (F.col("category") == "OLD")).count()
        labelled = j.filter(F.col("label").isNotNull())
        correct = labelled.filter(F.col("label") == F.col("predicted")).count()
        assert labelled.count() > 0 and correct >= 0.9 * labelled.count()


def test_publish_state_is_whole(spark, sf0001):
    got = {r["table_name"]: r["row_count"] for r in PL.publish_state(spark, sf0001).collect()}
    want = {t: T.read_table(spark, sf0001, t).count() for t in ("master_items", "doc_headers", "doc_lines")}
    assert got == want


def test_unpublished_version_is_invisible(spark, sf0001):
    root = T.new_run_dir(spark, "publish-test")
    state = T.read_state(spark, sf0001)
    T.publish_state(spark, state, root, "v1")
    # a version whose tables were written but whose manifest never was
    state.items.write.parquet(f"{root}/v2/master_items-partial")
    assert T.published_versions(spark, root) == ["v1"]
    assert T.read_published_state(spark, root).items.count() == state.items.count()


def test_payload_log_rerun_adds_nothing(spark, sf0001):
    first = Q.payload_log(spark, sf0001).count()
    again = Q.payload_log(spark, sf0001).count()
    assert first == again > 0


def test_item_sync_appends_failures_to_the_payload_log(spark, sf0001):
    from ordersync.plans import pipelines as pipes
    from ordersync.operators import replies as R
    PL.sync_items(spark, sf0001)
    log = spark.read.parquet(pipes.payload_log_path(spark, sf0001))
    failed = (R.latest_replies(T.read_responses(spark, sf0001), "item")
              .filter(~F.col("status").eqNullSafe(200)).count())
    assert log.filter(F.col("resource") == "item").count() >= failed
    # the payload log itself is unchanged by it: still one row per distinct reply
    assert Q.payload_log(spark, sf0001).count() == log.count()
    assert log.select("row_id").distinct().count() == log.count()
