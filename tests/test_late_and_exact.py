"""Replies that land late, times that differ by a microsecond, bodies with
text after the JSON value, and published versions.  All rows are made up."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ordersync.operators import jobs as J
from ordersync.operators import payloads as P
from ordersync.operators import work_orders as W
from ordersync.plans import pipelines as PL
from ordersync.sources import tables as T
from ordersync.sources.logs import payload_log_rows
from ordersync.streaming import streams as ST
from tests import builders as B


def job(number, code, quantity):
    return {"job": {"job_no": number, "job_description": code, "active": "true", "warehouse_code": "WH02",
                    "stock_code": code, "quantity": quantity}}


def recipe(component, required, yield_=1):
    return {"stock_recipe": {"recipe_yield": yield_,
                             "recipe_lines": [{"stock_code": component, "quantity_required": required}]}}


def test_work_orders_from_replies_that_land_after_their_order(spark):
    folder = tempfile.mkdtemp(prefix="ordersync-late-")
    stored = B.state(spark, [B.item(1, "BED", "MATT"), B.item(2, "FOAM", "RAW")], [], [])
    for name, df in stored.tables().items():
        df.write.parquet(f"{folder}/{name}.parquet")
    landings = [
        [B.reply("report", "p1", {"rows": [{"reference": "SO1"}]}), B.reply("order", "SO1", B.order_body([B.order_line(1, "BED", 2)])),
         B.reply("item", "BED", B.stock_item("BED", "MATT"))],
        [B.reply("recipe", "BED", recipe("FOAM", 3), minutes=1), B.reply("job_ack", "SO1_1", job("SO1_1", "BED", 2), minutes=1)],
        [B.reply("job", "SO1_1", job("SO1_1", "BED", 2), minutes=2)],
    ]
    root = tempfile.mkdtemp(prefix="ordersync-late-root-")
    for rows in landings:
        B.responses(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/responses.parquet")
        ST.stream_sync(spark, folder, root=root)
    late = ST.read_latest_version(spark, root)
    at_once = tempfile.mkdtemp(prefix="ordersync-once-root-")
    ST.stream_sync(spark, folder, root=at_once)
    once = ST.read_latest_version(spark, at_once)

    def lines(state):
        heads = state["doc_headers"].select(F.col("id").alias("document_id"), "number", F.col("type").alias("kind"))
        rows = state["doc_lines"].join(heads, "document_id").select("number", "kind", "line_number", "item_id", "qty", "type")
        return sorted(map(str, rows.collect()))

    assert lines(late) == lines(once)
    assert late["doc_headers"].where("type = 'WORKORDER'").count() == 1
    assert late["doc_lines"].where("type in ('INPUT', 'OUTPUT')").count() == 2


def test_replies_one_microsecond_apart_are_two(spark):
    first = B.reply("order", "SO1", None, status=500)
    rows = B.responses(spark, [first, (*first[:5], first[5] + dt.timedelta(microseconds=1)), first])
    log = payload_log_rows(rows.distinct())
    assert log.select("row_id").distinct().count() == 2


def test_text_after_a_json_value_is_no_json(spark):
    good = B.order_body([B.order_line(1, "BED", 2)])
    import json
    text = json.dumps(good)
    bad = [text + " junk", text + text, text + ",1", '1,"end"],[2', "", text[:-1]]
    rows = [B.reply("order", f"SO{i}", x) for i, x in enumerate([text, f" {text} ", *bad])]
    found = {r["number"]: r["reason"] for r in P.order_replies(B.responses(spark, rows)).collect()}
    assert found == {"SO0": None, "SO1": None, **{f"SO{i + 2}": "not_json" for i in range(len(bad))}}


def test_one_extreme_recipe_leaves_other_jobs_alone(spark):
    rows = [B.reply("job_ack", "A_1", job("A_1", "BED", 2)), B.reply("job", "A_1", job("A_1", "BED", 2)),
            B.reply("recipe", "BED", recipe("FOAM", 3)),
            B.reply("job_ack", "B_1", job("B_1", "BIG", 99999999999999)), B.reply("job", "B_1", job("B_1", "BIG", 99999999999999)),
            B.reply("recipe", "BIG", recipe("FOAM", 9999999999999999, 0.001))]
    got = {r["job_no"]: r["required"] for r in J.component_requirements(B.responses(spark, rows)).collect()}
    assert float(got["A_1"]) == 6 and got.get("B_1") is None


def test_versions_of_a_source_follow_one_another(spark, sf0001):
    root = PL.state_path(spark, sf0001)
    PL.publish_state(spark, sf0001)
    first = T.published_versions(spark, root)
    T.read_state(spark, sf0001).items.write.parquet(f"{root}/v999998/master_items-stopped")  # a write that stopped
    assert T.published_versions(spark, root) == first
    PL.publish_state(spark, sf0001)
    assert T.published_versions(spark, root) == [*first, "v999999"]


def test_every_reason_to_drop_a_part_of_a_work_order(spark):
    wide = "W" * 31
    jobs = {"A_1": job("A_1", "BED", 2), "B_1": job("X_9", "BED", 2), wide: job(wide, "BED", 2), "C_1": job("C_1", "GONE", 2),
            "D_1": job("D_1", "FLAT", 2), "E_1": job("E_1", "NONE", 2)}
    rows = [B.reply(kind, key, body) for key, body in jobs.items() for kind in ("job_ack", "job")]
    rows += [B.reply("job", "F_1", job("X_9", "BED", 2)), B.reply("recipe", "BED", recipe("mystery ", 3)),
             B.reply("recipe", "GONE", recipe("FOAM", 3)), B.reply("recipe", "FLAT", recipe("mystery", 3, 0))]
    items = B.state(spark, [B.item(1, "bed"), B.item(2, "FOAM "), B.item(3, "FLAT")], [], []).items
    got = {tuple(r) for r in W.work_order_rejects(B.responses(spark, rows), items).collect()}
    assert got == {("A_1", "unknown_component", "MYSTERY"), ("B_1", "number_mismatch", None), (wide, "too_wide", None),
                   ("C_1", "unknown_good", "GONE"), ("D_1", "bad_yield", None)}
