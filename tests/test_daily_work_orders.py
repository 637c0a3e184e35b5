"""Daily work-order runs, on made-up days and against one day at a time."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ordersync.functions import norm_key
from ordersync.operators import work_orders as W
from ordersync.plans import daily_work_orders as D
from ordersync.sources import tables as T
from tests import builders as B
from tests.test_work_order_stream import job, recipe

DAY = 24 * 60


def test_lines_follow_in_the_run_that_finds_the_recipe(spark):
    folder = tempfile.mkdtemp(prefix="ordersync-daily-")
    stored = B.state(spark, [B.item(1, "BED"), B.item(2, "COT"), B.item(3, "FOAM")], [B.header(9, "so9_1 ", "WORKORDER")],
                     [B.line(50, 9, 1, "0", 2, 0)])
    for name, df in stored.tables().items():
        df.write.parquet(f"{folder}/{name}.parquet")

    def reply(kind, key, body="{}", day=0, status=200):
        return B.reply(kind, key, body, status=status, minutes=day * DAY)

    rows = [reply("job_ack", n) for n in ("SO1_1", "SO2_1", "SO3_1", "SO4_1", "SO9_1")]
    rows += [reply("job", n, job(n, good, 2)) for n, good in
             (("SO1_1", "BED"), ("SO2_1", "COT"), ("SO4_1", "G" * 30), ("SO9_1", "BED"))]  # SO4_1 is too wide, SO9_1 stored
    rows += [
        reply("recipe", "BED", recipe(FOAM=1)), reply("recipe", "COT", "gone", status=404),
        reply("job_ack", "SO3_1", "busy", day=1, status=500), reply("job", "SO3_1", job("SO3_1", "BED", 1), day=1),
        reply("recipe", "COT", recipe(FOAM=3), day=2),
        reply("recipe", "BED", "gone", day=3, status=500), reply("job_ack", "SO3_1", day=3),  # a header without a recipe
        reply("job", "SO3_1", job("SO3_1", "COT", 1), day=4),  # now another finished good, whose recipe is there
        reply("order", "SO1", "{}", day=5),
    ]
    B.responses(spark, rows).write.parquet(f"{folder}/responses.parquet")
    root = T.new_run_dir(spark, "daily-test")
    got = [tuple(r)[1:] for r in D.daily_work_order_runs(spark, folder, root).orderBy("day").collect()]
    assert got == [(2, 1, 0, 1), (0, 0, 0, 1), (0, 1, 1, 0), (1, 0, 0, 1), (0, 1, 1, 0)]
    versions = T.published_versions(spark, root)
    assert len(versions) == 6
    state = T.read_published_state(spark, root)
    heads = {r["id"]: norm for r in state.documents.collect() if (norm := r["number"].strip().upper())}
    assert sorted(heads.values()) == ["SO1_1", "SO2_1", "SO3_1", "SO9_1"]
    lines = sorted((heads[r["document_id"]], r["line_number"], r["item_id"], int(r["qty"])) for r in state.lines.collect())
    assert lines == [("SO1_1", "0", 1, 2), ("SO1_1", "1", 3, 2), ("SO2_1", "0", 2, 2), ("SO2_1", "1", 3, 6),
                     ("SO3_1", "0", 2, 1), ("SO3_1", "1", 3, 3), ("SO9_1", "0", 1, 2)]
    assert sorted(r["id"] for r in state.lines.collect()) == list(range(50, 57))
    assert D.daily_work_order_runs(spark, folder, root).count() == 5 and T.published_versions(spark, root) == versions


def test_days_equal_one_day_at_a_time(spark, sf0001):
    responses, documents = T.read_responses(spark, sf0001), T.read_state(spark, sf0001).documents
    got = {r["key_norm"]: (r["header_day"], r["line_day"]) for r in D.work_order_days(responses, documents).collect()}
    known = {r[0] for r in documents.select(norm_key("number")).collect()}
    days = sorted({r["day"] for r in D.reply_days(responses, *D.SOURCES).collect()})
    for day in days[::6] + days[-1:]:
        seen = responses.filter(F.col("received_at") < F.lit(dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)))
        jobs = W.header_jobs(seen).filter(~W.too_wide())
        now = {r[0] for r in jobs.select("key_norm").collect()} - known
        complete = {r[0] for r in W.with_recipe(jobs, seen).select("key_norm").collect()} - known
        assert now <= {n for n, (head, _) in got.items() if head <= day}
        assert complete <= {n for n, (_, line) in got.items() if line and line <= day}
        assert {n for n, (head, _) in got.items() if head == day} <= now
        assert {n for n, (_, line) in got.items() if line == day} <= complete
    assert got
