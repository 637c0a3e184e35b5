"""The chain of daily sync runs, on made-up days and against one day at a time."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ordersync.functions import norm_key
from ordersync.operators import payloads as P
from ordersync.operators.replies import latest_replies
from ordersync.plans import daily as D
from ordersync.sources import tables as T
from tests import builders as B

DAY = 24 * 60


def report(poll, *numbers, day=0):
    return B.reply("report", poll, {"rows": [{"reference": n} for n in numbers]}, minutes=day * DAY)


def order(number, *codes, status=200, day=0, minutes=0):
    lines = [B.order_line(i + 1, code, 2) for i, code in enumerate(codes)]
    return B.reply("order", number, B.order_body(lines), status=status, minutes=day * DAY + minutes)


def test_three_days(spark):
    folder = tempfile.mkdtemp(prefix="ordersync-daily-")
    stored = B.state(spark, [B.item(1, "A", "MATT")], [B.header(9, "so4 ")], [B.line(50, 9, 1, "1", 2, 0)])
    for name, df in stored.tables().items():
        df.write.parquet(f"{folder}/{name}.parquet")
    rows = [
        report("p1", "SO1", "so1 ", "SO2", "SO3", "SO4", "SO5"),
        order("SO1", "A", "N", minutes=600),  # later than the report, but the same day
        order("SO2", "A", status=500), order("SO5"),  # SO5 has no line
        B.reply("item", "N", B.stock_item("N", measure="KG"), minutes=5), B.reply("item", "N", B.stock_item("N", measure="M"), minutes=DAY),
        report("p2", "SO1", "SO3", day=1), order("SO2", "A", day=1), order("SO1", "A", day=1),  # SO2 is not reported this day
        report("p3", "SO2", "SO3", "SO6", day=2), order("SO6", "A", day=3),  # SO6 lands too late
    ]
    B.responses(spark, rows).write.parquet(f"{folder}/responses.parquet")
    root = T.new_run_dir(spark, "daily-test")
    got = [tuple(r)[1:] for r in D.daily_sync_runs(spark, folder, root).orderBy("day").collect()]
    assert got == [(5, 1, 1, 3), (2, 1, 0, 1), (3, 0, 1, 2)]
    versions = T.published_versions(spark, root)
    assert len(versions) == 4
    state = T.read_published_state(spark, root)
    heads = {r["id"]: r["number"].strip().upper() for r in state.documents.collect()}
    assert sorted(heads.values()) == ["SO1", "SO2", "SO4"]
    codes = {r["id"]: (r["code"], r["uom"]) for r in state.items.collect()}
    assert set(codes.values()) == {("A", "EA"), ("N", "KG")}  # the item as known on the first day
    lines = {(heads[r["document_id"]], r["line_number"], codes[r["item_id"]][0]) for r in state.lines.collect()}
    assert lines == {("SO4", "1", "A"), ("SO1", "1", "A"), ("SO1", "2", "N"), ("SO2", "1", "A")}
    assert sorted(r["id"] for r in state.lines.collect()) == [50, 51, 52, 53]
    earlier = T.read_published_state(spark, root, versions[1])
    assert (earlier.documents.count(), earlier.lines.count()) == (2, 3)
    again = D.daily_sync_runs(spark, folder, root)  # nothing is run twice
    assert again.count() == 3 and T.published_versions(spark, root) == versions


def test_admissions_equal_one_day_at_a_time(spark, sf001):
    responses, documents = T.read_responses(spark, sf001), T.read_state(spark, sf001).documents
    reported = D.reported_orders(responses, documents).cache()
    got = {r["number"]: r["day"] for r in D.admissions(reported, responses).collect()}
    known = {r[0] for r in documents.select(norm_key("number")).collect()}
    by_day = {}
    for r in reported.collect():
        by_day.setdefault(r["day"], set()).add(r["number"])
    want = {}
    for day in sorted(by_day)[::4] + sorted(by_day)[-1:]:  # some days, each from its own replies
        seen = responses.filter(F.col("received_at") < F.lit(dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)))
        fine = P.order_replies(seen).filter(F.col("reason").isNull() & (F.array_size("lines") > 0))
        want[day] = {r["number"] for r in fine.select("number").collect()} & by_day[day] - known
    for day, numbers in want.items():
        assert numbers == {n for n, since in got.items() if since <= day and n in by_day[day]}
    newest = latest_replies(responses, "order").count()
    assert got and len(got) <= newest


def test_more_days_need_no_more_jobs(spark):
    def jobs(days):
        folder = tempfile.mkdtemp(prefix="ordersync-daily-")
        for name, df in B.state(spark, [B.item(1, "A", "MATT")], [B.header(9, "SO0")], [B.line(50, 9, 1, "1", 2, 0)]).tables().items():
            df.write.parquet(f"{folder}/{name}.parquet")
        rows = [r for d in range(days) for r in (report(f"p{d}", f"SO{d + 1}", day=d), order(f"SO{d + 1}", "A", "X", day=d))]
        B.responses(spark, rows).write.parquet(f"{folder}/responses.parquet")
        spark.sparkContext.setJobGroup(f"{days} days", "daily runs")
        root = T.new_run_dir(spark, "daily-test")
        assert [r["admitted"] for r in D.daily_sync_runs(spark, folder, root).collect()] == [1] * days
        last = T.read_version(spark, root)
        assert [r["key"] for r in last["outbox"].collect()] == [f"SO{days}_1"]
        assert [tuple(r)[:4] for r in last["rejects"].collect()] == [("order_line", f"SO{days}", 1, "unknown_item")]
        assert last["doc_lines"].count() == days + 1
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{days} days"))

    try:
        assert jobs(9) < jobs(2) + 40
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
