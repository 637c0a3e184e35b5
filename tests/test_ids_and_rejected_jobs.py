"""Ids that stay unique after deletes, rejected jobs, and recipes that land
after their job.  All rows are made up for the tests."""

from pyspark.sql import functions as F

from ordersync.plans import pipelines as PL
from ordersync.plans import sync as S
from ordersync.sources import tables as T
from ordersync.sources.schemas import JOB_MESSAGES
from tests import builders as B
from tests.test_work_order_stream import job, recipe


def test_the_id_of_a_deleted_line_is_not_given_out_again(spark):
    stored = B.state(spark, [B.item(1, "A")], [B.header(5, "SO1")], [B.line(100, 5, 1, "1", 1, 0), B.line(101, 5, 1, "2", 1, 0)])
    root = T.new_run_dir(spark, "ids-test")
    T.publish_state(spark, stored, root, "v1")
    for n, numbers in enumerate([[1], [1, 3], [1], [1, 4]]):  # line 2 goes, 3 comes, 3 goes, 4 comes
        order = B.order_body([B.order_line(i, "A", 1) for i in numbers])
        result = S.sync_sales_orders(T.read_published_state(spark, root), B.responses(spark, [B.reply("order", "SO1", order)]))
        T.publish_state(spark, result.state, root, f"v{n + 2}")
    got = {r["line_number"]: r["id"] for r in T.read_published_state(spark, root).lines.collect()}
    assert got == {"1": 100, "4": 103}


def test_a_rejected_job_changes_nothing(spark):
    wide = "G" * 30
    rows = [B.reply(kind, key, job(key, code, 2)) for key, code in (("SO1_1", wide), ("SO2_1", "BED")) for kind in ("job_ack", "job")]
    rows += [B.reply("recipe", wide, recipe(FOAM=1)), B.reply("recipe", "BED", recipe(FOAM=1))]
    stored = B.state(spark, [B.item(1, "BED"), B.item(2, "FOAM"), B.item(3, wide)], [], [])
    got = S.sync_work_orders(stored, B.responses(spark, rows))
    assert [r["number"] for r in got.state.documents.collect()] == ["SO2_1"]
    assert got.state.lines.count() == 2
    assert [(r["key"], r["reason"]) for r in got.rejects.collect()] == [("SO1_1", "too_wide")]


def test_lines_follow_when_the_recipe_lands_after_the_header(spark):
    stored = B.state(spark, [B.item(1, "BED"), B.item(2, "FOAM")], [], [])
    sent = spark.createDataFrame([("so1_1 ", "WH02", "BED", 2, B.at(0))], JOB_MESSAGES)
    rows = [B.reply("job_ack", "SO1_1", "{}"), B.reply("job", "SO1_1", job("SO1_1", "BED", 2))]
    first = T.new_run_dir(spark, "late-recipe-test")
    PL.run_new_orders(stored, B.responses(spark, rows), PL.DEFAULT_NOW, PL.CFG, first, sent)
    state = T.read_published_state(spark, first)
    assert (state.documents.count(), state.lines.count()) == (1, 0)
    rows.append(B.reply("recipe", "BED", recipe(FOAM=3), minutes=60))
    for _ in range(2):  # the second run finds the work order complete
        root = T.new_run_dir(spark, "late-recipe-test")
        PL.run_new_orders(state, B.responses(spark, rows), PL.DEFAULT_NOW, PL.CFG, root, sent)
        state = T.read_published_state(spark, root)
        got = state.lines.select("line_number", F.col("qty").cast("int")).collect()
        assert sorted(map(tuple, got)) == [("0", 2), ("1", 6)]
    assert state.documents.count() == 1
