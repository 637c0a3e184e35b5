"""The work-order sync as it ran day by day.

A job becomes a work order once it is acknowledged and its job reply has landed;
its lines follow once the recipe of its finished good is there, which may be days
later.  The day of each step is found for all jobs at once from what was known at
the end of each day, and so are the rows that each run adds.  Each run publishes
the newest state version with its own new headers and lines.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersync.config import SyncConfig
from ordersync.functions import line_number_int, norm_key
from ordersync.operators import jobs as J
from ordersync.operators import payloads as P
from ordersync.operators import work_orders as W
from ordersync.operators.relational import assign_ids
from ordersync.operators.replies import REPLY_COLUMNS, with_key_norm
from ordersync.plans import sync as S
from ordersync.plans.daily import replies_as_of
from ordersync.plans.pipelines import payload_log_path
from ordersync.sources import tables as T
from ordersync.sources.logs import payload_log_rows

CFG = SyncConfig()
SOURCES = ("job_ack", "job", "recipe")


def reply_days(responses: DataFrame, *resources: str) -> DataFrame:
    """Each key's days with a reply: key_norm, day."""
    rows = with_key_norm(responses.filter(F.col("resource").isin(*resources)))
    return rows.select("key_norm", F.to_date("received_at").alias("day")).filter("day IS NOT NULL").distinct()


def good_spans(responses: DataFrame, documents: DataFrame, cfg: SyncConfig = CFG) -> DataFrame:
    """When a job without a stored header could be synced: key_norm, first day, the
    day on which newer replies count (NULL: never), and its finished good."""
    stored = documents.select(norm_key("number").alias("key_norm"))
    next_day = F.lead("day").over(Window.partitionBy("key_norm").orderBy("day"))
    days = reply_days(responses, "job_ack", "job").join(stored, "key_norm", "left_anti").withColumn("until", next_day)
    acked = replies_as_of(days, responses, "job_ack").filter("status = 200").select("key_norm", "day")
    replies = replies_as_of(days, responses, "job").filter("status = 200").join(acked, ["key_norm", "day"], "left_semi")
    jobs = (P.job_rows(replies, cfg, ("day",)).filter(~W.too_wide(cfg))
            .filter(norm_key("job_no") == F.col("key_norm")))
    return (jobs.select("key_norm", "day", norm_key("stock_code").alias("good"))
            .join(days, ["key_norm", "day"]).select("key_norm", "day", "until", "good"))


def recipe_days(wanted: DataFrame, responses: DataFrame) -> DataFrame:
    """For each wanted (good, day) the first day from then on whose newest recipe reply is successful."""
    daily = (with_key_norm(responses.filter(F.col("resource") == "recipe"))
             .groupBy(F.col("key_norm").alias("good"), F.to_date("received_at").alias("day"))
             .agg(F.max(F.struct("received_at", "status")).alias("newest")).withColumn("wanted", F.lit(False)))
    asked = (wanted.select("good", "day").filter("good IS NOT NULL").distinct()
             .select("good", "day", F.lit(None).cast(daily.schema["newest"].dataType).alias("newest"), F.lit(True).alias("wanted")))
    days = Window.partitionBy("good").orderBy("day")
    so_far = F.max("newest").over(days.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    later = F.min(F.when(F.col("newest.status") == 200, F.col("day"))).over(
        days.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return (daily.unionByName(asked).select("good", "day", "wanted", so_far.alias("now"), later.alias("later"))
            .filter("wanted").select("good", "day", F.when(F.col("now.status") == 200, F.col("day"))
                                     .otherwise(F.col("later")).alias("ready")))


def work_order_days(responses: DataFrame, documents: DataFrame, cfg: SyncConfig = CFG) -> DataFrame:
    """The run that writes each job's header and the one that writes its lines
    (NULL: none yet): key_norm, header_day, line_day, and the finished good then."""
    spans = good_spans(responses, documents, cfg)
    ready = spans.join(recipe_days(spans, responses), ["good", "day"], "left")
    in_time = F.col("until").isNull() | (F.col("ready") < F.col("until"))
    lines = F.min(F.when(F.col("ready").isNotNull() & in_time, F.struct("ready", "good")))
    return (ready.groupBy("key_norm").agg(F.min("day").alias("header_day"), lines.alias("l"))
            .select("key_norm", "header_day", F.col("l.ready").alias("line_day"), F.col("l.good").alias("good")))


def run_inputs(jobs: DataFrame, responses: DataFrame) -> DataFrame:
    """The replies that each day's run applies, as known that day."""
    steps = jobs.select("key_norm", F.explode(F.array_distinct(F.array("header_day", "line_day"))).alias("day")).filter("day IS NOT NULL")
    goods = jobs.filter("line_day IS NOT NULL").select(F.col("good").alias("key_norm"), F.col("line_day").alias("day")).distinct()
    return (replies_as_of(steps, responses, "job_ack").unionByName(replies_as_of(steps, responses, "job"))
            .unionByName(replies_as_of(goods, responses, "recipe")).select("day", *REPLY_COLUMNS))


def new_rows(state: T.State, jobs: DataFrame, inputs: DataFrame, cfg: SyncConfig = CFG) -> tuple[DataFrame, DataFrame]:
    """Headers and lines that the runs add to ``state``, each with the day of its run.

    Ids rise from run to run, as if the runs had followed one another."""
    spark = inputs.sparkSession
    now = F.expr("cast(day AS timestamp_ntz) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND")
    empty = T.State(state.items, spark.createDataFrame([], state.documents.schema), spark.createDataFrame([], state.lines.schema))

    def replies(resource: str) -> DataFrame:
        return with_key_norm(inputs.filter(F.col("resource") == resource))

    known = P.job_rows(replies("job"), cfg, ("day",))
    first = jobs.select("key_norm", F.col("header_day").alias("day"))
    headers = W.upsert_work_order_headers(known.join(first, ["key_norm", "day"], "left_semi"), empty.documents, cfg=cfg).drop("id")
    headers = headers.join(first, norm_key("number") == F.col("key_norm")).drop("key_norm")
    headers = S.materialize(assign_ids(headers, ["day", "number"], state.last_id("doc_headers")))

    then = jobs.select("key_norm", F.col("line_day").alias("day")).filter("day IS NOT NULL")
    complete = known.join(then, ["key_norm", "day"], "left_semi")
    components = P.explode_recipes(inputs, cfg, P.recipe_rows(replies("recipe"), ("day",)), ("day",))
    outputs = W.insert_output_line(complete, empty, cfg=cfg)
    parts = W.insert_component_lines(J.scale_recipes(complete, components, ("day",)), empty, outputs, cfg=cfg)
    heads = (state.documents.select("id", "number").unionByName(headers.select("id", "number"))
             .groupBy(norm_key("number").alias("number")).agg(F.min("id").alias("document_id")))
    lines = (outputs.unionByName(parts.drop("position"), allowMissingColumns=True).join(heads, "number")
             .join(then.withColumnRenamed("key_norm", "number"), "number")
             .withColumn("audit_date", now).withColumn("_ln", line_number_int("line_number")))
    lines = assign_ids(lines, ["day", "document_id", "_ln", "item_id"], state.last_id("doc_lines"))
    days = lines.select("id", "day")
    return headers.select(*state.documents.columns, "day"), S.work_order_lines(lines, cfg).join(days, "id").select(*state.lines.columns, "day")


def publish_runs(spark: SparkSession, root: str, days: list[dt.date], jobs: DataFrame, inputs: DataFrame,
                 cfg: SyncConfig = CFG) -> None:
    """Publish one version per day after the newest one under ``root``.

    The rows of all runs are computed together and laid out by day.  A version
    lists the folders of the one before it and those of its own day."""
    newest = T.published_versions(spark, root)[-1]
    days = [d for d in days if d.isoformat() > newest]
    if not days:
        return
    state = T.read_published_state(spark, root, newest)
    paths = T.version_paths(spark, f"{root}/{newest}")
    last_ids = T.state_last_ids(state)
    later = lambda c: F.when(F.col(c) >= F.lit(days[0]), F.col(c)).alias(c)
    left = jobs.select("key_norm", later("header_day"), later("line_day"))
    folder, added = f"{root}/rows-{uuid.uuid4().hex[:8]}", {}
    for table, rows in zip(("doc_headers", "doc_lines"), new_rows(state, left, inputs, cfg)):
        written = T.write_table(rows, f"{folder}/{table}", ["day"])
        for day, last in written.groupBy("day").agg(F.max("id")).collect():
            added[table, day] = last
    for day in days:
        for table in ("doc_headers", "doc_lines"):
            if (table, day) in added:
                paths[table] = [*paths[table], f"{folder}/{table}/day={day.isoformat()}"]
                last_ids[table] = added[table, day]
        T.publish_tables(spark, {}, root, day.isoformat(), last_ids, paths)


def daily_work_order_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the work-order sync once per day with acknowledgements, jobs or recipes, oldest first.

    A job without a stored header gets one in the first run that finds it
    acknowledged with a usable job reply, and its lines in the first that also
    finds a successful recipe reply.  Returns per day the headers written, the
    jobs whose lines were written, those of them with a header from an earlier
    run, and the jobs that still wait for lines.  Runs already published under
    ``root`` are not repeated."""
    responses = T.read_responses(spark, data_dir)
    root = root or T.new_run_dir(spark, "daily_work_order_runs")
    work = T.new_run_dir(spark, "daily_work_orders")
    stored = T.read_state(spark, data_dir)
    jobs = T.write_table(work_order_days(responses, stored.documents), f"{work}/jobs")
    inputs = T.write_table(run_inputs(jobs, responses), f"{work}/inputs", ["day"])
    one, none = F.lit(1), F.lit(0)
    steps = (jobs.select(F.col("header_day").alias("day"), one.alias("headers"), none.alias("completed"), none.alias("late"))
             .unionByName(jobs.select(F.col("line_day").alias("day"), none.alias("headers"), one.alias("completed"),
                                      (F.col("line_day") > F.col("header_day")).cast("int").alias("late"))))
    counts = (reply_days(responses, *SOURCES).select("day").distinct().join(steps, "day", "left").groupBy("day")
              .agg(*(F.coalesce(F.sum(c), none).alias(c) for c in ("headers", "completed", "late"))))
    T.append_distinct(payload_log_rows(responses.filter(F.col("resource").isin(*SOURCES))), payload_log_path(spark, data_dir))
    rows, waiting = [], 0
    for day, headers, completed, late in sorted(counts.collect()):
        waiting += headers - completed
        rows.append((day, headers, completed, late, waiting))
    T.publish_state(spark, stored, root, "0000-stored")
    publish_runs(spark, root, [r[0] for r in rows], jobs, inputs)
    return spark.createDataFrame(rows, "day date, headers long, completed long, late long, waiting long")
