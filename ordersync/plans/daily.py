"""The new-order sync as it ran day by day.

What each day's run could know - the newest reply of an order or item received
by the end of that day - is found for all days at once, with running maxima per
key.  So is the state that each run leaves to the next one
(:mod:`ordersync.plans.order_history`): the work doesn't grow with the number of
runs.  Every run is published as a state version, with its job messages and rejects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersync.config import SyncConfig
from ordersync.functions import member, norm_key, parse_body
from ordersync.operators import items as I
from ordersync.operators import jobs as J
from ordersync.operators import payloads as P
from ordersync.operators.replies import REPLY_COLUMNS, with_key_norm
from ordersync.plans import order_history as H
from ordersync.plans.pipelines import payload_log_path
from ordersync.sources import tables as T
from ordersync.sources.logs import payload_log_rows

CFG = SyncConfig()
_REPLY = ["received_at", "status", "body", "status_text", "key"]


def replies_as_of(wanted: DataFrame, responses: DataFrame, resource: str) -> DataFrame:
    """For each wanted (day, key_norm) the newest reply received by the end of the day.

    Each key's replies are first reduced to one per day.  A running maximum over
    its days then meets wanted days and reply days in one pass, so rows grow with
    the number of days, not with its square.  Days without any earlier reply are
    left out."""
    daily = (with_key_norm(responses.filter(F.col("resource") == resource))
             .groupBy("key_norm", F.to_date("received_at").alias("day")).agg(F.max(F.struct(*_REPLY)).alias("w"))
             .withColumn("wanted", F.lit(False)))
    asked = wanted.select("key_norm", "day", F.lit(None).cast(daily.schema["w"].dataType).alias("w"),
                          F.lit(True).alias("wanted")).distinct()
    # rows of one day are peers, so the day's own replies count
    so_far = (Window.partitionBy("key_norm").orderBy("day")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (daily.unionByName(asked).withColumn("w", F.max("w").over(so_far))
            .filter(F.col("wanted") & F.col("w").isNotNull())
            .select("day", F.lit(resource).alias("resource"), "key_norm", "w.*"))


def reported_orders(responses: DataFrame, documents: DataFrame, cfg: SyncConfig = CFG) -> DataFrame:
    """Order numbers per day of their report: day, number, and whether a header is stored already."""
    stored = documents.select(norm_key("number").alias("number"), F.lit(True).alias("stored")).distinct()
    rows = P.parse_order_report(responses).select(F.to_date("received_at").alias("day"), norm_key("reference").alias("number"))
    return (rows.filter(F.length("number") <= cfg.order_number_width).distinct().join(stored, "number", "left")
            .select("day", "number", F.coalesce("stored", F.lit(False)).alias("stored")))


def admissions(reported: DataFrame, responses: DataFrame, cfg: SyncConfig = CFG) -> DataFrame:
    """Orders that get a header: day of the first run that finds their newest
    reply successful, free of faults and with a line, and that reply."""
    asked = reported.filter(~F.col("stored")).select("day", F.col("number").alias("key_norm"))
    good = replies_as_of(asked, responses, "order").filter(F.col("status") == 200)
    checked = P.check_orders(good, cfg, ("day", "status", "status_text", "body"))
    usable = checked.filter(F.col("reason").isNull() & (F.coalesce(F.array_size("lines"), F.lit(0)) > 0))
    codes = F.transform("lines", lambda e: norm_key(P.member_text(e, "$.stock_code", cfg.line_parse_widths["stock_code"])))
    first = F.min(F.struct("day", *_REPLY, codes.alias("codes"))).alias("a")
    return usable.groupBy("number").agg(first).select("number", "a.*")


def run_inputs(admitted: DataFrame, responses: DataFrame) -> DataFrame:
    """The replies that each day's run applies: its admitted orders, and their items as known that day."""
    codes = admitted.select("day", F.explode("codes").alias("key_norm")).filter("key_norm IS NOT NULL").distinct()
    orders = admitted.select("day", F.lit("order").alias("resource"), *_REPLY)
    return orders.unionByName(replies_as_of(codes, responses, "item").drop("key_norm")).select("day", *REPLY_COLUMNS)


def job_messages(tables: dict, payloads: DataFrame, last_ids: dict, cfg: SyncConfig = CFG) -> DataFrame:
    """The job messages of each run's new orders, from their items as the run left them."""
    documents, lines = (tables[t].filter(F.col("id") > last_ids[t]).withColumnRenamed("since", "run").drop("until")
                        for t in ("doc_headers", "doc_lines"))
    used = lines.select(F.col("item_id").alias("id"), "run").distinct()
    held = (F.col("since") <= F.col("run")) & (F.col("until").isNull() | (F.col("run") < F.col("until")))
    items = tables["master_items"].join(used, "id").filter(held).drop("since", "until")
    candidates = J.job_candidates(T.State(items, documents.drop("run"), lines), cfg, ("run",))
    return J.build_job_messages(candidates, P.headers_of(payloads), cfg, ("run",))


def rejected(items: DataFrame, payloads: DataFrame, item_replies: DataFrame, cfg: SyncConfig = CFG) -> DataFrame:
    """What each run could not apply: order lines whose item it didn't know, and
    successful item replies without a usable item."""
    known = items.groupBy(norm_key("code").alias("code")).agg(F.min("since").alias("known_since"))
    lines = (payloads.select("number", "run", F.inline("staged")).withColumn("code", norm_key("stock_code"))
             .join(known, "code", "left").filter("known_since IS NULL OR known_since > run")
             .select(F.lit("order_line").alias("resource"), F.col("number").alias("key"), "position",
                     F.lit("unknown_item").alias("reason"), "run"))
    replies = item_replies.withColumn("si", member(parse_body("body"), "$.stockitem"))
    return lines.unionByName(I.item_rejects(I.item_verdicts(replies, cfg, ("run",)), ("run",)))


def publish_days(spark: SparkSession, root: str, days: list[dt.date], inputs: DataFrame, cfg: SyncConfig = CFG) -> None:
    """Publish one version per day after the newest one under ``root``.

    Each run starts from the state that the one before left and adds the orders and
    items in ``inputs`` of its day.  The rows of all runs are computed together."""
    newest = T.published_versions(spark, root)[-1]
    days = [d for d in days if d.isoformat() > newest]
    if not days:
        return
    state = T.read_published_state(spark, root, newest)
    last_ids = T.state_last_ids(state)
    run = F.array_position(F.array(*(F.lit(d) for d in days)), F.col("day")).cast("int") - 1
    replies = (with_key_norm(inputs.filter(F.col("day") >= F.lit(days[0]))).withColumn("run", run)
               .withColumn("at", F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY - INTERVAL 1 MICROSECOND")))
    item_replies = replies.filter("resource = 'item'")
    payloads = H.usable_orders(replies.filter("resource = 'order'"), cfg)
    tables, _ = H.run_history(state, payloads, item_replies, cfg)
    own = {"outbox": job_messages(tables, payloads, last_ids, cfg),
           "rejects": rejected(tables["master_items"], payloads, item_replies, cfg)}
    H.publish_runs(spark, root, [d.isoformat() for d in days], tables, last_ids, own)


def daily_sync_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the new-order sync once per day with reports, oldest first.

    A run syncs the numbers reported that day that have no header yet, if the
    newest order reply received by the end of the day can be staged and has a
    line.  Others wait until they are reported again.  Returns per day the
    numbers reported, stored before the run, admitted by it, and waiting.
    Runs already published under ``root`` are not repeated."""
    responses = T.read_responses(spark, data_dir)
    root = root or T.new_run_dir(spark, "daily_sync_runs")
    stored = T.read_state(spark, data_dir)
    reported = T.write_table(reported_orders(responses, stored.documents), f"{T.new_run_dir(spark, 'daily')}/reported")
    admitted = T.write_table(admissions(reported, responses), f"{T.new_run_dir(spark, 'daily')}/admitted")
    inputs = T.write_table(run_inputs(admitted, responses), f"{T.new_run_dir(spark, 'daily')}/inputs", ["day"])
    counts = (reported.join(admitted.select("number", F.col("day").alias("since")), "number", "left")
              .groupBy("day").agg(
                  F.count(F.lit(1)).alias("reported"),
                  F.count(F.when(F.col("stored") | (F.col("since") < F.col("day")), 1)).alias("stored"),
                  F.count(F.when(F.col("since") == F.col("day"), 1)).alias("admitted"))
              .withColumn("waiting", F.col("reported") - F.col("stored") - F.col("admitted")))
    days = sorted(counts.collect())

    used = responses.filter(F.col("resource").isin("report", "job_ack")).unionByName(
        inputs.filter("resource = 'order'").select(*REPLY_COLUMNS))
    T.append_distinct(payload_log_rows(used), payload_log_path(spark, data_dir))
    T.publish_state(spark, stored, root, "0000-stored")
    publish_days(spark, root, [row["day"] for row in days], inputs)
    return spark.createDataFrame(days, "day date, reported long, stored long, admitted long, waiting long")
