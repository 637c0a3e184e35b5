"""Alarms for jobs that the ERP hasn't accepted within an hour of the first message.

Messages and acknowledgements are two streams with one state: how often a job was
sent, accepted or refused at each time.  A batch judges the jobs that it touches anew,
from all that has landed about them, so rows may come late and in any order.  An
acknowledgement that lands late withdraws the alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.functions import norm_key
from ordersync.sources import tables as T
from ordersync.sources.schemas import JOB_MESSAGES
from ordersync.streaming import streams as st

EVENT = ["job_no", "kind", "at"]
EVENTS = "job_no string, kind string, at timestamp_ntz, n long, batch long"
ALARMS = "job_no string, first_sent_at timestamp_ntz, refusals long, accepted_at timestamp_ntz, raised boolean, batch long"


def job_events(replies: DataFrame, messages: DataFrame) -> DataFrame:
    """How often each job was sent, accepted or refused at each time; repeated replies count once."""
    kind = F.when(F.col("status").eqNullSafe(200), "accepted").otherwise("refused")
    answers = st._once(replies.filter("resource = 'job_ack'")).select(
        F.col("key_norm").alias("job_no"), kind.alias("kind"), F.col("received_at").alias("at"))
    sent = messages.select(norm_key("job_no").alias("job_no"), F.lit("sent").alias("kind"), F.col("sent_at").alias("at"))
    return answers.unionByName(sent.filter("job_no IS NOT NULL")).groupBy(*EVENT).agg(F.count(F.lit(1)).alias("n"))


def judge(events: DataFrame) -> DataFrame:
    """Each job that was sent, and whether it needs an alarm (``raised``).

    A job's hour runs from its first message, both ends included."""
    first = events.filter("kind = 'sent'").groupBy("job_no").agg(F.min("at").alias("first_sent_at"))
    answers = first.join(events.filter("kind <> 'sent'"), "job_no", "left")
    end = F.col("first_sent_at") + F.expr("INTERVAL 1 HOUR")
    in_time, accepted = F.col("at").between(F.col("first_sent_at"), end), F.col("kind") == "accepted"
    return answers.groupBy("job_no", "first_sent_at").agg(
        F.coalesce(F.sum(F.when(in_time & ~accepted, F.col("n"))), F.lit(0)).cast("long").alias("refusals"),
        F.min(F.when(accepted & (F.col("at") > end), F.col("at"))).alias("accepted_at"),
        (~F.coalesce(F.max(in_time & accepted), F.lit(False))).alias("raised"))


def stream_unaccepted_jobs(spark: SparkSession, data_dir: str, max_files: int | None = None, root: str | None = None) -> DataFrame:
    """Raise an alarm for each job without an acceptance in its hour, as messages and replies land.

    Returns the alarms that stand: job_no, first_sent_at, the refusals within the hour, and
    when the job was accepted after it, if ever."""
    source = T.table_path(data_dir, "responses")
    root = root or st.stream_root(spark, "unaccepted_jobs", source)
    messages = st.response_stream(spark, T.table_path(data_dir, "job_messages"), max_files, JOB_MESSAGES)

    def handler(changes: DataFrame, bid: int) -> dict:
        known = st.read_all(spark, root, "changes", EVENTS).join(changes.select("job_no").distinct(), "job_no", "left_semi")
        events = st.newest_rows(known.unionByName(changes), EVENT)
        return {"changes": changes, "alarms": judge(events).withColumn("batch", F.lit(bid).cast("long"))}

    st.run_keyed_stream(spark, source, root, lambda replies: job_events(replies, messages), handler, max_files)
    alarms = st.newest_rows(st.read_all(spark, root, "alarms", ALARMS), ["job_no"])
    return alarms.filter("raised").select("job_no", "first_sent_at", "refusals", "accepted_at")
