"""Rows of the append-only payload log.

The log keeps every report, order and acknowledgement reply, and every
failed item, job and recipe reply, with a comment naming the step.  Each row
carries ``row_id``, a hash of the reply it came from, so appending the same
replies again adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.functions import ts_lit
from ordersync.operators.replies import REPLY_COLUMNS
from ordersync.sources.tables import row_id

# Log comment per resource: the step that received the reply.
LOG_COMMENTS = {
    "report": "open-order report received",
    "order": "sales order received",
    "job_ack": "job message acknowledgement received",
    "item": "item fetch failed",
    "job": "job fetch failed",
    "recipe": "recipe fetch failed",
}
ALWAYS_LOGGED = ("report", "order", "job_ack")
LOGGED_ON_FAILURE = ("item", "job", "recipe")


def comment_for(resource) -> F.Column:
    out = None
    for r, text in LOG_COMMENTS.items():
        out = F.when(resource == r, F.lit(text)) if out is None else out.when(resource == r, F.lit(text))
    return out


def payload_log_rows(responses: DataFrame) -> DataFrame:
    """Log rows for landed replies: logged_at, json, comment, resource, key, row_id.
    Identical replies have one row_id and give one row."""
    keep = (F.col("resource").isin(*ALWAYS_LOGGED)
            | (F.col("resource").isin(*LOGGED_ON_FAILURE) & ~F.col("status").eqNullSafe(200)))
    return responses.filter(keep).select(
        F.col("received_at").alias("logged_at"), F.col("body").alias("json"),
        comment_for(F.col("resource")).alias("comment"), "resource", "key",
        row_id(*REPLY_COLUMNS).alias("row_id")).dropDuplicates(["row_id"])


def outbox_log_rows(outbox: DataFrame, now: dt.datetime) -> DataFrame:
    """Log rows for job messages about to be sent."""
    return outbox.select(
        ts_lit(now).alias("logged_at"), F.col("body").alias("json"),
        F.lit("job message to send").alias("comment"), F.lit("job_put").alias("resource"),
        "key", row_id(ts_lit(now), "key", "body").alias("row_id"))
