"""Landed replies: deduplication and the newest reply per resource and key.

The same key is fetched many times, rows land twice and land late.  The
reply that counts for a ``(resource, key)`` is the one received last; ties
go to the higher status, then the greater body in binary order, with NULL
lowest.  That order is exactly Spark's ordering of the struct
``(received_at, status, body)``, so the winner is one ``max`` per key,
computed with a partial (map-side) aggregate: a hot key costs one row per
map partition in the shuffle, not one row per reply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.functions import norm_key

REPLY_COLUMNS = ["resource", "key", "status", "status_text", "body", "received_at"]


def with_key_norm(responses: DataFrame) -> DataFrame:
    """Add ``key_norm`` and drop rows without a resource or key."""
    return (responses.filter(F.col("resource").isNotNull() & F.col("key").isNotNull())
            .withColumn("key_norm", norm_key("key")))


def _winner_struct() -> F.Column:
    # Field order is the tie-break order; status_text and key only make the
    # choice deterministic among rows equal on the first three.
    return F.max(F.struct("received_at", "status", "body", "status_text", "key")).alias("w")


def latest_replies(responses: DataFrame, resource: str | None = None,
                   normalise: bool = True) -> DataFrame:
    """The reply that counts per resource and key.

    Columns: resource, key_norm, key, status, status_text, body, received_at.
    With ``normalise=False`` keys are compared exactly as landed.
    """
    df = responses
    if resource is not None:
        df = df.filter(F.col("resource") == resource)
    df = with_key_norm(df)
    if not normalise:
        df = df.withColumn("key_norm", F.col("key"))
    return (df.groupBy("resource", "key_norm").agg(_winner_struct())
            .select("resource", "key_norm", "w.key", "w.status", "w.status_text",
                    "w.body", "w.received_at"))


def latest_ok(responses: DataFrame, resource: str) -> DataFrame:
    """Latest replies of a resource whose status is 200."""
    return split_by_status(latest_replies(responses, resource))[0]


def split_by_status(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replies that proceed (status 200) and those that change nothing
    (any other status, including 201 and NULL)."""
    ok = F.col("status").eqNullSafe(200)
    return replies.filter(ok), replies.filter(~ok)


def distinct_replies(responses: DataFrame) -> DataFrame:
    """Rows identical in every column count once (for outputs that need the
    rows themselves; counts use :func:`fingerprint` instead)."""
    return responses.select(*REPLY_COLUMNS).dropDuplicates()


def fingerprint(*cols) -> F.Column:
    """A 128-bit fingerprint of the values (two seeded xxhash64 values over
    the columns and their NULL flags), so that distinct rows can be counted
    by shuffling 16 bytes instead of the rows and their bodies."""
    parts = [F.col(c).isNull() for c in cols] + [F.col(c) for c in cols]
    return F.struct(F.xxhash64(F.lit(17), *parts).alias("a"), F.xxhash64(F.lit(91), *parts).alias("b"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """Newest reply per resource and normalised key, with ``replies``, the
    number of distinct landed rows for that key.

    The winner is a partial (map-side) aggregate over the raw rows, so a hot
    key ships one row per map partition.  Distinct rows are counted on row
    fingerprints: the shuffle that deduplicates them spreads every key over
    all partitions and carries no bodies.
    """
    rows = with_key_norm(responses)
    winners = rows.groupBy("resource", "key_norm").agg(_winner_struct())
    counts = (rows.select("resource", "key_norm", fingerprint(*REPLY_COLUMNS).alias("fp"))
              .distinct().groupBy("resource", "key_norm").agg(F.count(F.lit(1)).alias("replies")))
    return (winners.join(counts, ["resource", "key_norm"])
            .select("resource", "key_norm", "w.key", "w.status", "w.status_text",
                    "w.body", "w.received_at", "replies"))


def failed_fetches(responses: DataFrame) -> DataFrame:
    """Keys whose latest reply failed (status other than 200, or NULL), with
    the number of distinct attempts, so they can be fetched again."""
    return (latest_responses(responses)
            .filter(~F.col("status").eqNullSafe(200))
            .select("resource", "key_norm", "status", "received_at",
                    F.col("replies").alias("attempts")))


def acknowledged_jobs(responses: DataFrame) -> DataFrame:
    """Jobs whose latest acknowledgement has status 200: only they become
    work orders.  A later failed acknowledgement removes a job."""
    return (latest_ok(responses, "job_ack")
            .select(F.col("key_norm").alias("job_no"),
                    F.col("received_at").alias("acknowledged_at")))
