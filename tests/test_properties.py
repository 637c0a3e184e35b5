"""Property checks against brute-force Python on random small inputs (all
rows made up for the tests): latest-reply selection with ties and NULLs,
and the split group rank."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordersync.operators import replies as R
from ordersync.operators.relational import group_rank
from ordersync.sources import schemas as S

BASE = dt.datetime(2025, 1, 1)

reply_rows = st.lists(st.tuples(
    st.sampled_from(["item", "order"]),
    st.sampled_from(["a1", "A1", "a1 ", "B2", "b2  "]),
    st.sampled_from([200, 404, 500, None]),
    st.sampled_from(["OK", None]),
    st.sampled_from(["{}", "x", "y", None]),
    st.integers(0, 3).map(lambda m: BASE + dt.timedelta(minutes=m))), min_size=1, max_size=25)


def _order_key(row):
    # received_at, then status, body, status_text, key; NULL lowest
    _, key, status, text, body, at = row
    return (at, status is not None, status or 0, body is not None, body or "",
            text is not None, text or "", key)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reply_rows)
def test_latest_reply_matches_brute_force(spark, rows):
    got = {(r["resource"], r["key_norm"]): (r["key"], r["status"], r["body"], r["received_at"], r["replies"])
           for r in R.latest_responses(spark.createDataFrame(rows, S.RESPONSES)).collect()}
    groups = {}
    for row in set(rows):
        groups.setdefault((row[0], row[1].rstrip(" ").upper()), []).append(row)
    want = {}
    for k, rs in groups.items():
        w = max(rs, key=_order_key)
        want[k] = (w[1], w[2], w[4], w[5], len(rs))
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.tuples(st.sampled_from(["HOT", "HOT", "HOT", "x", "y"]), st.integers(0, 10_000)),
                     min_size=1, max_size=60, unique=True),
       parts=st.integers(1, 6))
def test_group_rank_matches_window(spark, keys, parts):
    df = spark.createDataFrame(keys, "g string, o int").repartition(parts)
    got = {(r["g"], r["o"]): r["rank"] for r in group_rank(df, ["g"], ["o"]).collect()}
    want = {(r["g"], r["o"]): r["rn"] for r in df.withColumn(
        "rn", F.row_number().over(Window.partitionBy("g").orderBy("o"))).collect()}
    assert got == want
