"""The profile of reply bodies, on made-up bodies and against Spark's own JSON type."""

from pyspark.sql import functions as F

from ordersync.functions import parse_body
from ordersync.operators.replies import distinct_replies
from ordersync.operators.structure import reply_structure
from ordersync.plans import queries as q
from ordersync.sources import tables as T
from tests import builders as B
from tests.helpers import diff, rows_of_spark


def test_made_up_bodies(spark):
    bodies = ['{"a": [1, 2.5, "3", {"B": null}], "a b": true}', ' {"a":[9]}', "[]", '{"a": 1, "a": 2}', '{"a": NaN}', "{} x", "", None,
              '{"\\u0061": ' + "9" * 5000 + "}", "[" * 100_000]
    rows = [B.reply("job", "J", body, minutes=i) for i, body in enumerate(bodies)]
    rows += [rows[0], B.reply("job", "J", '{"z": 1}', status=500)]
    got = {tuple(r)[1:] for r in reply_structure(B.responses(spark, rows)).collect()}
    assert got == {
        ("$", "object", 3, 3, B.at(0), B.at(8)), ("$", "array", 1, 1, B.at(2), B.at(2)),
        ("$.a", "array", 2, 2, B.at(0), B.at(1)), ("$.a", "number", 1, 1, B.at(8), B.at(8)),
        ("$.a[]", "number", 2, 3, B.at(0), B.at(1)), ("$.a[]", "string", 1, 1, B.at(0), B.at(0)),
        ("$.a[]", "object", 1, 1, B.at(0), B.at(0)), ("$.a[].B", "null", 1, 1, B.at(0), B.at(0)),
        ("$.a b", "boolean", 1, 1, B.at(0), B.at(0))}


def test_same_as_one_level_at_a_time(spark, sf0001):
    """Spark's VARIANT unfolded level by level gives the same rows."""
    rows = distinct_replies(T.read_responses(spark, sf0001).filter("status = 200"))
    level = (rows.select("resource", "received_at", F.monotonically_increasing_id().alias("reply"), F.lit("$").alias("path"),
                         parse_body("body").alias("v")).filter("v IS NOT NULL").checkpoint())
    levels = []
    while level.count():
        levels.append(level)
        below = [level.select("resource", "received_at", "reply", "path", F.explode(F.expr("try_variant_get(v, '$', 'map<string,variant>')")).alias("name", "w"))
                 .filter("name IS NOT NULL").select("resource", "received_at", "reply", F.concat_ws(".", "path", "name").alias("path"), F.col("w").alias("v")),
                 level.select("resource", "received_at", "reply", F.concat("path", F.lit("[]")).alias("path"),
                              F.explode(F.expr("try_variant_get(v, '$', 'array<variant>')")).alias("v"))]
        level = below[0].unionByName(below[1]).checkpoint()
    whole = levels[0]
    for part in levels[1:]:
        whole = whole.unionByName(part)
    kind = F.regexp_extract(F.expr("schema_of_variant(v)"), "^[A-Z]+", 0)
    kind = (F.when(kind == "VOID", "null").when(kind.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(kind)).otherwise("number"))
    want = whole.groupBy("resource", "path", kind.alias("type")).agg(
        F.count_distinct("reply").alias("replies"), F.count(F.lit(1)).alias("occurrences"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    got, want = rows_of_spark(q.reply_structure(spark, sf0001)), rows_of_spark(want)
    assert len(levels) > 3 and got == want, diff(got, want)
