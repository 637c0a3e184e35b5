"""Merging duplicates, archiving closed orders and finding surplus work orders."""

from decimal import Decimal

from pyspark.sql import functions as F

from ordersync.functions import norm_key
from ordersync.operators import payloads as P
from ordersync.operators import reports as RP
from ordersync.plans import upkeep as U
from ordersync.sources import tables as T
from tests import builders as B
from tests.helpers import rows_of_spark


def named_lines(state):
    """Lines by item code and document number; ids of rows that aren't stored stay as they are."""
    items = state.items.select(F.col("id").alias("item_id"), norm_key("code").alias("code"))
    heads = state.documents.select(F.col("id").alias("document_id"), norm_key("number").alias("number"))
    rows = state.lines.join(items, "item_id", "left").join(heads, "document_id", "left")
    return rows_of_spark(rows.select("id", "line_number", "qty", "code", "number", F.expr("if(code IS NULL, item_id, NULL) AS i"),
                                     F.expr("if(number IS NULL, document_id, NULL) AS d")))


def test_merged_lines_keep_their_item_and_document(spark, sf001):
    root = T.new_run_dir(spark, "merge-test")
    assert U.merge_duplicates(spark, sf001, root).count() > 0
    merged = T.read_published_state(spark, root)
    assert named_lines(merged) == named_lines(T.read_state(spark, sf001))
    repeated = merged.lines.filter("item_id IS NOT NULL").groupBy("document_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("multiple_entries").alias("a"), F.max("multiple_entries").alias("b"))
    assert repeated.filter("NOT (a <=> (n > 1) AND b <=> (n > 1))").count() == 0
    assert U.merge_duplicates(spark, sf001, root).count() == 0


def test_archive_and_state_hold_every_row_once(spark, sf001):
    root = T.new_run_dir(spark, "archive-test")
    stored = T.read_state(spark, sf001)
    assert U.archive_closed_orders(spark, sf001, root).count() > 0
    assert U.archive_closed_orders(spark, sf001, root).count() == 0
    tables = T.read_version(spark, root, schemas=T.STATE_TABLES | U.ARCHIVE)
    for left, archived, whole in (("doc_headers", "archived_headers", stored.documents), ("doc_lines", "archived_lines", stored.lines)):
        assert rows_of_spark(tables[left].unionByName(tables[archived])) == rows_of_spark(whole)
    references = P.distinct_references(P.parse_order_report(T.read_responses(spark, sf001)))
    new = rows_of_spark(RP.new_orders(references, stored.documents))
    assert rows_of_spark(RP.new_orders(references, U.known_headers(spark, root))) == new


def test_surplus_of_made_up_work_orders(spark):
    heads = [B.header(1, "SO1"), B.header(2, "SO2", status="CANCELLED")]
    heads += [B.header(10 + i, n, "WORKORDER") for i, n in enumerate(("so1_1 ", "SO1_2", "SO1_3", "SO2_1", "SO9_1", "LOOSE", "SO1_4"))]
    lines = [B.line(100, 1, 5, "01", "2.9", 0), B.line(101, 1, 5, "2", 4, 0), B.line(102, 1, 5, "4", 3, 0)]
    lines += [B.line(200 + i, 10 + i, item, "0", qty, 0, type_="OUTPUT") for i, (item, qty) in enumerate(((5, 3), (6, 4), (5, 1), (5, 1), (5, 1)))]
    lines += [B.line(300, 10, 7, "1", 1, 1, type_="INPUT"), B.line(301, 16, 5, "0", 3, 0, type_="OUTPUT")]
    found = U.find_surplus(B.state(spark, [B.item(5, "BED")], heads, lines)).orderBy("id").collect()
    assert [tuple(r) for r in found] == [
        (10, "so1_1 ", "too_many", Decimal(1), True), (11, "SO1_2", "other_item", Decimal(4), False),
        (12, "SO1_3", "no_line", Decimal(1), False), (13, "SO2_1", "order_closed", Decimal(1), False),
        (14, "SO9_1", "no_order", Decimal(1), False), (15, "LOOSE", "no_order", None, False)]
