"""Typing and validation of reply payloads (all payloads made up for the tests)."""

from decimal import Decimal

from ordersync.operators import payloads as P
from ordersync.operators import replies as R
from tests.builders import order_body, order_line, reply, responses


def by(rows, key):
    return {tuple(r[k] for k in key): r for r in rows}


def test_latest_reply_tie_breaks(spark):
    rows = [reply("item", "A1", "b", status=200, minutes=5),
            reply("item", "a1 ", "a", status=404, minutes=5),      # same time, higher status wins
            reply("item", "B1", "x", status=200, minutes=1),
            reply("item", "B1", "y", status=200, minutes=1),       # same status, greater body wins
            reply("item", "C1", "z", status=None, minutes=3),
            reply("item", "C1", None, status=500, minutes=3),      # NULL status is lowest
            reply("item", "D1", "old", status=200, minutes=9),
            reply("item", "D1", "new", status=503, minutes=10)]    # newest wins even if failed
    got = by(R.latest_responses(responses(spark, rows)).collect(), ["key_norm"])
    assert got[("A1",)]["status"] == 404 and got[("A1",)]["key"] == "a1 "
    assert got[("B1",)]["body"] == "y" and got[("B1",)]["replies"] == 2
    assert got[("C1",)]["status"] == 500
    assert got[("D1",)]["status"] == 503


def test_replies_count_identical_rows_once(spark):
    r = reply("order", "SO1", "{}", minutes=1)
    got = R.latest_responses(responses(spark, [r, r, r])).collect()
    assert got[0]["replies"] == 1


def test_order_line_member_types(spark):
    lines = [{"line_no": 1, "ordered": 2.000005, "stock_code": "AB"},
             {"line_no": "02", "ordered": "7"},
             {"line_no": 1.5, "ordered": True},
             {"line_no": None, "ordered": 123456789012345.5},
             {"line_no": True, "ordered": -1},
             "not an object"]
    rows = [reply("order", "SO1", order_body(lines))]
    got = sorted(P.explode_order_lines(responses(spark, rows)).collect(), key=lambda r: r["position"])
    assert [r["line_no"] for r in got] == [1, 2, None, None, None, None]
    assert [r["ordered"] for r in got] == [Decimal("2.00001"), None, None, None, Decimal("-1.00000"), None]
    assert len(got) == 6


def test_reject_reasons_in_order(spark):
    long_code = "X" * 26
    rows = [reply("order", "SO1", '{"order": {"a": 1, "a": 2}}'),           # repeated member
            reply("order", "SO2", "<html>busy</html>"),
            reply("order", "SO3", {"orders": []}),
            reply("order", "SO4", order_body([order_line("x1", "A", 1)])),
            reply("order", "SO5", order_body([order_line(1, long_code, 1)])),
            reply("order", "SO6", order_body([order_line(1, "A", "5")])),
            reply("order", "SO7", order_body([order_line(1, "A", 1, wh="WH02X")])),
            reply("order", "SO1234567890123456", order_body([order_line(1, "A", 1)])),
            reply("order", "SO9", order_body([order_line(1, "A", 12345678901234)])),
            reply("order", "SO10", order_body([order_line(None, "A", None)])),
            reply("order", "SO11", order_body([order_line(1, "A", 1)]), status=500)]
    got = {r["key"]: r["reason"] for r in P.reject_payloads(responses(spark, rows)).collect()}
    assert got == {"SO1": "not_json", "SO2": "not_json", "SO3": "no_order", "SO4": "bad_type",
                   "SO5": "overflow", "SO6": "bad_type", "SO7": "overflow",
                   "SO1234567890123456": "overflow", "SO9": "overflow"}


def test_report_envelope(spark):
    rows = [reply("report", "poll-1", {"any": [{"reference": "so1 "}, {"reference": None}, "SO9",
                                               {"reference": "SO2"}, {"reference": "SO1"}]}),
            reply("report", "poll-2", {"a": [{"reference": "SO3"}], "b": []}),   # two members
            reply("report", "poll-3", {"a": {"reference": "SO4"}}),               # not an array
            reply("report", "poll-4", {"x": [{"reference": "SO2"}]})]
    parsed = P.parse_order_report(responses(spark, rows))
    got = sorted((r["key"], r["position"], r["reference"]) for r in parsed.collect())
    assert got == [("poll-1", 0, "so1 "), ("poll-1", 1, None), ("poll-1", 2, None),
                   ("poll-1", 3, "SO2"), ("poll-1", 4, "SO1"), ("poll-4", 0, "SO2")]
    refs = {r["number"]: r["polls"] for r in P.distinct_references(parsed).collect()}
    assert refs == {"SO1": 1, "SO2": 2}


def test_item_active_and_status(spark):
    rows = [reply("item", "A", {"stockitem": {"stock_code": "A", "active": "TRUE"}}),
            reply("item", "B", {"stockitem": {"stock_code": "B", "active": 1}}),
            reply("item", "C", {"stockitem": {"stock_code": "C"}}),
            reply("item", "D", {"stockitem": [{"stock_code": "D"}]}),
            reply("item", "E", {"stockitem": {"stock_code": "E", "active": "false"}})]
    got = {r["key_norm"]: r["active"] for r in P.parse_stock_items(responses(spark, rows)).collect()}
    assert got == {"A": True, "B": False, "C": False, "E": False}


def test_order_status_normalised(spark):
    rows = [reply("order", f"SO{i}", order_body([order_line(1, "A", 1)], status=s))
            for i, s in enumerate(["complete ", "Cancelled", "COMPLETED", None, "Outstanding"])]
    got = {r["number"]: r["status"] for r in P.parse_order_headers(responses(spark, rows)).collect()}
    assert got == {"SO0": "COMPLETE", "SO1": "CANCELLED", "SO2": "RELEASED", "SO3": "RELEASED",
                   "SO4": "RELEASED"}
