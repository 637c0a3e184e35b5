"""The sales-order sync on a hand-worked order (all data made up for the test).

Items: A (id 1, MATT), B (id 2, BASE), C (id 3, PILL); Z is unknown and its
fetch fails.  Order SO1 is stored with every line at WH02.
"""

import json
from decimal import Decimal

import pytest

from ordersync.operators import orders as O
from ordersync.plans import sync as S
from tests.builders import header, item, line, order_body, order_line, reply, responses, state


@pytest.fixture()
def case(spark):
    st = state(spark,
               [item(1, "A", "MATT"), item(2, "B", "BASE"), item(3, "C", "PILL")],
               [header(10, "SO1")],
               [line(100, 10, 1, "1", 5, 0), line(101, 10, 2, "2", 4, 1), line(102, 10, 3, "3", 1, 0),
                line(103, 10, 3, "4", 1, None), line(104, 10, 3, "5", 2, 2)])
    body = order_body([order_line(1, "a", 2.9, wh="CPTM"), order_line(2, "B", 9, wh="CPTM"),
                       order_line(6, "A", 3, wh="WH03"), order_line(7, "Z", 1, wh="WH03")])
    resp = responses(spark, [reply("order", "SO1", body), reply("item", "Z", "not found", status=404)])
    return st, resp


def test_actions(case):
    st, resp = case
    plan = O.plan_for(resp, st)
    got = {(r["line_no"]): r["action"] for r in O.reconcile_order_lines(plan).collect()}
    assert got == {1: "update", 2: "frozen", 3: "delete", 4: "keep_null", 5: "keep_actioned",
                   6: "insert", 7: "unresolved"}


def test_resulting_lines_and_jobs(case):
    st, resp = case
    res = S.sync_sales_orders(st, resp)
    lines = {r["line_number"]: r for r in res.state.lines.collect()}
    assert set(lines) == {"1", "2", "4", "5", "6"}
    assert (lines["1"]["item_id"], lines["1"]["qty"], lines["1"]["from_location"]) == (1, Decimal("2.90000"), "CPTB")
    assert (lines["2"]["qty"], lines["2"]["from_location"]) == (Decimal("4.00000"), "WH02")
    assert (lines["6"]["item_id"], lines["6"]["qty"], lines["6"]["from_location"]) == (1, Decimal("3.00000"), "WH03")
    flags = {k: v["multiple_entries"] for k, v in lines.items()}
    assert flags == {"1": True, "2": False, "4": True, "5": True, "6": True}
    jobs = {r["key"]: json.loads(r["body"])["job"] for r in res.outbox.collect()}
    assert set(jobs) == {"SO1_1", "SO1_2", "SO1_6"}
    assert (jobs["SO1_1"]["stock_code"], jobs["SO1_1"]["quantity"], jobs["SO1_1"]["warehouse_code"]) == ("A", 2, "CPTB")
    assert (jobs["SO1_2"]["stock_code"], jobs["SO1_2"]["quantity"], jobs["SO1_2"]["warehouse_code"]) == ("B", 4, "WH02")
    assert jobs["SO1_6"]["quantity"] == 3 and jobs["SO1_6"]["active"] is True
    assert list(jobs["SO1_1"])[:3] == ["job_no", "job_description", "job_category"]
    rejects = {(r["resource"], r["reason"]) for r in res.rejects.collect()}
    assert ("order_line", "unknown_item") in rejects


def test_resync_is_a_fixpoint(case):
    st, resp = case
    first = S.sync_sales_orders(st, resp).state
    second = S.sync_sales_orders(first, resp).state
    for a, b in ((first.lines, second.lines), (first.documents, second.documents)):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_null_line_numbers_block(spark):
    st = state(spark, [item(1, "A")], [header(10, "SO1"), header(11, "SO2")],
               [line(100, 10, 1, "1", 5, 0), line(101, 11, 1, None, 1, 0)])
    resp = responses(spark, [
        reply("order", "SO1", order_body([order_line(None, "A", 1), order_line(2, "A", 1)])),
        reply("order", "SO2", order_body([order_line(3, "A", 1)]))])
    got = {(r["number"], r["line_id"], r["position"]): r["action"]
           for r in O.reconcile_order_lines(O.plan_for(resp, st)).collect()}
    # a staged NULL number stops deletes, and it only inserts into an order without lines
    assert got[("SO1", 100, None)] == "blocked"
    assert got[("SO1", None, 0)] == "blocked"
    assert got[("SO1", None, 1)] == "insert"
    # a stored NULL number stops inserts
    assert got[("SO2", None, 0)] == "blocked"


def test_repeated_staged_numbers(spark):
    st = state(spark, [item(1, "A"), item(2, "B")], [header(10, "SO1")], [line(100, 10, 1, "01", 5, 0)])
    resp = responses(spark, [reply("order", "SO1", order_body(
        [order_line(1, "B", 2), order_line(1, "A", 3), order_line(4, "A", 1), order_line(4, "B", 1)]))])
    got = {(r["line_id"], r["position"]): r["action"]
           for r in O.reconcile_order_lines(O.plan_for(resp, st)).collect()}
    assert got == {(100, 0): "update", (None, 1): "superseded", (None, 2): "insert", (None, 3): "insert"}
