"""Item snapshots and outbox messages on hand-built rows (made up for the tests)."""

import datetime as dt
import json

from ordersync.operators import jobs as J
from ordersync.plans import sync as S
from tests.builders import T0, header, item, line, reply, responses, state, stock_item


def test_snapshot_ignores_later_replies(spark):
    st = state(spark, [item(1, "A", "OLD"), item(2, "b ", "OLD")], [], [])
    rows = [reply("item", "A", stock_item("A", "MATT"), minutes=1),
            reply("item", "A", stock_item("A", "BASE"), minutes=100),      # lands after the snapshot
            reply("item", "B", stock_item("B", "PILL", active="TRUE"), minutes=2),
            reply("item", "NEW", stock_item("NEW", "RAW"), minutes=3),
            reply("item", "GONE", "not found", status=404, minutes=4)]
    at = T0 + dt.timedelta(minutes=50)
    resp = responses(spark, rows).filter(f"received_at <= timestamp_ntz'{at.isoformat(sep=' ')}'")
    items = {r["code"]: r for r in S.sync_items(st, resp, at).state.items.collect()}
    assert items["A"]["category"] == "MATT" and items["A"]["id"] == 1
    assert items["B"]["category"] == "PILL" and items["B"]["is_active"] is True and items["B"]["id"] == 2
    assert items["NEW"]["id"] == 3 and items["NEW"]["audit_date"] == at
    assert set(items) == {"A", "B", "NEW"}


def test_outbox_leaves_out_null_members(spark):
    st = state(spark, [item(1, "A", "MATT")], [header(10, "SO9", due=None)],
               [line(100, 10, 1, "1", 2.7, 0, from_loc=None)])
    box = {r["key"]: r for r in J.outbox(responses(spark, [reply("item", "X", "{}")]), st).collect()}
    body = json.loads(box["SO9_1"]["body"])["job"]
    assert box["SO9_1"]["method"] == "PUT"
    assert body == {"job_no": "SO9_1", "job_description": "A", "job_category": "MAN",
                    "invoice_method": "Manufacture", "stock_code": "A", "quantity": 2, "active": True}
