"""Small hand-built tables for tests.  All codes, names and payloads are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from ordersync.sources import schemas as S
from ordersync.sources.tables import State

T0 = dt.datetime(2025, 1, 10, 9, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def reply(resource, key, body, status=200, minutes=0, status_text="OK"):
    text = body if (body is None or isinstance(body, str)) else json.dumps(body)
    return (resource, key, status, status_text, text, at(minutes))


def responses(spark, rows):
    return spark.createDataFrame(rows, S.RESPONSES)


def item(id_, code, category="PILL", uom="EA", description=None, active=True):
    return (id_, code, code, description or f"item {code}", uom, category, "GRP", f"E{id_}",
            active, at(-1000), "SEED")


def header(id_, number, type_="ORDER", status="RELEASED", due=dt.date(2025, 2, 3)):
    return (id_, number, type_, status, "C1", "C1", "Customer", "WH02", due, at(-1000), at(-1000), "SEED")


def line(id_, doc, item_id, number, qty, action_qty, from_loc="WH02", type_=None, uom="EA",
         to_loc=None):
    q = None if qty is None else Decimal(str(qty))
    a = None if action_qty is None else Decimal(str(action_qty))
    return (id_, doc, item_id, number, type_, q, a, uom, "text", from_loc, to_loc, False, None,
            at(-1000), "SEED")


def state(spark, items, headers, lines) -> State:
    return State(spark.createDataFrame(items, S.ITEMS), spark.createDataFrame(headers, S.DOCUMENTS),
                 spark.createDataFrame(lines, S.LINES))


def order_body(lines, status="Outstanding", customer="C1", name="Customer One", wh="WH02"):
    return {"order": {"customer_account_code": customer, "customer_name": name,
                      "customer_branch_code": "BR1", "document_date": "2025-01-09T10:00:00",
                      "status": status, "warehouse_code": wh, "due_date": "2025-02-03",
                      "order_lines": lines}}


def order_line(no, code, qty, wh="WH02", measure="EA", description="desc"):
    return {"line_no": no, "warehouse": wh, "measure": measure, "stock_code": code,
            "description": description, "ordered": qty}


def stock_item(code, category="PILL", active="true", measure="EA"):
    return {"stockitem": {"stock_code": code, "stock_description": f"item {code}", "measure": measure,
                          "active": active, "stock_category": category, "product_group": "GRP",
                          "id": f"ERP-{code}"}}
