"""Syncs parse the bodies of landed replies once, however many steps and passes read them."""

import pytest

from ordersync.operators import payloads as P
from ordersync.plans import pipelines as pl
from ordersync.streaming import streams as st
from ordersync.sources import tables as T


@pytest.mark.parametrize("query, parser", [
    (pl.work_order_settle, "parse_jobs"), (pl.order_resync_fixpoint, "order_payloads"),
    (pl.sync_new_orders, "parse_jobs"), (st.stream_sync, "parse_jobs")])
def test_bodies_are_parsed_once(spark, sf001, monkeypatch, query, parser):
    calls, parse = [], getattr(P, parser)
    monkeypatch.setattr(P, parser, lambda *a, **k: calls.append(1) or parse(*a, **k))
    given = {"root": T.new_run_dir(spark, "parsed-once")} if query is st.stream_sync else {}
    assert query(spark, sf001, **given).count() > 0
    assert len(calls) == 1
