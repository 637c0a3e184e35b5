"""Physical plans stay distributed: no cartesian product, nested-loop join,
Python UDF or single-partition exchange, and scans of the replies push the
resource filter into the parquet reader."""

import pytest

from ordersync.plans import queries as q

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "SinglePartition")

LAZY = [name for name in dir(q) if not name.startswith("_") and callable(getattr(q, name))
        and getattr(getattr(q, name), "__module__", "") == q.__name__
        and name not in {"source_id", "latest_responses", "reject_payloads", "write_outbox",
                         "payload_log", "item_category_classifier", "assign_item_ids"}]


@pytest.mark.parametrize("name", sorted(LAZY))
def test_plan_shape(spark, sf0001, name):
    plan = getattr(q, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_resource_filter_reaches_the_scan(spark, sf0001):
    plan = q.explode_order_lines(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(resource), EqualTo(resource,order)" in plan \
        or "EqualTo(resource,order)" in plan.split("PushedFilters")[1]
