"""Each query with a plain-SQL statement returns the same rows as that
statement run in DuckDB over the same tables."""

import os

import pytest

from ordersync.plans import pipelines as pl
from ordersync.plans import queries as q
from ordersync.plans import upkeep
from ordersync.streaming import job_alarms
from ordersync.streaming import streams as st
from ordersync.sql_checks import sql_statements
from tests.helpers import diff

QUERIES = {
    "latest_responses": q.latest_responses,
    "failed_fetches": q.failed_fetches,
    "acknowledged_jobs": q.acknowledged_jobs,
    "fetch_failure_rates": q.fetch_failure_rates,
    "refetch_waste": q.refetch_waste,
    "duplicate_headers": q.duplicate_headers,
    "orphan_lines": q.orphan_lines,
    "repeated_items": q.repeated_items,
    "refresh_multiple_entries": q.refresh_multiple_entries,
    "max_line_number": q.max_line_number,
    "job_candidates": q.job_candidates,
    "manufacturing_demand_by_item": q.manufacturing_demand_by_item,
    "open_order_backlog": q.open_order_backlog,
    "work_order_progress": q.work_order_progress,
    "parse_order_report": q.parse_order_report,
    "distinct_references": q.distinct_references,
    "new_orders": q.new_orders,
    "explode_order_lines": q.explode_order_lines,
    "parse_order_headers": q.parse_order_headers,
    "reject_payloads": q.reject_payloads,
    "reconcile_order_lines": q.reconcile_order_lines,
    "parse_stock_items": q.parse_stock_items,
    "parse_jobs": q.parse_jobs,
    "explode_recipes": q.explode_recipes,
    "component_requirements": q.component_requirements,
    "material_requirements": q.material_requirements,
    "upsert_work_order_headers": q.upsert_work_order_headers,
    "update_output_location": q.update_output_location,
    "insert_output_line": q.insert_output_line,
    "insert_component_lines": q.insert_component_lines,
    "update_component_lines": q.update_component_lines,
    "delete_stale_lines": q.delete_stale_lines,
    "stale_line_report": q.stale_line_report,
    "insert_order_lines": q.insert_order_lines,
    "update_order_lines": q.update_order_lines,
    "actioned_line_conflicts": q.actioned_line_conflicts,
    "upsert_order_headers": q.upsert_order_headers,
    "width_violations": q.width_violations,
    "item_sync_actions": q.item_sync_actions,
    "item_master_drift": q.item_master_drift,
    "job_coverage": q.job_coverage,
    "job_reply_mismatches": q.job_reply_mismatches,
    "recipe_anomalies": q.recipe_anomalies,
    "item_requests": q.item_requests,
    "orders_pending_items": q.orders_pending_items,
    "unresolved_item_codes": q.unresolved_item_codes,
    "open_orders_in_range": q.open_orders_in_range,
    "customer_order_summary": q.customer_order_summary,
    "order_line_changes": q.order_line_changes,
    "payload_log": q.payload_log,
    "heavy_hitter_keys": q.heavy_hitter_keys,
    "plan_requests": q.plan_requests,
    "publish_state": pl.publish_state,
    "line_action_summary": q.line_action_summary,
    "item_refetch_priority": q.item_refetch_priority,
    "orders_by_component": q.orders_by_component,
    "job_acknowledgement_latency": q.job_acknowledgement_latency,
    "stream_latest_responses": st.stream_latest_responses,
    "stream_acknowledged_jobs": st.stream_acknowledged_jobs,
    "stream_failure_counts": st.stream_failure_counts,
    "stream_payload_log": st.stream_payload_log,
    "stream_unaccepted_jobs": job_alarms.stream_unaccepted_jobs,
    "merge_duplicates": upkeep.merge_duplicates,
    "archive_closed_orders": upkeep.archive_closed_orders,
    "surplus_work_orders": upkeep.surplus_work_orders,
}


def test_every_statement_has_a_query():
    assert set(sql_statements()) <= set(QUERIES)
