"""Named queries over a data folder holding ``responses``, ``master_items``,
``doc_headers`` and ``doc_lines`` (one parquet table each).

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  Queries
that publish something (the payload log, the outbox, rejects, a state
version) write it under the session's shared work folder and return what
they wrote.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.config import DEFAULT_NOW, SyncConfig
from ordersync.operators import items as I
from ordersync.operators import jobs as J
from ordersync.operators import orders as O
from ordersync.operators import payloads as P
from ordersync.operators import replies as R
from ordersync.operators import reports as RP
from ordersync.operators import work_orders as W
from ordersync.operators import structure
from ordersync.operators.classifier import item_category_classifier as _classify
from ordersync.plans.sync import materialize
from ordersync.sources import tables as T
from ordersync.sources.logs import payload_log_rows

CFG = SyncConfig()
# Window of the open-order report and the moment of the item snapshot.
RANGE_START = dt.datetime(2025, 2, 1)
RANGE_END = dt.datetime(2025, 3, 1)
SNAPSHOT_AT = dt.datetime(2025, 2, 15)


def _resp(spark, d):
    return T.read_responses(spark, d)


def _state(spark, d):
    return T.read_state(spark, d)


def source_id(data_dir: str) -> str:
    """A short stable name for a data folder, to keep per-source tables apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


# --- replies ------------------------------------------------------------------------

def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest reply per resource and key, written as a table partitioned by
    resource (consumers read one resource's folder)."""
    out = T.new_run_dir(spark, "latest_responses")
    return T.write_table(R.latest_responses(_resp(spark, data_dir)), out, partition_by=["resource"])


def failed_fetches(spark, data_dir):
    """Keys whose latest reply failed, with the number of attempts, to fetch again."""
    return R.failed_fetches(_resp(spark, data_dir))


def acknowledged_jobs(spark, data_dir):
    """Jobs whose latest acknowledgement succeeded; only they become work orders."""
    return R.acknowledged_jobs(_resp(spark, data_dir))


def payload_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the payload log for a data folder; reruns add nothing."""
    from ordersync.plans.pipelines import payload_log_path
    path = payload_log_path(spark, data_dir)
    T.append_distinct(payload_log_rows(_resp(spark, data_dir)), path)
    return spark.read.parquet(path).drop("row_id")


# --- payloads -----------------------------------------------------------------------

def parse_order_report(spark, data_dir):
    """One row per element of each poll's latest successful open-order report."""
    return P.parse_order_report(_resp(spark, data_dir)).drop("received_at")


def distinct_references(spark, data_dir):
    """One row per order number listed by the reports, with the polls listing it."""
    return P.distinct_references(P.parse_order_report(_resp(spark, data_dir)), CFG)


def new_orders(spark, data_dir):
    """Reported order numbers with no stored header yet."""
    refs = P.distinct_references(P.parse_order_report(_resp(spark, data_dir)), CFG)
    return RP.new_orders(refs, T.read_table(spark, data_dir, "doc_headers"))


def parse_stock_items(spark, data_dir):
    """Typed stock-item rows of the latest successful item replies."""
    return P.parse_stock_items(_resp(spark, data_dir), CFG).drop("received_at")


def parse_order_headers(spark, data_dir):
    """One typed header row per order, with its normalised status."""
    return P.parse_order_headers(_resp(spark, data_dir), CFG)


def explode_order_lines(spark, data_dir):
    """One typed row per order line of the latest successful order replies."""
    return P.explode_order_lines(_resp(spark, data_dir), CFG)


def parse_jobs(spark, data_dir):
    """Typed job rows of the latest successful job replies."""
    return P.parse_jobs(_resp(spark, data_dir), CFG)


def explode_recipes(spark, data_dir):
    """One component row per recipe line, with the recipe's yield."""
    return P.explode_recipes(_resp(spark, data_dir), CFG)


def reject_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine order payloads that cannot be staged into a rejects table."""
    out = T.new_run_dir(spark, "rejects")
    return T.write_table(P.reject_payloads(_resp(spark, data_dir), CFG), out)


def width_violations(spark, data_dir):
    """Order text fields too long for their staging width."""
    return P.width_violations(_resp(spark, data_dir), CFG)


# --- sales orders ------------------------------------------------------------------------

def _plan(spark, data_dir):
    return O.plan_for(_resp(spark, data_dir), _state(spark, data_dir), CFG)


def line_action_summary(spark, data_dir):
    """Lines and orders per reconciliation action and order status."""
    resp, state = _resp(spark, data_dir), _state(spark, data_dir)
    _, synced, staged = O.order_inputs(resp, CFG, materialize=True)
    known = O.known_codes(state.items, P.parse_stock_items(resp, CFG))
    return O.line_action_summary(O.line_plan(synced, staged, state, known), synced)


def reconcile_order_lines(spark, data_dir):
    """What the sync does to every stored and staged line of each synced order."""
    return O.reconcile_order_lines(_plan(spark, data_dir))


def delete_stale_lines(spark, data_dir):
    """Stored lines the sync deletes: gone from the payload and never worked on."""
    return O.delete_stale_lines(_plan(spark, data_dir))


def insert_order_lines(spark, data_dir):
    """New sales lines for unseen line numbers whose item is known."""
    return O.insert_order_lines(_plan(spark, data_dir), DEFAULT_NOW, CFG)


def update_order_lines(spark, data_dir):
    """New values of unworked stored lines that the payload changes."""
    return O.update_order_lines(_plan(spark, data_dir), DEFAULT_NOW, CFG)


def stale_line_report(spark, data_dir):
    """Stored lines gone from the payload that the sync must keep, and why."""
    return O.stale_line_report(_plan(spark, data_dir))


def actioned_line_conflicts(spark, data_dir):
    """Frozen lines whose ERP quantity, item or warehouse changed after work started."""
    return O.actioned_line_conflicts(_plan(spark, data_dir),
                                     T.read_table(spark, data_dir, "master_items"), CFG)


def upsert_order_headers(spark, data_dir):
    """Inserted or refreshed headers of synced orders with lines."""
    _, synced, _ = O.order_inputs(_resp(spark, data_dir), CFG)
    return O.upsert_order_headers(synced, T.read_table(spark, data_dir, "doc_headers"),
                                  DEFAULT_NOW, CFG)


def orders_to_resync(spark, data_dir):
    """Stored sales orders that the ERP has changed since they were synced."""
    resp, state = _resp(spark, data_dir), _state(spark, data_dir)
    _, synced, staged = O.order_inputs(resp, CFG, materialize=True)
    known = O.known_codes(state.items, P.parse_stock_items(resp, CFG))
    plan = O.line_plan(synced, staged, state, known)
    return O.orders_to_resync(O.upsert_order_headers(synced, state.documents, DEFAULT_NOW, CFG), plan, state)


def repeated_items(spark, data_dir):
    """Items on more than one line of the same stored document."""
    return O.repeated_items(T.read_table(spark, data_dir, "doc_lines"))


def refresh_multiple_entries(spark, data_dir):
    """The repeated-item flag recomputed for every stored line."""
    return O.refresh_multiple_entries(T.read_table(spark, data_dir, "doc_lines"))


def _valid_lines(spark, data_dir):
    resp = _resp(spark, data_dir)
    rep = P.order_replies(resp, CFG).filter(F.col("reason").isNull())
    return P.explode_order_lines(resp, CFG, replies=rep)


def item_requests(spark, data_dir):
    """Item codes to refresh before lines are resolved, once per code."""
    return RP.item_requests(_valid_lines(spark, data_dir))


def orders_pending_items(spark, data_dir):
    """Orders to hold back until all their item replies have landed."""
    return RP.orders_pending_items(_valid_lines(spark, data_dir), _resp(spark, data_dir))


def item_refetch_priority(spark, data_dir):
    """Item codes whose failed fetch blocks lines of valid orders, with the lines blocked."""
    return RP.item_refetch_priority(_valid_lines(spark, data_dir), _resp(spark, data_dir))


def unresolved_item_codes(spark, data_dir):
    """Order-line codes that match no known item."""
    resp = _resp(spark, data_dir)
    known = O.known_codes(T.read_table(spark, data_dir, "master_items"),
                          P.parse_stock_items(resp, CFG))
    return RP.unresolved_item_codes(P.explode_order_lines(resp, CFG), known, resp)


def plan_requests(spark, data_dir):
    """The next fetches: new orders, their items, accepted jobs and their recipes."""
    return RP.plan_requests(_resp(spark, data_dir), T.read_table(spark, data_dir, "doc_headers"), CFG)


# --- jobs and outbox --------------------------------------------------------------------

def job_candidates(spark, data_dir):
    """Stored sales lines whose item is manufactured and needs a job."""
    return J.job_candidates(_state(spark, data_dir), CFG).drop("number")


def write_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one job message per manufactured sales line, logging each body first."""
    from ordersync.sources.logs import outbox_log_rows
    resp = _resp(spark, data_dir)
    root = T.new_run_dir(spark, "outbox")
    box = materialize(J.outbox(resp, _state(spark, data_dir), CFG))
    T.append_distinct(outbox_log_rows(box, DEFAULT_NOW),
                      f"{T.work_root(spark)}/ordersync/outbox_log/{source_id(data_dir)}")
    return T.write_table(box, f"{root}/outbox")


def job_coverage(spark, data_dir):
    """Every needed job through acknowledgement, job reply and stored work order."""
    return J.job_coverage(_resp(spark, data_dir), _state(spark, data_dir), CFG)


def job_reply_mismatches(spark, data_dir):
    """Job replies that disagree with the job that was sent."""
    return J.job_reply_mismatches(_resp(spark, data_dir), CFG)


def manufacturing_demand_by_item(spark, data_dir):
    """Units of each manufactured item called for per due week."""
    return RP.manufacturing_demand_by_item(J.job_candidates(_state(spark, data_dir), CFG))


# --- work orders -------------------------------------------------------------------------

def component_requirements(spark, data_dir):
    """Each accepted job's recipe scaled to the job quantity."""
    return J.component_requirements(_resp(spark, data_dir), CFG)


def material_requirements(spark, data_dir):
    """Total component material of accepted jobs per component and warehouse."""
    return J.material_requirements(J.component_requirements(_resp(spark, data_dir), CFG))


def upsert_work_order_headers(spark, data_dir):
    """Inserted or refreshed work-order headers of accepted jobs."""
    resp = _resp(spark, data_dir)
    return W.upsert_work_order_headers(W.header_jobs(resp, CFG),
                                       T.read_table(spark, data_dir, "doc_headers"), DEFAULT_NOW, CFG)


def update_output_location(spark, data_dir):
    """Output lines moved to the warehouse the job now names."""
    resp = _resp(spark, data_dir)
    jobs = W.with_recipe(W.header_jobs(resp, CFG), resp)
    return W.update_output_location(jobs, _state(spark, data_dir))


def _requirements(resp):
    # feeds several joins; computed once and checkpointed
    return materialize(J.component_requirements(resp, CFG))


def _output_lines(resp, state):
    jobs = materialize(W.with_recipe(J.accepted_jobs(resp, CFG), resp))
    return W.insert_output_line(jobs, state, DEFAULT_NOW, CFG)


def insert_output_line(spark, data_dir):
    """Output line '0' for jobs whose finished good is known and not yet on the order."""
    return _output_lines(_resp(spark, data_dir), _state(spark, data_dir))


def update_component_lines(spark, data_dir):
    """Stored work-order lines refreshed from the job's current recipe."""
    resp = _resp(spark, data_dir)
    return W.update_component_lines(_requirements(resp), _state(spark, data_dir), DEFAULT_NOW, CFG)


def work_order_drift(spark, data_dir):
    """Stored work-order lines that a resync with the current replies would change."""
    return W.work_order_drift(_state(spark, data_dir), update_component_lines(spark, data_dir),
                              update_output_location(spark, data_dir))


def insert_component_lines(spark, data_dir):
    """Input lines for known components not yet on the work order."""
    resp, state = _resp(spark, data_dir), _state(spark, data_dir)
    return W.insert_component_lines(_requirements(resp), state,
                                    materialize(_output_lines(resp, state)), DEFAULT_NOW, CFG)


def max_line_number(spark, data_dir):
    """Highest numeric line number and line count of every stored document."""
    return W.max_line_number(T.read_table(spark, data_dir, "doc_lines"))


def work_order_progress(spark, data_dir):
    """Output quantity and input-line progress of every stored work order."""
    return W.work_order_progress(_state(spark, data_dir))


def work_order_rejects(spark, data_dir):
    """Jobs and recipe parts that the work-order sync drops, written to a table of their own."""
    found = W.work_order_rejects(_resp(spark, data_dir), T.read_table(spark, data_dir, "master_items"), CFG)
    return T.write_table(found, f"{T.new_run_dir(spark, 'work_order_rejects')}/rejects")


def recipe_anomalies(spark, data_dir):
    """Recipes the work-order sync cannot use as they are."""
    return W.recipe_anomalies(_resp(spark, data_dir), T.read_table(spark, data_dir, "master_items"), CFG)


# --- items -------------------------------------------------------------------------------

def item_sync_actions(spark, data_dir):
    """What the item sync does with each item reply key."""
    return I.item_sync_actions(_resp(spark, data_dir), T.read_table(spark, data_dir, "master_items"), CFG)


def assign_item_ids(spark, data_dir):
    """Stable surrogate ids for the items about to be inserted."""
    return I.assign_item_ids(_resp(spark, data_dir), T.read_table(spark, data_dir, "master_items"), CFG)


def item_master_drift(spark, data_dir):
    """Where the stored item master differs from the ERP's latest word."""
    return I.item_master_drift(_resp(spark, data_dir), T.read_table(spark, data_dir, "master_items"), CFG)


def item_category_classifier(spark, data_dir):
    """Predicted category for items whose stored category is missing or stale."""
    return _classify(_resp(spark, data_dir), T.read_table(spark, data_dir, "master_items"), CFG)


# --- reports -------------------------------------------------------------------------------

def open_orders_in_range(spark, data_dir):
    """Open orders entered in the report window with a non-zero line."""
    resp = _resp(spark, data_dir)
    payloads = materialize(P.order_payloads(resp, CFG))
    return RP.open_orders_in_range(P.headers_of(payloads), P.lines_of(payloads), RANGE_START, RANGE_END)


def customer_order_summary(spark, data_dir):
    """Orders, open orders, lines and ordered quantity per customer account."""
    resp = _resp(spark, data_dir)
    payloads = materialize(P.order_payloads(resp, CFG))
    return RP.customer_order_summary(P.headers_of(payloads), P.lines_of(payloads))


def open_order_backlog(spark, data_dir):
    """Outstanding unworked quantity of open orders per warehouse and due week."""
    return RP.open_order_backlog(_state(spark, data_dir))


def order_line_changes(spark, data_dir):
    """How each order's lines changed between successive successful replies."""
    return RP.order_line_changes(_resp(spark, data_dir), CFG)


def fetch_failure_rates(spark, data_dir):
    """Daily replies, failures and failure share per resource."""
    return RP.fetch_failure_rates(_resp(spark, data_dir))


def reply_structure(spark, data_dir):
    """Members and types found in successful replies, with when they were seen first and
    last, so that a changed interface shows before it breaks the sync."""
    return structure.reply_structure(_resp(spark, data_dir))


def refetch_waste(spark, data_dir):
    """Keys fetched more than once and how often the answer changed."""
    return RP.refetch_waste(_resp(spark, data_dir))


def heavy_hitter_keys(spark, data_dir):
    """Keys that hold more than 1% of all replies."""
    return RP.heavy_hitter_keys(_resp(spark, data_dir))


def duplicate_headers(spark, data_dir):
    """Document numbers stored under more than one header id."""
    return RP.duplicate_headers(T.read_table(spark, data_dir, "doc_headers"))


def orphan_lines(spark, data_dir):
    """Stored lines pointing at no header, or at no or an unknown item."""
    return RP.orphan_lines(_state(spark, data_dir))


def orders_by_component(spark, data_dir):
    """Sales orders still waiting for each component, with the quantity outstanding."""
    return RP.orders_by_component(_state(spark, data_dir))


def job_acknowledgement_latency(spark, data_dir):
    """Time from job message to acknowledgement per warehouse and day."""
    return RP.job_acknowledgement_latency(T.read_table(spark, data_dir, "job_messages"), _resp(spark, data_dir))


def approx_distinct_open_orders_daily(spark, data_dir):
    """Estimated distinct orders listed by the reports per day."""
    return RP.approx_distinct_open_orders_daily(P.parse_order_report(_resp(spark, data_dir)))


def approx_distinct_customers_per_warehouse(spark, data_dir):
    """Estimated distinct customers per order warehouse."""
    return RP.approx_distinct_customers_per_warehouse(P.parse_order_headers(_resp(spark, data_dir), CFG))


def line_quantity_quantiles(spark, data_dir):
    """Approximate median and 95th percentile of ordered quantity per category."""
    resp = _resp(spark, data_dir)
    return RP.line_quantity_quantiles(P.explode_order_lines(resp, CFG),
                                      T.read_table(spark, data_dir, "master_items"))
