"""Reports over the landed replies and the stored state: integration health,
backlog, demand, data-quality checks and approximate statistics.

All are plain aggregates (map-side partial aggregation, one shuffle on the
grouping key) or joins against small per-key aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersync.config import SyncConfig
from ordersync.functions import (
    ts_lit,
    is_object,
    member, member_decimal, member_int, member_text, norm_key, parse_body, week_start,
)
from ordersync.operators import payloads as P
from ordersync.operators.relational import group_rank
from ordersync.operators.replies import (
    REPLY_COLUMNS, acknowledged_jobs, distinct_replies, fingerprint, latest_replies, with_key_norm,
)
from ordersync.sources.tables import State


# --- polling and planning ---------------------------------------------------------------

def new_orders(references: DataFrame, documents: DataFrame) -> DataFrame:
    """Reported order numbers with no stored header of any type."""
    stored = documents.select(norm_key("number").alias("number"))
    return references.select("number").join(stored, "number", "left_anti")


def item_requests(lines: DataFrame) -> DataFrame:
    """Item codes to refresh before lines are resolved, once per code."""
    return (lines.filter(F.col("stock_code").isNotNull())
            .groupBy(norm_key("stock_code").alias("code"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("number").alias("orders")))


def orders_pending_items(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Orders with a line whose item has no landed reply yet, of any status."""
    landed = (with_key_norm(responses.filter(F.col("resource") == "item"))
              .select(F.col("key_norm").alias("code")).distinct())
    missing = (lines.filter(F.col("stock_code").isNotNull())
               .withColumn("code", norm_key("stock_code"))
               .join(landed, "code", "left_anti"))
    return (missing.groupBy("number")
            .agg(F.count_distinct("code").alias("missing_codes"),
                 F.count(F.lit(1)).alias("lines")))


def item_refetch_priority(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Item codes on staged lines whose latest item reply failed, with the
    lines and orders they block, so refetches unblock the most lines first."""
    last = (latest_replies(responses, "item").filter(~F.col("status").eqNullSafe(200))
            .select(F.col("key_norm").alias("code"), F.col("status").alias("last_status")))
    return (lines.filter(F.col("stock_code").isNotNull())
            .withColumn("code", norm_key("stock_code"))
            .join(last, "code")
            .groupBy("code", "last_status")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("number").alias("orders")))


def unresolved_item_codes(lines: DataFrame, known: DataFrame, responses: DataFrame) -> DataFrame:
    """Order-line codes matching no known item, with the latest item reply status."""
    last = latest_replies(responses, "item").select(F.col("key_norm").alias("code"),
                                                    F.col("status").alias("last_status"))
    unknown = (lines.filter(F.col("stock_code").isNotNull())
               .withColumn("code", norm_key("stock_code"))
               .join(known.select("code"), "code", "left_anti"))
    return (unknown.groupBy("code")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("number").alias("orders"))
            .join(last, "code", "left"))


def request_paths(requests: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Add the ERP request path (``GET``) for each planned ``(resource, key)``."""
    prefix = F.create_map(*[F.lit(x) for kv in cfg.request_paths.items() for x in kv])
    return requests.select("resource", "key", F.lit("GET").alias("method"),
                           F.concat(F.try_element_at(prefix, F.col("resource")),
                                    F.regexp_replace(F.url_encode("key"), r"\+", "%20")).alias("path"))


def plan_requests(responses: DataFrame, documents: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """The next fetches: new orders, their items, accepted jobs and their recipes."""
    fresh = new_orders(P.distinct_references(P.parse_order_report(responses), cfg), documents)
    orders = fresh.select(F.lit("order").alias("resource"), F.col("number").alias("key"))
    items = (P.explode_order_lines(responses, cfg).join(fresh, "number", "left_semi")
             .filter(F.col("stock_code").isNotNull())
             .select(F.lit("item").alias("resource"), norm_key("stock_code").alias("key")))
    acks = acknowledged_jobs(responses)
    jobs = acks.select(F.lit("job").alias("resource"), F.col("job_no").alias("key"))
    recipes = (P.parse_jobs(responses, cfg)
               .join(acks.select(F.col("job_no").alias("key_norm")), "key_norm", "left_semi")
               .filter(F.col("stock_code").isNotNull())
               .select(F.lit("recipe").alias("resource"), norm_key("stock_code").alias("key")))
    return orders.unionByName(items).unionByName(jobs).unionByName(recipes).distinct()


# --- order analytics -----------------------------------------------------------------------

def _line_totals(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("number")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("ordered").alias("ordered_sum"),
                 F.count(F.when(F.col("ordered").isNotNull() & (F.col("ordered") != 0), 1)).alias("open_lines"),
                 F.sum(F.when(F.col("ordered") != 0, F.col("ordered"))).alias("open_qty")))


def open_orders_in_range(headers: DataFrame, lines: DataFrame, start: dt.datetime,
                         end: dt.datetime) -> DataFrame:
    """Open sales orders entered in ``[start, end)`` with at least one non-zero line."""
    h = headers.filter((F.col("document_date") >= ts_lit(start))
                       & (F.col("document_date") < ts_lit(end))
                       & (F.col("status") == "RELEASED"))
    return (h.join(_line_totals(lines), "number")
            .filter(F.col("open_lines") > 0)
            .select("number", "document_date", "open_lines",
                    F.col("open_qty").cast("decimal(29,5)").alias("open_qty")))


def customer_order_summary(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, open orders, lines and ordered quantity per customer account."""
    t = _line_totals(lines)
    return (headers.join(t, "number", "left")
            .groupBy("customer_account_code")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("status") == "RELEASED", 1)).alias("open_orders"),
                 F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
                 F.coalesce(F.sum("ordered_sum"), F.lit(0)).cast("decimal(38,5)").alias("ordered_total")))


def open_order_backlog(state: State) -> DataFrame:
    """Outstanding quantity not yet worked on open sales orders, per warehouse and due week."""
    heads = (state.documents.filter((F.col("type") == "ORDER") & (F.col("status") == "RELEASED"))
             .select(F.col("id").alias("document_id"), "due_date"))
    out = F.col("qty") - F.coalesce(F.col("action_qty"), F.lit(0))
    return (state.lines.join(heads, "document_id")
            .filter(F.col("qty").isNotNull() & (out > 0))
            .groupBy("from_location", week_start("due_date").alias("due_week"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(out).cast("decimal(38,5)").alias("outstanding_qty")))


def manufacturing_demand_by_item(candidates: DataFrame) -> DataFrame:
    """Units of each manufactured item the stored orders call for, per due week."""
    return (candidates.groupBy("item_code", week_start("due_date").alias("due_week"))
            .agg(F.count(F.lit(1)).alias("jobs"), F.sum("quantity").cast("long").alias("units")))


def order_line_changes(responses: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """How each order's lines changed between successive successful replies."""
    rows = (with_key_norm(distinct_replies(responses))
            .filter((F.col("resource") == "order") & (F.col("status") == 200))
            .select(F.col("key_norm").alias("number"), "received_at", "body", "key", "status_text",
                    member(parse_body("body"), "$.order").alias("o"))
            .filter(is_object("o")))
    # version numbers per order, ranked without putting an order in one task;
    # the reply columns order it and identify the row (rows are distinct)
    versions = (group_rank(rows.select("number", "received_at", "body", "key", "status_text"),
                           ["number"], ["received_at", "body", "key", "status_text"], "version")
                .select("number", "version",
                        F.try_variant_get(member(parse_body("body"), "$.order"), "$.order_lines",
                                          "array<variant>").alias("lines")))
    lines = (versions.select("number", "version", F.posexplode("lines").alias("position", "e"))
             .select("number", "version", "position",
                     member_int("e", "$.line_no").alias("line_no"),
                     norm_key(member_text("e", "$.stock_code", cfg.line_parse_widths["stock_code"])).alias("code"),
                     member_decimal("e", "$.ordered", 19, 5).alias("ordered"))
             .filter(F.col("line_no").isNotNull())
             .groupBy("number", "version", "line_no")
             .agg(F.min(F.struct("position", "code", "ordered")).alias("l"))
             .select("number", "version", "line_no", "l.code", "l.ordered"))
    cur = lines.select("number", "version", "line_no", F.col("code").alias("new_code"),
                       F.col("ordered").alias("new_qty"), F.lit(True).alias("_in_new"))
    prev = lines.select("number", (F.col("version") + 1).alias("version"), "line_no",
                        F.col("code").alias("old_code"), F.col("ordered").alias("old_qty"),
                        F.lit(True).alias("_in_old"))
    later = versions.filter(F.col("version") > 1).select("number", "version")
    j = (cur.filter(F.col("version") > 1)
         .join(prev, ["number", "version", "line_no"], "full_outer")
         .join(later, ["number", "version"], "left_semi"))
    both = F.col("_in_new").isNotNull() & F.col("_in_old").isNotNull()
    kinds = F.array(
        F.when(F.col("_in_old").isNull(), F.lit("added")),
        F.when(F.col("_in_new").isNull(), F.lit("removed")),
        F.when(both & ~F.col("new_qty").eqNullSafe(F.col("old_qty")), F.lit("qty_changed")),
        F.when(both & ~F.col("new_code").eqNullSafe(F.col("old_code")), F.lit("item_changed")))
    return (j.select("number", "version", "line_no", F.explode(kinds).alias("kind"),
                     "old_qty", "new_qty")
            .filter(F.col("kind").isNotNull()))


# --- integration health -------------------------------------------------------------------

def fetch_failure_rates(responses: DataFrame) -> DataFrame:
    """Daily replies, failures and failure share per resource.  Identical
    rows count once; they are recognised by fingerprint, not by shuffling
    whole rows."""
    failed = ~F.col("status").eqNullSafe(200)
    return (responses.select("resource", "status", F.to_date("received_at").alias("day"),
                             fingerprint(*REPLY_COLUMNS).alias("fp")).distinct()
            .groupBy("resource", "day")
            .agg(F.count(F.lit(1)).alias("replies"),
                 F.count(F.when(failed, 1)).alias("failed"),
                 F.count(F.when(F.col("status").isNull(), 1)).alias("null_status"))
            .withColumn("failure_rate", F.col("failed") / F.col("replies")))


def refetch_waste(responses: DataFrame) -> DataFrame:
    """Keys fetched more than once, and how often the answer actually changed.
    Rows and bodies are compared by fingerprint, so no body is shuffled."""
    rows = (with_key_norm(responses)
            .select("resource", "key_norm", "received_at",
                    F.when((F.col("status") == 200) & F.col("body").isNotNull(),
                           fingerprint("body")).alias("body_fp"),
                    fingerprint(*REPLY_COLUMNS).alias("fp"))
            .distinct())
    return (rows.groupBy("resource", "key_norm")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_distinct("body_fp").alias("distinct_bodies"),
                 F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
            .filter(F.col("fetches") > 1))


def heavy_hitter_keys(responses: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Keys holding more than ``threshold`` of all reply rows.

    One pass over the replies: exact per-key counts from a partial aggregate
    (checkpointed), the total summed from those counts, then a filter.
    Exact counts are within any approximation bound.
    """
    from ordersync.session import ensure_work_dir
    ensure_work_dir(responses.sparkSession)
    keyed = responses.withColumn("key_norm", norm_key("key"))
    counts = (keyed.groupBy("resource", "key_norm").agg(F.count(F.lit(1)).alias("estimate"))
              .checkpoint(eager=True))
    total = counts.agg(F.sum("estimate")).first()[0] or 0
    return (counts.filter(F.col("estimate") > F.lit(threshold * total))
            .withColumn("share", F.col("estimate") / F.lit(float(max(total, 1)))))


# --- stored-state quality -----------------------------------------------------------------

def duplicate_headers(documents: DataFrame) -> DataFrame:
    """Normalised numbers stored under more than one header id."""
    return (documents.groupBy(norm_key("number").alias("number"))
            .agg(F.count(F.lit(1)).alias("headers"), F.sort_array(F.collect_list("id")).alias("ids"))
            .filter(F.col("headers") > 1))


def orphan_lines(state: State) -> DataFrame:
    """Stored lines pointing at no header, or at no or an unknown item."""
    heads = state.documents.select(F.col("id").alias("document_id")).distinct().withColumn("_h", F.lit(True))
    items = state.items.select(F.col("id").alias("item_id")).distinct().withColumn("_i", F.lit(True))
    j = state.lines.join(heads, "document_id", "left").join(items, "item_id", "left")
    problems = F.array(
        F.when(F.col("_h").isNull(), F.lit("no_header")),
        F.when(F.col("item_id").isNull(), F.lit("no_item_id")),
        F.when(F.col("item_id").isNotNull() & F.col("_i").isNull(), F.lit("unknown_item")))
    return (j.select("id", "document_id", F.explode(problems).alias("problem"))
            .filter(F.col("problem").isNotNull()))


def orders_by_component(state: State) -> DataFrame:
    """Sales orders that wait for a component: what their released work orders still need of it.

    A work order is numbered after its sales order, with ``_`` and the line number at the end."""
    items = state.items.select(F.col("id").alias("item_id"), norm_key("code").alias("component_code"))
    works = (state.documents.filter("type = 'WORKORDER' AND status = 'RELEASED' AND contains(number, '_')")
             .select(F.col("id").alias("document_id"),
                     norm_key(F.regexp_replace("number", "_[^_]*$", "")).alias("order_number")))
    orders = (state.documents.filter("type = 'ORDER'").groupBy(norm_key("number").alias("order_number"))
              .agg(F.min_by(F.struct("partner_code", "due_date"), "id").alias("o")))
    open_lines = (state.lines.filter("type = 'INPUT'")
                  .select("document_id", "item_id",
                          (F.col("qty") - F.coalesce("action_qty", F.lit(0))).alias("outstanding"))
                  .filter("outstanding > 0"))
    waiting = (open_lines.join(works, "document_id").join(items, "item_id")
               .groupBy("component_code", "order_number", "document_id").agg(F.sum("outstanding").alias("qty"))
               .groupBy("component_code", "order_number")
               .agg(F.count(F.lit(1)).alias("work_orders"), F.sum("qty").cast("decimal(38,5)").alias("outstanding_qty")))
    return (waiting.join(orders, "order_number", "left")
            .select("component_code", "order_number", "o.partner_code", "o.due_date", "work_orders", "outstanding_qty"))


def _seconds(interval: Column) -> Column:
    """A day-time interval in seconds, whatever the session's time zone."""
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum(F.extract(F.lit(p), interval).cast("decimal(18,6)") * n for p, n in parts.items())


def job_acknowledgement_latency(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """How long the ERP took to accept job messages, per warehouse and day of sending.

    An acknowledgement belongs to the last message of its job sent before it; a
    message's first one counts.  Each job's messages and acknowledgements are
    read once in order of time, without joining one with the other."""
    sent = messages.distinct().withColumn("job", norm_key("job_no"))
    acks = (responses.filter("resource = 'job_ack' AND status = 200")
            .select(norm_key("key").alias("job"), F.col("received_at").alias("at"), F.lit(False).alias("is_sent")))
    events = sent.select("job", F.col("sent_at").alias("at"), F.lit(True).alias("is_sent")).unionAll(acks).distinct()
    so_far = Window.partitionBy("job").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    first = (events.withColumn("sent_at", F.max(F.when(F.col("is_sent"), F.col("at"))).over(so_far))
             .filter(~F.col("is_sent") & F.col("sent_at").isNotNull())
             .groupBy("job", "sent_at").agg(F.min("at").alias("acknowledged_at")))
    timed = (sent.join(first, ["job", "sent_at"], "left")
             .withColumn("seconds", _seconds(F.col("acknowledged_at") - F.col("sent_at"))))
    return (timed.groupBy("warehouse_code", F.to_date("sent_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count("acknowledged_at").alias("acknowledged"),
                 (F.sum("seconds").cast("double") / F.count("seconds")).alias("mean_seconds"),
                 F.max("seconds").cast("double").alias("max_seconds")))


# --- approximate statistics ---------------------------------------------------------------

def approx_distinct_open_orders_daily(report_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct order references listed per day (HyperLogLog++)."""
    return (report_rows.filter(F.col("reference").isNotNull())
            .groupBy(F.to_date("received_at").alias("day"))
            .agg(F.approx_count_distinct(norm_key("reference"), rsd).cast("double").alias("estimate")))


def approx_distinct_customers_per_warehouse(headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order warehouse (HyperLogLog++)."""
    return (headers.groupBy("warehouse_code")
            .agg(F.approx_count_distinct("customer_account_code", rsd).cast("double").alias("estimate")))


def line_quantity_quantiles(lines: DataFrame, items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of ordered quantity per item category."""
    cats = (items.groupBy(norm_key("code").alias("code"))
            .agg(F.min(F.struct("id", "category")).alias("c"))
            .select("code", F.col("c.category").alias("category")))
    l = (lines.filter(F.col("ordered") > 0).withColumn("code", norm_key("stock_code"))
         .join(cats, "code", "left")
         .withColumn("category", F.coalesce("category", F.lit("UNKNOWN"))))
    q = F.percentile_approx("ordered", [0.5, 0.95], accuracy)
    return (l.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("category", "lines", F.col("q")[0].cast("decimal(19,5)").alias("p50"),
                    F.col("q")[1].cast("decimal(19,5)").alias("p95")))
