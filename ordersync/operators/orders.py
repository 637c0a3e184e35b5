"""Sales-order reconciliation: what the sync does to every stored and staged line.

A synced order is one whose latest successful reply holds a valid
``$.order`` payload.  Its staged lines are reconciled against the stored
lines of the order's lowest-id header, without disturbing lines on which
warehouse work has started (``action_qty`` neither 0 nor NULL).  All keys
are normalised (upper case, no trailing spaces); line numbers compare as
integers.  Stored and staged lines of an order are shuffled once, by its
number, and meet in windows over the order and over each line number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersync.config import DEFAULT_NOW, SyncConfig
from ordersync.functions import (
    ts_lit,
    guard_quantity, left_text, line_number_int, norm_key, remap_location,
)
from ordersync.operators import payloads as P
from ordersync.sources.tables import State


# Columns of a stored line that the plan carries, prefixed ``s_``.
STORED_COLUMNS = ("line_number", "item_id", "qty", "action_qty", "uom", "comment", "from_location", "type",
                  "to_location", "completed", "multiple_entries", "audit_date", "audit_user")


def header_ids(documents: DataFrame) -> DataFrame:
    """Lowest header id per normalised number (any type): number, document_id."""
    return (documents.groupBy(norm_key("number").alias("number"))
            .agg(F.min("id").alias("document_id")))


def known_codes(items: DataFrame, stock_items: DataFrame | None) -> DataFrame:
    """Normalised item codes the sync can resolve: the item master, plus the
    items the item sync is about to write."""
    codes = items.select(norm_key("code").alias("code"))
    if stock_items is not None:
        codes = codes.unionByName(stock_items.filter(F.col("stock_code").isNotNull())
                                  .select(norm_key("stock_code").alias("code")))
    return codes.distinct().withColumn("known", F.lit(True))


def order_inputs(responses: DataFrame, cfg: SyncConfig = SyncConfig(), materialize: bool = False):
    """Parsed order payloads, the synced orders (valid payloads) and their
    staged lines.  With ``materialize`` the payloads are parsed once and
    checkpointed, since both outputs read them."""
    payloads = P.order_payloads(responses, cfg)
    if materialize:
        from ordersync.session import ensure_work_dir
        ensure_work_dir(responses.sparkSession)
        payloads = payloads.checkpoint(eager=True)
    valid = payloads.filter(F.col("reason").isNull())
    return payloads, P.headers_of(valid), P.lines_of(valid)


def line_plan(synced: DataFrame, staged: DataFrame, state: State,
              known: DataFrame) -> DataFrame:
    """Every stored line of a synced order and every staged line, with the
    action the sync takes on it.

    Columns: number, document_id, line_id, position, line_no, action, the
    stored line's columns prefixed ``s_`` and the staged line's columns.
    Actions: update, frozen, unresolved, delete, keep_null, keep_actioned,
    insert, superseded, blocked.
    """
    docs = synced.select("number").join(header_ids(state.documents), "number", "left")
    stored = (state.lines.join(docs.filter(F.col("document_id").isNotNull()), "document_id")
              .select("number", "document_id", F.lit(True).alias("_st"),
                      F.col("id").alias("line_id"),
                      line_number_int("line_number").alias("line_no"),
                      *[F.col(c).alias(f"s_{c}") for c in STORED_COLUMNS]))
    staged_cols = ["position", "stock_code", "code", "known", "warehouse", "measure", "description", "ordered"]
    stg = (staged.withColumn("code", norm_key("stock_code"))
           .join(known, "code", "left")
           .select("number", "line_no", F.lit(False).alias("_st"),
                   F.struct("position", "stock_code", "code", F.coalesce("known", F.lit(False)).alias("known"),
                            "warehouse", "measure", "description", "ordered").alias("_staged")))
    # orders themselves are rows too (_st NULL): they bring the header's id to the staged lines
    rows = (stored.unionByName(stg, allowMissingColumns=True).unionByName(docs, allowMissingColumns=True)
            .repartition("number"))

    # facts per (order, line number) and per order: the staged line of lowest
    # position of a number (the one that pairs), whether the number is stored,
    # and whether either side has a NULL number
    line, order = Window.partitionBy("number", "line_no"), Window.partitionBy("number")
    is_stored, is_staged = F.col("_st").eqNullSafe(True), F.col("_st").eqNullSafe(False)
    numbered, null_no = F.col("line_no").isNotNull(), F.col("line_no").isNull()
    rows = rows.select("*", F.min("_staged").over(line).alias("_first"), F.max(is_stored).over(line).alias("_ns"))
    rows = rows.select("*", F.max("document_id").over(order).alias("_document_id"),
                       F.max(null_no & is_staged).over(order).alias("_staged_null"),
                       F.max(null_no & is_stored).over(order).alias("_stored_null"),
                       F.max(is_stored).over(order).alias("_has_stored"),
                       F.max(is_staged).over(order).alias("_has_staged"))

    paired = numbered & F.col("_first").isNotNull()
    aq = F.col("s_action_qty")
    stored_action = (F.when(paired & ~((aq == 0) | aq.isNull()), F.lit("frozen"))
                     .when(paired & ~F.col("_first.known"), F.lit("unresolved"))
                     .when(paired, F.lit("update"))
                     .when((aq == 0) & (F.col("_staged_null") | (null_no & F.col("_has_staged"))), F.lit("blocked"))
                     .when(aq == 0, F.lit("delete"))
                     .when(aq.isNull(), F.lit("keep_null"))
                     .otherwise(F.lit("keep_actioned")))
    staged_action = (F.when(numbered & F.col("_ns"), F.lit("superseded"))
                     .when(~F.col("_staged.known"), F.lit("unresolved"))
                     .when(F.col("_stored_null"), F.lit("blocked"))
                     .when(null_no & F.col("_has_stored"), F.lit("blocked"))
                     .otherwise(F.lit("insert")))
    # a staged line that pairs is reported with its stored lines
    reported = is_stored | (is_staged & ~(numbered & F.col("_ns")
                                          & (F.col("_staged.position") == F.col("_first.position"))))
    return (rows.filter(reported)
            .withColumn("_line", F.when(is_staged, F.col("_staged")).when(paired, F.col("_first")))
            .select("number", F.when(is_stored, F.col("document_id")).otherwise(F.col("_document_id")).alias("document_id"),
                    "line_id", "_line.position", "line_no",
                    F.when(is_stored, stored_action).otherwise(staged_action).alias("action"),
                    *[f"s_{c}" for c in STORED_COLUMNS], *[f"_line.{c}" for c in staged_cols if c != "position"]))


def plan_for(responses: DataFrame, state: State, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """:func:`line_plan` over the replies and state as landed.  The parsed
    orders feed several branches of the plan, so they are parsed once and
    checkpointed (reliably, in the shared checkpoint folder)."""
    _, synced, staged = order_inputs(responses, cfg, materialize=True)
    known = known_codes(state.items, P.parse_stock_items(responses, cfg))
    return line_plan(synced, staged, state, known)


def reconcile_order_lines(plan: DataFrame) -> DataFrame:
    return plan.select("number", "line_id", "position", "line_no", "action")


def delete_stale_lines(plan: DataFrame) -> DataFrame:
    """Stored lines the sync deletes: missing from the payload, never worked on."""
    return (plan.filter(F.col("action") == "delete")
            .select(F.col("line_id").alias("id"), "document_id",
                    F.col("s_line_number").alias("line_number")))


def insert_order_lines(plan: DataFrame, now: dt.datetime = DEFAULT_NOW,
                       cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """New sales lines for staged lines whose number is not stored yet and
    whose item is known.  Line and item ids are assigned by the sync."""
    return (plan.filter(F.col("action") == "insert")
            .select("number", "position",
                    F.col("line_no").cast("string").alias("line_number"),
                    F.col("code").alias("item_code"),
                    F.col("ordered").alias("qty"),
                    F.col("measure").alias("uom"),
                    left_text("description", cfg.comment_width).alias("comment"),
                    remap_location("warehouse", cfg).alias("from_location"),
                    F.lit(None).cast("string").alias("to_location"),
                    F.lit(cfg.default_action_qty).cast("decimal(19,5)").alias("action_qty"),
                    F.lit(False).alias("completed"),
                    F.lit(None).cast("boolean").alias("multiple_entries"),
                    ts_lit(now).alias("audit_date"),
                    F.lit(cfg.audit_user).alias("audit_user")))


def update_order_lines(plan: DataFrame, now: dt.datetime = DEFAULT_NOW,
                       cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """New values of unactioned stored lines paired with a known staged line."""
    return (plan.filter(F.col("action") == "update")
            .select(F.col("line_id").alias("id"),
                    F.col("code").alias("item_code"),
                    F.col("measure").alias("uom"),
                    guard_quantity("s_qty", "ordered", "s_action_qty").alias("qty"),
                    left_text("description", cfg.comment_width).alias("comment"),
                    remap_location("warehouse", cfg).alias("from_location"),
                    ts_lit(now).alias("audit_date"),
                    F.lit(cfg.audit_user).alias("audit_user")))


def stale_line_report(plan: DataFrame) -> DataFrame:
    """Stored lines absent from the payload that the sync must keep."""
    return (plan.filter(F.col("action").isin("keep_null", "keep_actioned", "blocked")
                        & F.col("line_id").isNotNull() & F.col("position").isNull())
            .select(F.col("line_id").alias("id"), "number",
                    F.col("s_line_number").alias("line_number"),
                    F.col("s_action_qty").alias("action_qty"),
                    F.col("action").alias("reason")))


def actioned_line_conflicts(plan: DataFrame, items: DataFrame,
                            cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Frozen lines whose ERP quantity, item or warehouse changed after
    warehouse work started."""
    codes = items.select(F.col("id").alias("s_item_id"), norm_key("code").alias("stored_code"))
    fz = plan.filter(F.col("action") == "frozen").join(codes, "s_item_id", "left")
    qty_changed = ~F.col("ordered").eqNullSafe(F.col("s_qty"))
    item_changed = ~F.col("code").eqNullSafe(F.col("stored_code"))
    loc_changed = ~remap_location("warehouse", cfg).eqNullSafe(F.col("s_from_location"))
    return (fz.filter(qty_changed | item_changed | loc_changed)
            .select(F.col("line_id").alias("id"), "number",
                    F.col("s_qty").alias("stored_qty"),
                    F.col("ordered").alias("erp_qty"),
                    F.col("s_action_qty").alias("action_qty"),
                    (F.col("ordered") < F.col("s_action_qty")).alias("below_actioned"),
                    item_changed.alias("item_changed"),
                    loc_changed.alias("location_changed")))


def upsert_order_headers(synced: DataFrame, documents: DataFrame,
                         now: dt.datetime = DEFAULT_NOW,
                         cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Header rows of every synced order with at least one staged line: each
    matching stored header refreshed, or one new row (id NULL)."""
    orders = synced.filter(F.col("line_count") > 0)
    docs = documents.select(*[F.col(c).alias(f"d_{c}") for c in documents.columns],
                            norm_key("number").alias("d__n"))
    matched = orders.join(docs, F.col("number") == F.col("d__n"), "left")
    is_new = F.col("d_id").isNull()
    nowc = ts_lit(now)
    return matched.select(
        F.col("d_id").alias("id"),
        F.when(is_new, F.col("number")).otherwise(F.col("d_number")).alias("number"),
        F.when(is_new, F.lit("ORDER")).otherwise(F.col("d_type")).alias("type"),
        F.col("status"),
        F.col("customer_account_code").alias("description"),
        F.col("customer_account_code").alias("partner_code"),
        F.col("customer_name").alias("partner_description"),
        F.when(is_new, F.col("warehouse_code")).otherwise(F.col("d_erp_location")).alias("erp_location"),
        F.col("due_date"),
        F.when(is_new, nowc).otherwise(F.col("d_create_date")).alias("create_date"),
        nowc.alias("audit_date"),
        F.lit(cfg.audit_user).alias("audit_user"))


def repeated_items(lines: DataFrame) -> DataFrame:
    """Items on more than one line of the same document (NULL items never group)."""
    return (lines.filter(F.col("item_id").isNotNull())
            .groupBy("document_id", "item_id").agg(F.count(F.lit(1)).alias("lines"))
            .filter(F.col("lines") > 1))


def refresh_multiple_entries(lines: DataFrame) -> DataFrame:
    """The repeated-item flag recomputed for every line.  Counts are a
    partial aggregate joined back, so a hot item spreads over tasks."""
    counts = (lines.filter(F.col("item_id").isNotNull())
              .groupBy("document_id", "item_id").agg(F.count(F.lit(1)).alias("_n")))
    flagged = lines.join(counts, ["document_id", "item_id"], "left")
    new = F.when(F.col("item_id").isNull(), F.col("multiple_entries")).otherwise(F.col("_n") > 1)
    changed = ~new.eqNullSafe(F.col("multiple_entries"))
    return flagged.select("id", "document_id", "item_id", new.alias("multiple_entries"),
                          changed.alias("changed"))


def line_action_summary(plan: DataFrame, synced: DataFrame) -> DataFrame:
    """Run report of the sales-order sync: lines and orders per action and
    order status (the status the ERP reports for the order)."""
    return (plan.join(synced.select("number", "status"), "number")
            .groupBy("status", "action")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("number").alias("orders")))


def orders_to_resync(headers: DataFrame, plan: DataFrame, state: State) -> DataFrame:
    """Stored sales orders that a sync of their latest reply would change, and by how much.

    ``headers`` is what ``upsert_order_headers`` gives.  New lines count at the
    first of several headers with one number; lines already worked on, comments
    and audit columns don't count."""
    stored = state.documents.filter("type = 'ORDER'")
    facts = ["description", "partner_code", "partner_description", "status", "due_date"]
    new = headers.filter("id IS NOT NULL").select("id", F.struct(*facts).alias("new"))
    firsts = stored.groupBy(norm_key("number").alias("number")).agg(F.min("id").alias("id"))
    added = (insert_order_lines(plan).groupBy("number").agg(F.count(F.lit(1)).alias("lines_added"))
             .join(firsts, "number").select("id", "lines_added"))
    deleted = (delete_stale_lines(plan).groupBy(F.col("document_id").alias("id"))
               .agg(F.count(F.lit(1)).alias("lines_deleted")))
    codes = state.items.select(F.col("id").alias("item_id"), norm_key("code").alias("item_code"))
    columns = ["qty", "uom", "from_location", "item_code"]
    lines = state.lines.join(codes, "item_id", "left").select("id", "document_id", F.struct(*columns).alias("old"))
    changed = (update_order_lines(plan).select("id", F.struct(*columns).alias("new")).join(lines, "id")
               .filter(~F.col("old").eqNullSafe(F.col("new")))
               .groupBy(F.col("document_id").alias("id")).agg(F.count(F.lit(1)).alias("lines_changed")))
    counts = ["lines_added", "lines_deleted", "lines_changed"]
    found = stored.join(new, "id", "left")
    for part in (added, deleted, changed):
        found = found.join(part, "id", "left")
    header_changed = F.col("new").isNotNull() & ~F.struct(*facts).eqNullSafe(F.col("new"))
    return (found.select("id", "number", header_changed.alias("header_changed"),
                         *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts))
            .filter("header_changed OR lines_added + lines_deleted + lines_changed > 0"))
