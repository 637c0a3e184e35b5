"""Whole syncs as functions from (state, responses) to a new state plus the
outbox, payload-log and rejects tables.  Nothing is written here; see
:mod:`ordersync.plans.pipelines` for the runs that publish results."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersync.config import DEFAULT_NOW, SyncConfig
from ordersync.functions import ts_lit, guard_quantity, left_text, line_number_int, norm_key, remap_location
from ordersync.operators import items as I
from ordersync.operators import jobs as J
from ordersync.operators import orders as O
from ordersync.operators import payloads as P
from ordersync.operators import work_orders as W
from ordersync.operators.relational import assign_ids
from ordersync.operators.replies import acknowledged_jobs, latest_replies
from ordersync.sources import schemas as S
from ordersync.sources.logs import comment_for
from ordersync.sources.tables import State, new_run_dir, write_table


@dataclass
class SyncResult:
    """The outcome of a sync.  ``folders`` names the tables that are written
    already and where, so that publishing them doesn't write them again."""
    state: State
    outbox: DataFrame
    log: DataFrame
    rejects: DataFrame
    folders: dict = field(default_factory=dict)


def materialize(df: DataFrame) -> DataFrame:
    """Compute once and cut the lineage (a reliable checkpoint in the shared
    checkpoint folder), for results that feed several outputs."""
    from ordersync.session import ensure_work_dir
    ensure_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def _reply_log(replies: DataFrame, comment: str | None = None) -> DataFrame:
    c = F.lit(comment) if comment else comment_for(F.col("resource"))
    return replies.select(F.col("received_at").alias("logged_at"), F.col("body").alias("json"),
                          c.alias("comment"), "resource", "key")


@dataclass
class OrderReplies:
    """What the sales-order sync takes from the landed replies, parsed once for any number of passes."""
    items: DataFrame      # the stock items to apply
    failures: DataFrame   # item replies that can't be applied, with their verdict
    attempted: DataFrame  # the newest order replies
    payloads: DataFrame   # the successful ones of them, typed


@dataclass
class JobReplies:
    """What the work-order sync takes from the landed replies, parsed once for any number of passes."""
    jobs: DataFrame        # all parsed jobs
    acks: DataFrame        # the acknowledged ones
    goods: DataFrame       # finished goods with a successful recipe reply
    components: DataFrame  # the recipes' lines
    mismatches: DataFrame  # job replies that name another number
    failed: DataFrame      # failed job and recipe replies


def order_replies(responses: DataFrame, cfg: SyncConfig = SyncConfig(), orders: DataFrame | None = None) -> OrderReplies:
    """The replies of all sales orders (or only of ``orders``) and of all items."""
    newest = latest_replies(responses, "order")
    if orders is not None:
        newest = newest.join(orders.select(F.col("number").alias("key_norm")), "key_norm", "left_semi")
    root = new_run_dir(responses.sparkSession, "replies")
    attempted = write_table(newest, f"{root}/order")
    checked = P.check_orders(attempted.filter(F.col("status").eqNullSafe(200)), cfg)
    return OrderReplies(materialize(I.applied_items(responses, cfg)),
                        materialize(I.item_reply_status(responses, cfg).filter("verdict <> 'applied'")),
                        attempted, write_table(P.order_payloads(responses, cfg, checked), f"{root}/payloads"))


def job_replies(responses: DataFrame, cfg: SyncConfig = SyncConfig()) -> JobReplies:
    """The replies about jobs and recipes."""
    jobs = materialize(P.parse_jobs(responses, cfg))
    mismatches = J.job_reply_mismatches(responses, cfg, jobs).filter(F.col("kind") == "number_mismatch")
    failed = latest_replies(responses.filter(F.col("resource").isin("job", "recipe"))).filter(~F.col("status").eqNullSafe(200))
    return JobReplies(jobs, materialize(acknowledged_jobs(responses)), materialize(W.recipe_ok_goods(responses)),
                      materialize(P.explode_recipes(responses, cfg)), materialize(mismatches), materialize(failed))


# --- items ------------------------------------------------------------------------------

def sync_items(state: State, responses: DataFrame, now: dt.datetime = DEFAULT_NOW,
               cfg: SyncConfig = SyncConfig(), replies: OrderReplies | None = None) -> SyncResult:
    """Upsert the item master from the latest item replies; log failed
    fetches and reject successful replies that cannot be applied."""
    status = replies.failures if replies else I.item_reply_status(responses, cfg)
    items = I.upsert_items(state.items, replies.items if replies else I.applied_items(responses, cfg), now, cfg)
    spark = responses.sparkSession
    return SyncResult(State(items, state.documents, state.lines, state.last_ids), _empty(spark, S.OUTBOX),
                      I.item_failures_log(status), I.item_rejects(status))


# --- sales orders -------------------------------------------------------------------------

def _upsert_headers(state: State, rows: DataFrame) -> DataFrame:
    """Apply header rows from an upsert: rows with an id replace that header,
    rows without get new ids in number order."""
    upd = rows.filter(F.col("id").isNotNull())
    new = rows.filter(F.col("id").isNull()).drop("id")
    kept = state.documents.join(upd.select("id"), "id", "left_anti")
    new = assign_ids(new, ["number"], state.last_id("doc_headers"))
    return kept.unionByName(upd.select(*S.DOCUMENTS.fieldNames())).unionByName(
        new.select(*S.DOCUMENTS.fieldNames()))


def _refresh_flags(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Recompute the repeated-item flag on the lines of the given documents."""
    docs = documents.select(F.col("id").alias("document_id")).distinct().withColumn("_sync", F.lit(True))
    alike = F.count(F.lit(1)).over(Window.partitionBy("document_id", "item_id"))
    flag = (F.when(F.col("_sync").isNull() | F.col("item_id").isNull(), F.col("multiple_entries"))
            .otherwise(F.col("_n") > 1))
    return (lines.join(docs, "document_id", "left").withColumn("_n", alike)
            .withColumn("multiple_entries", flag).select(*S.LINES.fieldNames()))


def sync_sales_orders(state: State, responses: DataFrame, now: dt.datetime = DEFAULT_NOW,
                      cfg: SyncConfig = SyncConfig(), orders: DataFrame | None = None,
                      replies: OrderReplies | None = None) -> SyncResult:
    """Sync every sales order with a valid landed reply (or only ``orders``,
    a DataFrame with a ``number`` column): refresh items, upsert headers,
    reconcile lines, refresh repeat flags and build the job messages.
    Repeated syncs of the same replies can share them as ``replies``."""
    nowc = ts_lit(now)
    replies = replies or order_replies(responses, cfg, orders)
    root = new_run_dir(responses.sparkSession, "sales_orders")
    folders = {name: f"{root}/{name}" for name in ("master_items", "doc_headers", "doc_lines", "outbox")}
    item_run = sync_items(state, responses, now, cfg, replies)
    items = write_table(item_run.state.items, folders["master_items"])
    payloads = replies.payloads
    rejected = payloads.filter(F.col("reason").isNotNull()).select("number", "key", "reason")
    valid = payloads.filter(F.col("reason").isNull())
    synced = P.headers_of(valid)
    staged = P.lines_of(valid)
    known = items.select(norm_key("code").alias("code")).distinct().withColumn("known", F.lit(True))
    plan = write_table(O.line_plan(synced, staged, State(items, state.documents, state.lines), known), f"{root}/plan")

    documents = write_table(_upsert_headers(state, O.upsert_order_headers(synced, state.documents, now, cfg)),
                            folders["doc_headers"])
    doc_ids = O.header_ids(documents)
    codes = W.item_ids(items)

    # stored lines: the plan holds those of synced orders; apply updates, drop deletes
    planned = plan.filter(F.col("line_id").isNotNull())
    is_upd = F.col("action") == "update"
    new = {"item_id": F.col("item_id"), "uom": F.col("measure"),
           "qty": guard_quantity("s_qty", "ordered", "s_action_qty"),
           "comment": left_text("description", cfg.comment_width),
           "from_location": remap_location("warehouse", cfg),
           "audit_date": nowc, "audit_user": F.lit(cfg.audit_user)}
    resynced = (planned.filter(F.col("action") != "delete").join(codes, "code", "left")
                .select(F.col("line_id").alias("id"), "document_id",
                        *[(F.when(is_upd, new[c]).otherwise(F.col(f"s_{c}")) if c in new else F.col(f"s_{c}")).alias(c)
                          for c in O.STORED_COLUMNS]))
    others = state.lines.join(planned.select("document_id").distinct(), "document_id", "left_anti")
    stored = resynced.unionByName(others)

    # inserted lines get ids in (document, staged position) order, above every id given before
    last_line = state.last_id("doc_lines")
    ins = (plan.filter(F.col("action") == "insert").drop("document_id")
           .join(doc_ids, "number").join(codes, "code"))
    ins = assign_ids(ins.select("document_id", "position", "item_id", "line_no", "ordered",
                                "measure", "description", "warehouse"),
                     ["document_id", "position"], last_line)
    inserted = ins.select(
        "id", "document_id", "item_id", F.col("line_no").cast("string").alias("line_number"),
        F.lit(None).cast("string").alias("type"), F.col("ordered").alias("qty"),
        F.lit(cfg.default_action_qty).cast("decimal(19,5)").alias("action_qty"),
        F.col("measure").alias("uom"), left_text("description", cfg.comment_width).alias("comment"),
        remap_location("warehouse", cfg).alias("from_location"),
        F.lit(None).cast("string").alias("to_location"), F.lit(False).alias("completed"),
        F.lit(None).cast("boolean").alias("multiple_entries"),
        nowc.alias("audit_date"), F.lit(cfg.audit_user).alias("audit_user"))

    synced_docs = documents.join(synced.select(F.col("number").alias("_n")),
                                 norm_key("number") == F.col("_n"), "left_semi")
    lines = write_table(_refresh_flags(stored.unionByName(inserted), synced_docs), folders["doc_lines"])
    new_state = State(items, documents, lines, {**state.last_ids, "doc_lines": last_line})

    cand = J.job_candidates(State(items, synced_docs, lines), cfg)
    outbox = write_table(J.build_job_messages(cand, synced, cfg), folders["outbox"])

    log = (_reply_log(replies.attempted)
           .unionByName(item_run.log)
           .unionByName(outbox.select(nowc.alias("logged_at"), F.col("body").alias("json"),
                                      F.lit("job message to send").alias("comment"),
                                      F.lit("job_put").alias("resource"), "key")))
    rejects = (rejected
               .select(F.lit("order").alias("resource"), "key",
                       F.lit(None).cast("int").alias("position"), "reason")
               .unionByName(item_run.rejects)
               .unionByName(plan.filter(F.col("action") == "unresolved")
                            .select(F.lit("order_line").alias("resource"),
                                    F.col("number").alias("key"), "position",
                                    F.lit("unknown_item").alias("reason"))))
    return SyncResult(new_state, outbox, log, rejects, folders)


# --- work orders ----------------------------------------------------------------------------

def work_order_lines(new: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """New output and input lines, with ids, as rows of the line table."""
    return new.select(
        "id", "document_id", "item_id", "line_number", "type", "qty",
        F.lit(cfg.default_action_qty).cast("decimal(19,5)").alias("action_qty"), "uom",
        F.lit(None).cast("string").alias("comment"), "from_location", "to_location",
        "completed", F.lit(None).cast("boolean").alias("multiple_entries"),
        "audit_date", "audit_user")


def sync_work_orders(state: State, responses: DataFrame, now: dt.datetime = DEFAULT_NOW,
                     cfg: SyncConfig = SyncConfig(), jobs: DataFrame | None = None,
                     replies: JobReplies | None = None) -> SyncResult:
    """Upsert work-order headers for accepted jobs (or only ``jobs``, a
    DataFrame with ``job_no``), then update and add their output and input
    lines from the recipes.  Jobs too wide for their staging columns are
    rejected and change nothing.  Repeated syncs of the same replies can share
    them as ``replies``."""
    nowc = ts_lit(now)
    replies = replies or job_replies(responses, cfg)
    acks, goods, recipes = replies.acks, replies.goods, replies.components
    parsed = replies.jobs.filter(~W.too_wide(cfg))
    if jobs is not None:
        parsed = parsed.join(jobs.select(F.col("job_no").alias("key_norm")), "key_norm", "left_semi")
    hjobs = materialize(W.header_jobs(responses, cfg, parsed, acks))
    documents = materialize(_upsert_headers(state, W.upsert_work_order_headers(hjobs, state.documents, now, cfg)))
    st1 = State(state.items, documents, state.lines)

    reqs = materialize(J.component_requirements(responses, cfg, parsed, recipes, acks))
    comp_upd = W.update_component_lines(reqs, st1, now, cfg)
    out_upd = W.update_output_location(W.with_recipe(hjobs, responses, goods), st1)
    out_ins = materialize(W.insert_output_line(
        W.with_recipe(J.accepted_jobs(responses, cfg, parsed, acks), responses, goods), st1, now, cfg))
    comp_ins = W.insert_component_lines(reqs, st1, out_ins, now, cfg)

    cu = comp_upd.select("id", F.col("qty").alias("_qty"), F.col("from_location").alias("_from"),
                         F.col("uom").alias("_uom"), F.lit(True).alias("_cu"))
    ou = out_upd.select("id", F.col("to_location").alias("_to"), F.lit(True).alias("_ou"))
    lj = state.lines.join(cu, "id", "left").join(ou, "id", "left")
    c, o = F.col("_cu").isNotNull(), F.col("_ou").isNotNull()
    stored = lj.select(
        "id", "document_id", "item_id", "line_number", "type",
        F.when(c, F.col("_qty")).otherwise(F.col("qty")).alias("qty"), "action_qty",
        F.when(c, F.col("_uom")).otherwise(F.col("uom")).alias("uom"), "comment",
        F.when(c, F.col("_from")).otherwise(F.col("from_location")).alias("from_location"),
        F.when(o, F.col("_to")).otherwise(F.col("to_location")).alias("to_location"),
        "completed", "multiple_entries",
        F.when(c, nowc).otherwise(F.col("audit_date")).alias("audit_date"),
        F.when(c, F.lit(cfg.audit_user)).otherwise(F.col("audit_user")).alias("audit_user"))

    last_line = state.last_id("doc_lines")
    heads = documents.groupBy(norm_key("number").alias("number")).agg(F.min("id").alias("document_id"))
    new = (out_ins.unionByName(comp_ins.drop("position"), allowMissingColumns=True)
           .join(heads, "number"))
    new = assign_ids(new.withColumn("_ln", line_number_int("line_number")),
                     ["document_id", "_ln", "item_id"], last_line)
    lines = materialize(stored.unionByName(work_order_lines(new, cfg)))

    failed_jobs = replies.failed.filter("resource = 'job'")
    failed_recipes = (replies.failed.filter("resource = 'recipe'")
                      .join(hjobs.select(norm_key("stock_code").alias("key_norm")), "key_norm",
                            "left_semi"))
    log = _reply_log(failed_jobs).unionByName(_reply_log(failed_recipes))
    rejects = (replies.mismatches
               .select(F.lit("job").alias("resource"), F.col("key_norm").alias("key"),
                       F.lit(None).cast("int").alias("position"),
                       F.lit("job_number_mismatch").alias("reason")))
    dropped = (W.work_order_rejects(responses, state.items, cfg, replies.jobs, acks, goods, recipes)
               .filter(F.col("reason") != "number_mismatch"))
    if jobs is not None:
        dropped = dropped.join(jobs.select("job_no"), "job_no", "left_semi")
    rejects = rejects.unionByName(
        dropped.select(F.lit("job").alias("resource"), F.col("job_no").alias("key"),
                       F.lit(None).cast("int").alias("position"),
                       F.concat_ws(": ", "reason", "code").alias("reason")))
    new_state = State(state.items, documents, lines, {**state.last_ids, "doc_lines": last_line})
    return SyncResult(new_state, _empty(responses.sparkSession, S.OUTBOX), log, rejects)
