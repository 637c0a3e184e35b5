"""Shredding reply payloads into typed rows, and validating order payloads.

Each function takes the landed ``responses`` table, keeps the reply that
counts per key (see :mod:`ordersync.operators.replies`), parses the body once
into VARIANT and reads the members the sync uses.  Unlisted members are
ignored; missing members are NULL.  Arrays are unnested with ``posexplode``
(a narrow operator, no shuffle); per-order checks over lines use
higher-order functions on the array, so they need no shuffle either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.config import SyncConfig
from ordersync.functions import (
    is_object,
    int_member_ok_expr, is_number_kind, json_kind, member, member_bool,
    member_date, member_decimal, member_int, member_text, member_timestamp,
    norm_key, normalize_order_status, parse_body, trimmed_length,
)
from ordersync.operators.replies import latest_ok, latest_replies

ORDER_LINES = "$.order_lines"


def _parsed_once(value) -> F.Column:
    """The value as a generated column: filters on it stay above it, so they don't parse the body again."""
    return F.explode(F.array(value))


# --- open-order report ----------------------------------------------------------------

def parse_order_report(responses: DataFrame) -> DataFrame:
    """One row per element of each poll's latest successful report.

    The report is an object with exactly one member, of any name, holding an
    array of ``{"reference": order number}``; other bodies give no rows.
    Columns: key (poll key as landed), position, reference (text cut to 50).
    """
    latest = latest_replies(responses, "report", normalise=False).filter(F.col("status") == 200)
    env = F.try_variant_get(parse_body("body"), "$", "map<string,variant>")
    arr = F.try_variant_get(F.map_values(env)[0], "$", "array<variant>")
    return (latest
            .select("key", "received_at",
                    F.when(F.size(env) == 1, arr).alias("elements"))
            .select("key", "received_at", F.posexplode("elements").alias("position", "e"))
            .select("key", F.col("position").cast("int"),
                    member_text("e", "$.reference", 50).alias("reference"),
                    "received_at"))


def distinct_references(report_rows: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """One row per normalised order number listed by any report, with the
    number of distinct polls listing it.  Numbers too long for an order
    request are dropped."""
    return (report_rows.filter(F.col("reference").isNotNull())
            .withColumn("number", norm_key("reference"))
            .filter(F.length("number") <= cfg.order_number_width)
            .groupBy("number").agg(F.count_distinct("key").alias("polls")))


# --- items -----------------------------------------------------------------------------

def stock_item_replies(responses: DataFrame) -> DataFrame:
    """Latest item reply per normalised key with the parsed ``$.stockitem``."""
    latest = latest_replies(responses, "item")
    v = parse_body("body")
    return latest.select("*", _parsed_once(member(v, "$.stockitem")).alias("si"))


def parse_stock_items(responses: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Typed stock-item rows of the latest successful item replies whose
    ``$.stockitem`` is one JSON object."""
    return stock_item_rows(stock_item_replies(responses).filter(F.col("status") == 200), cfg)


def stock_item_rows(replies: DataFrame, cfg: SyncConfig = SyncConfig(), keep: tuple = ()) -> DataFrame:
    """Typed rows of these successful item replies (key_norm, si, received_at), with the columns ``keep``."""
    w = cfg.item_parse_widths
    act = member("si", "$.active")
    act_text = F.try_variant_get(act, "$", "string")
    active = (json_kind(act).isin("string", "boolean") & (F.upper(act_text) == "TRUE"))
    return (replies.filter(is_object("si"))
            .select("key_norm", *keep,
                    member_text("si", "$.stock_code", w["stock_code"]).alias("stock_code"),
                    member_text("si", "$.stock_description", w["stock_description"]).alias("stock_description"),
                    member_text("si", "$.measure", w["measure"]).alias("measure"),
                    F.coalesce(active, F.lit(False)).alias("active"),
                    member_text("si", "$.stock_category", w["stock_category"]).alias("stock_category"),
                    member_text("si", "$.product_group", w["product_group"]).alias("product_group"),
                    member_text("si", "$.id", w["id"]).alias("erp_id"),
                    "received_at"))


# --- orders ----------------------------------------------------------------------------

def _line_bad_type(e) -> F.Column:
    ordered = member(e, "$.ordered")
    ordered_ok = ordered.isNull() | (json_kind(ordered) == "null") | is_number_kind(json_kind(ordered))
    return ~(int_member_ok_expr(e, "$.line_no") & ordered_ok)


def _line_overflow(e, cfg: SyncConfig) -> F.Column:
    pw, sw = cfg.line_parse_widths, cfg.line_stage_widths
    cond = F.lit(False)
    for f in ("warehouse", "measure", "stock_code", "description"):
        cond = cond | F.coalesce(trimmed_length(member_text(e, f"$.{f}", pw[f])) > sw[f], F.lit(False))
    ordered = member(e, "$.ordered")
    big = F.try_variant_get(ordered, "$", "decimal(38,5)")
    limit = F.lit(10 ** cfg.ordered_stage_digits).cast("decimal(38,5)")
    too_big = is_number_kind(json_kind(ordered)) & F.coalesce(F.abs(big) >= limit, F.lit(True))
    return cond | too_big


def order_replies(responses: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Latest successful order reply per normalised key, parsed and validated.

    Columns: number (normalised key), key, received_at, o (``$.order`` as
    VARIANT), lines (``order_lines`` as array of VARIANT), reason (why the
    payload cannot be staged, NULL when it can).  Reasons, first failing
    wins: not_json, no_order, bad_type, overflow.
    """
    return check_orders(latest_ok(responses, "order"), cfg)


def check_orders(replies: DataFrame, cfg: SyncConfig = SyncConfig(), keep: tuple = ()) -> DataFrame:
    """Parse and validate successful order replies as in :func:`order_replies`,
    one row each; ``keep`` names further columns to pass on."""
    hp, hs = cfg.header_parse_widths, cfg.header_stage_widths
    v = parse_body("body")
    df = replies.select(F.col("key_norm").alias("number"), "key", "received_at",
                        v.alias("v"), *keep)
    df = df.select("*", member("v", "$.order").alias("o"))
    df = df.select("*", F.try_variant_get("o", ORDER_LINES, "array<variant>").alias("lines"))
    header_over = F.lit(False)
    for f in ("customer_account_code", "customer_name", "warehouse_code"):
        header_over = header_over | F.coalesce(
            trimmed_length(member_text("o", f"$.{f}", hp[f])) > hs[f], F.lit(False))
    lines = F.coalesce(F.col("lines"), F.array())
    overflow = (header_over
                | (trimmed_length("key") > cfg.order_number_width)
                | F.exists(lines, lambda e: _line_overflow(e, cfg)))
    reason = (F.when(F.col("v").isNull(), F.lit("not_json"))
              .when(~is_object("o"), F.lit("no_order"))
              .when(F.exists(lines, _line_bad_type), F.lit("bad_type"))
              .when(overflow, F.lit("overflow")))
    return df.select("number", "key", "received_at", "o", "lines", reason.alias("reason"), *keep)


def reject_payloads(responses: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Order payloads that cannot be staged, with the first failing reason.
    Columns: resource ('order'), key (as landed), reason."""
    return (order_replies(responses, cfg).filter(F.col("reason").isNotNull())
            .select(F.lit("order").alias("resource"), "key", "reason"))


def _header_columns(cfg: SyncConfig) -> list:
    w = cfg.header_parse_widths
    return [
        member_text("o", "$.customer_account_code", w["customer_account_code"]).alias("customer_account_code"),
        member_text("o", "$.customer_name", w["customer_name"]).alias("customer_name"),
        member_text("o", "$.customer_branch_code", w["customer_branch_code"]).alias("customer_branch_code"),
        normalize_order_status(member_text("o", "$.status"), cfg).alias("status"),
        member_text("o", "$.warehouse_code", w["warehouse_code"]).alias("warehouse_code"),
        member_date("o", "$.due_date").alias("due_date"),
        member_timestamp("o", "$.document_date").alias("document_date"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("int").alias("line_count"),
    ]


HEADER_FIELDS = ["customer_account_code", "customer_name", "customer_branch_code", "status",
                 "warehouse_code", "due_date", "document_date", "line_count"]
LINE_FIELDS = ["position", "line_no", "warehouse", "measure", "stock_code", "description", "ordered"]


def _typed_line(cfg: SyncConfig):
    w = cfg.line_parse_widths

    def typed(e, i):
        return F.struct(i.cast("int").alias("position"),
                        member_int(e, "$.line_no").alias("line_no"),
                        member_text(e, "$.warehouse", w["warehouse"]).alias("warehouse"),
                        member_text(e, "$.measure", w["measure"]).alias("measure"),
                        member_text(e, "$.stock_code", w["stock_code"]).alias("stock_code"),
                        member_text(e, "$.description", w["description"]).alias("description"),
                        member_decimal(e, "$.ordered", 19, 5).alias("ordered"))
    return typed


def order_payloads(responses: DataFrame, cfg: SyncConfig = SyncConfig(),
                   replies: DataFrame | None = None, keep: tuple = ()) -> DataFrame:
    """Every latest successful order reply parsed once into typed columns:
    number, key, received_at, reason, the header fields and ``staged``, the
    order lines as an array of typed structs, with the columns ``keep``.  Headers, staged lines and
    reject reasons are all projections of this one pass over the JSON."""
    rep = replies if replies is not None else order_replies(responses, cfg)
    return rep.select("number", "key", "received_at", "reason", *keep, *_header_columns(cfg),
                      F.transform("lines", _typed_line(cfg)).alias("staged"))


def _stageable(payloads: DataFrame) -> DataFrame:
    return payloads.filter(F.col("reason").isNull() | F.col("reason").isin("bad_type", "overflow"))


def headers_of(payloads: DataFrame, keep_reason: bool = False) -> DataFrame:
    extra = ["reason"] if keep_reason else []
    return _stageable(payloads).select("number", *HEADER_FIELDS, *extra)


def lines_of(payloads: DataFrame, keep_reason: bool = False) -> DataFrame:
    extra = ["reason"] if keep_reason else []
    return (_stageable(payloads).select("number", *extra, F.inline("staged"))
            .select("number", *LINE_FIELDS, *extra))


def parse_order_headers(responses: DataFrame, cfg: SyncConfig = SyncConfig(),
                        replies: DataFrame | None = None, keep_reason: bool = False) -> DataFrame:
    """One typed header row per order whose latest successful reply holds a
    ``$.order`` object, with its normalised status."""
    return headers_of(order_payloads(responses, cfg, replies), keep_reason)


def explode_order_lines(responses: DataFrame, cfg: SyncConfig = SyncConfig(),
                        replies: DataFrame | None = None, keep_reason: bool = False) -> DataFrame:
    """One typed row per element of ``$.order.order_lines`` of the latest
    successful order replies.  Repeated and NULL line numbers are kept."""
    return lines_of(order_payloads(responses, cfg, replies), keep_reason)


def width_violations(responses: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Every order text field too long for its staging width, per order and
    line: cut to the parse width, then measured ignoring trailing spaces."""
    rep = order_replies(responses, cfg).filter(F.col("reason").isNull()
                                               | F.col("reason").isin("bad_type", "overflow"))
    hp, hs = cfg.header_parse_widths, cfg.header_stage_widths
    lp, ls = cfg.line_parse_widths, cfg.line_stage_widths

    def checks(src, parse, stage):
        return F.array(*[F.struct(F.lit(f).alias("field"),
                                  trimmed_length(member_text(src, f"$.{f}", parse[f])).alias("length"),
                                  F.lit(stage[f]).alias("limit"))
                         for f in stage])

    header = (rep.select("number", F.lit(None).cast("int").alias("position"),
                         F.explode(checks("o", hp, hs)).alias("c")))
    lines = (rep.select("number", F.posexplode("lines").alias("position", "e"))
             .select("number", F.col("position").cast("int"),
                     F.explode(checks("e", lp, ls)).alias("c")))
    return (header.unionByName(lines)
            .filter(F.col("c.length") > F.col("c.limit"))
            .select("number", "position", "c.field", F.col("c.length").cast("int").alias("length")))


# --- jobs and recipes ----------------------------------------------------------------------

def parse_jobs(responses: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Typed job rows of the latest successful job replies holding a ``$.job`` object."""
    return job_rows(latest_ok(responses, "job"), cfg)


def job_rows(replies: DataFrame, cfg: SyncConfig = SyncConfig(), keep: tuple = ()) -> DataFrame:
    """Typed job rows of these replies (key_norm, body), with the columns ``keep``."""
    w = cfg.job_parse_widths
    df = replies.select("key_norm", *keep, _parsed_once(member(parse_body("body"), "$.job")).alias("j"))
    return (df.filter(is_object("j"))
            .select("key_norm", *keep,
                    member_text("j", "$.job_no", w["job_no"]).alias("job_no"),
                    member_text("j", "$.job_description", w["job_description"]).alias("job_description"),
                    member_timestamp("j", "$.date_created").alias("date_created"),
                    member_timestamp("j", "$.date_last_modified").alias("date_last_modified"),
                    member_bool("j", "$.active").alias("active"),
                    member_text("j", "$.warehouse_code", w["warehouse_code"]).alias("warehouse_code"),
                    member_text("j", "$.stock_code", w["stock_code"]).alias("stock_code"),
                    member_decimal("j", "$.quantity", 19, 5).alias("quantity"),
                    member_text("j", "$.delivery_details", w["delivery_details"]).alias("delivery_details")))


def recipe_replies(responses: DataFrame) -> DataFrame:
    """Latest successful recipe reply per finished-good code holding a
    ``$.stock_recipe`` object: finished_code, recipe_yield, lines."""
    return recipe_rows(latest_ok(responses, "recipe"))


def recipe_rows(replies: DataFrame, keep: tuple = ()) -> DataFrame:
    """Yield and lines of these recipe replies (key_norm, body), with the columns ``keep``."""
    df = replies.select(F.col("key_norm").alias("finished_code"), *keep,
                        _parsed_once(member(parse_body("body"), "$.stock_recipe")).alias("r"))
    return (df.filter(is_object("r"))
            .select("finished_code", *keep,
                    member_decimal("r", "$.recipe_yield", 19, 3).alias("recipe_yield"),
                    F.try_variant_get("r", "$.recipe_lines", "array<variant>").alias("lines")))


def explode_recipes(responses: DataFrame, cfg: SyncConfig = SyncConfig(),
                    recipes: DataFrame | None = None, keep: tuple = ()) -> DataFrame:
    """One component row per recipe line, with the recipe's yield and columns ``keep``."""
    rec = recipes if recipes is not None else recipe_replies(responses)
    return (rec.select("finished_code", *keep, "recipe_yield",
                       F.posexplode("lines").alias("position", "e"))
            .select("finished_code", *keep, F.col("position").cast("int"),
                    member_text("e", "$.stock_code", cfg.recipe_code_width).alias("stock_code"),
                    member_decimal("e", "$.quantity_required", 19, 3).alias("quantity_required"),
                    "recipe_yield"))
