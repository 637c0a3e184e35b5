"""Item master sync: classify item replies, upsert the item master, and
report where the stored master and the ERP disagree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.config import DEFAULT_NOW, SyncConfig
from ordersync.functions import ts_lit, is_object, member_text, norm_key
from ordersync.operators import payloads as P
from ordersync.operators.relational import assign_ids, max_id

ITEM_COLUMNS = ["id", "code", "formatted_code", "description", "uom", "category", "type",
                "erp_id", "is_active", "audit_date", "audit_user"]


def item_reply_status(responses: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Latest item reply per key with its verdict: failed, invalid or applied."""
    return item_verdicts(P.stock_item_replies(responses), cfg)


def item_verdicts(rep: DataFrame, cfg: SyncConfig = SyncConfig(), keep: tuple = ()) -> DataFrame:
    """The verdict on each of these item replies, with the columns ``keep``."""
    code = member_text("si", "$.stock_code", cfg.item_parse_widths["stock_code"])
    verdict = (F.when(~F.col("status").eqNullSafe(200), F.lit("failed"))
               .when(~is_object("si") | code.isNull(), F.lit("invalid"))
               .otherwise(F.lit("applied")))
    return rep.select("key_norm", "key", "status", "body", "received_at",
                      verdict.alias("verdict"), norm_key(code).alias("code_norm"), *keep)


def applied_items(responses: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Parsed stock items that the sync applies, one per normalised code (the
    most recently received wins when two keys name the same code)."""
    parsed = P.parse_stock_items(responses, cfg).filter(F.col("stock_code").isNotNull())
    cols = [c for c in parsed.columns if c not in ("received_at", "key_norm")]
    return (parsed.withColumn("code_norm", norm_key("stock_code"))
            .groupBy("code_norm")
            .agg(F.max(F.struct("received_at", "key_norm", *cols)).alias("r"))
            .select("code_norm", *[F.col(f"r.{c}").alias(c) for c in cols]))


def item_sync_actions(responses: DataFrame, items: DataFrame,
                      cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """What the item sync does with each item reply key."""
    st = item_reply_status(responses, cfg)
    counts = items.groupBy(norm_key("code").alias("_c")).agg(F.count(F.lit(1)).alias("_m"))
    probe = F.coalesce(F.col("code_norm"), F.col("key_norm"))
    j = st.join(counts, probe == F.col("_c"), "left")
    matched = F.coalesce(F.col("_m"), F.lit(0)).cast("long")
    action = (F.when(F.col("verdict") != "applied", F.col("verdict"))
              .when(matched > 0, F.lit("update")).otherwise(F.lit("insert")))
    return j.select("key_norm", action.alias("action"), matched.alias("matched_rows"))


def assign_item_ids(responses: DataFrame, items: DataFrame,
                    cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Stable ids for items about to be inserted: above every stored id and
    increasing with the normalised code."""
    acts = item_sync_actions(responses, items, cfg).filter(F.col("action") == "insert")
    codes = (item_reply_status(responses, cfg).join(acts, "key_norm", "left_semi")
             .select(F.col("code_norm").alias("code")).distinct())
    return assign_ids(codes, ["code"], max_id(items)).select("code", "id")


def upsert_items(items: DataFrame, applied: DataFrame, now: dt.datetime = DEFAULT_NOW,
                 cfg: SyncConfig = SyncConfig(), registry: DataFrame | None = None) -> DataFrame:
    """The new item master: stored rows updated by the reply with the same
    normalised code (NULLs included), plus one new row per unmatched code.
    New ids follow the normalised code above every stored id, or come from
    ``registry`` (code_norm, id) when one is kept across runs."""
    it = items.select(*[F.col(c).alias(f"s_{c}") for c in ITEM_COLUMNS],
                      norm_key("code").alias("_n"))
    j = it.join(applied, F.col("_n") == F.col("code_norm"), "left")
    hit = F.col("code_norm").isNotNull()

    def upd(stored, new):
        return F.when(hit, F.col(new)).otherwise(F.col(f"s_{stored}")).alias(stored)

    updated = j.select(
        F.col("s_id").alias("id"), upd("code", "stock_code"), F.col("s_formatted_code").alias("formatted_code"),
        upd("description", "stock_description"), upd("uom", "measure"),
        upd("category", "stock_category"), upd("type", "product_group"),
        F.col("s_erp_id").alias("erp_id"), upd("is_active", "active"),
        F.col("s_audit_date").alias("audit_date"), F.col("s_audit_user").alias("audit_user"))
    new = applied.join(it.select("_n"), F.col("code_norm") == F.col("_n"), "left_anti")
    if registry is None:
        new = assign_ids(new, ["code_norm"], max_id(items))
    else:
        new = new.join(registry, "code_norm")
    inserted = new.select(
        "id", F.col("stock_code").alias("code"), F.col("stock_code").alias("formatted_code"),
        F.col("stock_description").alias("description"), F.col("measure").alias("uom"),
        F.col("stock_category").alias("category"), F.col("product_group").alias("type"),
        "erp_id", F.col("active").alias("is_active"),
        ts_lit(now).alias("audit_date"),
        F.lit(cfg.audit_user).alias("audit_user"))
    return updated.unionByName(inserted).select(*ITEM_COLUMNS)


def item_master_drift(responses: DataFrame, items: DataFrame,
                      cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Per stored item and field, where the master differs from the ERP's
    latest word on the item (NULL-safe)."""
    a = applied_items(responses, cfg)
    j = items.join(a, norm_key(items["code"]) == a["code_norm"])

    def txt(c):
        return c.cast("string")

    pairs = [("code", items["code"], a["stock_code"]),
             ("description", items["description"], a["stock_description"]),
             ("uom", items["uom"], a["measure"]),
             ("category", items["category"], a["stock_category"]),
             ("type", items["type"], a["product_group"]),
             ("is_active", items["is_active"].cast("string"), a["active"].cast("string"))]
    fields = F.array(*[F.struct(F.lit(n).alias("field"), txt(s).alias("stored"),
                                txt(e).alias("erp")) for n, s, e in pairs])
    return (j.select(items["id"].alias("id"), F.explode(fields).alias("f"))
            .filter(~F.col("f.stored").eqNullSafe(F.col("f.erp")))
            .select("id", "f.field", "f.stored", "f.erp"))


def item_failures_log(status: DataFrame) -> DataFrame:
    """Log rows for item keys whose latest reply failed."""
    return (status.filter(F.col("verdict") == "failed")
            .select(F.col("received_at").alias("logged_at"), F.col("body").alias("json"),
                    F.lit("item fetch failed").alias("comment"),
                    F.lit("item").alias("resource"), "key"))


def item_rejects(status: DataFrame, keep: tuple = ()) -> DataFrame:
    """Reject rows for successful item replies that cannot be applied."""
    return (status.filter(F.col("verdict") == "invalid")
            .select(F.lit("item").alias("resource"), "key",
                    F.lit(None).cast("int").alias("position"),
                    F.lit("invalid_item_payload").alias("reason"), *keep))
