"""Manufacturing jobs: which stored sales lines need one, the outbound job
messages, and how each job progresses through acknowledgement and reply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.config import SyncConfig
from ordersync.functions import is_manufactured, concat_text, job_quantity, left_text, member_decimal, norm_key, parse_body, request_path
from ordersync.operators import payloads as P
from ordersync.operators.replies import acknowledged_jobs, latest_replies
from ordersync.sources.tables import State


def job_candidates(state: State, cfg: SyncConfig = SyncConfig(), keep: tuple = ()) -> DataFrame:
    """Stored sales-order lines whose item is manufactured (mattress or base),
    whatever the order status, action quantity or item activity.  Lines and items
    only meet if their columns ``keep`` are equal too."""
    heads = (state.documents.filter(F.col("type") == "ORDER")
             .select(F.col("id").alias("document_id"), "number", "due_date"))
    items = (state.items.filter(is_manufactured("category", cfg))
             .select(F.col("id").alias("item_id"), F.col("code").alias("item_code"), *keep))
    return (state.lines.join(heads, "document_id").join(items, ["item_id", *keep])
            .select(F.col("id").alias("line_id"),
                    concat_text("number", F.lit("_"), "line_number").alias("job_no"),
                    "item_code",
                    job_quantity("qty").alias("quantity"),
                    "from_location", "due_date", "number", *keep))


def build_job_messages(candidates: DataFrame, headers: DataFrame,
                       cfg: SyncConfig = SyncConfig(), keep: tuple = ()) -> DataFrame:
    """One PUT message per job number and columns ``keep`` (lowest line id wins a repeated number).

    The body is ``{"job": {...}}`` with members in the order the ERP expects;
    members whose value is NULL are left out.  Customer fields come from the
    order's latest parsed header.
    """
    first = (candidates.groupBy("job_no", *keep)
             .agg(F.min(F.struct("line_id", "item_code", "quantity", "from_location",
                                 "due_date", "number")).alias("c"))
             .select("job_no", *keep, "c.*"))
    cust = headers.select(F.col("number").alias("_num"), "customer_name",
                          "customer_branch_code", "customer_account_code")
    j = first.join(cust, norm_key("number") == F.col("_num"), "left")
    job = F.struct(
        F.col("job_no").alias("job_no"),
        F.col("item_code").alias("job_description"),
        F.lit(cfg.job_category).alias("job_category"),
        left_text("customer_name", cfg.customer_name_width).alias("customer_name"),
        F.col("customer_branch_code").alias("customer_branch_code"),
        F.col("customer_account_code").alias("customer_account_code"),
        F.date_format("due_date", "yyyy-MM-dd").alias("progress_date_3"),
        F.lit(cfg.invoice_method).alias("invoice_method"),
        F.col("item_code").alias("stock_code"),
        F.col("from_location").alias("warehouse_code"),
        F.col("quantity").alias("quantity"),
        F.lit(True).alias("active"))
    return j.select(F.col("job_no").alias("key"), F.lit("PUT").alias("method"),
                    request_path("/Job/", "job_no").alias("path"),
                    F.to_json(F.struct(job.alias("job"))).alias("body"), *keep)


def outbox(responses: DataFrame, state: State, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    return build_job_messages(job_candidates(state, cfg), P.parse_order_headers(responses, cfg), cfg)


def accepted_jobs(responses: DataFrame, cfg: SyncConfig = SyncConfig(),
                  jobs: DataFrame | None = None, acks: DataFrame | None = None) -> DataFrame:
    """Parsed jobs whose latest acknowledgement is 200 and whose reply names
    the requested job number."""
    jobs = jobs if jobs is not None else P.parse_jobs(responses, cfg)
    acks = acks if acks is not None else acknowledged_jobs(responses)
    acks = acks.select(F.col("job_no").alias("key_norm"))
    return (jobs.join(acks, "key_norm", "left_semi")
            .filter(norm_key("job_no") == F.col("key_norm")))


def component_requirements(responses: DataFrame, cfg: SyncConfig = SyncConfig(),
                           jobs: DataFrame | None = None,
                           components: DataFrame | None = None,
                           acks: DataFrame | None = None) -> DataFrame:
    """Bill-of-materials explosion: each accepted job's recipe lines scaled to
    the job quantity.  ``required = (quantity_required / recipe_yield) * qty``
    with decimal arithmetic: the quotient is decimal(38,19), the product
    decimal(38,6), the result rounded half away from zero to 5 decimals.
    Zero or NULL yield, or NULL job quantity, gives no rows."""
    comps = components if components is not None else P.explode_recipes(responses, cfg)
    return scale_recipes(accepted_jobs(responses, cfg, jobs, acks), comps)


def scale_recipes(jobs: DataFrame, comps: DataFrame, keep: tuple = ()) -> DataFrame:
    """Recipe lines of each job's finished good, and of equal columns ``keep``, scaled to the job."""
    j = jobs.select(F.col("key_norm").alias("job_no"), norm_key("stock_code").alias("finished_code"),
                    "quantity", "warehouse_code", *keep)
    scale = F.try_divide(F.col("quantity_required"), F.col("recipe_yield"))
    required = F.try_multiply(scale, F.col("quantity")).try_cast("decimal(19,5)")
    return (j.join(comps, ["finished_code", *keep])
            .filter(F.col("recipe_yield").isNotNull() & (F.col("recipe_yield") != 0)
                    & F.col("quantity").isNotNull())
            .select("job_no", "position", norm_key("stock_code").alias("component_code"),
                    required.alias("required"), "warehouse_code"))


def material_requirements(requirements: DataFrame) -> DataFrame:
    """Total component material of all accepted jobs per component and warehouse."""
    return (requirements.groupBy("component_code", "warehouse_code")
            .agg(F.count_distinct("job_no").alias("jobs"),
                 F.sum("required").cast("decimal(38,5)").alias("required_total")))


def job_coverage(responses: DataFrame, state: State, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Every job the stored orders need, tracked through acknowledgement, job
    reply and stored work order."""
    jobs = (job_candidates(state, cfg).filter(F.col("job_no").isNotNull())
            .select(norm_key("job_no").alias("job_no")).distinct())
    ack = latest_replies(responses, "job_ack").select(F.col("key_norm").alias("job_no"),
                                                      F.col("status").alias("ack_status"))
    rep = latest_replies(responses, "job").select(F.col("key_norm").alias("job_no"),
                                                  F.col("status").alias("job_status"))
    wo = (state.documents.filter(F.col("type") == "WORKORDER")
          .select(norm_key("number").alias("job_no")).distinct()
          .withColumn("work_order_stored", F.lit(True)))
    return (jobs.join(ack, "job_no", "left").join(rep, "job_no", "left")
            .join(wo, "job_no", "left")
            .select("job_no", "ack_status", "job_status",
                    F.coalesce("work_order_stored", F.lit(False)).alias("work_order_stored")))


def job_reply_mismatches(responses: DataFrame, cfg: SyncConfig = SyncConfig(),
                         jobs: DataFrame | None = None) -> DataFrame:
    """Job replies that disagree with the job sent: another number, a
    fractional quantity, or a quantity other than the acknowledged one."""
    jobs = jobs if jobs is not None else P.parse_jobs(responses, cfg)
    ok_acks = responses.filter(F.col("status") == 200)
    acks = (latest_replies(ok_acks, "job_ack")
            .select("key_norm",
                    member_decimal(parse_body("body"), "$.job.quantity", 19, 5).alias("ack_qty")))
    j = jobs.join(acks, "key_norm", "left")
    kinds = F.array(
        F.when(F.col("job_no").isNull() | (norm_key("job_no") != F.col("key_norm")),
               F.lit("number_mismatch")),
        F.when(F.col("quantity") != F.floor("quantity"), F.lit("fractional_quantity")),
        F.when(F.col("ack_qty").isNotNull() & ~F.col("quantity").eqNullSafe(F.col("ack_qty")),
               F.lit("quantity_changed")))
    return (j.select("key_norm", F.explode(kinds).alias("kind"), "job_no", "quantity")
            .filter(F.col("kind").isNotNull()))
