"""Work orders: headers from accepted jobs, and recipes expanded into one
output line and the input (component) lines.

A work order's number is its job number ``<order>_<line>``; stored headers
match it upper-cased without trailing spaces, any type.  Line changes are
computed per job with joins keyed on the job number and item id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersync.config import DEFAULT_NOW, SyncConfig
from ordersync.functions import ts_lit, derive_job_status, guard_quantity, line_number_int, norm_key, trimmed_length
from ordersync.operators import payloads as P
from ordersync.operators.jobs import accepted_jobs
from ordersync.operators.replies import acknowledged_jobs, latest_replies
from ordersync.sources.tables import State


def header_jobs(responses: DataFrame, cfg: SyncConfig = SyncConfig(),
                jobs: DataFrame | None = None, acks: DataFrame | None = None) -> DataFrame:
    """Accepted jobs whose number and description fit their staging widths."""
    w = cfg.job_stage_widths
    return (accepted_jobs(responses, cfg, jobs, acks)
            .filter((trimmed_length("job_no") <= w["job_no"])
                    & F.coalesce(trimmed_length("job_description") <= w["job_description"],
                                 F.lit(True))))


def recipe_ok_goods(responses: DataFrame) -> DataFrame:
    """Finished goods whose latest recipe reply has status 200 (any body)."""
    return (latest_replies(responses, "recipe").filter(F.col("status") == 200)
            .select(F.col("key_norm").alias("finished_code")))


def with_recipe(jobs: DataFrame, responses: DataFrame, goods: DataFrame | None = None) -> DataFrame:
    return jobs.join(goods if goods is not None else recipe_ok_goods(responses),
                     norm_key(jobs["stock_code"]) == F.col("finished_code"), "left_semi")


def job_headers(documents: DataFrame) -> DataFrame:
    """Stored headers keyed by normalised number: job_no, document_id."""
    return documents.select(norm_key("number").alias("job_no"), F.col("id").alias("document_id"))


def job_lines(state: State, job_numbers: DataFrame) -> DataFrame:
    """Stored lines of every header matching one of the job numbers."""
    heads = job_headers(state.documents).join(job_numbers.select("job_no").distinct(), "job_no",
                                              "left_semi")
    return state.lines.join(heads, "document_id")


def upsert_work_order_headers(jobs: DataFrame, documents: DataFrame,
                              now: dt.datetime = DEFAULT_NOW,
                              cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """One row per stored header matching a job (refreshed), or one new row."""
    docs = documents.select(*[F.col(c).alias(f"d_{c}") for c in documents.columns],
                            norm_key("number").alias("d__n"))
    m = jobs.join(docs, F.col("key_norm") == F.col("d__n"), "left")
    new = F.col("d_id").isNull()

    def pick(new_value, stored_col):
        return F.when(new, new_value).otherwise(F.col(f"d_{stored_col}"))

    return m.select(
        F.col("d_id").alias("id"),
        pick(F.col("job_no"), "number").alias("number"),
        pick(F.lit("WORKORDER"), "type").alias("type"),
        pick(derive_job_status(F.col("active")), "status").alias("status"),
        pick(F.col("job_description"), "description").alias("description"),
        F.col("delivery_details").alias("partner_code"),
        pick(F.lit(None).cast("string"), "partner_description").alias("partner_description"),
        F.col("warehouse_code").alias("erp_location"),
        pick(F.lit(None).cast("date"), "due_date").alias("due_date"),
        pick(F.col("date_created"), "create_date").alias("create_date"),
        F.when(new, F.col("date_last_modified")).otherwise(ts_lit(now)).alias("audit_date"),
        pick(F.lit(cfg.audit_user), "audit_user").alias("audit_user"))


def update_output_location(jobs: DataFrame, state: State) -> DataFrame:
    """Output line ``'0'`` of each resynced work order moved to the job's warehouse."""
    j = jobs.select(F.col("key_norm").alias("job_no"), "warehouse_code")
    lines = (job_lines(state, j)
             .filter((F.col("line_number") == "0") & (F.col("type") == "OUTPUT")))
    return (lines.join(j, "job_no")
            .select("id", F.col("warehouse_code").alias("to_location"),
                    (~F.col("warehouse_code").eqNullSafe(F.col("to_location"))).alias("changed")))


def item_ids(items: DataFrame) -> DataFrame:
    """Lowest item id per normalised code: code, item_id."""
    return items.groupBy(norm_key("code").alias("code")).agg(F.min("id").alias("item_id"))


def _line_facts(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("job_no")
            .agg(F.max(F.col("item_id").isNull()).alias("null_item"),
                 F.max(line_number_int("line_number")).alias("max_line")))


def insert_output_line(jobs: DataFrame, state: State, now: dt.datetime = DEFAULT_NOW,
                       cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Line ``'0'`` for each job whose finished good is known and not on the
    work order yet, unless a stored line of it has no item."""
    j = (jobs.select(F.col("key_norm").alias("job_no"), norm_key("stock_code").alias("code"),
                     "quantity", "warehouse_code")
         .join(item_ids(state.items), "code"))
    existing = job_lines(state, j).select("job_no", "item_id", "line_number")
    facts = _line_facts(existing)
    on_order = existing.select("job_no", "item_id").distinct().withColumn("_on", F.lit(True))
    out = (j.join(facts, "job_no", "left").join(on_order, ["job_no", "item_id"], "left")
           .filter(~F.coalesce("null_item", F.lit(False)) & F.col("_on").isNull()))
    return out.select(F.col("job_no").alias("number"),
                      F.lit("0").alias("line_number"), F.lit("OUTPUT").alias("type"),
                      "item_id", F.col("quantity").alias("qty"),
                      F.col("warehouse_code").alias("to_location"),
                      F.lit(None).cast("string").alias("from_location"),
                      F.lit(None).cast("string").alias("uom"),
                      F.lit(False).alias("completed"),
                      ts_lit(now).alias("audit_date"),
                      F.lit(cfg.audit_user).alias("audit_user"))


def update_component_lines(requirements: DataFrame, state: State,
                           now: dt.datetime = DEFAULT_NOW,
                           cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Stored work-order lines whose item is in the job's current recipe get
    the scaled quantity (guarded by the quantity already worked), the job's
    warehouse and the item master's unit, even when work has started."""
    first = (requirements.groupBy("job_no", "component_code")
             .agg(F.min(F.struct("position", "required", "warehouse_code")).alias("c"))
             .select("job_no", F.col("component_code").alias("code"), "c.required",
                     "c.warehouse_code"))
    items = state.items.select(F.col("id").alias("item_id"), norm_key("code").alias("code"),
                               F.col("uom").alias("item_uom"))
    comps = first.join(items, "code")
    lines = job_lines(state, comps)
    return (lines.join(comps, ["job_no", "item_id"])
            .select("id", guard_quantity("qty", "required", "action_qty").alias("qty"),
                    F.col("warehouse_code").alias("from_location"),
                    F.col("item_uom").alias("uom"),
                    ts_lit(now).alias("audit_date"),
                    F.lit(cfg.audit_user).alias("audit_user")))


def work_order_drift(state: State, components: DataFrame, outputs: DataFrame) -> DataFrame:
    """Stored work-order lines that a resync would change, with old and new values.

    ``components`` and ``outputs`` are what ``update_component_lines`` and
    ``update_output_location`` give; a line in neither keeps its values."""
    heads = state.documents.filter("type = 'WORKORDER'").select(F.col("id").alias("document_id"), "number")
    new = (components.select("id", F.struct("qty", "from_location", "uom").alias("c"))
           .join(outputs.select("id", F.struct("to_location").alias("o")), "id", "full"))
    names = {"qty": ("qty", "c"), "from": ("from_location", "c"), "to": ("to_location", "o"), "uom": ("uom", "c")}
    pairs = [x for name, (column, source) in names.items() for x in (
        F.col(column).alias(f"stored_{name}"),
        F.when(F.col(source).isNotNull(), F.col(source)[column]).otherwise(F.col(column)).alias(f"new_{name}"))]
    lines = state.lines.join(new, "id").join(heads, "document_id").select("id", "number", "line_number", *pairs)
    same = [F.col(f"stored_{name}").eqNullSafe(F.col(f"new_{name}")) for name in names]
    return lines.filter(~(same[0] & same[1] & same[2] & same[3]))


def insert_component_lines(requirements: DataFrame, state: State, output_lines: DataFrame,
                           now: dt.datetime = DEFAULT_NOW,
                           cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """One INPUT line per known component not on the work order yet, numbered
    after the highest existing line in item-id order, unless an existing line
    has no item.  ``output_lines`` are the output lines being added."""
    comps = (requirements.withColumnRenamed("component_code", "code")
             .join(item_ids(state.items), "code"))
    existing = (job_lines(state, comps).select("job_no", "item_id", "line_number")
                .unionByName(output_lines.select(F.col("number").alias("job_no"), "item_id",
                                                 "line_number")))
    facts = _line_facts(existing)
    on_order = existing.select("job_no", "item_id").distinct().withColumn("_on", F.lit(True))
    new = (comps.join(facts, "job_no", "left").join(on_order, ["job_no", "item_id"], "left")
           .filter(~F.coalesce("null_item", F.lit(False)) & F.col("_on").isNull()))
    # a job's new lines come from one recipe, so this window's groups are
    # bounded by recipe size
    rank = F.row_number().over(Window.partitionBy("job_no").orderBy("item_id", "position"))
    return new.select(F.col("job_no").alias("number"), "position",
                      (F.coalesce("max_line", F.lit(0)) + rank).cast("string").alias("line_number"),
                      F.lit("INPUT").alias("type"), "item_id",
                      F.col("required").alias("qty"),
                      F.col("warehouse_code").alias("from_location"),
                      F.lit(None).cast("string").alias("uom"),
                      F.lit(False).alias("completed"),
                      ts_lit(now).alias("audit_date"),
                      F.lit(cfg.audit_user).alias("audit_user"))


def max_line_number(lines: DataFrame) -> DataFrame:
    """Highest numeric line number and line count of every stored document."""
    return (lines.groupBy("document_id")
            .agg(F.max(line_number_int("line_number")).alias("max_line"),
                 F.count(F.lit(1)).alias("lines")))


def work_order_progress(state: State) -> DataFrame:
    """Per stored work order: output quantity, input lines, inputs already
    worked, and inputs still missing a unit."""
    wo = (state.documents.filter(F.col("type") == "WORKORDER")
          .select("id", "number", "status"))
    ln = state.lines.join(wo.select(F.col("id").alias("document_id")), "document_id", "left_semi")
    is_input = F.col("type") == "INPUT"
    is_output = (F.col("line_number") == "0") & (F.col("type") == "OUTPUT")
    agg = (ln.groupBy("document_id")
           .agg(F.min(F.when(is_output, F.struct("id", "qty"))).alias("out"),
                F.count(F.when(is_input, 1)).alias("input_lines"),
                F.count(F.when(is_input & F.col("action_qty").isNotNull()
                               & (F.col("action_qty") != 0), 1)).alias("actioned_inputs"),
                F.count(F.when(is_input & F.col("uom").isNull(), 1)).alias("missing_uom")))
    return (wo.join(agg, wo["id"] == agg["document_id"], "left")
            .select("id", "number", "status", F.col("out.qty").alias("output_qty"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("input_lines", "actioned_inputs", "missing_uom")]))


def recipe_anomalies(responses: DataFrame, items: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Recipes the work-order sync cannot use as they are."""
    recipes = P.recipe_replies(responses)
    comps = (P.explode_recipes(responses, cfg, recipes)
             .withColumn("code", norm_key("stock_code")))
    known = (items.select(norm_key("code").alias("code"))
             .unionByName(P.parse_stock_items(responses, cfg)
                          .select(norm_key("stock_code").alias("code")))
             .filter(F.col("code").isNotNull()).distinct().withColumn("_k", F.lit(True)))
    head = recipes.select(
        "finished_code",
        F.array(F.when(F.coalesce(F.col("recipe_yield") == 0, F.lit(True)), F.lit("zero_yield")),
                F.when(F.coalesce(F.array_size("lines"), F.lit(0)) == 0, F.lit("empty"))).alias("k"))
    head = (head.select("finished_code", F.explode("k").alias("kind"))
            .filter(F.col("kind").isNotNull()).withColumn("components", F.lit(0).cast("long")))
    c = comps.filter(F.col("code").isNotNull())
    repeated = (c.groupBy("finished_code", "code").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1).groupBy("finished_code")
                .agg(F.count(F.lit(1)).alias("components"))
                .withColumn("kind", F.lit("repeated_component")))
    selfref = (c.filter(F.col("code") == F.col("finished_code"))
               .groupBy("finished_code").agg(F.count_distinct("code").alias("components"))
               .withColumn("kind", F.lit("self_reference")))
    unknown = (c.join(known, "code", "left").filter(F.col("_k").isNull())
               .groupBy("finished_code").agg(F.count_distinct("code").alias("components"))
               .withColumn("kind", F.lit("unknown_component")))
    return (head.unionByName(repeated).unionByName(selfref).unionByName(unknown)
            .select("finished_code", "kind", "components"))


def too_wide(cfg: SyncConfig = SyncConfig()) -> Column:
    """Whether a parsed job has a text that doesn't fit its staging column."""
    widths = {**cfg.job_stage_widths, "stock_code": cfg.line_stage_widths["stock_code"]}
    return F.greatest(*(F.coalesce(trimmed_length(c) > n, F.lit(False)) for c, n in widths.items()))


def unfinished_jobs(jobs: DataFrame, state: State) -> DataFrame:
    """Those of ``jobs`` (job_no) whose work order is not stored, or has no line yet."""
    with_lines = (job_headers(state.documents)
                  .join(state.lines.select("document_id"), "document_id", "left_semi").select("job_no"))
    return jobs.select(norm_key("job_no").alias("job_no")).join(with_lines, "job_no", "left_anti")


def work_order_rejects(responses: DataFrame, items: DataFrame, cfg: SyncConfig = SyncConfig(),
                       jobs: DataFrame | None = None, acks: DataFrame | None = None,
                       goods: DataFrame | None = None, components: DataFrame | None = None) -> DataFrame:
    """What the work-order sync must drop of acknowledged jobs, with a reason.

    A job that is too wide for its staging columns or names another number is
    dropped whole.  Of the others that have a recipe: an unknown finished good,
    a recipe without a usable yield, and each unknown component.  The parsed jobs,
    acknowledgements, goods with a recipe and recipe lines can be given."""
    acks = (acks if acks is not None else acknowledged_jobs(responses)).select(F.col("job_no").alias("key_norm"))
    jobs = ((jobs if jobs is not None else P.parse_jobs(responses, cfg)).join(acks, "key_norm", "left_semi")
            .select("key_norm", norm_key("stock_code").alias("good"),
                    F.when(too_wide(cfg), F.lit("too_wide"))
                    .when(~norm_key("job_no").eqNullSafe(F.col("key_norm")), F.lit("number_mismatch"))
                    .alias("reason")))
    none = F.lit(None).cast("string").alias("code")
    usable = (jobs.filter(F.col("reason").isNull())
              .join(goods if goods is not None else recipe_ok_goods(responses),
                    F.col("good") == F.col("finished_code"), "left_semi"))
    known = items.select(norm_key("code").alias("code")).distinct()
    lines = components if components is not None else P.explode_recipes(responses, cfg)
    good_yield = F.coalesce(F.col("recipe_yield") != 0, F.lit(False))
    yields = lines.groupBy(F.col("finished_code").alias("good")).agg(F.max(good_yield).alias("ok"))
    components = (lines.filter(good_yield)
                  .select(F.col("finished_code").alias("good"), norm_key("stock_code").alias("code")).distinct()
                  .join(known, "code", "left_anti"))

    def rows(df: DataFrame, reason: str, code) -> DataFrame:
        return df.select(F.col("key_norm").alias("job_no"), F.lit(reason).alias("reason"), code)

    return (jobs.filter(F.col("reason").isNotNull()).select(F.col("key_norm").alias("job_no"), "reason", none)
            .unionByName(rows(usable.join(known, F.col("good") == F.col("code"), "left_anti"), "unknown_good",
                              F.col("good").alias("code")))
            .unionByName(rows(usable.join(yields, "good").filter(~F.col("ok")), "bad_yield", none))
            .unionByName(rows(usable.join(components, "good"), "unknown_component", F.col("code"))))
