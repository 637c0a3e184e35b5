"""Jobs that keep the stored state small and sound: merge duplicates, archive closed
orders, and find work orders that are no longer needed.

The jobs that change the state publish it as one new version under ``root``.  They
start from the newest version there, or from the given tables if there is none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.config import SyncConfig
from ordersync.functions import line_number_int, norm_key
from ordersync.operators import orders as O
from ordersync.plans import sync as S
from ordersync.sources import tables as T
from ordersync.sources.schemas import DOCUMENTS, LINES

CFG = SyncConfig()
ARCHIVE = {"archived_headers": DOCUMENTS, "archived_lines": LINES}


def newest_state(spark: SparkSession, data_dir: str, root: str) -> tuple[T.State, str]:
    """The state to start from, and the name of the version that follows it."""
    versions = T.published_versions(spark, root)
    state = T.read_published_state(spark, root, versions[-1]) if versions else T.read_state(spark, data_dir)
    return state, f"v{int(versions[-1][1:]) + 1 if versions else 1:06d}"


# --- duplicates -----------------------------------------------------------------------

def duplicates(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows that repeat the keys of a row with a lower id: id, kept_id.  NULL keys never match."""
    named = rows.select("id", F.struct(*(norm_key(k).alias(k) for k in keys)).alias("k"))
    for k in keys:
        named = named.filter(F.col(f"k.{k}").isNotNull())
    firsts = named.groupBy("k").agg(F.min("id").alias("kept_id"))
    return named.join(firsts, "k").filter("id > kept_id").select("id", "kept_id")


def repointed(lines: DataFrame, column: str, removed: DataFrame) -> DataFrame:
    """The lines with ``column`` naming the kept row instead of a removed one."""
    moves = removed.select(F.col("id").alias(column), "kept_id")
    return lines.join(moves, column, "left").withColumn(column, F.coalesce("kept_id", column)).select(lines.columns)


def merge_duplicates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep one of each item and document header that is stored more than once.

    The row with the lowest id stays as it is, and lines of the others point at it from
    then on.  Returns a row per removed item or header, with the lines that it had."""
    root = root or T.new_run_dir(spark, "merge_duplicates")
    state, version = newest_state(spark, data_dir, root)
    removed = {"master_items": S.materialize(duplicates(state.items, "code")),
               "doc_headers": S.materialize(duplicates(state.documents, "number", "type"))}
    lines, found = state.lines, []
    for table, column in (("master_items", "item_id"), ("doc_headers", "document_id")):
        had = state.lines.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        found.append(removed[table].join(had, "id", "left").select(
            F.lit(table).alias("table_name"), "id", "kept_id", F.coalesce("n", F.lit(0)).cast("long").alias("lines_moved")))
        lines = repointed(lines, column, removed[table])
    flags = O.refresh_multiple_entries(lines).select("id", "multiple_entries")
    merged = T.State(state.items.join(removed["master_items"], "id", "left_anti"),
                     state.documents.join(removed["doc_headers"], "id", "left_anti"),
                     lines.drop("multiple_entries").join(flags, "id").select(state.lines.columns),
                     T.state_last_ids(state))
    T.publish_state(spark, merged, root, version)
    return found[0].unionByName(found[1])


# --- closed orders --------------------------------------------------------------------

def closed_orders(documents: DataFrame, cfg: SyncConfig = CFG) -> DataFrame:
    """Headers of closed sales orders and their work orders, if all of those are closed too."""
    number, order = norm_key("number"), F.col("type") == "ORDER"
    named = documents.withColumn("_order", F.when(order, number).when(F.col("type") == "WORKORDER", order_of(number)))
    open_ = ~F.coalesce(F.col("status").isin(*cfg.terminal_statuses), F.lit(False))
    closed = named.groupBy("_order").agg(F.max(order).alias("stored"), F.max(open_).alias("open")).filter("stored AND NOT open")
    return named.join(closed, "_order", "left_semi").select(documents.columns)


def order_of(number: Column) -> Column:
    """The sales order that a work order's number names: the part before its last ``_`` (NULL without one)."""
    return F.when(F.contains(number, F.lit("_")), F.regexp_replace(number, "_[^_]*$", ""))


def archive_closed_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Move closed sales orders, their work orders and all their lines out of the state.

    The archive is part of the version that no longer has the rows in its state, so a
    run that stops halfway loses and repeats nothing.  :func:`known_headers` keeps
    archived numbers from being fetched as new orders.  Returns a row per header moved,
    with the number of its lines."""
    root = root or T.new_run_dir(spark, "archive_closed_orders")
    state, version = newest_state(spark, data_dir, root)
    headers = S.materialize(closed_orders(state.documents))
    ids = headers.select(F.col("id").alias("document_id"))
    lines = S.materialize(state.lines.join(ids, "document_id", "left_semi").select(state.lines.columns))
    left = T.State(state.items, state.documents.join(headers, "id", "left_anti"),
                   state.lines.join(ids, "document_id", "left_anti").select(state.lines.columns))
    before = T.published_versions(spark, root)
    archived = T.version_paths(spark, f"{root}/{before[-1]}") if before else {}
    T.publish_tables(spark, {**left.tables(), "archived_headers": headers, "archived_lines": lines}, root, version,
                     T.state_last_ids(state), {name: archived[name] for name in ARCHIVE if name in archived})
    counts = lines.groupBy(F.col("document_id").alias("id")).agg(F.count(F.lit(1)).alias("lines"))
    return headers.select("id", "number", "type").join(counts, "id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)).cast("long"))


def known_headers(spark: SparkSession, root: str) -> DataFrame:
    """All headers that the poll for new orders must know: those of the newest version and its archive."""
    tables = T.read_version(spark, root, schemas=T.STATE_TABLES | ARCHIVE)
    return tables["doc_headers"].unionByName(tables["archived_headers"]) if "archived_headers" in tables else tables["doc_headers"]


# --- surplus work orders --------------------------------------------------------------

def surplus_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Released work orders that no sales order needs any more, or not in that quantity.

    Reasons, the first that applies: no_order, order_closed, no_line, other_item and
    too_many.  ``surplus_qty`` is what need not be made, ``started`` whether material was used."""
    return find_surplus(T.read_state(spark, data_dir))


def find_surplus(state: T.State, cfg: SyncConfig = CFG) -> DataFrame:
    number = norm_key("number")
    jobs = (state.documents.filter("type = 'WORKORDER' AND status = 'RELEASED'")
            .select("id", "number", order_of(number).alias("order"), line_number_int(F.regexp_extract(number, "_([^_]*)$", 1)).alias("line_no")))
    orders = (state.documents.filter("type = 'ORDER'").groupBy(number.alias("order"))
              .agg(F.min(F.struct("id", "status")).alias("o")).select("order", F.col("o.id").alias("order_id"), F.col("o.status").alias("order_status")))
    wanted = jobs.join(orders, "order", "left")

    facts = F.struct("id", "item_id", "qty")
    needed = (state.lines.join(orders.select(F.col("order_id").alias("document_id")), "document_id", "left_semi")
              .groupBy(F.col("document_id").alias("order_id"), line_number_int("line_number").alias("line_no"))
              .agg(F.min(facts).alias("line")).filter("line_no IS NOT NULL"))
    made = (state.lines.join(jobs.select(F.col("id").alias("document_id")), "document_id", "left_semi")
            .groupBy(F.col("document_id").alias("id"))
            .agg(F.min(F.when(F.expr("line_number = '0' AND type = 'OUTPUT'"), facts)).alias("output"),
                 F.max(F.expr("type = 'INPUT' AND action_qty > 0")).alias("started")))
    found = wanted.join(needed, ["order_id", "line_no"], "left").join(made, "id", "left")
    qty, whole = F.col("output.qty"), F.expr("CASE WHEN line.qty < 0 THEN ceil(line.qty) ELSE floor(line.qty) END")
    reason = (F.when(F.col("order_id").isNull(), "no_order")
              .when(F.col("order_status").isin(*cfg.terminal_statuses), "order_closed")
              .when(F.col("line").isNull(), "no_line")
              .when(F.col("output.item_id") != F.col("line.item_id"), "other_item")
              .when(qty > whole, "too_many"))
    return (found.withColumn("reason", reason).filter("reason IS NOT NULL")
            .select("id", "number", "reason", F.when(F.col("reason") == "too_many", qty - whole).otherwise(qty).cast("decimal(19,5)").alias("surplus_qty"),
                    F.coalesce("started", F.lit(False)).alias("started")))
