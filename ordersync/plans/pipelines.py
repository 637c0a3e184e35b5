"""Runs of the whole syncs over a data folder.

Each run reads the landed tables, computes the new state with
:mod:`ordersync.plans.sync`, publishes it as a new state version (readers
see all three tables of a version or none), writes the outbox, payload log
and rejects beside it, and returns a summary of what it wrote.  Iterating
runs (fixpoint, settle) cut the lineage after every pass by
publishing the pass's state and reading it back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.config import DEFAULT_NOW, SyncConfig
from ordersync.functions import ts_lit, norm_key
from ordersync.operators import payloads as P
from ordersync.operators import reports as RP
from ordersync.operators import work_orders as W
from ordersync.operators.replies import REPLY_COLUMNS, acknowledged_jobs, latest_replies
from ordersync.sources.logs import payload_log_rows
from ordersync.plans import sync as S
from ordersync.sources import tables as T

CFG = SyncConfig()
SNAPSHOT_AT = dt.datetime(2025, 2, 15)


def _publish(spark: SparkSession, result: S.SyncResult, root: str, version: str) -> dict:
    tables = {**result.state.tables(), "outbox": result.outbox, "log": result.log,
              "rejects": result.rejects}
    unwritten = {name: df for name, df in tables.items() if name not in result.folders}
    T.publish_tables(spark, unwritten, root, version, T.state_last_ids(result.state),
                     {name: [folder] for name, folder in result.folders.items()})
    return T.read_version(spark, root, version)


def _summary(spark: SparkSession, written: dict, extra: dict | None = None) -> DataFrame:
    rows = [(name, df.count()) for name, df in sorted(written.items())]
    for k, v in (extra or {}).items():
        rows.append((k, int(v)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def publish_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three state tables, unchanged, as the source's next version.

    All versions of a source lie in one folder, :func:`state_path`, where
    readers find the newest complete one."""
    root = state_path(spark, data_dir)
    newest = max((int(v[1:]) for v in T.list_dirs(spark, root)), default=0)
    version = f"v{newest + 1:06d}"
    T.publish_state(spark, T.read_state(spark, data_dir), root, version)
    return _summary(spark, T.read_version(spark, root, version))


def state_path(spark: SparkSession, data_dir: str) -> str:
    """The folder of all published state versions of one data folder."""
    from ordersync.plans.queries import source_id
    return f"{T.work_root(spark)}/ordersync/state/{source_id(data_dir)}"


def payload_log_path(spark: SparkSession, data_dir: str) -> str:
    """The append-only payload log kept for one data folder."""
    from ordersync.plans.queries import source_id
    return f"{T.work_root(spark)}/ordersync/payload_log/{source_id(data_dir)}"


def sync_items(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Batch item sync; publishes the new item master, log and rejects,
    appends the failed latest item replies to the payload log, and returns
    the new item master."""
    responses = T.read_responses(spark, data_dir)
    res = S.sync_items(T.read_state(spark, data_dir), responses, now, CFG)
    written = _publish(spark, res, T.new_run_dir(spark, "sync_items"), "v000001")
    failed = latest_replies(responses, "item").select(*REPLY_COLUMNS)
    T.append_distinct(payload_log_rows(failed), payload_log_path(spark, data_dir))
    return written["master_items"]


def item_snapshot_as_of(spark: SparkSession, data_dir: str,
                        at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """The item master as the item sync would have left it at ``at``."""
    resp = T.read_responses(spark, data_dir).filter(F.col("received_at") <= ts_lit(at))
    return S.sync_items(T.read_state(spark, data_dir), resp, at, CFG).state.items


def sync_sales_orders(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Sync every sales order with a landed reply; publish the new state,
    outbox, log and rejects; return rows written per table."""
    res = S.sync_sales_orders(T.read_state(spark, data_dir), T.read_responses(spark, data_dir), now, CFG)
    return _summary(spark, _publish(spark, res, T.new_run_dir(spark, "sync_sales_orders"), "v000001"))


def sync_work_orders(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Sync accepted jobs into work orders and their lines; publish the new
    state, log and rejects; return rows written per table."""
    res = S.sync_work_orders(T.read_state(spark, data_dir), T.read_responses(spark, data_dir), now, CFG)
    return _summary(spark, _publish(spark, res, T.new_run_dir(spark, "sync_work_orders"), "v000001"))


def run_new_orders(state: T.State, responses: DataFrame, now: dt.datetime,
                   cfg: SyncConfig, root: str, sent_before: DataFrame | None = None) -> dict:
    """The whole chain in two published phases.  Phase A: the report's unseen
    orders are synced with their items and their job messages built.
    Phase B: jobs whose message was acknowledged become work orders.  So do
    jobs of earlier runs (``sent_before``, a DataFrame with ``job_no``) whose
    work order is missing or has no lines yet, as their job or recipe reply may
    have landed since."""
    spark = responses.sparkSession
    refs = P.distinct_references(P.parse_order_report(responses), cfg)
    fresh = RP.new_orders(refs, state.documents)
    a = S.sync_sales_orders(state, responses, now, cfg, orders=fresh)
    written_a = _publish(spark, a, root, "v000001-orders")
    after_a = T.read_published_state(spark, root, "v000001-orders")
    sent = written_a["outbox"].select(norm_key("key").alias("job_no"))
    if sent_before is not None:
        sent = sent.unionByName(W.unfinished_jobs(sent_before, after_a)).distinct()
    acked = acknowledged_jobs(responses).join(sent, "job_no", "left_semi")
    b = S.sync_work_orders(after_a, responses, now, cfg, jobs=acked)
    written_b = _publish(spark, b, root, "v000002-work-orders")
    return {"orders": written_a, "work_orders": written_b}


def sync_new_orders(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The whole chain from the open-order report to work orders, in two
    published phases; return rows written per phase and table."""
    out = run_new_orders(T.read_state(spark, data_dir), T.read_responses(spark, data_dir), now, CFG,
                         T.new_run_dir(spark, "sync_new_orders"), T.read_table(spark, data_dir, "job_messages"))
    rows = [(f"{phase}.{name}", df.count()) for phase, w in out.items() for name, df in sorted(w.items())]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def state_changes(before: T.State, after: T.State, same: tuple = ()) -> dict:
    """Rows that differ between two states, per table (both directions).
    Rows are compared by a 128-bit hash, so only hashes are shuffled.
    Tables named in ``same`` are known to be equal and aren't read."""
    def hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(F.xxhash64(*df.columns).alias("a"), F.xxhash64(F.lit(1), *df.columns).alias("b"),
                         F.lit(sign).alias("n"))

    out = dict.fromkeys(same, 0)
    for name, b in before.tables().items():
        if name in same:
            continue
        a = after.tables()[name].select(*b.columns)
        counts = hashes(b, -1).unionByName(hashes(a, 1)).groupBy("a", "b").agg(F.sum("n").alias("n"))
        out[name] = counts.agg(F.sum(F.abs("n"))).first()[0] or 0
    return out


def state_print(state: T.State) -> tuple:
    """Name, row count and hash sums of each of a state's tables: equal for equal states.
    Halves of the hashes are summed, as whole ones would not fit a long."""
    prints = []
    for name, df in state.tables().items():
        h = df.select(F.xxhash64(*sorted(df.columns)).alias("h"))
        prints.append((name, *h.agg(F.count("h"), F.sum(F.shiftright("h", 32)), F.sum(F.col("h").bitwiseAND(0xFFFFFFFF))).first()))
    return tuple(prints)


def _iterate(spark: SparkSession, data_dir: str, now: dt.datetime, parse, step, name: str, tables: tuple) -> DataFrame:
    """Passes until ``tables`` stop changing, over replies that are parsed once.
    A state that comes back would repeat for ever and is an error that names the passes."""
    responses = T.read_responses(spark, data_dir)
    replies = parse(responses, CFG)
    state = T.read_state(spark, data_dir)
    root = T.new_run_dir(spark, name)
    rows, seen, last = [], {}, ()
    while not rows or not rows[-1][-1]:
        n = len(rows) + 1
        _publish(spark, step(state, responses, now=now, cfg=CFG, replies=replies), root, f"pass{n:04d}")
        new_state = T.read_published_state(spark, root, f"pass{n:04d}")
        now_print = state_print(new_state)
        changes = state_changes(state, new_state, tuple(t[0] for t in now_print if t in last))
        settled = sum(changes[t] for t in tables) == 0
        rows.append((n, changes["master_items"], changes["doc_headers"], changes["doc_lines"], settled))
        state, last = new_state, now_print
        first = seen.setdefault(last, n)
        if first != n and not settled:
            raise RuntimeError(f"{name} never settles: pass {n} gives the state of pass {first} again")
    return spark.createDataFrame(
        rows, "pass int, items_changed bigint, headers_changed bigint, lines_changed bigint, settled boolean")


def order_resync_fixpoint(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Resync all sales orders with the same replies and time until the state
    stops changing; one row per pass."""
    return _iterate(spark, data_dir, now, S.order_replies, S.sync_sales_orders,
                    "order_resync_fixpoint", ("master_items", "doc_headers", "doc_lines"))


def work_order_settle(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Repeat the work-order sync until work-order lines stop changing; one row per pass."""
    return _iterate(spark, data_dir, now, S.job_replies, S.sync_work_orders,
                    "work_order_settle", ("doc_lines",))
