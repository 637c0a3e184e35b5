"""Applying landed replies as they arrive.

Every stream reads the landed ``responses`` with an explicit schema through
the file source (``trigger(availableNow=True)``: everything landed so far,
then stop) and publishes one version folder per micro-batch, named by its
batch id and marked published only after all its tables are written.
Replaying a batch after a stop finds the version and writes nothing; the
stream's progress is in its checkpoint folder, so a restart resumes where it
stopped.

Streams that keep one result per key (newest replies, acknowledged jobs,
failure counts, the payload log, new work orders) are streaming aggregations.
Their memory is Spark's state store, and a batch writes only the keys that it
changed; readers take the newest row of each key.  They have no watermark, so
a row counts however late it lands, and a row delivered twice counts once.
State grows with the number of keys: on a cluster, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.

Streams that rebuild whole tables (item master, order admission, the full
sync) keep the newest replies and the hashes of all rows seen in their versions.

Rows may land late and in any order: results are merged with the same
``max`` ordering as the batch jobs, so the final tables equal the batch
queries over the whole table whatever the batch split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.config import DEFAULT_NOW, SyncConfig
from ordersync.functions import norm_key
from ordersync.operators import items as I
from ordersync.operators import jobs as J
from ordersync.operators import payloads as P
from ordersync.operators import reports as RP
from ordersync.operators import work_orders as W
from ordersync.operators.relational import assign_ids, max_id
from ordersync.operators.replies import REPLY_COLUMNS, fingerprint, with_key_norm
from ordersync.plans import sync as S
from ordersync.sources import tables as T
from ordersync.sources.logs import payload_log_rows
from ordersync.sources.schemas import RESPONSES, STATE_TABLES

CFG = SyncConfig()
LATEST_COLUMNS = ["resource", "key_norm", "key", "status", "status_text", "body", "received_at", "replies"]


# --- framework ----------------------------------------------------------------------------

def response_stream(spark: SparkSession, source: str, max_files: int | None = None, schema=RESPONSES) -> DataFrame:
    """Landed replies (or rows of another ``schema``) as a stream.  ``source`` is a folder
    of files, or one parquet file (then its folder is watched for that name)."""
    # By default files a week older than the newest one are skipped; landed replies never age out.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, p = T._fs(spark, source)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))
    return reader.parquet(source)


# Layout of a stream's folder; a stream never resumes from another layout's progress.
STREAM_LAYOUT = "layout-5"


def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """The stream's own folder under the shared work folder, one per source."""
    from ordersync.plans.queries import source_id
    return f"{T.work_root(spark)}/ordersync/streams/{STREAM_LAYOUT}/{name}/{source_id(source)}"


def _version(bid: int) -> str:
    return f"b{bid:012d}"


def _versions(spark, root):
    return T.published_versions(spark, f"{root}/versions")


def read_latest_version(spark: SparkSession, root: str) -> dict:
    """Tables of the stream's newest published batch version (empty before the first)."""
    if not _versions(spark, root):
        return {}
    return T.read_version(spark, f"{root}/versions")


def read_all(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """Union of one table over every published version (per-batch deltas)."""
    paths = T.version_paths(spark, *(f"{root}/versions/{v}" for v in _versions(spark, root))).get(table)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def run_stream(spark: SparkSession, source: str, root: str, handler,
               max_files: int | None = None) -> None:
    """Run ``handler(batch_df, batch_id)`` over every batch landed so far.
    A batch whose version is already published is skipped."""

    def each(df: DataFrame, bid: int) -> None:
        if T.is_published(spark, f"{root}/versions/{_version(bid)}"):
            return
        tables = handler(df, bid)
        T.publish_tables(spark, tables, f"{root}/versions", _version(bid), tables.pop("last_ids", None))

    q = (response_stream(spark, source, max_files).writeStream
         .foreachBatch(each)
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def run_keyed_stream(spark: SparkSession, source: str, root: str, aggregate, handler=None,
                     max_files: int | None = None) -> None:
    """Run a streaming query whose state is kept per key.  Each batch publishes
    ``changes``, the rows of the keys it changed, with the batch's number, and
    the tables that ``handler(changes, batch_id)`` makes of them."""

    def each(df: DataFrame, bid: int) -> None:
        if T.is_published(spark, f"{root}/versions/{_version(bid)}"):
            df.write.format("noop").mode("overwrite").save()  # a replayed batch must still bring the state up to date
            return
        changes = df.withColumn("batch", F.lit(bid).cast("long"))
        if handler is None:
            tables = {"changes": changes}
        else:
            changes = T.write_table(changes, f"{root}/changes/{T.uuid.uuid4().hex}")
            tables = handler(changes, bid)
        T.publish_tables(spark, tables, f"{root}/versions", _version(bid))

    q = (aggregate(response_stream(spark, source, max_files)).writeStream.outputMode("update")
         .foreachBatch(each)
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key's latest batch."""
    others = [c for c in rows.columns if c not in (*keys, "batch")]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("r"))
            .select(*keys, *(F.col("r")[c].alias(c) for c in others)))


def _once(replies: DataFrame) -> DataFrame:
    """Rows with a key; identical ones count once, in whatever batches they land."""
    return (with_key_norm(replies).withColumn("row_print", fingerprint(*REPLY_COLUMNS))
            .dropDuplicates(["resource", "key_norm", "row_print"]))


_SEEN_SCHEMA = "resource string, key_norm string, row_hash string"


def fresh_rows(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Rows of the batch not landed before (identical rows count once)."""
    rows = (with_key_norm(batch.select(*REPLY_COLUMNS).dropDuplicates())
            .withColumn("row_hash", T.row_id(*REPLY_COLUMNS)))
    seen = read_all(spark, root, "seen", _SEEN_SCHEMA)
    return rows.join(seen, ["resource", "key_norm", "row_hash"], "left_anti")


def _winner():
    return F.max(F.struct("received_at", "status", "body", "status_text", "key")).alias("w")


def merge_latest(prev: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Merge new distinct rows into the newest-reply-per-key table."""
    add = fresh.groupBy("resource", "key_norm").agg(_winner(), F.count(F.lit(1)).alias("replies"))
    if prev is not None:
        old = prev.select("resource", "key_norm",
                          F.struct("received_at", "status", "body", "status_text", "key").alias("w"),
                          "replies")
        add = add.unionByName(old).groupBy("resource", "key_norm").agg(
            F.max("w").alias("w"), F.sum("replies").alias("replies"))
    return add.select("resource", "key_norm", "w.key", "w.status", "w.status_text", "w.body",
                      "w.received_at", F.col("replies").cast("long").alias("replies"))


def _latest_step(spark, root, batch, resource: str | None = None):
    """Shared step: fresh rows and the merged latest table."""
    if resource is not None:
        batch = batch.filter(F.col("resource") == resource)
    fresh = T.write_table(fresh_rows(spark, root, batch), f"{root}/fresh/{T.uuid.uuid4().hex}")
    prev = read_latest_version(spark, root).get("latest")
    return fresh, merge_latest(prev, fresh)


# --- streams ---------------------------------------------------------------------------------

_REPLY_STRUCT = "struct<received_at:timestamp_ntz,status:int,body:string,status_text:string,key:string>"


def _newest_replies(replies: DataFrame) -> DataFrame:
    return replies.groupBy("resource", "key_norm").agg(_winner(), F.count(F.lit(1)).alias("replies"))


def stream_latest_responses(spark: SparkSession, data_dir: str, max_files: int | None = None,
                            root: str | None = None) -> DataFrame:
    """Keep the newest reply per resource and key up to date as replies land."""
    source = T.table_path(data_dir, "responses")
    root = root or stream_root(spark, "latest_responses", source)
    run_keyed_stream(spark, source, root, lambda r: _newest_replies(_once(r)), max_files=max_files)
    rows = read_all(spark, root, "changes",
                    f"resource string, key_norm string, w {_REPLY_STRUCT}, replies long, batch long")
    return (newest_rows(rows, ["resource", "key_norm"])
            .select("resource", "key_norm", "w.key", "w.status", "w.status_text", "w.body", "w.received_at", "replies"))


def stream_acknowledged_jobs(spark: SparkSession, data_dir: str, max_files: int | None = None,
                             root: str | None = None) -> DataFrame:
    """Maintain the set of jobs the ERP accepted as acknowledgements land."""
    source = T.table_path(data_dir, "responses")
    root = root or stream_root(spark, "acknowledged_jobs", source)

    def newest(replies: DataFrame) -> DataFrame:
        acks = with_key_norm(replies.filter(F.col("resource") == "job_ack"))
        w = F.max(F.struct("received_at", "status", "body"))
        return (acks.groupBy(F.col("key_norm").alias("job_no")).agg(w.alias("w"))
                .select("job_no", "w.status", F.col("w.received_at").alias("acknowledged_at")))

    run_keyed_stream(spark, source, root, newest, max_files=max_files)
    rows = read_all(spark, root, "changes", "job_no string, status int, acknowledged_at timestamp_ntz, batch long")
    return newest_rows(rows, ["job_no"]).filter(F.col("status") == 200).select("job_no", "acknowledged_at")


def stream_failure_counts(spark: SparkSession, data_dir: str, max_files: int | None = None,
                          root: str | None = None) -> DataFrame:
    """Replies and failures per resource and hour, late rows counted in their own hour."""
    source = T.table_path(data_dir, "responses")
    root = root or stream_root(spark, "failure_counts", source)

    def counts(replies: DataFrame) -> DataFrame:
        hour = F.date_trunc("hour", "received_at").cast("timestamp_ntz")
        return (_once(replies).groupBy("resource", hour.alias("window_start"))
                .agg(F.count(F.lit(1)).alias("replies"),
                     F.count(F.when(~F.col("status").eqNullSafe(200), 1)).alias("failed")))

    run_keyed_stream(spark, source, root, counts, max_files=max_files)
    rows = read_all(spark, root, "changes",
                    "resource string, window_start timestamp_ntz, replies long, failed long, batch long")
    return newest_rows(rows, ["resource", "window_start"])


def stream_payload_log(spark: SparkSession, data_dir: str, max_files: int | None = None,
                       root: str | None = None) -> DataFrame:
    """Append the payload log as replies land; nothing is logged twice."""
    source = T.table_path(data_dir, "responses")
    root = root or stream_root(spark, "payload_log", source)
    run_keyed_stream(spark, source, root, payload_log_rows, max_files=max_files)
    return read_all(spark, root, "changes", "logged_at timestamp_ntz, json string, comment string, resource string, "
                                            "key string, row_id string, batch long").drop("row_id", "batch")


WORK_ORDER_LINES = ("number string, position int, line_number string, type string, item_id long, qty decimal(19,5), "
                    "from_location string, to_location string, uom string, completed boolean, "
                    "audit_date timestamp_ntz, audit_user string")
_FACTS = f"resource string, key_norm string, w {_REPLY_STRUCT}, finished_code string, batch long"


def new_work_orders(replies: DataFrame, state: T.State, now: dt.datetime, cfg: SyncConfig = CFG) -> tuple:
    """Headers and lines of the accepted jobs in ``replies`` that have no stored header.

    An output line where the finished good is known and its recipe has landed,
    then one input line for each known component."""
    stored = state.documents.select(norm_key("number").alias("key_norm"))
    none = T.State(state.items, state.documents.limit(0), state.lines.limit(0))
    jobs = W.header_jobs(replies, cfg).join(stored, "key_norm", "left_anti")
    headers = W.upsert_work_order_headers(jobs, none.documents, now, cfg)
    outputs = W.insert_output_line(W.with_recipe(jobs, replies), none, now, cfg)
    inputs = W.insert_component_lines(J.component_requirements(replies, cfg, jobs), none, outputs, now, cfg)
    lines = inputs.unionByName(outputs, allowMissingColumns=True)
    columns = [c.split()[0] for c in WORK_ORDER_LINES.split(", ")]
    return headers, lines.select(*columns)


def stream_work_orders(spark: SparkSession, data_dir: str, max_files: int | None = None,
                       now: dt.datetime = DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Create new work orders with all their lines as replies land.

    A job needs its acknowledgement, its job reply and the recipe of its
    finished good, which serves many jobs.  They may land in any order and any
    number of batches apart.  The newest reply per key is streaming state.  Each
    batch finds the jobs that its changed replies touch, directly or through
    their recipe, and states their header and lines anew; a job that is no
    longer accepted is stated without any.  Readers take a job's latest statement.
    Returns the lines of all new work orders."""
    source = T.table_path(data_dir, "responses")
    root = root or stream_root(spark, "work_orders", source)
    state = T.State(T.read_table(spark, data_dir, "master_items"), T.read_table(spark, data_dir, "doc_headers"),
                    spark.createDataFrame([], STATE_TABLES["doc_lines"]))

    def newest(replies: DataFrame) -> DataFrame:
        return (with_key_norm(replies.filter(F.col("resource").isin("job_ack", "job", "recipe")))
                .groupBy("resource", "key_norm").agg(_winner()))

    def handle(changes: DataFrame, bid: int) -> dict:
        replies = changes.select("resource", "key_norm", "w.*")
        goods = (P.parse_jobs(replies, CFG)
                 .select(F.lit("job").alias("resource"), "key_norm", norm_key("stock_code").alias("finished_code")))
        new = T.write_table(changes.join(goods, ["resource", "key_norm"], "left")
                            .select("resource", "key_norm", "w", "finished_code", "batch"),
                            f"{root}/facts/{T.uuid.uuid4().hex}")
        known = read_all(spark, root, "facts", _FACTS).unionByName(new)
        recipes = new.filter("resource = 'recipe'").select(F.col("key_norm").alias("finished_code"))
        by_recipe = known.filter("resource = 'job'").join(recipes, "finished_code", "left_semi")
        touched = T.write_table(new.filter("resource <> 'recipe'").select("key_norm")
                                .unionByName(by_recipe.select("key_norm")).distinct()
                                .withColumn("batch", F.lit(bid).cast("long")), f"{root}/touched/{T.uuid.uuid4().hex}")
        of_jobs = known.filter("resource <> 'recipe'").join(touched.select("key_norm"), "key_norm", "left_semi")
        codes = of_jobs.select(F.col("finished_code").alias("key_norm")).distinct()
        of_recipes = known.filter("resource = 'recipe'").join(codes, "key_norm", "left_semi")
        current = (newest_rows(of_jobs.unionByName(of_recipes), ["resource", "key_norm"])
                   .select("resource", "w.key", "w.status", "w.status_text", "w.body", "w.received_at"))
        headers, lines = new_work_orders(T.write_table(current, f"{root}/current/{T.uuid.uuid4().hex}"), state, now)
        stamp = F.lit(bid).cast("long").alias("batch")
        return {"facts": new, "stated": touched, "headers": headers.select("*", stamp), "lines": lines.select("*", stamp)}

    run_keyed_stream(spark, source, root, newest, handle, max_files)
    return stated_rows(spark, root, "lines", WORK_ORDER_LINES)


def stated_rows(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """Rows of ``table`` from the latest batch that stated their job."""
    last = (read_all(spark, root, "stated", "key_norm string, batch long")
            .groupBy("key_norm").agg(F.max("batch").alias("batch")))
    rows = read_all(spark, root, table, f"{schema}, batch long").withColumn("key_norm", norm_key("number"))
    return rows.join(last, ["key_norm", "batch"], "left_semi").drop("key_norm", "batch")


def stream_item_master(spark: SparkSession, data_dir: str, max_files: int | None = None,
                       now: dt.datetime = DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Apply item replies to the item master as they land.  Each batch
    publishes a new item master version; ids given to new codes are kept in a
    registry and never change in later batches."""
    source = T.table_path(data_dir, "responses")
    root = root or stream_root(spark, "item_master", source)
    stored = T.read_table(spark, data_dir, "master_items")

    def handle(batch, bid):
        fresh, latest = _latest_step(spark, root, batch, "item")
        latest = T.write_table(latest, f"{root}/latest/{T.uuid.uuid4().hex}")
        applied = I.applied_items(latest.select(*REPLY_COLUMNS), CFG)
        prev_reg = read_all(spark, root, "registry", "code_norm string, id bigint")
        stored_codes = stored.select(I.norm_key("code").alias("code_norm"))
        new_codes = (applied.select("code_norm").join(stored_codes, "code_norm", "left_anti")
                     .join(prev_reg, "code_norm", "left_anti"))
        base = max(max_id(stored), max_id(prev_reg))
        reg_add = assign_ids(new_codes, ["code_norm"], base).select("code_norm", "id")
        registry = prev_reg.unionByName(reg_add)
        master = I.upsert_items(stored, applied, now, CFG, registry=registry)
        return {"latest": latest, "seen": fresh.select("resource", "key_norm", "row_hash"),
                "registry": reg_add, "master_items": master}

    run_stream(spark, source, root, handle, max_files)
    got = read_latest_version(spark, root)
    return got["master_items"] if "master_items" in got else stored


def _admission(latest: DataFrame, documents: DataFrame, admitted: DataFrame) -> DataFrame:
    """Orders to admit now: new, with a valid latest order reply, all item
    replies landed, and not admitted before."""
    resp = latest.select(*REPLY_COLUMNS)
    fresh = S.materialize(RP.new_orders(P.distinct_references(P.parse_order_report(resp), CFG), documents)
                          .join(admitted.select("number"), "number", "left_anti"))
    asked = latest.join(fresh.select(F.col("number").alias("key_norm")), "key_norm", "left_semi").select(*REPLY_COLUMNS)
    valid = S.materialize(P.order_payloads(asked, CFG)).filter(F.col("reason").isNull())
    pending = RP.orders_pending_items(P.lines_of(valid), resp)
    return (fresh.join(valid.select("number"), "number", "left_semi")
            .join(pending.select("number"), "number", "left_anti"))


def stream_new_order_admission(spark: SparkSession, data_dir: str, max_files: int | None = None,
                               root: str | None = None) -> DataFrame:
    """Admit each newly reported order once its order reply and item replies have landed."""
    source = T.table_path(data_dir, "responses")
    root = root or stream_root(spark, "new_order_admission", source)
    documents = T.read_table(spark, data_dir, "doc_headers")

    def handle(batch, bid):
        fresh, latest = _latest_step(spark, root, batch)
        latest = T.write_table(latest, f"{root}/latest/{T.uuid.uuid4().hex}")
        admitted = read_all(spark, root, "admitted", "number string, batch_id bigint")
        new = _admission(latest, documents, admitted).withColumn("batch_id", F.lit(bid).cast("long"))
        return {"latest": latest, "seen": fresh.select("resource", "key_norm", "row_hash"),
                "admitted": new}

    run_stream(spark, source, root, handle, max_files)
    return read_all(spark, root, "admitted", "number string, batch_id bigint").select("number")


def stream_sync(spark: SparkSession, data_dir: str, max_files: int | None = None,
                now: dt.datetime = DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Apply replies batch by batch to the state: admit each new order once,
    sync it with its items, build its job messages, and turn acknowledged
    jobs into work orders.  Each batch publishes a new state version."""
    source = T.table_path(data_dir, "responses")
    root = root or stream_root(spark, "sync", source)
    initial = T.read_state(spark, data_dir)

    def handle(batch, bid):
        fresh, latest = _latest_step(spark, root, batch)
        latest = T.write_table(latest, f"{root}/latest/{T.uuid.uuid4().hex}")
        state = T.read_published_state(spark, f"{root}/versions") if _versions(spark, root) else initial
        admitted = read_all(spark, root, "admitted", "number string, batch_id bigint")
        new = T.write_table(_admission(latest, state.documents, admitted)
                            .withColumn("batch_id", F.lit(bid).cast("long")),
                            f"{root}/admit/{T.uuid.uuid4().hex}")
        resp = latest.select(*REPLY_COLUMNS)
        a = S.sync_sales_orders(state, resp, now, CFG, orders=new)
        mid = T.State(*(T.write_table(df, f"{root}/mid/{T.uuid.uuid4().hex}")
                        for df in (a.state.items, a.state.documents, a.state.lines)), a.state.last_ids)
        outbox = T.write_table(a.outbox, f"{root}/mid/{T.uuid.uuid4().hex}")
        # Replies about a job may land long after its order: every job sent so far is
        # synced until its acknowledgement, job and recipe have all been there.
        sent = (read_all(spark, root, "outbox", "key string").unionByName(outbox.select("key"))
                .select(norm_key("key").alias("job_no")).distinct())
        done = read_all(spark, root, "work_orders", "job_no string")
        acked = (latest.filter((F.col("resource") == "job_ack") & (F.col("status") == 200))
                 .select(F.col("key_norm").alias("job_no"))
                 .join(sent, "job_no", "left_semi").join(done, "job_no", "left_anti"))
        acked = T.write_table(acked, f"{root}/mid/{T.uuid.uuid4().hex}")
        replies = S.job_replies(resp, CFG)
        b = S.sync_work_orders(mid, resp, now, CFG, acked, replies)
        accepted = J.accepted_jobs(resp, CFG, replies.jobs, replies.acks)
        complete = (W.with_recipe(accepted, resp, replies.goods).select(F.col("key_norm").alias("job_no"))
                    .join(acked, "job_no", "left_semi").distinct())
        return {"latest": latest, "seen": fresh.select("resource", "key_norm", "row_hash"),
                "work_orders": complete,
                "admitted": new, **b.state.tables(), "last_ids": T.state_last_ids(b.state), "outbox": outbox,
                "log": a.log.unionByName(b.log), "rejects": a.rejects.unionByName(b.rejects)}

    run_stream(spark, source, root, handle, max_files)
    got = read_latest_version(spark, root)
    admitted = read_all(spark, root, "admitted", "number string, batch_id bigint")
    rows = [(name, got[name].count()) for name in ("master_items", "doc_headers", "doc_lines")
            if name in got]
    rows.append(("admitted_orders", admitted.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
