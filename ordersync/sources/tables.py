"""Reading the landed tables, and writing versioned state and append-only tables.

Paths are always passed in by the caller.  Output that a job writes for
itself (published state versions, the payload log, the outbox, rejects,
stream progress) lives under the session's ``spark.checkpoint.dir``, the
shared folder a cluster names for this purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.operators.relational import max_id
from ordersync.sources.schemas import STATE_TABLES, TABLES

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "table_name string, path string, last_id long"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


@dataclass
class State:
    """The warehouse state: item master, document headers, document lines.

    ``last_ids`` holds the highest id that a table ever gave out, as far as it
    is known, so that ids of deleted rows are not given out again."""

    items: DataFrame
    documents: DataFrame
    lines: DataFrame
    last_ids: dict = field(default_factory=dict)

    def tables(self) -> dict:
        return {"master_items": self.items, "doc_headers": self.documents,
                "doc_lines": self.lines}

    def last_id(self, table: str) -> int:
        """The id after which the table's next new row is numbered."""
        return max(max_id(self.tables()[table]), self.last_ids.get(table, 0))


def read_state(spark: SparkSession, data_dir: str) -> State:
    return State(read_table(spark, data_dir, "master_items"),
                 read_table(spark, data_dir, "doc_headers"),
                 read_table(spark, data_dir, "doc_lines"))


# --- shared work folder -------------------------------------------------------------

def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's ``spark.checkpoint.dir``."""
    from ordersync.session import ensure_work_dir
    return ensure_work_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, unique across runs and hosts."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/ordersync/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, such as a manifest, without a Spark job."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table to a new folder and return it read back from there,
    which also cuts the lineage of everything computed before.  With
    ``partition_by`` the table is laid out in folders per value, so readers
    that filter on those columns only open their folders."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# --- versioned state -----------------------------------------------------------------

def publish_tables(spark: SparkSession, tables: dict, root: str, version: str,
                   last_ids: dict | None = None, carried: dict | None = None) -> str:
    """Write every table into ``root/<version>/`` and publish the version by
    writing its manifest (table name -> folders) last.  Readers only see
    versions whose manifest is complete, so a stopped write is never seen
    and the previous version stays readable.  A published version is never
    overwritten; a stopped attempt's folders are left aside, not reused.

    ``carried`` lists folders of earlier versions, per table, whose rows
    belong to this version as well, so a run that only adds rows writes only
    those.  ``last_ids`` keeps the highest id given out per table."""
    vdir = f"{root.rstrip('/')}/{version}"
    if is_published(spark, vdir):
        return vdir
    attempt = uuid.uuid4().hex[:8]
    last_ids = last_ids or {}
    entries = [(name, path, last_ids.get(name)) for name, paths in (carried or {}).items() for path in paths]
    for name, df in tables.items():
        path = f"{vdir}/{name}-{attempt}"
        df.write.parquet(path)
        entries.append((name, path, last_ids.get(name)))
    rows = (dict(zip(("table_name", "path", "last_id"), entry)) for entry in entries)
    write_text(spark, f"{vdir}/{MANIFEST}/{attempt}.json", "".join(f"{json.dumps(row)}\n" for row in rows))
    write_text(spark, f"{vdir}/{MANIFEST}/_SUCCESS", "")
    return vdir


def is_published(spark: SparkSession, vdir: str) -> bool:
    return path_exists(spark, f"{vdir}/{MANIFEST}/_SUCCESS")


def published_versions(spark: SparkSession, root: str) -> list[str]:
    return [v for v in list_dirs(spark, root) if is_published(spark, f"{root.rstrip('/')}/{v}")]


def manifest_rows(spark: SparkSession, *vdirs: str) -> list:
    """The manifests of several published versions, read together."""
    return spark.read.schema(MANIFEST_SCHEMA).json([f"{v}/{MANIFEST}" for v in vdirs]).collect() if vdirs else []


def version_paths(spark: SparkSession, *vdirs: str) -> dict:
    """The folders of each table in these versions."""
    out: dict = {}
    for r in manifest_rows(spark, *vdirs):
        out.setdefault(r["table_name"], []).append(r["path"])
    return out


def read_version(spark: SparkSession, root: str, version: str | None = None,
                 schemas: dict | None = None) -> dict:
    """Read the tables of one published version (the newest when not given)."""
    versions = published_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no published version under {root}")
    version = version or versions[-1]
    out = {}
    for table, paths in version_paths(spark, f"{root.rstrip('/')}/{version}").items():
        schema = (schemas or {}).get(table)
        reader = spark.read.schema(schema) if schema is not None else spark.read
        out[table] = reader.parquet(*paths)
    return out


def publish_state(spark: SparkSession, state: State, root: str, version: str) -> str:
    return publish_tables(spark, state.tables(), root, version, state_last_ids(state))


def state_last_ids(state: State) -> dict:
    return {table: state.last_id(table) for table in ("doc_headers", "doc_lines")}


def read_published_state(spark: SparkSession, root: str, version: str | None = None) -> State:
    """The state of one published version (the newest when not given)."""
    version = version or published_versions(spark, root)[-1]
    t = read_version(spark, root, version, STATE_TABLES)
    ids = {r["table_name"]: r["last_id"] or 0 for r in manifest_rows(spark, f"{root.rstrip('/')}/{version}")}
    return State(t["master_items"], t["doc_headers"], t["doc_lines"], ids)


# --- append-only tables ------------------------------------------------------------------

def append_distinct(df: DataFrame, path: str, id_col: str = "row_id") -> None:
    """Append rows whose ``id_col`` is not in the table yet.

    The table only grows, and appending the same rows again adds nothing,
    which makes reruns and replays harmless.
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates([id_col])
    if path_exists(spark, path):
        existing = spark.read.schema(df.schema).parquet(path).select(id_col)
        fresh = fresh.join(existing, id_col, "left_anti")
    fresh.write.mode("append").parquet(path)


def row_id(*cols) -> F.Column:
    """A content hash identifying a row, for idempotent appends; times count to the microsecond."""
    exact = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return F.sha2(F.to_json(F.struct(*cols), {"timestampFormat": exact, "timestampNTZFormat": exact}), 256)
