"""Layer storage with load logs.

A table load writes a new version folder ``<root>/<layer>/<table>/run=<run>``
and then appends a row to the layer's load log
(``<root>/<layer>/load_log``). Readers take the newest version whose load
logged SUCCESS, so a load that fails (a broken contract, a crash) leaves the
previous table readable and a rerun replaces rather than appends. Gold
publishes its eight tables by appending their SUCCESS rows in one
write, which makes the whole star switch at once. Starts are logged before any
table is written, so a run that is killed leaves a row for each table it began.

Storage grows with changes, not with runs: a load that writes the rows already
published removes its own new version and logs the published one again. Older
versions are never removed, so an open reader keeps its table; clean them up
as you clean old snapshots. The root may be any filesystem the
cluster shares. One writer per warehouse is assumed: it numbers log rows
from the last id it has seen.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.checks import contract_rules, violation_metrics
from tillstar.sources.contracts import ROW_NUMBERS, TableContract
from tillstar.sources.raw import read_if_exists

LOG_SCHEMA = (
    "log_id int, run_id string, procedure_name string, table_name string, "
    "load_start_time timestamp_ntz, load_end_time timestamp_ntz, duration_seconds int, "
    "rows_inserted bigint, status string, error_message string, version string, content string"
)


START_SCHEMA = "run_id string, procedure_name string, table_name string, load_start_time timestamp_ntz"

# A row's 64-bit digest is summed in parts of this size.
_PART_BITS = 22
_PART = (1 << _PART_BITS) - 1


class LoadFailed(RuntimeError):
    """A table load broke its contract or its job failed; details are logged."""


@dataclass
class LogEntry:
    procedure_name: str
    table_name: str
    start: dt.datetime
    end: dt.datetime
    rows: int | None
    status: str
    error: str | None = None
    content: str | None = None

    @property
    def seconds(self) -> int | None:
        return None if self.status != "SUCCESS" else int((self.end - self.start).total_seconds())


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_log_id: dict[str, int] = {}
        self._own_versions: set[tuple[str, str, str]] = set()

    def version_path(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{table}/run={run_id}"

    def log_path(self, layer: str) -> str:
        return f"{self.root}/{layer}/load_log"

    # ---- load log -----------------------------------------------------
    def read_log(self, layer: str) -> DataFrame:
        log = read_if_exists(self.spark, self.log_path(layer), LOG_SCHEMA)
        return self.spark.createDataFrame([], LOG_SCHEMA) if log is None else log

    def log_starts(self, layer: str, run_id: str, procedure: str, tables: list[str], at: dt.datetime) -> None:
        """Record that ``tables`` are about to load, in one write."""
        rows = [(run_id, procedure, f"{layer}.{t}", at) for t in tables]
        if rows:
            (self.spark.createDataFrame(rows, START_SCHEMA).coalesce(1).write.mode("append")
             .parquet(f"{self.root}/{layer}/load_starts"))

    def read_history(self, layer: str) -> DataFrame:
        """The load log, with a STARTED row for each table of a run that never logged an outcome."""
        log = self.read_log(layer)
        starts = read_if_exists(self.spark, f"{self.root}/{layer}/load_starts", START_SCHEMA)
        if starts is None:
            return log
        killed = starts.join(log.select("run_id").distinct(), "run_id", "left_anti")
        return log.unionByName(killed.withColumn("status", F.lit("STARTED")), allowMissingColumns=True)

    def append_log(self, layer: str, run_id: str, entries: list[LogEntry]) -> None:
        """Append entries in one write (one file), numbering them after the
        log's current last id. An entry whose ``content`` is published already
        names that version, and the one this run wrote goes."""
        if not entries:
            return
        published = self._published(layer) if any(e.content for e in entries) else {}
        same = {e.table_name: published[e.table_name].version for e in entries
                if e.content and e.table_name in published and published[e.table_name].content == e.content}
        if layer not in self._last_log_id:
            self._last_log_id[layer] = self.read_log(layer).agg(F.max("log_id")).first()[0] or 0
        last = self._last_log_id[layer]
        self._last_log_id[layer] = last + len(entries)
        rows = [
            (last + i + 1, run_id, e.procedure_name, e.table_name, e.start, e.end, e.seconds,
             e.rows, e.status, e.error, same.get(e.table_name, run_id), e.content)
            for i, e in enumerate(entries)
        ]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path(layer))
        for table in same:
            self._drop_own_version(layer, table.split(".", 1)[1], run_id)

    def current_runs(self, layer: str) -> dict[str, str]:
        """table_name -> run that wrote its published version (one small read)."""
        return {table: row.version for table, row in self._published(layer).items()}

    def _published(self, layer: str) -> dict[str, Row]:
        log = self.read_log(layer).where(F.col("status") == "SUCCESS")
        version = F.struct(F.coalesce("version", "run_id").alias("version"), "content")
        latest = log.groupBy("table_name").agg(F.max_by(version, "log_id").alias("at"))
        return {r["table_name"]: r["at"] for r in latest.collect()}

    # ---- tables -------------------------------------------------------
    def write_version(self, df: DataFrame, layer: str, table: str, run_id: str,
                      contract: TableContract | None = None) -> tuple[int, dict[str, int], str]:
        """Write ``df`` as a new (unpublished) version of ``table``.

        Returns its row count, the contract breaches and a digest of its rows in
        any order, from the same pass (observed metrics). What each row adds is
        worked out in columns of its own that are not stored; only a version that
        breaks its contract is read again, to count its breaches by rule."""
        obs = Observation(f"{layer}.{table}.{run_id}")
        told = [x for c in df.columns if c not in ROW_NUMBERS for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
        broken = F.lit(False)
        for rule in contract_rules(df, contract).values() if contract is not None else ():
            broken |= F.coalesce(rule, F.lit(False))
        told_rows = df.select("*", F.xxhash64(*told).alias("_digest"), broken.alias("_broken"))
        # The digests' sum passes 64 bits: their high bits and two low parts are summed apart.
        parts = [F.shiftright("_digest", 2 * _PART_BITS), F.shiftright("_digest", _PART_BITS).bitwiseAND(_PART),
                 F.col("_digest").bitwiseAND(_PART)]
        metrics = [F.count(F.lit(1)).alias("rows"), F.count_if("_broken").alias("broken"),
                   *(F.sum(part).alias(f"digest{i}") for i, part in enumerate(parts))]
        (told_rows.observe(obs, *metrics).drop("_digest", "_broken")
         .write.mode("overwrite").option("compression", "zstd").parquet(self.version_path(layer, table, run_id)))
        got = obs.get
        rows = int(got["rows"])
        digest = sum(got[f"digest{i}"] << (2 - i) * _PART_BITS for i in range(3)) if rows else None
        content = f"{rows} rows, digest {digest}, {df.schema.simpleString()}"
        self._own_versions.add((layer, table, run_id))
        breaches = {}
        if got["broken"]:
            written = self.read_version(layer, table, run_id)
            breaches = written.agg(*violation_metrics(written, contract)).first().asDict()
        return rows, {k: int(v) for k, v in breaches.items() if v}, content

    def _drop_own_version(self, layer: str, table: str, run_id: str) -> None:
        """Remove a version that this object wrote and did not publish."""
        self._own_versions.remove((layer, table, run_id))
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.version_path(layer, table, run_id))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def read_version(self, layer: str, table: str, run_id: str) -> DataFrame:
        return self.spark.read.parquet(self.version_path(layer, table, run_id))

    def read(self, layer: str, table: str, runs: dict[str, str] | None = None) -> DataFrame:
        runs = runs if runs is not None else self.current_runs(layer)
        key = f"{layer}.{table}"
        if key not in runs:
            raise LoadFailed(f"{key} has no successful load")
        return self.read_version(layer, table, runs[key])

    def layer_tables(self, layer: str) -> dict[str, DataFrame]:
        """Every published table of a layer, by its short name."""
        runs = self.current_runs(layer)
        out = {}
        for full in sorted(runs):
            short = full.split(".", 1)[1]
            out[short] = self.read_version(layer, short, runs[full])
        return out
