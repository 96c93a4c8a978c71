"""Versioned table storage with an all-or-nothing switch.

Every write of a table goes to a new folder ``<root>/<layer>/<table>/v=<run>.<attempt>``.
A version counts once it stands in the table's list of versions, a small file
that is replaced as a whole after the write.  So:

* a reader never sees a half-written table: it sees the previous complete
  version until the new one is complete;
* a failed or interrupted write leaves the previous version current;
* a rerun never appends to old data, and a restarted run can tell which of
  its tables already finished (committed under its run id) and skip them;
* reading a table opens its list and no version folder, however many there are.

The list also keeps the rows and seconds of each write, for the audit.  A
version that another one replaces stays on disk for queries that still read
it, until ``remove_retired``.  The storage works on any Hadoop-compatible file
system; several writers of one table need one whose rename keeps an existing file.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Size of a file that ``merge_parts`` aims at; one task writes one file.
MERGED_FILE_BYTES = 128 << 20

#: Takes a quarter less room than Parquet's usual codec for tables of many short values.
COMPRESSION = "zstd"

#: Writers of this process replace a list of versions one after the other.
_COMMITS = threading.Lock()

AUDIT_SCHEMA = (
    "run_id string, layer string, table_name string, status string, row_count bigint, "
    "seconds double, error string, logged_at timestamp_ntz"
)


def new_run_id() -> str:
    """A run id that sorts by start time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")


@dataclass(frozen=True)
class WriteResult:
    """Outcome of one table write."""

    layer: str
    table_name: str
    status: str
    row_count: int | None
    seconds: float | None
    error: str | None
    path: str | None = None


class Warehouse:
    """Layered, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []  # lists of versions and version folders
        self._retired: dict[str, float] = {}

    # -- file system -----------------------------------------------------
    def _path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, jpath

    def is_dir(self, p: str) -> bool:
        fs, jpath = self._path(p)
        return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())

    # -- versions --------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _lists(self, layer: str, name: str) -> list[str]:
        """The table's lists of versions, oldest first; the newest one counts."""
        fs, folder = self._path(f"{self.table_dir(layer, name)}/_versions")
        return sorted(f.getPath().getName() for f in fs.listStatus(folder) if not f.getPath().getName().startswith(".")) if fs.exists(folder) else []

    def versions(self, layer: str, name: str) -> list[dict]:
        """Committed versions in the order of their runs: ``run, path, rows, seconds``."""
        while lists := self._lists(layer, name):
            fs, path = self._path(f"{self.table_dir(layer, name)}/_versions/{lists[-1]}")
            if fs.exists(path):  # else a newer list has replaced it since
                stream = fs.open(path)
                try:
                    return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))["versions"]
                finally:
                    stream.close()
        return []

    def _commit(self, layer: str, name: str, change: Callable[[list[dict]], list[dict]]) -> None:
        """Replace the list of versions by what ``change`` makes of it."""
        folder = f"{self.table_dir(layer, name)}/_versions"
        with _COMMITS:
            while True:
                lists = self._lists(layer, name)
                versions = sorted(change(self.versions(layer, name)), key=lambda v: v["run"])
                number = int(lists[-1]) + 1 if lists else 0
                fs, draft = self._path(f"{folder}/.{uuid.uuid4().hex}")
                stream = fs.create(draft, False)
                stream.write(bytearray(json.dumps({"versions": versions}).encode()))
                stream.close()
                _, path = self._path(f"{folder}/{number:012d}")
                if not fs.exists(path) and fs.rename(draft, path):
                    self._made.append(f"{folder}/{number:012d}")
                    break
                fs.delete(draft, False)  # another writer was first
            # readers may still hold the list before this one
            for old in [f for f in self._made if f.startswith(f"{folder}/")][:-2]:
                fs.delete(self._path(old)[1], False)
                self._made.remove(old)

    def committed(self, layer: str, name: str) -> list[tuple[str, str]]:
        """Committed versions as ``(run_id, path)``, oldest first."""
        base = self.table_dir(layer, name)
        return [(v["run"], f"{base}/{v['path']}") for v in self.versions(layer, name)]

    def carry_over(self, layer: str, name: str, run_id: str, from_run: str | None = None) -> int:
        """Let the current version, or that of ``from_run``, count as the one of
        ``run_id`` too, without copying it; returns its rows (0 when there is none)."""
        versions = [v for v in self.versions(layer, name) if from_run in (None, v["run"])]
        if not versions:
            return 0
        self._commit(layer, name, lambda every: [*every, {**versions[-1], "run": run_id, "seconds": 0.0}])
        return versions[-1]["rows"]

    def merge_parts(self, layer: str, name: str, schema: str, file_bytes: int = MERGED_FILE_BYTES) -> int:
        """Store the small parts of a table (see ``read_all_runs``) together, in
        files of about ``file_bytes``; returns how many parts were merged.

        A part of that size or more stays as it is, so a growing table is not
        written again each time.  Rows stay as they are.  Parts that arrive
        meanwhile are kept beside the merged one, and a stop before the switch
        changes nothing.
        """
        base, versions = self.table_dir(layer, name), self.versions(layer, name)
        fs, _ = self._path(base)
        parts = {v["run"]: v["path"] for v in versions}
        sizes = {run: fs.getContentSummary(self._path(f"{base}/{path}")[1]).getLength() for run, path in parts.items()}
        small = {run: size for run, size in sizes.items() if size < file_bytes}
        if len(small) < 2:
            return 0
        rows = self.spark.read.schema(schema).parquet(*[f"{base}/{parts[run]}" for run in small])
        files = -(-sum(small.values()) // file_bytes)
        result = self.write(rows.coalesce(files), layer, name, max(small), replaces=[v["path"] for v in versions if v["run"] in small])
        if result.status != "success":
            raise RuntimeError(result.error)
        return len(small)

    def remove_retired(self, layer: str, name: str, before: float) -> list[str]:
        """Remove version folders replaced before the monotonic time ``before``.

        Queries started since then may still read later ones.  Only folders that
        this object has written are removed.  Returns the folders removed.
        """
        live, base = {path for _, path in self.committed(layer, name)}, f"{self.table_dir(layer, name)}/"
        gone = [path for path, at in self._retired.items() if at < before and path.startswith(base) and path not in live]
        for path in gone:
            fs, folder = self._path(path)
            fs.delete(folder, True)
            del self._retired[path]
        return gone

    def tables(self, layer: str) -> list[str]:
        """Names of the layer's tables."""
        fs, folder = self._path(f"{self.root}/{layer}")
        return sorted(f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()) if fs.exists(folder) else []

    def keep_only(self, layer: str, name: str, run_id: str) -> list[str]:
        """Drop every version of a table but that of ``run_id``, with its folder.

        Readers of the dropped versions fail.  Only folders that this object has
        written are removed, those of failed writes too.  Returns the others.
        """
        self._commit(layer, name, lambda versions: [v for v in versions if v["run"] == run_id])
        live, base, left = {v["path"] for v in self.versions(layer, name)}, self.table_dir(layer, name), []
        fs, table = self._path(base)
        for folder in [f.getPath() for f in fs.listStatus(table)]:
            path = f"{base}/{folder.getName()}"
            if not folder.getName().startswith("v=") or folder.getName() in live:
                continue
            if path in self._made:
                fs.delete(folder, True)
                self._made.remove(path)
                self._retired.pop(path, None)
            else:
                left.append(path)
        return left

    def current_path(self, layer: str, name: str) -> str | None:
        versions = self.committed(layer, name)
        return versions[-1][1] if versions else None

    def path_for_run(self, layer: str, name: str, run_id: str) -> str | None:
        paths = [p for r, p in self.committed(layer, name) if r == run_id]
        return paths[-1] if paths else None

    def read(self, layer: str, name: str, run_id: str | None = None, schema: str | None = None) -> DataFrame:
        """The current version of a table, or the version written by ``run_id``.
        A known ``schema`` spares the pass that reads it from the files."""
        path = self.path_for_run(layer, name, run_id) if run_id else self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(path)

    def read_all_runs(self, layer: str, name: str, schema: str) -> DataFrame:
        """One committed version per run id, all read together.

        Used for tables written as one part per streaming micro-batch: a
        batch replayed after a failure writes the same rows again, and only
        one committed copy per batch is read."""
        latest: dict[str, str] = {}
        for run, path in self.committed(layer, name):
            latest[run] = path
        if not latest:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*latest.values())

    def latest_common_run(self, layer: str, names: Sequence[str], before: str | None = None) -> str | None:
        """Newest run id for which every table in ``names`` is committed,
        among the runs older than ``before`` if given."""
        common = None
        for n in names:
            runs = {r for r, _ in self.committed(layer, n) if before is None or r < before}
            common = runs if common is None else common & runs
        return max(common) if common else None

    # -- writes ----------------------------------------------------------
    def write(self, df: DataFrame, layer: str, name: str, run_id: str, replaces: Iterable[str] = ()) -> WriteResult:
        """Write ``df`` as a new version of ``layer.name`` and report the
        outcome; the row count is observed during the write itself.  Versions
        in the folders ``replaces`` stop counting when the new one starts to."""
        # the letter keeps Spark from reading the version as a number
        base, folder, old = self.table_dir(layer, name), f"v={run_id}.a{uuid.uuid4().hex[:8]}", set(replaces)
        path = f"{base}/{folder}"
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        start = time.monotonic()
        self._made.append(path)
        try:
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
            rows = int(obs.get["rows"])
            new = {"run": run_id, "path": folder, "rows": rows, "seconds": time.monotonic() - start}
            self._commit(layer, name, lambda versions: [*(v for v in versions if v["path"] not in old), new])
        except Exception as exc:
            return WriteResult(layer, name, "failed", None, time.monotonic() - start, _message(exc), path)
        self._retired |= {f"{base}/{v}": time.monotonic() for v in old if f"{base}/{v}" in self._made}
        return WriteResult(layer, name, "success", rows, new["seconds"], None, path)

    # -- catalog -----------------------------------------------------------
    def publish(self, layer: str, name: str, database_prefix: str, run_id: str | None = None) -> str:
        """Expose a table's committed version in the session catalog as
        ``<prefix>_<layer>.<name>``: an external Parquet table, created on
        first publish and pointed at the new version afterwards, so readers
        of the catalog name switch in one step.  A version with other columns
        gets the name anew.  Returns the qualified name."""
        path = self.path_for_run(layer, name, run_id) if run_id else self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        database = f"{database_prefix}_{layer}"
        qualified = f"`{database}`.`{name}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        known = self.spark.catalog.tableExists(f"{database}.{name}")
        if known and self.spark.table(qualified).dtypes != self.spark.read.parquet(path).dtypes:
            self.spark.sql(f"DROP TABLE {qualified}")  # an external table: its files stay
            known = False
        if known:
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
        return f"{database}.{name}"

    def publish_together(self, layer: str, schemas: Mapping[str, str], database_prefix: str, run_id: str) -> list[str]:
        """Expose tables of one run as views ``<prefix>_<layer>.<name>`` that
        switch to a later run in one step.

        The views read the versions that the small table
        ``<prefix>_releases.<layer>`` lists, and publishing another run changes
        the location of that one table.  Only a warehouse under another root
        needs new views.
        """
        spark, database, releases = self.spark, f"{database_prefix}_{layer}", f"`{database_prefix}_releases`.`{layer}`"
        versions = []
        for name in schemas:
            path = self.path_for_run(layer, name, run_id)
            if path is None:
                raise FileNotFoundError(f"run {run_id} has not committed {layer}.{name} under {self.root}")
            versions.append((name, path.rsplit("v=", 1)[1]))
        release = f"{self.root}/_releases/{layer}-{uuid.uuid4().hex[:8]}"
        spark.createDataFrame(versions, "table_name string, version string").coalesce(1).write.parquet(release)

        for created in (database, f"{database_prefix}_releases"):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{created}`")
        if spark.catalog.tableExists(releases):
            spark.sql(f"ALTER TABLE {releases} SET LOCATION '{release}'")
            spark.sql(f"REFRESH TABLE {releases}")
        else:
            spark.sql(f"CREATE TABLE {releases} USING parquet LOCATION '{release}'")
        for name, ddl in schemas.items():
            view = f"`{database}`.`{name}`"
            if spark.catalog.tableExists(view):
                known = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}
                if known.get("warehouse") == self.root:
                    continue
            columns = ", ".join(f"`{c}`" for c in StructType.fromDDL(ddl).names)
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('warehouse' = '{self.root}') AS "
                f"SELECT {columns} FROM parquet.`{self.table_dir(layer, name)}` "
                f"WHERE v = (SELECT version FROM {releases} WHERE table_name = '{name}')"
            )
        return [f"{database}.{name}" for name in schemas]

    # -- audit -------------------------------------------------------------
    def append_audit(self, run_id: str, results: Iterable[WriteResult]) -> None:
        """Append audit rows to the stored audit table."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [
            (run_id, r.layer, r.table_name, r.status, r.row_count, r.seconds, r.error, now)
            for r in results
        ]
        if rows:
            self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_audit")

    def complete_audit(self, layer: str, names: Iterable[str], run_id: str) -> set[str]:
        """The tables that ``run_id`` has committed already.

        A run stopped between a write and its audit row gets the missing row
        here, from the list of versions.
        """
        done = {n: v for n in names for v in self.versions(layer, n) if v["run"] == run_id}
        if done:
            logged = set()
            if self.is_dir(f"{self.root}/_audit"):
                own = self.audit().filter((F.col("run_id") == run_id) & (F.col("layer") == layer) & (F.col("status") == "success"))
                logged = {r.table_name for r in own.select("table_name").distinct().collect()}
            self.append_audit(run_id, [WriteResult(layer, n, "success", v["rows"], v["seconds"], None) for n, v in done.items() if n not in logged])
        return set(done)

    def audit(self) -> DataFrame:
        """Every audit row recorded under this root."""
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(f"{self.root}/_audit")


def _message(exc: BaseException) -> str:
    return str(exc).strip() or type(exc).__name__
