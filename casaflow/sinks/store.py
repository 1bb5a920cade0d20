"""Layer tables stored as Parquet under one shared root, replaced atomically, by any number of jobs at once.

Every write goes to a folder of its own that no reader knows yet. What counts
is the catalogue, a small file that lists the folders of every table. A commit
writes the catalogue with the next number, and only one job can take a number.
A job that finds its number taken reads what the other has committed and takes
the next one. So jobs that write at the same time lose nothing, a stopped write
leaves only a folder that nothing refers to, and a reader never sees a mix of
two builds.

Several writes can become visible in one commit (:meth:`TableStore.together`).
If another job changes what they were derived from, they are repeated.

The catalogue also says which run wrote which layer, which is how an
interrupted refresh finds the layers it has already finished.
"""

from __future__ import annotations

import json
import os
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CATALOGUE = "_catalogue"
WAREHOUSE_CONF = "spark.casaflow.warehouse"
#: A table in more parts than this is merged into one by the next append.
MOST_PARTS = 50

Result = TypeVar("Result")
#: A lock for each queue of a store: jobs of this process that would repeat each other's work run one after the other.
_queues: defaultdict[tuple[str, str], threading.RLock] = defaultdict(threading.RLock)
#: Applications and the local paths that they have found to be shared by all machines.
_shared: set[tuple[str, str]] = set()


def warehouse_root(spark: SparkSession) -> str:
    """The store root: ``spark.casaflow.warehouse`` if set, else Spark's warehouse directory.

    Spark's own default is a folder below the one it was started in. On a
    cluster, such a path may lie on a shared disk or on one machine only, so it
    is tried out before the first use.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        _require_shared(spark, root)
    return root


def _require_shared(spark: SparkSession, root: str) -> None:
    """Raise unless all that the machines of the cluster write under ``root`` can be read back; tried once an application."""
    key = (spark.sparkContext.applicationId, root)
    if key in _shared:
        return
    trial, tasks = f"{root.rstrip('/')}/_trial-{uuid.uuid4().hex}", max(spark.sparkContext.defaultParallelism, 2)
    path = spark._jvm.org.apache.hadoop.fs.Path(trial)
    try:
        spark.range(0, tasks, 1, tasks).write.parquet(trial)
        found = spark.read.schema("id BIGINT").parquet(trial).count()
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    if found != tasks:
        raise ValueError(f"set {WAREHOUSE_CONF} to a folder that all machines share; {root} is not shared by all")
    _shared.add(key)


class TableStore:
    """Named tables under ``root`` with atomic replace and append.

    An object keeps the catalogue that it read last; :meth:`refresh` shows it
    what others have committed since. Threads need an object each.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._number = 0
        self._tables: dict[str, dict] | None = None
        self._used: set[str] = set()
        self._pending: set[str] | None = None  # tables written but not yet committed, inside `together`

    @classmethod
    def from_session(cls, spark: SparkSession) -> TableStore:
        return cls(spark, warehouse_root(spark))

    # -- catalogue ----------------------------------------------------------

    def _path(self, name: str):
        """A file of the catalogue folder, and the file system that holds it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{CATALOGUE}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def refresh(self) -> None:
        """Read the latest catalogue."""
        folder, files = self._path("")
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        number = max((int(n[:-5]) for n in names if n.endswith(".json") and not n.startswith(".")), default=0)
        if number != self._number or self._tables is None:
            self._number, self._tables = number, {}
            if number:
                stream = files.open(self._path(f"{number:012}.json")[0])
                self._tables = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                stream.close()

    def _publish(self, number: int, tables: dict) -> bool:
        """Write catalogue ``number`` at once and whole; False if another job has written it."""
        final, files = self._path(f"{number:012}.json")
        draft, _ = self._path(f".{uuid.uuid4().hex}")
        text = json.dumps(tables).encode()
        if files.getScheme() == "file":
            source, target = draft.toUri().getPath(), final.toUri().getPath()
            os.makedirs(os.path.dirname(source), exist_ok=True)
            with open(source, "xb") as out:
                out.write(text)
            try:
                os.link(source, target)
            except FileExistsError:
                return False
            finally:
                os.unlink(source)
            return True
        out = files.create(draft)
        out.write(bytearray(text))
        out.close()
        java = self.spark._jvm
        no_overwrite = self.spark._sc._gateway.new_array(java.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context = java.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), self.spark._jsc.hadoopConfiguration())
            context.rename(draft, final, no_overwrite)
        except Exception:
            if not files.exists(final):
                raise
            files.delete(draft, False)
            return False
        return True

    def _commit(self, changed: dict[str, dict | None], appended: bool = False, unless: dict[str, int] | None = None) -> bool:
        """Put ``changed`` tables into the catalogue and take those without an entry out of it.

        False, and no change, if a table in ``unless`` no longer has the version given there.
        """
        while True:
            self.refresh()
            if unless and any(self._version(table) != version for table, version in unless.items()):
                return False
            number, tables = self._number + 1, dict(self._tables)
            for table, entry in changed.items():
                if entry is None:
                    tables.pop(table, None)
                    continue
                if appended and table in tables:
                    entry = {**tables[table], "parts": tables[table]["parts"] + entry["parts"]}
                tables[table] = {**entry, "version": number}
            if self._publish(number, tables):
                self._number, self._tables = number, tables
                return True

    def _version(self, table: str) -> int:
        return (self._tables or {}).get(table, {}).get("version", 0)

    def parts(self, table: str) -> list[dict]:
        """The folders that make up the table, each with its run and number of rows; none if it does not exist."""
        if self._tables is None:
            self.refresh()
        self._used.add(table)
        return self._tables.get(table, {}).get("parts", [])

    def exists(self, table: str) -> bool:
        self.parts(table)
        return table in self._tables

    def committed_by(self, table: str, run_id: str) -> bool:
        """True when the table is exactly what ``run_id`` wrote: not replaced and not appended to since."""
        return self.exists(table) and {part["run_id"] for part in self.parts(table)} <= {run_id}

    def rows(self, table: str) -> int:
        """The number of rows, as counted when they were written."""
        return sum(part["rows"] for part in self.parts(table))

    def read(self, table: str, only: tuple[str, list] | None = None) -> DataFrame:
        """The table's current contents; ``only`` (a column, its values) keeps to the parts that :meth:`replace_parts` wrote for these."""
        if not self.exists(table):
            raise KeyError(f"table {table!r} does not exist under {self.root}")
        schema = StructType.fromJson(self._tables[table]["schema"])
        paths = [f"{self.root}/{part['path']}" for part in self.parts(table) if not only or part[only[0]] in only[1]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # -- writes ---------------------------------------------------------------

    def together(self, steps: Callable[[], Result], queue: str = "") -> Result:
        """Run ``steps`` and make all that they write to this store visible in one commit.

        Until then only this object shows the new contents. If another job has
        changed a table that the steps read, they run again on its new
        contents, so that neither undoes the other's work. Steps that fail
        leave every table as it was.

        Jobs of one process that name the same ``queue`` wait for each other
        from the start; others do so only once they have lost a race.
        """
        if self._pending is not None:
            return steps()  # part of the steps around these
        done = False
        if not queue:
            done, result = self._attempt(steps)
        if not done:
            with _queues[self.root, queue]:
                while not done:
                    done, result = self._attempt(steps)
        return result

    def _attempt(self, steps: Callable[[], Result]) -> tuple[bool, Result]:
        self.refresh()
        before = self._tables
        self._used, self._pending = set(), set()
        try:
            result = steps()
            changed = {table: self._tables.get(table) for table in self._pending}
            based_on = {table: before.get(table, {}).get("version", 0) for table in self._used}
        finally:
            self._pending, self._tables = None, None
        return not changed or self._commit(changed, unless=based_on), result

    def _write(self, df: DataFrame, table: str, run_id: str | None, cluster_by: list[str] | None) -> dict:
        """Write ``df`` to a new folder and return an entry for the catalogue."""
        path = f"{table}/write={uuid.uuid4().hex}"
        if cluster_by:
            df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        # Count on the same pass as the write; observed last so that range
        # sampling does not count rows twice.
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{self.root}/{path}")
        return {"schema": df.schema.jsonValue(), "parts": [{"path": path, "run_id": run_id, "rows": obs.get["rows"]}]}

    def _take(self, table: str, entry: dict) -> None:
        if self._pending is None:
            self._commit({table: entry})
        else:
            self._pending.add(table)
            self._tables = {**self._tables, table: {**entry, "version": -1}}

    def replace(self, df: DataFrame, table: str, run_id: str | None = None,
                cluster_by: list[str] | None = None) -> int:
        """Replace the table's contents with ``df``; returns the rows written."""
        entry = self._write(df, table, run_id, cluster_by)
        self._take(table, entry)
        return entry["parts"][0]["rows"]

    def append(self, df: DataFrame, table: str, run_id: str | None = None,
               cluster_by: list[str] | None = None) -> int:
        """Add ``df``'s rows to the table, creating it if absent; no rows are merged.

        Appends of several jobs all count. A table in many parts is rewritten as one.
        """
        entry = self._write(df, table, run_id, cluster_by)
        rows = entry["parts"][0]["rows"]
        if self._pending is None:
            self._commit({table: entry}, appended=True)
        elif self.exists(table):
            self._take(table, {**self._tables[table], "parts": self.parts(table) + entry["parts"]})
        else:
            self._take(table, entry)
        if len(self.parts(table)) > MOST_PARTS:
            self.together(lambda: self.replace(self.read(table), table, cluster_by=cluster_by))
        return rows

    def _write_each(self, df: DataFrame, table: str, by: str, values: list, run_id: str | None) -> dict:
        """Write ``df`` once, with a folder for each value of the column ``by``; returns the parts that have rows."""
        path = f"{table}/write={uuid.uuid4().hex}"
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        counts = [F.count_if(F.col(by) == value).alias(str(value)) for value in values]
        df.observe(obs, *counts).write.mode("errorifexists").partitionBy(by).parquet(f"{self.root}/{path}")
        rows = obs.get
        return {v: {"path": f"{path}/{by}={v}", "run_id": run_id, "rows": rows[str(v)], by: v} for v in values if rows[str(v)]}

    def replace_each(self, df: DataFrame, by: str, tables: dict[str, tuple[str, list[str]]], run_id: str | None = None) -> None:
        """Replace several tables from one pass over ``df``.

        ``tables`` names, for each value of the column ``by``, the table that
        takes its rows and the columns that this table has.
        """
        parts = self._write_each(df, next(iter(tables.values()))[0], by, list(tables), run_id)
        for value, (table, columns) in tables.items():
            self._take(table, {"schema": df.select(columns).schema.jsonValue(), "parts": [parts[value]] if value in parts else []})

    def replace_parts(self, df: DataFrame, table: str, by: str, values: list, cluster_by: list[str]) -> None:
        """Replace the table's parts for some ``values`` of the column ``by``; all others stay as they are."""
        if not values:
            return
        order = [by, *cluster_by]
        new = self._write_each(df.repartitionByRange(*order).sortWithinPartitions(*order), table, by, values, None)
        kept = [part for part in self.parts(table) if part.get(by, values[0]) not in values]
        self._take(table, {"schema": df.drop(by).schema.jsonValue(), "parts": kept + list(new.values())})

    def share(self, source: str, table: str) -> None:
        """Replace the table's contents with those of ``source``, without copying any row."""
        if not self.exists(source):
            raise KeyError(f"table {source!r} does not exist under {self.root}")
        self._take(table, self._tables[source])

    def rename(self, tables: dict[str, str]) -> None:
        """Give each table in ``tables`` the name that it has there, replacing what had this name, all in one commit."""

        def steps() -> None:
            for source, table in tables.items():
                self.share(source, table)
                self._pending.add(source)
                del self._tables[source]

        self.together(steps)
