"""Intermediate tables in the shared checkpoint folder, and small steps that several jobs use."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casaflow.session import checkpoint_dir

#: Folders that this process made, removed when it ends.
_made: list[tuple[SparkSession, str]] = []


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared checkpoint folder, removed when this process ends."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if not _made:
        atexit.register(_remove_made)
    _made.append((spark, folder))
    return folder


def _remove_made() -> None:
    for spark, folder in _made:
        context = spark.sparkContext
        if context._jsc is not None and not context._jsc.sc().isStopped():
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back, which cuts its lineage.

    Later steps read only the columns they need, and a lost executor costs
    none of the work that led here.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def running_start(totals: DataFrame, order: str, total: str, start: str) -> DataFrame:
    """Add to each row of ``totals`` the sum of ``total`` over all rows before it.

    ``totals`` has one row for each partition of a larger table, so that it
    fits one task at any size of that table.
    """
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(start, F.coalesce(F.sum(total).over(before), F.lit(0).cast("long")))


def slices(batch: pa.RecordBatch, column: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``size`` bytes; one longer row stays alone."""
    lengths = [len(v.as_buffer()) if v.is_valid else 0 for v in batch.column(column)]
    first, held = 0, 0
    for row, length in enumerate(lengths):
        if held and held + length > size:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += length
    if first < batch.num_rows:
        yield batch.slice(first)


def placed(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Store ``rows`` with ``place``: how many rows of the same group come before each in ``order``, nulls first.

    All rows are sorted by ranges, so that a group of any size spreads over
    many tasks; its rows in earlier ranges are added afterwards.
    """
    by = [group, *order]
    in_order = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id())
    in_order = stored(in_order.withColumn("_range", F.shiftright("_row", 33)), name)
    starts = in_order.groupBy(F.col(group).alias("_of"), F.col("_range").alias("_in")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_of").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = starts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    found = in_order.join(starts, (F.col("_range") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_of")))
    return found.select(*rows.columns, (F.col("_before") + F.col("_row") - F.col("_first")).alias("place"))
