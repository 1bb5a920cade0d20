"""Publishing tables to a relational database that BI tools read.

Writes go through Spark's JDBC data source in batches over parallel
connections; ``truncate`` keeps the target table's definition (and grants)
when replacing its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               connections: int = 8, batch_size: int = 10_000, mode: str = "overwrite") -> None:
    """Replace (or append to) ``table`` at ``url`` with ``df``'s rows."""
    (
        df.repartition(connections)
        .write.mode(mode)
        .option("batchsize", batch_size)
        .option("numPartitions", connections)
        .option("truncate", "true")
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """A database table as a DataFrame."""
    return spark.read.jdbc(url, table, properties=properties or {})
