"""Session helpers: a default session for command-line use, and the checkpoint folder.

Library functions take the caller's session and never change its settings;
the only setting read is the shared checkpoint folder, which the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "casaflow", master: str | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` as the cluster sets it.

    Only where it is unset does this choose one, ``_checkpoints`` under the
    table store root, which is shared storage wherever tables are.
    """
    directory = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        from casaflow.sinks.store import warehouse_root

        directory = f"{warehouse_root(spark).rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(directory)
    return directory


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a plan that reads it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
