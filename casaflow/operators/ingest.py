"""Typed long raw tables from wide feeds, with a quarantine side output.

Rules, applied to the long rows whose cell is not missing:

* a cell that is not a decimal number, or does not fit ``DECIMAL(12,2)``, is
  *bad*: it goes to the quarantine with reason ``bad_value``;
* identical rows (all identifiers, date and cell text) count once;
* a key that still has different rows is a *conflict*: every version goes to
  the quarantine with reason ``duplicate_key`` and the key is not loaded.

Nearly all regions occur once in a feed, which a count over the key column of
the wide feed shows. Their rows go from scan to table without a shuffle. Only
for repeated regions are versions compared: copies are removed by a hash
aggregate over the whole row, which combines them map-side, and a window over
the key counts the distinct versions that remain.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casaflow.functions import cells
from casaflow.operators.reshape import standardize_columns, unpivot_cells

BAD_VALUE = "bad_value"
DUPLICATE_KEY = "duplicate_key"
KEY = ("region_id", "date")
#: Columns of an offered row besides its identifiers and date.
FATE, SINGLE, REPEATED, BAD = "_fate", "single", "repeated", "bad"


@dataclass
class IngestResult:
    """The typed long table and the rows kept out of it."""

    table: DataFrame
    quarantine: DataFrame


def offered_rows(feed: DataFrame, measure: str, id_columns: list[str] | None = None, key: tuple[str, ...] = KEY) -> DataFrame:
    """Long rows with a non-missing cell: identifiers, ``date``, ``<measure>``, ``cell`` and ``_fate``.

    The fate is ``bad`` for a bad cell, ``repeated`` if the feed has several
    rows for the region, and else ``single``: the row loads as it is, and needs
    its cell text no more.
    """
    feed = standardize_columns(feed)
    subject = [c for c in key if c != "date"]
    several = feed.groupBy(*subject).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    several = several.select(*[F.col(c).alias(f"_{c}") for c in subject], F.lit(True).alias("_several"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in subject])
    marked = feed.join(several, same, "left").drop(*[f"_{c}" for c in subject])
    long = unpivot_cells(marked, None if id_columns is None else [*id_columns, "_several"])
    ids = [c for c in long.columns if c not in ("date", "cell", "_several")]
    long = long.where(~cells.is_missing("cell")).withColumn(measure, cells.parse_value("cell"))
    fate = F.when(F.col(measure).isNull(), BAD).when(F.col("_several").isNotNull(), REPEATED).otherwise(SINGLE)
    return long.select(*ids, "date", measure, F.when(fate != SINGLE, F.col("cell")).alias("cell"), fate.alias(FATE))


def settle_versions(repeated: DataFrame, measure: str, key: tuple[str, ...] = KEY) -> IngestResult:
    """Compare the versions of repeated regions: keys on which all agree load once, others are kept out."""
    ids = [c for c in repeated.columns if c not in ("date", measure, "cell", FATE)]
    rest = [c for c in ids if c not in key]
    versions = repeated.groupBy(*key, *rest, "cell").agg(F.first(measure).alias(measure))
    versions = versions.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    return IngestResult(
        versions.where("versions = 1").select(*ids, "date", measure),
        versions.where("versions > 1").select(*ids, "date", "cell", F.lit(DUPLICATE_KEY).alias("reason")),
    )


def kept_out(bad: DataFrame, conflicts: DataFrame, feed_name: str) -> DataFrame:
    """The quarantine: identifiers, ``date``, the raw ``cell``, ``reason`` and ``feed``, one row per distinct version."""
    bad = bad.select(*[c for c in conflicts.columns if c != "reason"]).distinct().withColumn("reason", F.lit(BAD_VALUE))
    return bad.unionByName(conflicts).withColumn("feed", F.lit(feed_name))


def ingest_feed(feed: DataFrame, measure: str, feed_name: str, id_columns: list[str] | None = None,
                key: tuple[str, ...] = KEY) -> IngestResult:
    """Typed long table ``ids..., date, <measure>`` and its quarantine, as plans over the feed.

    Each plan scans the feed for itself; :func:`casaflow.plans.loading.load_feed` stores both from one scan.
    """
    offered = offered_rows(feed, measure, id_columns, key)
    settled = settle_versions(offered.where(F.col(FATE) == REPEATED), measure, key)
    single = offered.where(F.col(FATE) == SINGLE).drop("cell", FATE)
    return IngestResult(single.unionByName(settled.table), kept_out(offered.where(F.col(FATE) == BAD), settled.quarantine, feed_name))
