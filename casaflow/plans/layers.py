"""The layer tables of the feeds in one data folder.

Reading the wide feeds is what costs: up to 300 text columns are unpivoted and
parsed. So the first use of a feed stores its raw table, and every later
analysis of the same files reads that. Staging and marts are plans over it,
fused into whatever uses them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.layer_sql import layer_sql
from casaflow.operators.ingest import IngestResult, ingest_feed
from casaflow.operators.marts import build_mart_growth, build_mart_time_series
from casaflow.operators.staging import build_staging
from casaflow.plans.loading import load_feed
from casaflow.schemas import (
    HOME_FEED,
    HOME_VALUE,
    QUARANTINE,
    RAW_HOME,
    RAW_RENT,
    RAW_TIER,
    RELEASES,
    RENT_FEED,
    RENT_VALUE,
    TIER_FEED,
    TIER_VALUE,
)
from casaflow.sinks.store import TableStore
from casaflow.sources.feeds import read_published_csv, read_table

#: Part of the id of stored raw tables; to be raised when the rules of loading change.
LOADING_RULES = 1
TIER_IDS = ["region_id", "size_rank", "region_name", "region_type", "state_name", "tier"]


#: Raw table of each feed, its measure and how it is loaded.
LOADS = {
    HOME_FEED: (RAW_HOME, HOME_VALUE, {}),
    RENT_FEED: (RAW_RENT, RENT_VALUE, {}),
    TIER_FEED: (RAW_TIER, TIER_VALUE, {"id_columns": TIER_IDS, "key": ("region_id", "tier", "date")}),
}


class Layers:
    """raw, staging and mart tables of the feeds of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def source(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def version(self, *names: str) -> str:
        """An id of the files that hold these feeds: their paths, sizes and times. Reads no column."""
        ids = []
        for name in names:
            files = self.source(name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
            ids.append(files.distinct().agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first())
        return "-".join(f"{count}.{key or 0:x}" for count, key in ids) + f"-{LOADING_RULES}"

    def load(self, feed: str, store: TableStore | None = None, anew: bool = False) -> tuple[str, str]:
        """Store a feed's raw table and quarantine, unless they are from the same files, and return the names of both tables."""
        store = store or self.store
        table, measure, how = LOADS[feed]
        names, version = (f"loaded_{table}", f"loaded_{QUARANTINE}_{table}"), self.version(feed)
        if anew or not all(store.committed_by(name, version) for name in names):
            load_feed(store, self.source(feed), measure, feed, *names, version, **how)
        return names

    def _ingested(self, feed: str, rows: DataFrame) -> IngestResult:
        if not self.data_dir:
            _, measure, how = LOADS[feed]
            return ingest_feed(rows, measure, feed, **how)
        return IngestResult(*[self.store.read(name) for name in self.load(feed)])

    @cached_property
    def store(self) -> TableStore:
        return TableStore.from_session(self.spark)

    @classmethod
    def from_csv(cls, spark: SparkSession, home_csv: str, rent_csv: str) -> Layers:
        """The layers over two published CSV files."""
        layers = cls(spark, "")
        layers.home_feed = read_published_csv(spark, home_csv)
        layers.rent_feed = read_published_csv(spark, rent_csv)
        return layers

    @cached_property
    def home_feed(self) -> DataFrame:
        return self.source(HOME_FEED)

    @cached_property
    def rent_feed(self) -> DataFrame:
        return self.source(RENT_FEED)

    @cached_property
    def tier_feed(self) -> DataFrame:
        return self.source(TIER_FEED)

    @cached_property
    def releases(self) -> DataFrame:
        return self.source(RELEASES)

    @cached_property
    def home_ingest(self) -> IngestResult:
        return self._ingested(HOME_FEED, self.home_feed)

    @cached_property
    def rent_ingest(self) -> IngestResult:
        return self._ingested(RENT_FEED, self.rent_feed)

    @cached_property
    def tier_ingest(self) -> IngestResult:
        return self._ingested(TIER_FEED, self.tier_feed)

    @property
    def raw_home(self) -> DataFrame:
        return self.home_ingest.table

    @property
    def raw_rent(self) -> DataFrame:
        return self.rent_ingest.table

    @property
    def raw_tier(self) -> DataFrame:
        return self.tier_ingest.table

    @property
    def stg_home(self) -> DataFrame:
        return build_staging(self.raw_home, HOME_VALUE)

    @property
    def stg_rent(self) -> DataFrame:
        return build_staging(self.raw_rent, RENT_VALUE)

    @property
    def mart_time_series(self) -> DataFrame:
        return build_mart_time_series(self.stg_home, self.stg_rent)

    @property
    def mart_growth(self) -> DataFrame:
        return build_mart_growth(self.stg_home)


# DuckDB SQL stating the layers, for tests.
RAW_HOME_SQL = layer_sql("SELECT * FROM raw_home")
RAW_RENT_SQL = layer_sql("SELECT * FROM raw_rent")
RAW_TIER_SQL = layer_sql("SELECT * FROM raw_tier")
STG_HOME_SQL = layer_sql("SELECT * FROM stg_home")
STG_RENT_SQL = layer_sql("SELECT * FROM stg_rent")
MART_TIME_SERIES_SQL = layer_sql("SELECT * FROM mart_time_series")
MART_GROWTH_SQL = layer_sql("SELECT * FROM mart_growth")
