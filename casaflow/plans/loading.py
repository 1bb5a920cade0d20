"""Store a feed's raw table and its quarantine from one scan of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casaflow.operators.ingest import BAD, FATE, KEY, REPEATED, SINGLE, kept_out, offered_rows, settle_versions
from casaflow.sinks.store import TableStore


def load_feed(store: TableStore, feed: DataFrame, measure: str, feed_name: str, table: str, quarantine: str,
              run_id: str | None = None, id_columns: list[str] | None = None, key: tuple[str, ...] = KEY) -> None:
    """Replace ``table`` and ``quarantine`` with what the feed holds, both in one commit.

    The month columns are read, unpivoted and parsed once. Rows that load as
    they are lie in the table at once; the few others, bad cells and repeated
    regions, are stored beside it and settled from there.
    """

    def load() -> None:
        offered = offered_rows(feed, measure, id_columns, key)
        loaded = [c for c in offered.columns if c not in ("cell", FATE)]
        bad, repeated = f"{quarantine}_bad_cells", f"{quarantine}_repeated"
        store.replace_each(offered, FATE, {SINGLE: (table, loaded), BAD: (bad, [*loaded, "cell"]), REPEATED: (repeated, [*loaded, "cell"])}, run_id)
        settled = settle_versions(store.read(repeated), measure, key)
        if store.rows(repeated):
            store.append(settled.table, table, run_id)
        store.replace(kept_out(store.read(bad), settled.quarantine, feed_name), quarantine, run_id)

    store.together(load)
