"""Several jobs writing to one table store at the same time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from casaflow.sinks import store as store_module
from casaflow.sinks.store import TableStore


def _in_threads(n, job):
    with ThreadPoolExecutor(n) as pool:
        return [f.result() for f in [pool.submit(job, k) for k in range(n)]]


def test_four_writers_lose_no_table_and_no_appended_row(spark, tmp_path):
    def write(own):
        store = TableStore(spark, str(tmp_path))
        for k in range(6):
            store.replace(spark.range(own + 1), f"t{own}_{k}")
            store.append(spark.range(1), "log")

    _in_threads(4, write)
    store = TableStore(spark, str(tmp_path))
    assert [store.read(f"t{own}_{k}").count() for own in range(4) for k in range(6)] == [own + 1 for own in range(4) for _ in range(6)]
    assert store.read("log").count() == store.rows("log") == 24


def test_writers_that_read_first_do_not_undo_each_other(spark, tmp_path):
    TableStore(spark, str(tmp_path)).replace(spark.range(1), "n")

    def count_up(_):
        store = TableStore(spark, str(tmp_path))
        for _ in range(3):
            store.together(lambda: store.replace(store.read("n").selectExpr("id + 1 AS id"), "n"))

    _in_threads(4, count_up)
    assert TableStore(spark, str(tmp_path)).read("n").first().id == 12


def test_steps_run_again_only_if_what_they_read_has_changed(spark, tmp_path):
    store, other = (TableStore(spark, str(tmp_path)) for _ in range(2))
    for table in ("a", "b"):
        store.replace(spark.range(1), table)
    for disturbed, runs in (("b", 1), ("a", 2)):
        seen = []

        def steps(disturbed=disturbed, seen=seen):
            store.replace(store.read("a").union(store.read("a")), "c")
            if not seen:
                other.replace(spark.range(5), disturbed)
            seen.append(store.read("c").count())

        store.together(steps)
        assert len(seen) == runs
    assert seen == [2, 10] and other.read("a").count() == 5 and store.read("c").count() == 10


def test_writes_of_failed_steps_are_never_seen(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(spark.range(1), "a")

    def fail():
        store.replace(spark.range(9), "a")
        store.append(spark.range(9), "b")
        assert store.read("a").count() == store.read("b").count() == 9
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.together(fail)
    for own in (store, TableStore(spark, str(tmp_path))):
        assert own.read("a").count() == 1 and not own.exists("b")


def test_a_table_of_many_appends_is_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MOST_PARTS", 3)
    store = TableStore(spark, str(tmp_path))
    for _ in range(6):
        store.append(spark.range(2), "log")
    assert store.read("log").count() == 12 and len(store.parts("log")) == 3


def test_renamed_and_shared_tables_keep_their_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(spark.range(3), "new")
    store.replace(spark.range(1), "t")
    store.rename({"new": "t"})
    store.share("t", "u")
    other = TableStore(spark, str(tmp_path))
    assert not other.exists("new") and other.rows("t") == other.read("t").count() == other.read("u").count() == 3
