"""Resuming an interrupted refresh, appending, and restarting the delivery stream."""

from __future__ import annotations

import tempfile

import pytest

from casaflow import jobs
from casaflow.plans.layers import Layers
from casaflow.sinks.store import TableStore


class Stop(Exception):
    """Stands in for a crash part way through a run."""


def test_append_twice_doubles_every_row(spark, sf0001):
    once = sorted(Layers(spark, sf0001).raw_home.collect())
    twice = sorted(jobs.append_home_feed(spark, sf0001).collect())
    assert twice == sorted(once + once)


def _raw_store(spark, layers):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.replace(layers.raw_home, "raw_home")
    store.replace(layers.raw_rent, "raw_rent")
    return store


def test_append_on_a_new_store_object_adds_rows_once(spark):
    root = tempfile.mkdtemp(prefix="store-")
    TableStore(spark, root).append(spark.range(3), "t", "run")
    store = TableStore(spark, root)
    assert store.committed_by("t", "run")
    store.append(spark.range(5), "t")
    assert store.read("t").count() == 8 and TableStore(spark, root).read("t").count() == 8
    assert not store.committed_by("t", "run")  # more was added than the run wrote
    store.replace(spark.range(2), "t")
    assert len(TableStore(spark, root).parts("t")) == 1 and store.read("t").count() == 2
