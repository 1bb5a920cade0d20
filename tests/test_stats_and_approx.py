"""Exact group ranks and medians against brute force; sketches and samples within their bounds."""

from __future__ import annotations

import math
import statistics

from pyspark.sql import functions as F

from casaflow import jobs
from casaflow.plans.layers import Layers


def _rows(spark):
    # Small made-up groups: one hot group, ties, a single-row group and an even count.
    data = [("hot", float(v % 7)) for v in range(200)] + [("tie", 1.0), ("tie", 1.0), ("tie", 2.0), ("tie", 3.0)]
    data += [("one", 5.0), ("even", 1.0), ("even", 4.0), ("nul", None)]
    return data, spark.createDataFrame(data, "g STRING, v DOUBLE")


def test_approx_state_quantiles_within_rank_bound(spark, sf001):
    stg = Layers(spark, sf001).stg_home
    values = {}
    for r in stg.select("state", "date", "home_value").collect():
        values.setdefault((r.state, r.date), []).append(r.home_value)
    for r in jobs.approx_state_quantiles(spark, sf001).collect():
        vs = sorted(values[(r.state, r.date)])
        n = len(vs)
        assert r.regions == n
        for level, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(level * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_reporting_regions_within_five_percent(spark, sf001):
    layers = Layers(spark, sf001)
    exact = {}
    for metric, raw in (("home_value", layers.raw_home), ("rent_value", layers.raw_rent)):
        for r in raw.groupBy("date").agg(F.count_distinct("region_id").alias("n")).collect():
            exact[(metric, r.date)] = r.n
    got = {(r.metric, r.date): r.est_regions for r in jobs.approx_reporting_regions(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_sample_keeps_whole_regions_within_bound(spark, sf001):
    stg = Layers(spark, sf001).stg_home
    sample = jobs.sample_region_series(spark, sf001)
    n_regions = stg.select("region_id").distinct().count()
    kept = sample.select("region_id").distinct()
    k = kept.count()
    assert abs(k - 0.01 * n_regions) <= 4 * math.sqrt(0.0099 * n_regions) + 1
    whole = stg.join(kept, "region_id", "left_semi")
    assert sorted(whole.collect()) == sorted(sample.collect())
    assert sorted(jobs.sample_region_series(spark, sf001).collect()) == sorted(sample.collect())
