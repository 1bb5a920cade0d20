"""The quality classifier on held-out documents, and the whole pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from casaflow.llm import quality
from casaflow.llm.tables import stored
from tests.llm.conftest import as_documents


def _rated(rng, n, first=0):
    """Made-up prose (1), and shouting or symbols (0)."""
    words = ["house", "river", "stone", "walks", "quiet", "over", "the", "a", "light", "evening"]
    rows = []
    for i in range(first, first + n):
        text = " ".join(rng.choices(words, k=rng.randint(5, 80))) + "."
        good = rng.random() < 0.7
        rows.append((i, text if good else text.upper().replace(" ", "!! ") if i % 2 else text.replace(" ", "%%% "), good))
    return rows


def test_held_out_accuracy(spark):
    rows = _rated(random.Random(1), 400)
    docs = as_documents(spark, [(i, t, "s") for i, t, _ in rows] + [(900, None, None), (901, " ", "s")])
    labels = spark.createDataFrame([(i, int(good), None) for i, _, good in rows[:200]] + [(None, 1, None), (3, None, None)], "doc_id long, quality long, text string")
    got = {r.doc_id: r._quality for r in quality.with_quality(docs, quality.train(docs, labels)).collect()}
    assert len(got) == 402 and got[900] == got[901] == 0
    right = [(got[i] >= 0.5) == good for i, _, good in rows[200:]]
    assert sum(right) >= 0.97 * len(right)


def test_views_learn_from_each_other():
    rng = np.random.default_rng(2)
    truth = rng.random(4000) < 0.5
    text = np.c_[truth * 6.0 + rng.normal(size=4000), rng.normal(size=(4000, 3))]
    metadata = truth[:, None] * np.ones(30) * 0.7 + rng.normal(size=(4000, 30))
    labels = np.where(np.arange(4000) < 40, truth, np.nan)
    alone, taught = (quality.co_train(text, metadata, labels, rounds=n).metadata.score(metadata) > 0 for n in (0, 3))
    assert (taught == truth).mean() > (alone == truth).mean()


def test_a_source_without_labels_changes_the_model(spark):
    rng = random.Random(4)
    rows = _rated(rng, 600)
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows[:300]], "doc_id long, quality long")
    shouted = [(1000 + n, f"{text.upper()} !!! %%% ###", "rare") for n, (_, text, _) in enumerate(rows[:60])]
    asked = as_documents(spark, [(1, "a quiet evening over the river.", source) for source in ("rare", "s")])
    bias = []
    for others in ([], shouted):
        docs = as_documents(spark, [(i, t, "s") for i, t, _ in rows] + others)
        model = quality.train(docs, labels)
        rare, usual = (model.metadata.score(quality.metadata_features(("en", source), 30)[None, :])[0] for source in ("rare", "s"))
        bias.append(rare - usual)
    assert bias[1] < bias[0] - 0.1
    assert quality.with_quality(asked.drop("lang", "n_chars"), model).count() == 2  # columns may be missing


def test_without_labels_all_documents_with_words_stay(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality long")
    docs = as_documents(spark, [(1, "a b", None)])
    assert quality.with_quality(docs, quality.train(docs, labels)).first()._quality == 1
    assert quality.with_quality(no_docs, quality.train(no_docs, labels)).count() == 0


@pytest.mark.parametrize("rows", [0, 300])
def test_pipeline(spark, scratch, rows):
    made = _rated(random.Random(5), rows)
    folder = str(scratch / f"pipeline-{rows}")
    texts = [(i, t, "ab"[i % 2]) for i, t, _ in made]
    texts += [(1000 + i, t.replace(" ", "  "), s) for i, t, s in texts[:20]]
    as_documents(spark, texts).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(g)) for i, _, g in made], "doc_id long, quality long").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder).orderBy("sequence_id").collect()
    kept = {doc_id for row in packed for doc_id in row.doc_ids}
    good = {i for i, _, g in made if g}
    assert kept <= good | {i + 1000 for i in good} and not {i for i in kept if i >= 1000}
    assert len(kept) > 0.5 * len(good) or not rows
    assert all(row.n_tokens == 4096 for row in packed[:-1])


def test_rows_with_equal_or_no_ids_are_kept_each_on_its_own(spark, scratch):
    texts = [(1, "a b c"), (7, "a b c"), (7, "only here"), (None, "no id one"), (None, "no id two"), (5, "twice"), (5, "twice")]
    spark.createDataFrame([], "doc_id long, quality long").write.parquet(f"{scratch}/same-ids/labels.parquet")
    docs = as_documents(spark, [(i, t, "s") for i, t in texts])
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_exact_copies, corpus_pipeline.mix_sources):
        docs = stored(stage(spark, docs, f"{scratch}/same-ids"), "same-ids")
    kept = sorted((r.text, r.doc_id) for r in docs.collect())
    assert kept == [("a b c", 1), ("no id one", None), ("no id two", None), ("only here", 7), ("twice", 5)]
