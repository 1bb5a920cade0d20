"""From raw documents to packed training sequences.

Each stage takes (session, documents, folder of source tables) and returns a
table that is stored before the next stage reads it, so that a stage never
repeats the work of those before. The first stage gives each row a number of
its own, by which later stages keep, drop and repeat rows: a doc_id may be
missing or stand on several rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm import exact_copies, mixing, near_copies, packing, quality
from casaflow.llm.tables import stored

#: Documents less likely to be good are rejected.
LEAST_QUALITY = 0.5
#: The column with each row's own number.
ROW = "_row_id"


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.with_quality(_numbered(docs), model).where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns, ROW)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those with equal text."""
    return _without_copies(docs, exact_copies.exact_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without_copies(docs, near_copies.near_copies)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and cut the sources to their target weights."""
    mixed = mixing.mixed_documents(docs, mixing.mixing_plan(docs, row=ROW), row=ROW).drop(ROW)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_sequences(packing.pack_documents(docs, tokenizer, end_id=2, length=4096))


def _numbered(docs: DataFrame) -> DataFrame:
    """Number the rows in order of doc_id, nulls last, so that of copies the smallest doc_id stays."""
    order = [F.col("doc_id").cast("long").asc_nulls_last(), F.col("_tie")]  # rows with one doc_id spread over ranges
    in_order = docs.withColumn("_tie", F.rand(1)).repartitionByRange(*order).sortWithinPartitions(*order)
    return in_order.withColumn(ROW, F.monotonically_increasing_id()).drop("_tie")


def _without_copies(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    judged = judge(docs.withColumn("doc_id", F.col(ROW)))
    dropped = judged.where(~F.col("kept")).select(F.col("doc_id").alias(ROW))
    return docs.join(dropped, ROW, "left_anti").select(*docs.columns)


STAGES = [
    ("quality classifier", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
