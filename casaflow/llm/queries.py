"""The training-data jobs over a folder of source tables: each takes (session, folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm import (
    dialogues,
    edit_fingerprints,
    exact_copies,
    license_scan,
    mixing,
    near_copies,
    packing,
    page_text,
    quality,
    token_counts,
    token_files,
)
from casaflow.llm.tables import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to checked binary files and summarize what the files hold."""
    files = new_folder(spark, "token-files")
    index = token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), 1, files)
    records = token_files.read_token_files(index, files)
    # one row for each file
    return records.join(F.broadcast(token_files.file_starts(index)), "file").select(
        "doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 token ids and list the piece of each document in each sequence."""
    docs = _table(spark, folder, "documents")
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), end_id=2, length=4096).drop("ids")


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document and mark those above 512."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), limit=512)


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation once for each participant, with that participant as the assistant."""
    return dialogues.perspectives(_table(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a mix of all documents with sources weighing 5, 2 and 1 in turn, none repeated over three times."""
    return mixing.mixing_plan(_table(spark, folder, "documents"), weights=(5, 2, 1), most=3)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents whose text equals another's, and which of them stays."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))


def edit_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare both with it and with the next document."""
    return edit_fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article of every web page, without navigation, adverts and other boilerplate."""
    return page_text.extract_pages(_table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share four fifths of their four-word shingles."""
    return near_copies.near_copies(_table(spark, folder, "documents"), words=4, percent=80)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, and say whether it is kept."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, _table(spark, folder, "labels"))
    scored = quality.with_quality(docs, model).select("doc_id", F.col("_quality").alias("quality"))
    return scored.withColumn("kept", F.col("quality") >= 0.5)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licenses that every document names."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))
