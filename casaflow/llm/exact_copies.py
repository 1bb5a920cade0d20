"""Find documents with equal text by counting quotient filters.

A 64-bit fingerprint of each text splits into a quotient (its high bits, which
name a block of the filter) and a remainder. Each partition builds the blocks
of its own filter: sorted remainders with their counts. Blocks of the same
quotient merge without loss by merging the sorted remainders and adding counts.
Fingerprints counted more than once are only candidates: their texts are then
compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casaflow.llm.tables import stored

#: Documents per block of the merged filter, about.
BLOCK_ROWS = 500_000


def plain_text(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def build_filter(fingerprints: np.ndarray, quotient_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of the counting quotient filter: quotient, sorted remainders, their counts."""
    values, counts = np.unique(fingerprints.astype("uint64"), return_counts=True)
    shift = np.uint64(64 - quotient_bits)
    quotients = values >> shift if quotient_bits else np.zeros_like(values)
    remainders = values & np.uint64((1 << (64 - quotient_bits)) - 1)
    starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(values) else []
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield int(quotients[start]), remainders[start:end], counts[start:end].astype("int64")


def merge_blocks(blocks: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One block from several of the same quotient: every remainder once, with its counts added."""
    remainders = np.concatenate([r for r, _ in blocks])
    counts = np.concatenate([c for _, c in blocks])
    order = np.argsort(remainders, kind="stable")  # sorted runs: a merge
    remainders, counts = remainders[order], counts[order]
    starts = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]])
    return remainders[starts], np.add.reduceat(counts, starts)


def repeated_fingerprints(digests: DataFrame, rows: int) -> DataFrame:
    """Fingerprints that occur more than once in the column ``fingerprint``, of about ``rows`` rows."""
    quotient_bits = max(0, (rows // BLOCK_ROWS).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [batch.column(0).to_numpy(zero_copy_only=False).view("uint64") for batch in batches]
        if own:
            blocks = list(build_filter(np.concatenate(own), quotient_bits))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([q for q, _, _ in blocks], "int64"),
                    pa.array([r.tobytes() for _, r, _ in blocks], "binary"),
                    pa.array([c.tobytes() for _, _, c in blocks], "binary"),
                ],
                ["quotient", "remainders", "counts"],
            )

    def merge(block: pa.Table) -> pa.Table:
        parts = zip(block.column("remainders").to_pylist(), block.column("counts").to_pylist())
        remainders, counts = merge_blocks([(np.frombuffer(r, "uint64"), np.frombuffer(c, "int64")) for r, c in parts])
        high = np.uint64(block.column("quotient")[0].as_py() << (64 - quotient_bits) if quotient_bits else 0)
        return pa.table({"fingerprint": (remainders[counts > 1] | high).view("int64")})

    filters = digests.select("fingerprint").mapInArrow(build, "quotient long, remainders binary, counts binary")
    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long")


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every document, the document that stays of those with equal text.

    Texts are equal when they are the same after each run of ASCII white space
    became one space; null counts as empty. Of equal texts the row with the
    smallest doc_id stays. Returns doc_id, keep_id, group_size, kept and
    text_sha256. Needs doc_id and text and ignores other columns. Rows that
    repeat both doc_id and text count in group_size and have equal results.
    """
    text = docs.select(F.col("doc_id").cast("long"), plain_text("text").alias("plain"))
    digest = text.select("doc_id", F.xxhash64("plain").alias("fingerprint"), F.unhex(F.sha2("plain", 256)).alias("sha256"))
    digests = stored(digest, "digests")
    repeated = stored(repeated_fingerprints(digests, digests.count()), "repeated-fingerprints")

    candidates = text.withColumn("fingerprint", F.xxhash64("plain")).join(repeated, "fingerprint", "left_semi")
    # equal only where all bytes are; the map side reduces a large group of copies to a row for each task
    equal = candidates.groupBy("fingerprint", "plain").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = equal.select("fingerprint", F.unhex(F.sha2("plain", 256)).alias("sha256"), "keep_id", "group_size")
    return digests.join(groups, ["fingerprint", "sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )
