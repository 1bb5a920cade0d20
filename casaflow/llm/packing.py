"""Pack tokenized documents into sequences of equal length: concatenate, then cut.

Two passes. The first encodes every document and stores its ids with the
number of ids before it in its partition. One total per partition then gives
each document its place in the concatenation of all documents, and the second
pass cuts it where sequences end. No document moves between tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.llm.chunk_encoder import ChunkEncoder, id_width
from casaflow.llm.tables import running_start, slices, stored

ENCODED = "doc_id long, part long, before long, n_tokens long, ids binary"
PIECES = (
    "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids and end id, with its partition and the ids before it there.

    A null or empty text has the end id alone. ``ids`` holds little-endian
    unsigned integers of 2 bytes where the vocabulary allows, else of 4.
    """
    width = id_width(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = ChunkEncoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = [own + end for own in encoder.encode(rows.column("text").to_pylist())]
                counts = np.array([len(own) // 4 for own in ids], "int64")
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                if width == 2:
                    ids = [np.frombuffer(own, "<u4").astype("<u2").tobytes() for own in ids]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([part] * len(ids), "int64"), pa.array(starts), pa.array(counts), pa.array(ids, "binary")],
                    ["doc_id", "part", "before", "n_tokens", "ids"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(encode, ENCODED)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Cut the concatenation of all documents into sequences of ``length`` ids.

    Returns a row for each piece of a document in a sequence: where the piece
    starts in its document, its ids as little-endian unsigned 32-bit integers
    with their CRC-32, the document's size, the sequence and the place there.
    Every sequence but the last is full. Needs the columns doc_id and text;
    others are ignored, and rows with equal ids are packed each on its own.
    """
    encoded = stored(encode_documents(docs, tokenizer, end_id), "encoded")
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    starts = running_start(totals, "part", "total", "part_start").select("part", "part_start")
    width = id_width(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "ids"):
                pieces = []
                for row in rows.to_pylist():
                    ids = np.frombuffer(row["ids"], f"<u{width}").astype("<u4", copy=False)
                    place, start = row["place"], 0
                    while start < len(ids):
                        sequence, offset = divmod(place + start, length)
                        own = ids[start : start + length - offset].tobytes()
                        n = len(own) // 4
                        pieces.append((row["doc_id"], start, n, own, zlib.crc32(own), len(ids), sequence, offset))
                        start += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*pieces), PIECE_KINDS)], PIECE_NAMES
                )

    # one row for each partition of the stored table: small enough to send everywhere
    placed = encoded.join(F.broadcast(starts), "part").select(
        "doc_id", "ids", (F.col("part_start") + F.col("before")).alias("place")
    )
    return placed.mapInArrow(cut, PIECES)


PIECE_NAMES = [column.split()[0] for column in PIECES.split(", ")]
PIECE_KINDS = [{"long": "int64", "binary": "binary"}[column.split()[1]] for column in PIECES.split(", ")]


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences from the pieces of :func:`pack_documents`: ids in order, and where each document lies.

    A sequence has at most its length in pieces, so its group is bounded.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    return grouped.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("n_tokens"),
        F.expr("transform(pieces, p -> struct(p.doc_id, p.start, p.offset, p.length))").alias("documents"),
        F.expr("aggregate(pieces, cast('' as binary), (all, p) -> concat(all, p.ids))").alias("ids"),
    )
