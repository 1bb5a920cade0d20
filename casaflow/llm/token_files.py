"""Token ids in binary files of checked records, with an offset index for reads in any order.

A record is framed as: length of the body (8 bytes), masked CRC-32 of those 8
bytes, body, masked CRC-32 of the body. The body starts with the document's id
and the number of ids before it in its file, then the ids, 2 or 4 bytes each.
All integers are little-endian. Files lie in ascending order of document id.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.llm.chunk_encoder import ChunkEncoder, id_width
from casaflow.llm.tables import running_start, slices, stored

LENGTH, CHECK = struct.Struct("<Q"), struct.Struct("<I")
#: Document id, whether it has one, ids before the document in its file, bytes of an id.
HEAD = struct.Struct("<q?QB")
INDEX = "file string, part long, doc_id long, offset long, size long, n_tokens long"
RECORDS = "file string, doc_id long, before long, n_tokens long, ids binary"


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that data holding its own checksums still checks well."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    """One record of a file."""
    length = LENGTH.pack(len(body))
    return b"".join((length, CHECK.pack(masked_crc(length)), body, CHECK.pack(masked_crc(body))))


def document_record(doc_id: int | None, before: int, ids: np.ndarray) -> bytes:
    """The framed record of one document's ids, which have the width they are given in."""
    return frame(HEAD.pack(doc_id or 0, doc_id is not None, before, ids.itemsize) + ids.tobytes())


def parse_record(record: bytes) -> tuple[int | None, int, np.ndarray]:
    """Document id, ids before it in its file, and its ids as 32-bit integers."""
    body = unframe(record)
    doc_id, has_id, before, width = HEAD.unpack_from(body)
    ids = np.frombuffer(body, f"<u{width}", offset=HEAD.size).astype("<u4", copy=False)
    return doc_id if has_id else None, before, ids


def unframe(record: bytes) -> bytes:
    """The body of a record; raises ValueError where a length or checksum does not fit."""
    length, body = record[:8], record[12:-4]
    if (
        len(record) < 16
        or LENGTH.unpack(length)[0] != len(body)
        or CHECK.unpack(record[8:12])[0] != masked_crc(length)
        or CHECK.unpack(record[-4:])[0] != masked_crc(body)
    ):
        raise ValueError("damaged record")
    return body


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder given as URI or path, and its path there."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://")) if ":" in folder else (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode every document, append ``end_id``, write the ids to files in ``folder`` and return their index.

    ``folder`` must be reachable from all executors. Only files that the
    index names count: a task that is run again writes a file of its own, and
    the index, stored once by Spark, keeps the one that was finished. A null
    or empty text has the end id alone. Columns other than doc_id and text are
    ignored.
    """
    width = id_width(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = ChunkEncoder(tokenizer), struct.pack("<I", end_id)
        part, (store, path) = TaskContext.get().partitionId(), file_system(folder)
        name, out, offset, before = f"{part:06d}-{uuid.uuid4().hex}.records", None, 0, 0
        for batch in batches:
            for rows in slices(batch, "text"):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}")
                index = []
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text").to_pylist())):
                    ids = np.frombuffer(ids + end, "<u4").astype(f"<u{width}", copy=False)
                    record = document_record(doc_id, before, ids)
                    out.write(record)
                    index.append((name, part, doc_id, offset, len(record), len(ids)))
                    offset, before = offset + len(record), before + len(ids)
                kinds = ["string", *["int64"] * 5]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*index), kinds)],
                    ["file", "part", "doc_id", "offset", "size", "n_tokens"],
                )
        if out is not None:
            out.close()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(in_order.mapInArrow(write, INDEX), "token-index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of the index name, in the order of those rows, with 32-bit ids.

    Filter, sample or shuffle the index first to read so. Raises where a record is damaged.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        name, source = None, None
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                records = []
                for row in batch.slice(first, 500).to_pylist():
                    if row["file"] != name:
                        name, source = row["file"], store.open_input_file(f"{path}/{row['file']}")
                    source.seek(row["offset"])
                    doc_id, before, ids = parse_record(source.read(row["size"]))
                    records.append((name, doc_id, before, len(ids), ids.tobytes()))
                kinds = ["string", "int64", "int64", "int64", "binary"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*records), kinds)],
                    ["file", "doc_id", "before", "n_tokens", "ids"],
                )

    return index.select("file", "offset", "size").mapInArrow(read, RECORDS)


def file_starts(index: DataFrame) -> DataFrame:
    """For each file, the number of ids in all files before it."""
    totals = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("total"))
    return running_start(totals, "part", "total", "file_start").select("file", "file_start")
