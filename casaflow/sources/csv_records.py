"""Records of large CSV files whose quoted cells may hold line breaks, read by many tasks.

A task that reads a piece out of the middle of a file can't know whether its
first line starts inside a quoted cell. So each line is marked for both cases,
in one pass over the text. The last line of each piece then tells, piece by
piece, which case holds, and lines that belong to one record are put together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.session import cut_lineage

_QUOTED_REST = r'(?:[^"]++|"")*+"[^,]*+'
_CELL = rf'(?:"{_QUOTED_REST}|(?!")[^,]*+)'
#: Text from the start of a cell on in which every quoted cell is closed.
CLOSED = re.compile(rf"{_CELL}(?:,{_CELL})*+", re.DOTALL)
#: The rest of a quoted cell that began on an earlier line.
QUOTED_REST = re.compile(_QUOTED_REST, re.DOTALL)

MARKS = "since_outside int, open_outside boolean, since_inside int, open_inside boolean"


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted cell is open after ``line``, if one was (``inside``) or was not before it."""
    if '"' not in line:
        return inside
    if inside:
        rest = QUOTED_REST.match(line)
        if not rest:
            return True
        if rest.end() == len(line):
            return False
        line = line[rest.end() + 1 :]
    return not CLOSED.fullmatch(line)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each piece; for both cases, note the line on which each line's record began and whether it stays open."""
    piece = None
    for batch in batches:
        marks = []
        for text, *of in zip(*(batch.column(name).to_pylist() for name in ("text", "file", "piece"))):
            if of != piece:
                piece, line, inside, since = of, 0, [False, True], [-1, -1]  # -1: began in an earlier piece
            since = [before if open_ else line for before, open_ in zip(since, inside)]
            after = ends_inside(text, inside[0])
            inside = [after, after if inside[0] == inside[1] else ends_inside(text, inside[1])]
            marks.append((line, since[0], inside[0], since[1], inside[1]))
            line += 1
        types = [pa.int32(), pa.int32(), pa.bool_(), pa.int32(), pa.bool_()]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*marks) if marks else [[]] * 5, types)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["text", "file", "piece", "line", *(m.split()[0] for m in MARKS.split(", "))])


def _follow(pieces: pa.Table) -> pa.Table:
    """For each piece of one file, whether it starts inside a quoted cell and where that record began."""
    inside, record, starts = False, (0, 0), []
    for end in pieces.sort_by("piece").to_pylist():
        starts.append({"of": end["file"], "at": end["piece"], "inside": inside, "from_piece": record[0], "from_line": record[1]})
        case = "inside" if inside else "outside"
        if end[f"since_{case}"] >= 0:
            record = (end["piece"], end[f"since_{case}"])
        inside = end[f"open_{case}"]
    if inside:
        raise ValueError(f"a quoted cell is never closed in {starts[-1]['of']}; its record is line {record[1]} (from 0) after byte {record[0]}")
    return pa.Table.from_pylist(starts, pa.schema([("of", pa.string()), ("at", pa.int64()), ("inside", pa.bool_()), ("from_piece", pa.int64()), ("from_line", pa.int32())]))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV file or files at ``path``, as text.

    Returns record and is_first (whether it is its file's first one, the
    header). Lines end in a line feed, with or without a carriage return; those
    inside quoted cells stay as they are. Blank lines are no records. A quoted
    cell that is never closed is an error.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    text = text.select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"))
    # stored, so that later steps see the same pieces even if the cluster has grown meanwhile
    lines = cut_lineage(text.mapInArrow(_mark, f"text string, file string, piece long, line int, {MARKS}"))

    marks = [mark.split()[0] for mark in MARKS.split(", ")]
    ends = lines.groupBy("file", "piece").agg(F.max_by(F.struct(*marks), "line").alias("end")).select("file", "piece", "end.*")
    starts = ends.groupBy("file").applyInArrow(_follow, "of string, at long, inside boolean, from_piece long, from_line int")
    known = lines.join(starts, (F.col("file") == F.col("of")) & (F.col("piece") == F.col("at")))
    since = F.when(F.col("inside"), F.col("since_inside")).otherwise(F.col("since_outside"))
    stays_open = F.when(F.col("inside"), F.col("open_inside")).otherwise(F.col("open_outside"))
    known = known.select(
        "text", "file", "piece", "line", ((since == F.col("line")) & ~stays_open).alias("whole"),
        F.when(since >= 0, F.col("piece")).otherwise(F.col("from_piece")).alias("from_piece"),
        F.when(since >= 0, since).otherwise(F.col("from_line")).alias("from_line"),
    )
    parts = F.array_sort(F.collect_list(F.struct("piece", "line", "text")))
    joined = known.where("not whole").groupBy("file", "from_piece", "from_line").agg(F.array_join(parts["text"], "\n").alias("text"))
    # conditions stand inside the record: a filter on parsed cells may run before other filters, and must not meet half records
    record = F.when(F.col("whole") & (F.trim(F.rtrim("text", F.lit("\r"))) != ""), F.rtrim("text", F.lit("\r"))).alias("record")
    is_first = ((F.col("from_piece") == 0) & (F.col("from_line") == 0)).alias("is_first")
    joined = joined.withColumn("whole", F.lit(True))
    return known.select(record, is_first).unionByName(joined.select(record, is_first)).where("record is not null")
