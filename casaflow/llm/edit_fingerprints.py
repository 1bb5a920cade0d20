"""Fingerprints whose likeness follows the edit distance of texts.

A shared random walk reads each text: at step j it notes the character it
stands on, and a random bit for (j, character) says whether it moves on to the
next. Two walks that differ by an insertion soon fall into step again, so the
notes of similar texts agree at most steps: edit distance has become Hamming
distance. A fingerprint samples the notes at shared random steps. The steps lie
in cells whose width doubles with the text's length, and the step of a wide
cell is one of those of its two halves, so that fingerprints of texts of
different length can be compared too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sampled steps of a fingerprint at most; at least half as many, if the text is that long.
SAMPLES = 128
#: Steps after which the walk's random bits repeat, and classes of characters that share them.
PERIOD, CLASSES = 1 << 12, 1 << 6


def _walk_table() -> list[int]:
    """For each class and step, how many steps the walk stays on a character of that class."""
    moves = np.random.default_rng(11).integers(0, 2, (CLASSES, PERIOD), dtype="uint8")
    moves[:, -1] = 1
    steps = np.arange(PERIOD)
    stays = np.empty((CLASSES, PERIOD), "int64")
    for row in range(CLASSES):
        at = np.flatnonzero(moves[row])
        stays[row] = at[np.searchsorted(at, steps)] - steps + 1
    return stays.reshape(-1).tolist()


STAYS: list[int] = []


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes."""
    values = values.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def sampled_steps(level: int) -> np.ndarray:
    """The sampled step of each cell of width 2 ** level."""
    steps = np.arange(SAMPLES, dtype="uint64")
    for down in range(level, 0, -1):
        steps = steps * np.uint64(2) + (_mixed(steps + np.uint64(down << 40)) & np.uint64(1))
    return steps.astype("int64")


def code_points(text: str) -> np.ndarray:
    """The text's code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def walk(points: np.ndarray, start: int = 0) -> list[int]:
    """The step at which the walk leaves each character, when it reaches the first at ``start``."""
    if not STAYS:
        STAYS.extend(_walk_table())
    stays, last, step = STAYS, PERIOD - 1, start
    classes = (_mixed(points) % np.uint64(CLASSES)).astype("int64") * PERIOD
    return [step := step + stays[of + (step & last)] for of in classes.tolist()]


def fingerprint(points: np.ndarray, leaves: Sequence[int]) -> str:
    """Level and sampled notes, two hexadecimal digits each; a text without characters has none.

    A note is a hash of the character and the two after it, which chance makes
    equal less often than single characters.
    """
    if not len(points):
        return "0:"
    leaves = np.asarray(leaves)
    level = max(0, int((int(leaves[-1]) - 1) // SAMPLES).bit_length())
    steps = sampled_steps(level)
    places = np.searchsorted(leaves, steps[steps < leaves[-1]], side="right")
    padded = np.concatenate([points, np.zeros(2, "<u4")]).astype("uint64")
    notes = _mixed(padded[places] + (padded[places + 1] << np.uint64(21)) + (padded[places + 2] << np.uint64(42)))
    return f"{level}:{(notes >> np.uint64(24)).astype('uint8').tobytes().hex()}"


def text_fingerprint(text: str | None) -> str:
    """The fingerprint of one text; null counts as empty."""
    points = code_points(text or "")
    return fingerprint(points, walk(points))


def likeness(one: str, other: str) -> float:
    """Share of sampled steps at which both walks noted the same, from 0 to 1."""
    if one == other:
        return 1.0
    (a, a_notes), (b, b_notes) = sorted((int(level), bytes.fromhex(notes)) for level, notes in (one.split(":"), other.split(":")))
    if b > a:  # keep of the finer samples those that the coarser ones consist of
        place = {step: cell for cell, step in enumerate(sampled_steps(a).tolist())}
        a_notes = bytes(a_notes[cell] for step in sampled_steps(b).tolist() if (cell := place.get(step, SAMPLES)) < len(a_notes))
    longest = max(len(a_notes), len(b_notes))
    return sum(x == y for x, y in zip(a_notes, b_notes)) / longest if longest else 0.0


def coarser(level: int, notes: str) -> str:
    """The notes that a fingerprint one level up shares with this one: each of its cells samples one of two neighbours here."""
    cells = np.arange(len(notes) // 4 + 1, dtype="uint64")
    kept = cells * np.uint64(2) + (_mixed(cells + np.uint64((level + 1) << 40)) & np.uint64(1))
    return "".join(notes[2 * cell : 2 * cell + 2] for cell in kept.tolist())


def band_keys(print_: str, width: int = 4) -> list[str]:
    """Keys under which similar fingerprints meet: each run of ``width`` neighbouring notes.

    A fingerprint has keys for its own level and the next, as texts of nearly
    the same length can lie on both sides of a level's limit.
    """
    level, notes = print_.split(":")
    sampled = ((int(level), notes), (int(level) + 1, coarser(int(level), notes)))
    return [f"{at}/{start}:{own[start : start + 2 * width]}" for at, own in sampled for start in range(0, len(own), 2 * width)]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited form of it and the next text, and compare them.

    The next document is the one with the next smaller doc_id, after the last
    the first. The edited text has its last third (rounded down) replaced by as
    many characters from the start of the next text, or all of it. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. Null texts count as empty; rows with equal
    doc_id follow each other by text; a null doc_id comes last. Other columns
    are ignored.

    Documents are dealt by ranges of doc_id and read in order, one at a time.
    The first document of each range also goes to the range before it, where
    it is the next of the last one, so that each text moves once.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [share / ranges for share in range(1, ranges)]
    bounds = texts.agg(F.percentile_approx("doc_id", shares, max(10_000, 2 * ranges)), F.max("doc_id")).first()
    heads = sorted({*(bounds[0] or []), *bounds[1:]} - {None})  # the first document of each range

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.array(heads, "int64")
        for batch in batches:
            ids = batch.column("doc_id")
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            values = ids.fill_null(0).to_numpy()
            home = np.where(known, np.searchsorted(limits, values), 0)
            yield _with_range(batch, home, False)
            head = np.flatnonzero(known & np.isin(values, limits))
            if len(head):
                yield _with_range(batch.take(pa.array(head)), (home[head] + 1) % len(limits), True)

    dealt = texts.mapInArrow(deal, "doc_id long, text string, range long, guest boolean")
    in_order = dealt.repartition("range").sortWithinPartitions("range", "guest", F.col("doc_id").desc_nulls_last(), "text")
    return in_order.mapInArrow(_compare_neighbours, RESULT)


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _with_range(batch: pa.RecordBatch, ranges: np.ndarray, guest: bool) -> pa.RecordBatch:
    return batch.append_column("range", pa.array(ranges, "int64")).append_column("guest", pa.array([guest] * len(ranges)))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the row after it; the first guest ends its range."""
    held = None
    for batch in batches:
        done = []
        for doc_id, text, guest in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "guest"))):
            if guest and held is None:
                continue
            points = code_points(text)
            leaves = walk(points)
            print_ = fingerprint(points, leaves)
            if held is not None:
                done.append(_compared(*held, points, print_))
            held = None if guest else (doc_id, points, leaves, print_)
        if done:
            yield _result(done)
    if held is not None:  # only where no document has an id: nothing follows the last
        yield _result([_compared(*held, code_points(""), text_fingerprint(""))])


def _result(rows: list[tuple]) -> pa.RecordBatch:
    kinds = ["int64", "int64", "string", "string", "string", "float64", "float64"]
    names = [column.split()[0] for column in RESULT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(zip(*rows), kinds)], names)


def _compared(
    doc_id: int, points: np.ndarray, leaves: list[int], print_: str, following: np.ndarray, next_print: str
) -> tuple:
    kept = len(points) - len(points) // 3
    put = following[: len(points) - kept]
    edited = np.concatenate([points[:kept], put])
    # the walk over the kept part is the same
    edited_leaves = leaves[:kept] + walk(put, leaves[kept - 1] if kept else 0)
    edited_print = fingerprint(edited, edited_leaves)
    edited_text = edited.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    sha256 = hashlib.sha256(edited_text.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(points), sha256, print_, edited_print, likeness(print_, edited_print), likeness(print_, next_print)


def similar_documents(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of documents whose fingerprints are alike, from doc_id and fingerprint.

    Fingerprints meet where a band of their samples is equal. In each band's
    group the document with the smallest id stands for the group, and every
    other member is compared with it: a group of any size gives one pair for
    each member. Two members that are alike but unlike the smallest of every
    group they share are not paired. Returns doc_id, similar_id (the smaller) and likeness.
    """

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints_ = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows = [(i, p, key) for i, p in zip(ids, prints_) for key in band_keys(p)]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns, ["int64", "string", "string"])], ["doc_id", "fingerprint", "band"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = pa.array([likeness(a, b) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())], "float64")
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), alike], ["doc_id", "similar_id", "likeness"])

    banded = prints.select(F.col("doc_id").cast("long"), "fingerprint").mapInArrow(bands, "doc_id long, fingerprint string, band string")
    first = banded.groupBy("band").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = banded.join(first, "band").where("doc_id > first.doc_id")
    pairs = pairs.select("doc_id", F.col("first.doc_id").alias("similar_id"), "fingerprint", F.col("first.fingerprint").alias("other")).distinct()
    return pairs.mapInArrow(verify, "doc_id long, similar_id long, likeness double").where(F.col("likeness") >= least)
