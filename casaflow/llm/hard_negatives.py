"""Mine hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Scores are exact inner products of integer vectors. Several candidates are
packed into one: each component is shifted so that none is negative, and those
of different candidates lie in separate bit fields of one wide integer. One
multiplication by an anchor's component then serves all of them, and the sum
over all components holds one exact score in each field. As a double holds
integers of 53 bits exactly, the packed products run as ordinary matrix
products.

Anchors and candidates are compared in blocks, so that a task holds one block
of each. Every block gives each anchor its few best, which are then merged.
A first pass finds the positives, a second one the negatives around their scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casaflow.llm.tables import stored

#: Bits of an integer that a double holds exactly.
DOUBLE_BITS = 53
#: Vectors in a block of candidates and of anchors, about, and anchors that are multiplied at once.
CANDIDATES, ANCHORS, AT_ONCE = 16384, 16384, 256


def field_bits(largest: int, size: int) -> int:
    """Bits that the inner product of two vectors of ``size`` components from 0 to twice ``largest`` needs."""
    return (size * (2 * largest) ** 2).bit_length()


def pack(vectors: np.ndarray, largest: int) -> np.ndarray:
    """Put as many vectors (rows with components of at most ``largest`` in size) into one as fit.

    The result has a row for each component. If one product alone needs more
    bits than a double has, nothing is packed and Python's integers are used.
    """
    bits = field_bits(largest, vectors.shape[1])
    fields = max(1, DOUBLE_BITS // max(bits, 1))
    shifted = vectors + largest
    if bits > DOUBLE_BITS:
        return shifted.astype(object).T
    filled = np.vstack([shifted, np.zeros((-len(vectors) % fields, vectors.shape[1]), shifted.dtype)]).astype("float64")
    return (filled.reshape(-1, fields, vectors.shape[1]) * 2.0 ** (bits * np.arange(fields))[None, :, None]).sum(axis=1).T


def packed_scores(anchors: np.ndarray, packed: np.ndarray, candidates: np.ndarray, largest: int) -> np.ndarray:
    """Exact inner products of all ``anchors`` with all ``candidates``, of which ``packed`` is :func:`pack`'s result."""
    size = anchors.shape[1]
    bits = field_bits(largest, size)
    shifted = anchors + largest
    if bits > DOUBLE_BITS:
        scores = shifted.astype(object) @ packed
    else:
        rest, unpacked = shifted.astype("float64") @ packed, []
        for _ in range(max(1, DOUBLE_BITS // max(bits, 1))):
            above = np.floor(rest * 2.0**-bits)
            unpacked.append(rest - above * 2.0**bits)
            rest = above
        scores = np.stack(unpacked, axis=2).reshape(len(anchors), -1)[:, : len(candidates)].astype("int64")
    # (a + m)(c + m) = ac + m (a + c + m) for each component
    return (scores - largest * (anchors.sum(axis=1)[:, None] + candidates.sum(axis=1)[None, :] + size * largest)).astype("int64")


def first_of(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` first entries of each group, by falling score, then by id."""
    order = np.lexsort((ids, -score, group))
    starts = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0]) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < most]


def mine_hard_negatives(vectors: DataFrame, scale: int = 256, every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Each
    component x counts as floor(scale * x). Rows with a null id, label, vector or
    component, or one that is not finite, take no part. Shorter vectors count
    as filled up with zeros. Rows that repeat a vec_id are candidates each, but
    never for an anchor of their own id.

    Anchors are the rows whose vec_id is divisible by ``every``. An anchor's
    positives are the ``positives`` best rows of its label, by falling inner
    product, then by vec_id. Its negatives for one of them are the
    ``negatives`` best rows of other labels that score at most as much as the
    positive and at least ``percent`` percent of it.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Without anchors, or for anchors without fitting rows,
    there are no rows. Scores must fit 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    used = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    used = stored(used.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")), "whole-vectors")
    found = used.agg(
        F.count("*").alias("n"), F.count_if(F.col("vec_id") % every == 0).alias("anchors"), F.max(F.size("vector")).alias("size"),
        F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias("largest"),
    ).first()
    size, largest = found.size or 0, max(found.largest or 0, 1)
    blocks, parts = found.n // CANDIDATES + 1, found.anchors // ANCHORS + 1

    candidates = used.select("*", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).alias("block"), _each(parts).alias("part"))
    anchors = used.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
    anchors = stored(anchors.select("vec_id", "own.label", "own.vector"), "anchors")

    def matched(anchors: DataFrame, choose: Callable[..., list[np.ndarray]], names: list[str]) -> DataFrame:
        """What ``choose`` takes from the scores of all anchors and candidates."""

        def compare(own: pa.Table, other: pa.Table) -> pa.Table:
            vectors = _matrix(other.column("vector"), size)
            packed = pack(vectors, largest)
            ids, labels = (other.column(name).to_numpy() for name in ("vec_id", "label"))
            rows = [np.zeros((0, len(names)), "int64")]
            for start in range(0, own.num_rows if other.num_rows else 0, AT_ONCE):
                some = own.slice(start, AT_ONCE)
                scores = packed_scores(_matrix(some.column("vector"), size), packed, vectors, largest)
                same = some.column("label").to_numpy()[:, None] == labels[None, :]
                rows += choose(some, ids, scores, same & (some.column("vec_id").to_numpy()[:, None] != ids[None, :]), ~same)
            return pa.Table.from_arrays(list(map(pa.array, np.concatenate(rows).T.copy())), names)

        spread = anchors.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), _each(blocks).alias("block"))
        groups = spread.groupBy("block", "part").cogroup(candidates.groupBy("block", "part"))
        return groups.applyInArrow(compare, ", ".join(f"{name} long" for name in names))

    def same_label(some: pa.Table, ids: np.ndarray, scores: np.ndarray, alike: np.ndarray, different: np.ndarray) -> list[np.ndarray]:
        anchor, candidate = np.nonzero(alike)
        score = scores[anchor, candidate]
        first = first_of(anchor, score, ids[candidate], positives)
        return [np.c_[some.column("vec_id").to_numpy()[anchor[first]], ids[candidate[first]], score[first]]]

    def around_positives(some: pa.Table, ids: np.ndarray, scores: np.ndarray, alike: np.ndarray, different: np.ndarray) -> list[np.ndarray]:
        rows, chosen = [], some.column("positives").to_pylist()
        for place in range(positives):
            has = np.array([len(own) > place for own in chosen])
            positive, limit = (np.array([own[place][name] if len(own) > place else 0 for own in chosen], "int64") for name in ("id", "score"))
            near = (scores <= limit[:, None]) & (100 * scores >= percent * limit[:, None])
            anchor, candidate = np.nonzero(different & near & has[:, None])
            score = scores[anchor, candidate]
            first = first_of(anchor, score, ids[candidate], negatives)
            own = anchor[first]
            rows.append(np.c_[some.column("vec_id").to_numpy()[own], positive[own], limit[own], ids[candidate[first]], score[first]])
        return rows

    best = _ranked(matched(anchors, same_label, ["anchor_id", "id", "score"]), ["anchor_id"], "score", "id").where(F.col("rank") <= positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    with_positives = stored(anchors.join(best, "vec_id"), "anchors-with-positives")
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    mined = _ranked(matched(with_positives, around_positives, names), ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id")
    return mined.where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _each(n: int) -> Column:
    """A row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of one matrix, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), size), "int64")
    matrix[np.arange(size)[None, :] < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _ranked(rows: DataFrame, group: list[str], score: str, other: str) -> DataFrame:
    """Number the rows of each group by falling score, then by id; each block has sent only its first few."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.col(score).desc(), other)))
