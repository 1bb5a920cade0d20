"""Group near-duplicate documents by the similarity of their word shingles.

SuperMinHash signatures find documents that may be alike, and the full shingle
sets decide. Documents with equal sets first become one. Signatures are cut
into bands; documents that share a band and whose signatures agree in most
places form families. A link between two documents can only be inside a
family, where all members are compared on their full sets. Linked documents
are grouped by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.llm.components import connected_components
from casaflow.llm.tables import slices, stored

#: Bands of a signature and places of a band: documents of similarity 0.8 share one with probability 0.9999.
BANDS, PLACES = 32, 6
SIZE = BANDS * PLACES
#: How far below the wanted similarity the signatures of a family's documents may be: over four standard deviations.
MARGIN = 0.2
#: Shingles in a block of a family; larger families are compared block by block.
BLOCK = 500_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run, one without words none.

    Words are what stands between ASCII white space, with A-Z in lower case.
    """
    own = text.lower().split() if text else []  # for bytes, both know ASCII only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, own), "uint64", len(own))
    runs = max(1, len(own) - words + 1) if own else 0
    total = np.full(runs, min(len(own), words), "uint64")
    for place in range(min(len(own), words)):
        total = mixed(total + hashes[place : place + runs])
    return np.unique(total)


def signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """A SuperMinHash signature for each set, as rows of 16-bit values; an empty set has zeros.

    At level j every element draws a random number in [j, j + 1) for the j-th
    place of its own random permutation, and each place keeps its least number.
    Later levels only draw larger numbers, so a set is done once all its places
    are filled.
    """
    least = np.full(len(sets) * SIZE, np.inf)
    sizes = np.array([len(own) for own in sets])
    elements = np.concatenate([*sets, np.zeros(0, "uint64")])
    owners = np.repeat(np.arange(len(sets)), sizes)
    swaps: list[np.ndarray] = []
    for level in range(SIZE):
        if not len(elements):
            break
        drawn = mixed(elements + np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        swap = level + (((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(SIZE - level)) >> np.uint64(32)).astype("int64")
        place = swap
        for earlier in range(level - 1, -1, -1):  # what the permutation holds there after the swaps so far
            place = np.where(place == swaps[earlier], earlier, place)
        np.minimum.at(least, owners * SIZE + place, level + (drawn >> np.uint64(32)).astype("float64") / 2**32)
        swaps.append(swap)
        open_ = np.isinf(least.reshape(-1, SIZE)).any(axis=1)[owners]
        if not open_.all():
            elements, owners, swaps = elements[open_], owners[open_], [own[open_] for own in swaps]
    values = mixed(least.view("uint64")) >> np.uint64(48)
    return np.where(np.isinf(least), 0, values).astype("<u2").reshape(-1, SIZE)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """For each signature a row of keys, one for each band."""
    places = signature.reshape(-1, BANDS, PLACES).astype("uint64")
    keys = np.broadcast_to(np.arange(BANDS, dtype="uint64"), places.shape[:2])
    for place in range(PLACES):
        keys = mixed(keys + (places[:, :, place] << np.uint64(8)))
    return keys


def local_groups(sets: Sequence[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or over others.

    Sets are linked if they share at least ``percent`` of their union. If there
    are two sides, only sets of different sides are compared. Linked sets differ
    in so few elements that they share one of their rarest, so only sets that do
    are compared: text that all have in common costs nothing.
    """
    sizes = np.array([len(own) for own in sets])
    group = np.arange(len(sets))
    of, ends = np.repeat(group, sizes), np.cumsum(sizes)
    starts = ends - sizes
    _, number, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(counts), "int64")
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    number, counts = rarity[number], np.sort(counts)
    number = number[np.lexsort((number, of))]  # each set from its rarest element to its most common
    needed = -(-percent * sizes // 100)  # elements that a linked set must share
    rare = (np.arange(len(number)) - starts[of] <= (sizes - needed)[of]) & (counts[number] > 1)
    order = np.argsort(number[rare], kind="stable")
    holders = of[rare][order]  # the sets with each element among their rarest, element by element
    first = np.searchsorted(number[rare][order], np.arange(len(counts) + 1))
    two_sides = sides.min() != sides.max()
    held = np.zeros(len(counts), bool)
    for own in range(len(sets)):
        if two_sides and sides[own] != sides[0]:
            continue
        mine = number[starts[own] : ends[own]]
        keys = mine[rare[starts[own] : ends[own]]]
        if not len(keys):
            continue
        met = np.concatenate([holders[first[key] : first[key + 1]] for key in keys])
        met = np.unique(met[(group[met] != group[own]) & (sides[met] != sides[own] if two_sides else met > own)])
        if not len(met):
            continue
        held[mine] = True
        offsets = np.cumsum(sizes[met]) - sizes[met]
        theirs = np.repeat(starts[met] - offsets, sizes[met]) + np.arange(sizes[met].sum())
        shared = np.add.reduceat(held[number[theirs]].astype("int64"), offsets)
        held[mine] = False
        joined = np.unique(group[[own, *met[shared * (100 + percent) >= percent * (sizes[met] + sizes[own])]]])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
            if not group.any():
                break
    return group


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For every document its number of shingles and its group of near-duplicates.

    Documents whose shingle sets share at least ``percent`` of their union are
    linked. Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, itself included) and kept (whether that is its own).
    Null and empty texts have no shingles and are linked with nothing. Needs
    doc_id and text and ignores other columns. Rows that repeat a doc_id count
    as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 2_000_000):
                sets = [shingle_set(text, words) for text in rows.column("text").to_pylist()]
                signed = signatures(sets)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([len(own) for own in sets], "int64"),
                        pa.array([xxhash.xxh3_128_digest(own.tobytes()) for own in sets], "binary"),
                        pa.array([own.tobytes() for own in signed], "binary"),
                    ],
                    ["doc_id", "n_shingles", "set_key", "signature"],
                )

    signed = stored(texts.mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, signature binary"), "signatures")
    # equal sets, however many, become one row on the map side; a row without an id stands only for others without
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "signature"))
    distinct = signed.where("n_shingles > 0").groupBy("set_key").agg(first.alias("first"), F.count("*").alias("copies"))
    distinct = stored(distinct.select("set_key", "copies", "first.doc_id", "first.signature"), "distinct-sets")

    families = connected_components(_family_links(distinct.where("doc_id is not null"), percent / 100 - MARGIN))
    members = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")).unionByName(
        families.select(F.col("component").alias("doc_id"), F.col("component").alias("family")).distinct()
    )
    groups = connected_components(_links_in_families(texts, signed, members, words, percent))

    grouped = distinct.join(groups, F.col("doc_id") == F.col("node"), "left").where("copies > 1 or component is not null")
    component = grouped.select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(component, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component_id"))
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _family_links(distinct: DataFrame, least: float) -> DataFrame:
    """Links between documents that share a band and whose signatures agree in a share of at least ``least``.

    In each band's group one random member stands for it, and all others are
    compared with that one: links grow with the members, not with their pairs.
    Two similar documents share several bands, each with another such member.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "signature", 2_000_000):
                signed = np.frombuffer(b"".join(rows.column("signature").to_pylist()), "<u2").reshape(-1, SIZE)
                ids = np.repeat(rows.column("doc_id").to_numpy(zero_copy_only=False), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(band_keys(signed).reshape(-1).view("int64"))], ["doc_id", "band"])

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(n).to_pylist()), "<u2").reshape(-1, SIZE) for n in ("mine", "other"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))

    bands = distinct.select("doc_id", "signature").mapInArrow(cut, "doc_id long, band long")
    chosen = F.min(F.struct(F.xxhash64("doc_id", "band").alias("order"), "doc_id"))
    heads = bands.groupBy("band").agg(chosen.alias("head"), F.count("*").alias("n")).where("n > 1")
    pairs = bands.join(heads, "band").select(F.col("doc_id").alias("a"), F.col("head.doc_id").alias("b")).where("a <> b").distinct()
    signed = distinct.select("doc_id", "signature")
    with_both = pairs.join(signed.toDF("a", "mine"), "a").join(signed.toDF("b", "other"), "b").select("a", "b", "mine", "other")
    return with_both.mapInArrow(agree, "a long, b long")


def _links_in_families(texts: DataFrame, signed: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the full shingle sets of each family's members.

    A family of more than one block is compared as pairs of blocks, each a
    group of its own, so that no task holds more than two blocks of a family.
    """
    sizes = members.join(signed.select("doc_id", "n_shingles"), "doc_id").groupBy("family").agg(F.sum("n_shingles").alias("total"))
    blocks = F.floor(F.col("total") / BLOCK).cast("long") + 1
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = members.join(sizes.select("family", blocks.alias("blocks")), "family").select("*", block.alias("block"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 2_000_000):
                sets = [shingle_set(text, words).tobytes() for text in rows.column("text").to_pylist()]
                yield rows.drop_columns(["text"]).append_column("shingles", pa.array(sets, "binary"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        ids = rows.column("doc_id").to_numpy()
        sets = [np.frombuffer(own, "uint64") for own in rows.column("shingles").to_pylist()]
        group = local_groups(sets, rows.column("block").to_numpy(), percent)
        apart = group != np.arange(len(ids))
        return pa.table({"a": ids[apart], "b": ids[group[apart]]})

    sets = texts.join(dealt, "doc_id").mapInArrow(gather, "doc_id long, family long, blocks long, block long, shingles binary")
    paired = sets.withColumn("with", other).select(
        "doc_id", "family", "block", "shingles", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")
    )
    return paired.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")
