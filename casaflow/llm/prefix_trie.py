"""The trie of conversation prefixes: what conversations share from their start, and what caching it would save.

A node stands for one sequence of turns that a conversation begins with. The
trie is built as a burst trie. All conversations that start with the same turn
form a container, and containers are dealt to shards. One that is too large
bursts: its conversations move into containers by their next turn, below a trie
head. Each container that remains is sorted and swept once, which yields its
nodes from the leaves upward. The heads above are then folded level by level.

Equal conversations count as one row with a number of members, however many
they are. Conversations longer than a section continue in further sections,
each below the prefix that ends the one before; the last sections come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casaflow.llm.tables import placed, stored

#: Turns of a conversation in one row.
SECTION = 4096
#: Turns in a container or shard from which it is too large for one task.
TOO_LARGE = 20_000
#: Characters of a turn's id.
ID = 32
#: Hash of an empty list of conversations.
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = "head string, path string, words array<long>, key string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def sweep(rows: Iterator[dict]) -> dict[str, list]:
    """The nodes of containers, whose ``rows`` come sorted by head and ids.

    A row has ``ids`` (the ids of its turns in a row), ``words`` of each turn,
    ``n_convs`` and ``least`` (how many conversations it stands for, and the
    smallest), ``burst`` (the depth of its container's top), ``key`` and what
    lies below its end: ``children``, ``leaves`` and ``saved``.

    The top node of a container also has its ``path`` and ``words``. It is not
    complete: other containers may hold more of it, so its own words are not
    counted yet.
    """
    names = [column.split()[0] for column in NODE.split(", ")]
    found: dict[str, list] = {name: [] for name in names}
    line: list[dict] = []  # the open nodes, from the container's top

    def close(depth: int) -> None:
        """Complete all open nodes deeper than ``depth``."""
        while line and line[-1]["depth"] > depth:
            node = line.pop()
            top = not line
            leaves, saved = node["leaves"], node["saved"]
            if not top:
                leaves = leaves if node["children"] else 1
                saved += (node["n_convs"] - 1) * node["words"][node["depth"] - 1]
                above = line[-1]
                above["n_convs"] += node["n_convs"]
                above["least"] = min(above["least"], node["least"])
                above["children"] += 1
                above["leaves"] += leaves
                above["saved"] += saved
                above["below"].append(len(found["depth"]))
            for place in node["below"]:
                found["parent_conv_id"][place] = node["least"]
            path = node["ids"][: ID * node["depth"]] if top else None
            values = (node["head"], path, node["words"][: node["depth"]] if top else None, node["key"], node["least"], node["depth"], None,
                      node["n_convs"], node["children"], leaves, saved)
            for name, value in zip(names, values):
                found[name].append(value)

    container, before = None, ""
    for row in rows:
        ids, top = row["ids"], row["burst"]
        own = (row["head"], top, ids[: ID * top])
        if own != container:
            close(-1)
            container, common = own, top - 1
        else:
            common = top
            while ids[ID * common : ID * (common + 1)] == before[ID * common : ID * (common + 1)] != "":
                common += 1
            close(common)
        for depth in range(common + 1, len(ids) // ID + 1):
            line.append({"head": row["head"], "ids": ids, "words": row["words"], "depth": depth, "key": None, "n_convs": 0, "least": row["least"],
                         "children": 0, "leaves": 0, "saved": 0, "below": []})
        end = line[-1]
        end["key"] = row["key"]
        end["least"] = min(end["least"], row["least"])
        for name in ("n_convs", "children", "leaves", "saved"):
            end[name] += row[name]
        before = ids
    close(-1)
    return found


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, section: int = SECTION, too_large: int = TOO_LARGE) -> DataFrame:
    """All nodes of the trie of conversation prefixes.

    ``turns`` has conv_id, turn, role and text and may have other columns. Turns
    are ordered by ``turn``, nulls first; those with one number follow each
    other in an order that depends on their contents alone. They are equal if
    role and text are, and a null role or text is empty. Rows without a conv_id belong to no
    conversation. ``conversations`` (conv_id) may name further ones, which have
    no turns. Without any conversation there is no node.

    Returns, for each distinct sequence of first turns, conv_id (the smallest
    of its members, the conversations that begin with it), depth (its number
    of turns; the root has 0), parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (childless nodes below, itself included), saved_tokens
    (for all nodes from here down, the words of the last turn once for each
    member but the first) and ends_sha256 (hash of the members that end here,
    in ascending order with commas between).
    """
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    said = said.select(
        "conv_id", "turn", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary")).alias("id"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"), F.xxhash64("role", "text").alias("tie"),
    )
    rows = _sections(placed(said, "conv_id", ["turn", "tie"], "turns-in-order"), section)
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct().join(rows.select("conv_id"), "conv_id", "left_anti")
        rows = rows.unionByName(silent.selectExpr("conv_id", "0L section", "'' ids", "cast(array() as array<long>) words", "'' head", "'' key", "true last"))
    rows = stored(rows, "sections")
    alike = rows.groupBy("section", "head", "key").agg(
        F.first("ids").alias("ids"), F.first("words").alias("words"), F.count("*").alias("n_convs"), F.min("conv_id").alias("least")
    )
    alike = stored(alike, "distinct-sections")

    last = alike.agg(F.max("section")).first()[0]
    if last is None:
        last = 0
    levels, below = [], None
    for number in range(last, -1, -1):
        own = alike.where(F.col("section") == number)
        none = [F.lit(0).cast("long").alias(name) for name in ("children", "leaves", "saved")]
        if below is None:
            own = own.select("*", *none)
        else:
            own = own.join(below, "key", "left").fillna(0, ["children", "leaves", "saved"])
        nodes, roots = _level(own, too_large)
        nodes = nodes.withColumn("depth", F.col("depth") + number * section)
        below = roots.select(F.col("head").alias("key"), F.col("n_children").alias("children"), F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"))
        levels.insert(0, (nodes, roots))

    root = levels[0][1].withColumn("key", F.lit(""))
    first = root.select("conv_id").first()  # one row
    nodes = root.unionByName(levels[0][0].withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(first and first.conv_id).cast("long"))))
    above = levels[0][0]
    for own, _ in levels[1:]:  # the first turns of a section follow the node that ends the one before
        ends = above.where("key IS NOT NULL").select(F.col("key").alias("head"), F.col("conv_id").alias("_above"))
        found = own.where("parent_conv_id IS NULL").join(ends, "head").withColumn("parent_conv_id", F.col("_above")).drop("_above")
        nodes = nodes.unionByName(own.where("parent_conv_id IS NOT NULL")).unionByName(found)
        above = own
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    ending = nodes.where("key IS NOT NULL").join(_ends(rows.where("last").select("key", "conv_id")), "key", "left")
    return ending.select(*columns, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")).unionByName(
        nodes.where("key IS NULL").select(*columns, F.lit(NO_ENDS).alias("ends_sha256"))
    )


def _sections(turns: DataFrame, size: int) -> DataFrame:
    """Conversations cut into sections of ``size`` turns, each with a key of all turns up to its end, and that of the section before."""
    own = turns.groupBy("conv_id", F.floor(F.col("place") / size).alias("section")).agg(F.array_sort(F.collect_list(F.struct("place", "id", "words"))).alias("own"))
    own = own.select("conv_id", "section", F.array_join("own.id", "").alias("ids"), F.col("own.words").alias("words"))
    so_far = Window.partitionBy("conv_id").orderBy("section")
    hashes = (F.xxhash64("section", "ids"), F.xxhash64("ids", "section"))
    own = own.withColumn("key", F.concat_ws(",", *[F.sum(own_hash.cast("decimal(20,0)")).over(so_far).cast("string") for own_hash in hashes]))
    return own.select("*", F.lag("key", 1, "").over(so_far).alias("head"), F.lead("key").over(so_far).isNull().alias("last"))


def _path(length: Column | str) -> Column:
    return F.substring("ids", F.lit(1), (F.col(length) if isinstance(length, str) else length) * ID)


def _level(rows: DataFrame, too_large: int) -> tuple[DataFrame, DataFrame]:
    """The nodes below each head of one level of sections, and for each head the node that it stands for."""
    turns = (F.length("ids") / ID).cast("int")
    rows = stored(rows.withColumn("burst", F.least(turns, F.lit(1))), "containers")
    while True:
        container = [F.col("head").alias("of"), _path("burst").alias("start")]
        large = rows.where(turns > F.col("burst")).groupBy(*container).agg(F.sum(turns).alias("turns")).where(F.col("turns") > too_large)
        large = stored(large.select("of", "start"), "large-containers")
        if large.isEmpty():
            break
        burst = rows.join(large, (F.col("head") == F.col("of")) & (_path("burst") == F.col("start")), "left")
        deeper = F.col("of").isNotNull() & (turns > F.col("burst"))
        rows = stored(burst.withColumn("burst", F.col("burst") + deeper.cast("int")).drop("of", "start"), "containers")

    found = rows.agg(F.max("burst").alias("deepest"), F.sum(turns).alias("turns")).first()
    shards = (found.turns or 0) // too_large + 1

    def nodes_of(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("head", "ascending"), ("ids", "ascending")])
        in_order = (row for batch in shard.to_batches(max_chunksize=1000) for row in batch.to_pylist())
        types = {"string": pa.string(), "long": pa.int64(), "array<long>": pa.list_(pa.int64())}
        return pa.table({name: pa.array(sweep_column, types[kind]) for (name, kind), sweep_column in
                         zip((column.split() for column in NODE.split(", ")), sweep(in_order).values())})

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("head", _path("burst")), F.lit(shards)))
    swept = stored(dealt.groupBy("shard").applyInArrow(nodes_of, NODE), "swept-containers")

    deeper, parts = swept.where("path IS NULL"), swept.where("path IS NOT NULL")
    levels, lifted = [], None
    for depth in range(found.deepest or 0, -1, -1):
        here = parts.where(F.col("depth") == depth)
        here = here if lifted is None else here.unionByName(lifted)
        total = here.groupBy("head", "path").agg(
            F.first("words").alias("words"), F.max("key").alias("key"), F.min("conv_id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        )
        last_words = F.coalesce(F.element_at("words", -1), F.lit(0)) if depth else F.lit(0)
        total = total.select(
            "head", "path", "words", "key", "conv_id", F.lit(depth).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
            "n_children", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")).cast("long").alias("n_leaves"),
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * last_words).alias("saved_tokens"),
        )
        total = stored(total, "trie-heads")
        if levels and depth:  # the nodes one turn deeper learn whom they follow
            levels[-1] = _with_parents(levels[-1], total, depth)
        levels.append(total)
        lifted = total.select(
            "head", F.substring("path", 1, ID * max(depth - 1, 0)).alias("path"), F.slice("words", 1, max(depth - 1, 0)).alias("words"),
            F.lit(None).cast("string").alias("key"), "conv_id", F.lit(depth - 1).cast("long").alias("depth"), "parent_conv_id", "n_convs",
            F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        )
    for own in levels[:-1]:
        deeper = deeper.unionByName(own)
    return deeper, levels[-1]


def _with_parents(nodes: DataFrame, above: DataFrame, depth: int) -> DataFrame:
    parents = above.select(F.col("head").alias("_of"), F.col("path").alias("_path"), F.col("conv_id").alias("_above"))
    joined = nodes.join(parents, (F.col("head") == F.col("_of")) & (F.substring("path", 1, ID * depth) == F.col("_path")))
    return joined.withColumn("parent_conv_id", F.col("_above")).select(*nodes.columns)


def _ends(conversations: DataFrame) -> DataFrame:
    """For each key the hash of its conversations' ids, in ascending order with commas between.

    The ids of many equal conversations are joined in pieces, range by range;
    then the pieces go through one hash in order, never all at once.
    """
    ranges = conversations.repartitionByRange("key", "conv_id").withColumn("range", F.spark_partition_id())
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda own: own.cast("string"))
    pieces = ranges.groupBy("key", "range").agg(F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if own != key:
                    if digest:
                        done.append((key, digest.hexdigest()))
                    key, digest = own, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.record_batch([pa.array([k for k, _ in done], "string"), pa.array([d for _, d in done], "string")], ["key", "ends_sha256"])
        if digest:
            yield pa.record_batch([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    return pieces.repartition("key").sortWithinPartitions("key", "range").select("key", "ids").mapInArrow(run, "key string, ends_sha256 string")
