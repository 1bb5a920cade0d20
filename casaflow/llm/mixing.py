"""Mix the documents of several sources to target weights.

Every document gets a random key from a hash of its id. Within a source,
documents lie in key order, and a prefix of that order is taken up to the
source's budget of words; a budget above the source's size takes the whole
source once or twice more first. Keys are uniform, so fixed key ranges hold
equal shares of a source: prefix sums over the ranges' totals find the one
range in which the budget ends, and only its documents are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casaflow.llm.tables import stored

#: Key ranges per source.
RANGES = 4096


def source_targets(sources: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Share the size of all sources by weight, no source above ``most`` times its own size.

    ``sources`` has source and source_size. Weights repeat over the sources in
    code-point order, null last. What a source cannot take is shared among the
    others by weight, until none is above. That gives every source either its
    limit or one common rate times its weight, and the rate follows from the
    sources in order of limit by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rated = (
        weighed.withColumn("total", F.sum("source_size").over(everything))
        .withColumn("capped", F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("rest", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("rate", (F.col("total") - F.col("capped")) / F.col("rest"))
        .withColumn("place", F.row_number().over(by_limit))
    )
    fits = F.when(F.col("limit") >= F.col("rate") * F.col("weight"), F.struct("place", "rate"))
    return rated.withColumn("rate", F.min(fits).over(everything)["rate"]).select(
        "source", "source_size", F.least("limit", F.col("rate") * F.col("weight")).alias("target")
    )


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0, row: str | None = None) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Returns doc_id, size (words of the text, null has none), source_size,
    target (the source's budget) and taken. The taken words of a source add up
    to its budget; the document in which the budget ends is taken in part. The
    same ids, texts and seed give the same mix. Needs doc_id, text and source
    and ignores other columns; null is a source of its own, and rows with equal
    doc_id are taken in order of their size. The column ``row``, if given, is
    returned too, to tell such rows apart.
    """
    own = [row] if row else []
    sized = stored(
        docs.select(
            *own,
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
            F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), F.lit(RANGES << 40)).alias("key"),
        ).withColumn("range", F.shiftright("key", 40)),
        "document-sizes",
    )
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most)
    budgets = (
        targets.withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size"))
    )
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    ends = summed.alias("r").join(budgets.alias("b"), F.expr("r.source <=> b.source")).where("before <= rest")
    cuts = stored(
        ends.groupBy("b.source", "source_size", "target", "epochs", "rest").agg(F.max(F.struct("range", "before")).alias("cut")),
        "source-budgets",
    ).select(F.col("source").alias("of"), "source_size", "target", "epochs", F.col("cut.range").alias("last"), (F.col("rest") - F.col("cut.before")).alias("left"))

    planned = sized.join(cuts, F.expr("source <=> of"))
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "size", *own).rowsBetween(Window.unboundedPreceding, -1)
    last = planned.where("range = last").withColumn("ahead", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
    parts = last.withColumn("part", F.greatest(F.lit(0), F.least("size", F.col("left") - F.col("ahead")))).drop("ahead")
    others = planned.where("range <> last").withColumn("part", F.when(F.expr("range < last"), F.col("size")).otherwise(0))
    return others.unionByName(parts).select(
        *own, "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, plan: DataFrame, row: str = "doc_id") -> DataFrame:
    """The documents as :func:`mixing_plan` takes them: repeated as often as planned, the last copy cut after its words.

    ``row`` names the column of both tables that tells all rows apart. Keeps
    the columns of ``docs``. Documents without words are left out.
    """
    taken = plan.where("taken > 0").select(F.col(row).alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    copies = docs.join(taken, F.col(row).eqNullSafe(F.col("_id"))).withColumn(
        "_words", F.explode(F.expr("transform(sequence(0L, (_taken - 1) div _size), c -> least(_size, _taken - c * _size))"))
    )
    # cut where white space follows a word, so that the text before stays as it is
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.when(F.col("_words") < F.col("_size"), F.array_join(F.slice(words, 1, F.col("_words").cast("int")), ""))
    return copies.withColumn("text", F.coalesce(cut, "text")).select(*docs.columns)
