"""Render dialogues from the perspective of each participant, for training on every side of a conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casaflow.llm.tables import stored

#: Turns of a dialogue in one example; longer dialogues continue in further examples.
TURNS = 512


def perspectives(turns: DataFrame, turns_per_example: int = TURNS) -> DataFrame:
    """For each participant of each dialogue, the dialogue with that participant as the assistant.

    ``turns`` has conv_id, turn, role and text. The speaker ``role`` names
    becomes the assistant in one rendering; all others are users with their
    name in the header, and system turns stay system turns. Only what the
    assistant says, with its end mark, is to be trained on.

    Returns conv_id, part (0 for the first ``turns_per_example`` turns and so
    on), speaker, n_turns (of this part), text (the whole rendering) and segments: the
    same text in order as (text, train) pairs, so that each can be tokenized
    and masked on its own.

    A null role speaks as "unknown"; a null text is empty; null turns come
    first; a dialogue with a null conv_id is one of its own. A turn repeated
    with equal role and text counts once; different texts under one turn number
    follow each other by role, then text. A dialogue with only system turns has
    no participant and gives no row.

    Every part is rendered for all participants of the dialogue. A later part
    repeats the system turns from before it, equal texts once. If these are
    more than ``turns_per_example``, they are split into lists of that size,
    which the parts repeat in turn: each part stays bounded and none is lost.

    Markers inside a name or a message are escaped ("<|" becomes "<\\|" and
    "|>" becomes "\\|>"), so that no message can pass for another turn.
    """
    said = turns.select(
        "conv_id",
        F.coalesce(F.expr("cast(turn as long)"), F.lit(-1).cast("long")).alias("turn"),
        _escaped(F.coalesce("role", F.lit("unknown"))).alias("role"),
        _escaped(F.coalesce("text", F.lit(""))).alias("text"),
    )
    long = said.groupBy("conv_id").count().where(F.col("count") > turns_per_example)
    long = stored(long.select(F.col("conv_id").alias("of")), "long-dialogues")
    is_long = F.expr("conv_id <=> of")
    short = said.join(long, is_long, "left_anti").groupBy("conv_id").agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("said")
    )
    speakers = F.expr("array_distinct(transform(filter(said, m -> m.role <> 'system'), m -> m.role))")
    whole = short.select("conv_id", F.lit(0).cast("long").alias("part"), F.size("said").alias("n_turns"), "said", F.explode(speakers).alias("speaker"))
    examples = whole.unionByName(_parts(said.join(long, is_long, "left_semi").distinct(), turns_per_example))
    segments = F.expr(
        """flatten(transform(said, m -> CASE
             WHEN m.role = speaker THEN array(
               named_struct('text', '<|assistant|>\n', 'train', false),
               named_struct('text', concat(m.text, '<|end|>\n'), 'train', true))
             WHEN m.role = 'system' THEN array(
               named_struct('text', concat('<|system|>\n', m.text, '<|end|>\n'), 'train', false))
             ELSE array(
               named_struct('text', concat('<|user name=', m.role, '|>\n', m.text, '<|end|>\n'), 'train', false)) END))"""
    )
    return examples.withColumn("segments", segments).select(
        "conv_id", "part", "speaker", "n_turns", F.array_join(F.col("segments.text"), "").alias("text"), "segments"
    )


def _parts(said: DataFrame, size: int) -> DataFrame:
    """Cut long dialogues into parts of ``size`` turns, each once for every speaker of its dialogue.

    All turns are sorted by ranges, so a dialogue of any length spreads over
    many tasks. A turn's position is its place in its range after the turns of
    the same dialogue in earlier ranges.
    """
    order = ["conv_id", "turn", "role", "text"]
    in_order = said.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    in_order = stored(in_order.withColumn("range", F.shiftright("row", 33)), "turns-in-order")
    earlier = Window.partitionBy("of").orderBy("in_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = in_order.groupBy(F.col("conv_id").alias("of"), F.col("range").alias("in_range")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    starts = starts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    placed = in_order.join(starts, F.expr("conv_id <=> of AND range = in_range")).withColumn("place", F.expr("before + row - first"))

    parts = placed.groupBy("conv_id", F.floor(F.col("place") / size).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("own")
    )
    speakers = stored(in_order.where("role <> 'system'").select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct(), "speakers")
    system = placed.where("role = 'system'").groupBy("conv_id", "text").agg(F.min("place").alias("place"))
    system = system.withColumn("n", F.row_number().over(Window.partitionBy("conv_id").orderBy("place")) - 1)
    lists = system.groupBy(F.col("conv_id").alias("told"), F.floor(F.col("n") / size).alias("list")).agg(
        F.array_sort(F.collect_list(F.struct("place", "text"))).alias("system")
    )
    lists = stored(lists, "system-turns")
    # a part repeats one of the lists that begin before it
    begun = lists.groupBy(F.col("told").alias("_of")).agg(F.collect_list(F.col("system")[0]["place"]).alias("begins"))
    before = F.size(F.filter(F.coalesce("begins", F.array().cast("array<long>")), lambda place: place < F.col("part") * size))
    parts = parts.join(begun, F.expr("conv_id <=> _of"), "left").withColumn("turn", F.when(before > 0, F.col("part") % before))
    told = F.expr(
        f"""transform(filter(coalesce(system, array()), s -> s.place < part * {size}),
              s -> named_struct('turn', -1L, 'role', 'system', 'text', s.text))"""
    )
    return (
        parts.join(lists, F.expr("conv_id <=> told AND turn = list"), "left")
        .join(speakers, F.expr("conv_id <=> of"))
        .select("conv_id", "part", F.size("own").alias("n_turns"), F.concat(told, "own").alias("said"), "speaker")
    )


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("\\|>"))
