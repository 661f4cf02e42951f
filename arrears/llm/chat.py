"""Chat formatting of logged conversations, without the snapshots that longer ones contain.

A chat service may log a conversation again after every turn. Such a snapshot is the beginning
of a longer conversation. Rolling hashes of each conversation's turns name all its beginnings; a
conversation whose last hash is the beginning of a longer one is dropped by an anti-join, and
of equal conversations the one with the smallest id stays. What is left is rendered for
training, each turn between ``<|im_start|>`` and ``<|im_end|>`` marks. Marks that a role or text
itself holds are broken up by spaces (``< |im_end| >``), so no text can pose as another turn.

Turns are ordered by turn number, then role and text; a null number comes first. Repeated rows
count once. A null role reads ``user``, a null text is empty. Rows without a conversation id
belong to no conversation and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_ROW = 500


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with their place from 1, and two rolling hashes of all turns up to each.

    A rolling hash is the exclusive or of hashes that hold a turn's place, so it can be summed
    along a window and long conversations are never gathered.
    """
    rows = (conversations.filter(F.col("conv_id").isNotNull())
            .select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")).distinct())
    along = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(along))
    upto = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rolling = lambda salt: F.bit_xor(F.xxhash64(F.lit(salt), "place", "role", "text")).over(upto)
    return placed.select("conv_id", "place", "role", "text", rolling(1).alias("a"), rolling(2).alias("b"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations that neither begin a longer one nor repeat one with a smaller id.

    Returns ``conv_id`` and ``n_turns``.
    """
    hashes = _turns(conversations).select("conv_id", "place", "a", "b")
    size = Window.partitionBy("conv_id").orderBy(F.desc("place"))
    last = F.row_number().over(size) == 1
    marked = hashes.withColumn("last", last)
    whole = (marked.filter("last").groupBy("place", "a", "b").agg(F.min("conv_id").alias("conv_id")))
    longer = marked.filter("NOT last").select("place", "a", "b").distinct()
    return (whole.join(longer, ["place", "a", "b"], "left_anti")
                 .select("conv_id", F.col("place").alias("n_turns")))


def without_marks(text: Column) -> Column:
    """Break up turn marks. Nothing is taken out, so what is left cannot close up to a new mark."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), without_marks(role), F.lit("\n"), without_marks(text),
                    F.lit("<|im_end|>\n"))


def format_chats(conversations: DataFrame, turns_per_row: int = TURNS_PER_ROW) -> DataFrame:
    """Render the maximal conversations of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns`` (of the whole conversation) and ``text``. A row
    holds at most ``turns_per_row`` turns; longer conversations go on in the next ``part``,
    counted from 0, and their parts put together in order are the whole text.
    """
    part = F.floor((F.col("place") - 1) / turns_per_row).cast("int").alias("part")
    turn = F.struct("place", rendered(F.col("role"), F.col("text")).alias("text"))
    return (_turns(conversations).join(maximal_conversations(conversations), "conv_id")
            .groupBy("conv_id", part, "n_turns").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", "part", "n_turns", F.array_join("turns.text", "").alias("text")))
