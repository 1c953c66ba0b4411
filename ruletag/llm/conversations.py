"""Chat formatting of conversation logs that were saved again after every turn.

Such a log holds each conversation many times, as ever longer snapshots. Every turn gets a
rolling hash of the conversation up to it (128 bits, from its position, role and text). A
conversation whose whole hash occurs as a shorter prefix of another is dropped by an
anti-join; of equal ones the smallest id stays. What remains is rendered with role markers.
All of this happens on hashes: texts are shuffled once, and only those of conversations that stay.

Turns are ordered by ``turn``, those with the same number by a hash of role and text; a repeated row
counts once; null turns come first; null roles and texts render as empty. Role markers inside a role or text
are spaced out, as in ``<| im_end |>``, so that no text can forge a turn. Rows without a conversation
id are left out. Long conversations are hashed and rendered in blocks of turns, so none has to fit one
task: the result has one row per block, and its ``text`` joined in order of ``part`` is the conversation.
Parts are numbered by turn number, so a number may be missing between two parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruletag.llm.tables import few_ids, read_table, stored

BLOCK_TURNS = 1000
PREFIX = ["_k", "_h1", "_h2"]


def _block_of(turn: str, block: int) -> Column:
    return F.coalesce(F.floor(F.col(turn) / block), F.lit(-(2**40)))


def _said(seed: str) -> Column:
    """Hash of a turn's role and text, in which null differs from empty."""
    return F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))


def _plain(part: str) -> Column:
    """A role or text in which role markers have no effect."""
    return F.regexp_replace(F.coalesce(part, F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")


def prefix_hashes(turns: DataFrame, block: int = BLOCK_TURNS) -> DataFrame:
    """Per distinct turn its position ``_k`` (from 1) and the hashes of the conversation so far."""
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", _said("a").alias("_s1"), _said("b").alias("_s2")).distinct()
    rows = rows.withColumn("part", _block_of("turn", block))
    sizes = rows.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    in_block = Window.partitionBy("conv_id", "part").orderBy("turn", "_s1", "_s2")
    rows = rows.withColumn("_row", F.row_number().over(in_block)).join(sizes.drop("_n"), ["conv_id", "part"])
    rows = rows.withColumn("_k", F.col("_row") + F.col("_before"))
    # Hashes tagged with their position may be combined in any order, hence block by block.
    for i in (1, 2):
        rows = rows.withColumn(f"_t{i}", F.xxhash64("_k", f"_s{i}"))
    blocks = rows.groupBy("conv_id", "part").agg(*(F.bit_xor(f"_t{i}").alias(f"_b{i}") for i in (1, 2)))
    blocks = blocks.select("conv_id", "part", *(F.coalesce(F.bit_xor(f"_b{i}").over(earlier), F.lit(0)).alias(f"_p{i}") for i in (1, 2)))
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.join(blocks, ["conv_id", "part"])
    for i in (1, 2):
        rows = rows.withColumn(f"_h{i}", F.bit_xor(f"_t{i}").over(so_far).bitwiseXOR(F.col(f"_p{i}")))
    return rows.select("conv_id", *PREFIX)


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """Ids and lengths of the conversations that are no prefix of another one."""
    last = hashed.groupBy("conv_id").agg(F.max(F.struct(*PREFIX)).alias("_last"))
    whole = last.groupBy("_last").agg(F.min("conv_id").alias("conv_id")).select("conv_id", "_last.*")
    longer = hashed.join(last.select("conv_id", F.col("_last._k").alias("_turns")), "conv_id").where("_k < _turns")
    return whole.join(longer.select(*PREFIX).distinct(), PREFIX, "left_anti").select("conv_id", F.col("_k").alias("n_turns"))


def format_conversations(turns: DataFrame, block: int = BLOCK_TURNS) -> DataFrame:
    """Maximal conversations as (conv_id, part, n_turns, text)."""
    kept = few_ids(maximal_conversations(stored(prefix_hashes(turns, block), "turn-prefixes")), "maximal-conversations")
    rendered = F.concat(F.lit("<|im_start|>"), _plain("role"), F.lit("\n"), _plain("text"), F.lit("<|im_end|>\n"))
    rows = turns.select("conv_id", "turn", _said("a").alias("_s1"), _said("b").alias("_s2"), rendered.alias("line"))
    lines = F.sort_array(F.collect_set(F.struct("turn", "_s1", "_s2", "line")))
    return (
        rows.join(kept, "conv_id")
        .groupBy("conv_id", _block_of("turn", block).alias("part"), "n_turns")
        .agg(F.array_join(F.transform(lines, lambda x: x["line"]), "").alias("text"))
        .select("conv_id", "part", "n_turns", "text")
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations that no longer one contains, rendered for training."""
    return format_conversations(read_table(spark, folder, "conversations"))
