"""Joins for skewed data, where one key may account for a large share of all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import shuffle_partitions
from backlog_gate.storage import materialize

_SIDES = "left", "right"


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, *salt_cols: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting to spread hot keys across tasks.

    The salt is a hash of ``salt_cols``. Each lookup row is replicated only for the salts that its
    key occurs with, so rare keys cost nothing extra. ``df`` is read twice.
    """
    num_salts = F.lit(shuffle_partitions(df.sparkSession))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), num_salts))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def matching_pairs(
    df: DataFrame, key: str, id_col: str, is_match: Column, block_size: int
) -> DataFrame:
    """Self-join on ``key`` and return the row pairs that satisfy ``is_match``, once per shared key.

    ``id_col`` must be unique within a key. Each column appears as ``left_*`` for the smaller id and
    ``right_*`` for the larger. A key's rows are hashed into blocks of up to roughly ``block_size``,
    and each block pair is joined as a separate tile, so no task holds an entire large group.
    Non-matching pairs are filtered inside the join. ``df`` is read twice.
    """
    block_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / block_size).alias("_parts")
    )
    num_blocks = F.coalesce("_parts", F.lit(1))
    block = F.pmod(F.xxhash64(id_col), num_blocks)
    other_block = F.col("_other")
    tiles = (
        df.join(materialize(block_counts.filter(num_blocks > 1)), key, "left")
        .withColumn("_other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            *df.columns,
            (
                F.least(block, other_block) * num_blocks
                + F.greatest(block, other_block)
            ).alias("tile"),
            (block - other_block).alias("lean"),
        )
    )
    left, right = (
        tiles.toDF(*(f"{side}_{name}" for name in tiles.columns)) for side in _SIDES
    )
    join_conditions = [
        F.col(f"left_{key}") == F.col(f"right_{key}"),
        F.col("left_tile") == F.col("right_tile"),
        # Match only rows from opposite blocks of a tile. Written as a sum so that it doesn't become
        # a join key and both sides can reuse one shuffle.
        F.col("left_lean") + F.col("right_lean") == 0,
        F.col(f"left_{id_col}") < F.col(f"right_{id_col}"),
    ]
    pairs = left.join(right.hint("merge"), [*join_conditions, is_match])
    return pairs.select(*(f"{side}_{name}" for side in _SIDES for name in df.columns))


def block_pairs(members: DataFrame, pairs: DataFrame, block_size: int) -> DataFrame:
    """Expand group pairs into pairs of blocks, each with up to roughly ``block_size`` members.

    ``members`` has ``group``, the group's ``size`` and a ``member`` unique within the group.
    ``pairs`` has the groups ``left`` and ``right`` with ``left_size`` and ``right_size``. Returns
    the sorted arrays ``left_members`` and ``right_members``, with ``same`` marking a block paired
    with itself. Any two members of paired groups are paired in exactly one row, and no task holds
    an entire large group.
    """

    def count_blocks(size_col: str) -> Column:
        return F.ceil(F.col(size_col) / block_size)

    blocks = members.groupBy(
        "group", F.pmod(F.xxhash64("member"), count_blocks("size")).alias("block")
    ).agg(F.sort_array(F.collect_list("member")))

    def join_blocks(df: DataFrame, side: str, first_block: Column) -> DataFrame:
        keys = [side, f"{side}_block"]
        block_ids = F.explode(F.sequence(first_block, count_blocks(f"{side}_size") - 1))
        return df.withColumn(keys[1], block_ids).join(
            blocks.toDF(*keys, f"{side}_members"), keys
        )

    is_same_group = F.col("left") == F.col("right")
    with_left = join_blocks(pairs, "left", F.lit(0))
    with_both = join_blocks(
        with_left, "right", F.when(is_same_group, F.col("left_block")).otherwise(0)
    )
    is_same_block = is_same_group & (F.col("left_block") == F.col("right_block"))
    return with_both.select(
        "left_members", "right_members", is_same_block.alias("same")
    )
