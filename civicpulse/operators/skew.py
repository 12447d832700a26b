"""Tasks of bounded size, and joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. When a single key can hold a third of the
rows, that task does a third of the work. ``join_split_hot`` finds the heavy keys from per-key
counts: keys above ``fraction`` of all rows number at most ``1 / fraction``, a proven bound, so
they and their one-row-per-key partners are broadcast and joined map-side, while the remaining
keys use an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_FRACTION = 1e-4


def in_small_tasks(landed: DataFrame, rows: int = 100_000) -> DataFrame:
    """Landed rows dealt evenly over tasks of about so many rows.

    A scan gives a task as many rows as fit into a part of a compressed file, often millions. An aggregate with
    nearly as many groups as rows would need memory for all of them.
    """
    return landed.repartition(landed.count() // rows + 1, "source_file", "row_pos")


def hot_keys(key_counts: DataFrame, key: str, count_col: str, fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """Keys holding more than ``fraction`` of all counted rows; at most ``1/fraction`` rows."""
    total = key_counts.agg(F.sum(count_col).alias("t")).first()["t"] or 0
    return key_counts.where(F.col(count_col) > F.lit(total * fraction)).select(key)


def join_split_hot(
    many: DataFrame,
    one_per_key: DataFrame,
    key: str,
    key_counts: DataFrame,
    count_col: str = "n",
    how: str = "left",
    fraction: float = DEFAULT_HOT_FRACTION,
) -> DataFrame:
    """Join ``many`` (several rows per key) with ``one_per_key`` without a hot-key straggler."""
    heavy = hot_keys(key_counts, key, count_col, fraction)
    if not heavy.limit(1).collect():
        return many.join(one_per_key, key, how)
    hot = F.broadcast(heavy)
    hot_partners = F.broadcast(one_per_key.join(hot, key, "left_semi"))
    many_hot = many.join(hot, key, "left_semi").join(hot_partners, key, how)
    many_cold = many.join(hot, key, "left_anti").join(one_per_key.join(hot, key, "left_anti"), key, how)
    return many_hot.unionByName(many_cold)
