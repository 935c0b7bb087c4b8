"""Top-k rows per group that stays distributed when one group is huge.

A plain ``row_number`` over ``PARTITION BY group`` sorts each group in one task, so a
group holding a third of the rows lands in one task. Here each group is first split
into ``salts`` sub-groups by a hash of the row, the top ``k`` of every sub-group is
kept (those sub-groups are small), and the final ranking runs over at most
``k * salts`` candidates per group. The result is exact: the overall top ``k`` of a
group is always among the top ``k`` of its sub-groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, salts: int = 64, rank_column: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (give a total order), with their rank."""
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*df.columns), F.lit(salts)))
    local = Window.partitionBy(*group, "__salt").orderBy(*order)
    candidates = salted.withColumn("__local", F.row_number().over(local)).where(F.col("__local") <= k)
    overall = Window.partitionBy(*group).orderBy(*order)
    ranked = candidates.withColumn(rank_column, F.row_number().over(overall)).where(F.col(rank_column) <= k)
    return ranked.drop("__salt", "__local")
