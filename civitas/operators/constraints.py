"""Key constraints checked as set operations, reported as tables of violations.

Nothing is collected: a primary-key check is one aggregation on the key, a foreign-key
check is a pre-aggregated anti-join per relation. A loader publishes a table only when
its checks come back empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A table breaks a declared key."""


def primary_key_violations(df: DataFrame, key: str, scope: list[str] | None = None) -> DataFrame:
    """Rows breaking primary key ``scope + [key]``.

    ``kind = 'null'``: rows whose ``key`` is null, counted per scope (key shown null);
    ``kind = 'duplicate'``: keys held by two or more rows, identical or not.
    Columns: scope columns, ``key``, ``kind``, ``rows``.
    """
    scope = scope or []
    counts = df.groupBy(*scope, key).agg(F.count(F.lit(1)).alias("rows"))
    nulls = counts.where(F.col(key).isNull()).select(*scope, key, F.lit("null").alias("kind"), "rows")
    dups = counts.where(F.col(key).isNotNull() & (F.col("rows") > 1)).select(
        *scope, key, F.lit("duplicate").alias("kind"), "rows"
    )
    return nulls.unionByName(dups)


@dataclass(frozen=True)
class Relation:
    """``table.column`` references ``target.target_column`` within each scope (tenant)."""

    table: str
    column: str
    target: str
    target_column: str = "id"

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


def foreign_key_violations(
    tables: dict[str, DataFrame], relations: list[Relation], scope: list[str] | None = None
) -> DataFrame:
    """Per relation, scope and missing value: how many referencing rows point nowhere.

    Null references are not violations. Each side is reduced to distinct keys (or key
    counts) before the anti-join, so the shuffle carries keys, not rows.
    """
    scope = scope or []
    parts = []
    for rel in relations:
        refs = (
            tables[rel.table].where(F.col(rel.column).isNotNull())
            .groupBy(*scope, F.col(rel.column).alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        known = tables[rel.target].select(*scope, F.col(rel.target_column).alias("missing_id")).distinct()
        parts.append(
            refs.join(known, [*scope, "missing_id"], "left_anti").select(
                F.lit(rel.name).alias("relation"), *scope, F.col("missing_id").cast("bigint"), "rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def require_no_violations(violations: DataFrame, what: str) -> None:
    """Raise when ``violations`` has any row (reads at most one row)."""
    first = violations.limit(1).collect()
    if first:
        raise ConstraintViolation(f"{what}: {first[0].asDict()}")


def publish_checked(df: DataFrame, table: str, key: str, scope: list[str] | None = None) -> DataFrame:
    """Replace ``table`` with ``df`` only when its primary key holds; return the violations.

    The violations are materialised once (they are small: one row per broken key), and
    the table is written only when there are none.
    """
    from civitas.operators.tables import write_table

    violations = primary_key_violations(df, key, scope)
    found = violations.limit(1).collect()
    if not found:
        write_table(df, table, mode="replace")
    return violations
