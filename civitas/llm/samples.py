"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS = 1_000_000


def fold(key, folds: int):
    """Fold number of a row: crc32 of its key as text, modulo ``folds`` (null key: fold 0)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def sample_per_label(rows: DataFrame, key: str, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of every label, chosen by a hash of the key.

    The same rows are chosen on every run. Labels with fewer rows keep all of them. The
    bound holds in expectation; a repeated key is kept or left out as a whole.
    """
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(_SLOTS))
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | (F.col(label).eqNullSafe(F.lit(value)) & (slot < int(_SLOTS * min(1.0, rows_per_label / n))))
    return rows.where(chosen)
