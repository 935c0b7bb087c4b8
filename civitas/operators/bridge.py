"""Bridge tables for list-of-reference columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def explode_bridge(df: DataFrame, column: str, id_column: str = "id") -> DataFrame:
    """One ``(id, target_<column>)`` row per list element.

    Null lists, empty lists, null elements and the no-reference marker ``0`` give no
    row; repeated elements give repeated rows. A missing column gives an empty bridge;
    a column that is not a list is an error. ``explode`` runs inside each task, so the
    bridge is built without a shuffle.
    """
    target = f"target_{column}"
    id_type = df.schema[id_column].dataType
    if column not in df.columns:
        return df.sparkSession.createDataFrame(
            [], T.StructType([T.StructField(id_column, id_type), T.StructField(target, T.LongType())])
        )
    field = df.schema[column].dataType
    if not isinstance(field, T.ArrayType):
        raise TypeError(f"column {column!r} is {field.simpleString()}, not a list")
    element = F.col(target)
    zero = F.lit("0") if isinstance(field.elementType, T.StringType) else F.lit(0)
    return (
        df.select(id_column, F.explode(column).alias(target))
        .where(element.isNotNull() & (element != zero))
    )
