"""Decoding typed-document columns, and numeric coercion of text tables.

Every column is decoded by one expression chosen from its declared type, so a table is
decoded in a single ``select``:

* ``Text``, ``Any``, ``Choice``: text (lists and objects stay compact JSON text);
* ``Numeric``: double; ``Int``: bigint; ``Bool``: boolean;
* ``Date``: epoch seconds to a UTC date; ``DateTime:<zone>``: epoch seconds to a
  timestamp (the zone is informational);
* ``Ref:<table>``: bigint, with ``0`` (no reference) as null;
* ``RefList:<table>`` / ``ChoiceList``: the wire list ``["L", a, b]`` without its marker,
  as an array of bigint / text;
* any other type: the column is dropped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared column types and the Spark type they decode to.
SIMPLE_TYPES = {"Text": "string", "Any": "string", "Choice": "string", "Numeric": "double", "Int": "bigint", "Bool": "boolean"}
_DATETIME = re.compile(r"^DateTime:(.*)$")
_REF = re.compile(r"^Ref:(.*)$")
_REFLIST = re.compile(r"^RefList:(.*)$")


@dataclass(frozen=True)
class TypedColumn:
    """A declared column: its decoded expression, and the table it references if any."""

    name: str
    declared: str
    ref_table: str | None = None
    is_list: bool = False

    @property
    def supported(self) -> bool:
        return decode_expression(F.lit(None).cast("string"), self.declared) is not None


def parse_column(name: str, declared: str) -> TypedColumn:
    ref = _REF.match(declared)
    reflist = _REFLIST.match(declared)
    if ref:
        return TypedColumn(name, declared, ref_table=ref.group(1))
    if reflist:
        return TypedColumn(name, declared, ref_table=reflist.group(1), is_list=True)
    return TypedColumn(name, declared, is_list=declared == "ChoiceList")


def _wire_list(text: Column, element: str) -> Column:
    items = F.from_json(text, "array<string>")
    return F.when(F.size(items) > 0, F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))).cast(f"array<{element}>"))


def decode_expression(text: Column, declared: str) -> Column | None:
    """The decoding expression for one declared type, or None when unsupported."""
    if declared in SIMPLE_TYPES:
        return text if SIMPLE_TYPES[declared] == "string" else text.try_cast(SIMPLE_TYPES[declared])
    if declared == "Date":
        return F.to_date(F.timestamp_seconds(text.try_cast("double")))
    if _DATETIME.match(declared):
        return F.timestamp_seconds(text.try_cast("double"))
    if _REF.match(declared):
        return F.nullif(text.try_cast("bigint"), F.lit(0).cast("bigint"))
    if _REFLIST.match(declared):
        return _wire_list(text, "bigint")
    if declared == "ChoiceList":
        return _wire_list(text, "string")
    return None


def decode_typed_columns(records: DataFrame, column_types: dict[str, str], fields: str = "fields") -> DataFrame:
    """``id`` plus one decoded column per supported declared column, in the order given."""
    columns = [F.col("id")]
    for name, declared in column_types.items():
        expr = decode_expression(F.col(fields)[name], declared)
        if expr is not None:
            columns.append(expr.alias(name))
    return records.select(*columns)


def coerce_numeric(df: DataFrame, errors: str = "coerce") -> DataFrame:
    """Cast every text column to double.

    ``errors="coerce"`` turns values that are not numbers into null; ``errors="raise"``
    fails the job on the first such value, whatever the session's ANSI setting.
    """
    if errors not in ("coerce", "raise"):
        raise ValueError(f"errors must be 'coerce' or 'raise', not {errors!r}")
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            number = c.try_cast("double")
            if errors == "raise":
                message = F.concat(F.lit(f"not a number in column {field.name}: "), c)
                number = F.when(c.isNotNull() & number.isNull(), F.raise_error(message)).otherwise(number)
            c = number
        out.append(c.alias(field.name))
    return df.select(*out)
