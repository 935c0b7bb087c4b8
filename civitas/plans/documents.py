"""Loading a typed spreadsheet document into relational tables.

Each document table becomes ``<prefix>_<slug>`` with its columns decoded by type; each
list-of-reference column chosen for explosion also becomes a bridge table
``<prefix>_<slug>_exploded_by_<column>``. Before anything is written, primary keys
(``id`` unique and not null) and foreign keys (references, bridge sources and bridge
targets must exist) are checked; a document with violations writes nothing. Only the
tables being loaded are replaced.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.bridge import explode_bridge
from civitas.operators.constraints import ConstraintViolation, Relation, foreign_key_violations, primary_key_violations
from civitas.operators.tables import write_table
from civitas.operators.typed import decode_typed_columns, parse_column


def slug(name: str) -> str:
    """Lower-cased, runs of non-word characters to one ``_``, edges trimmed; ``table`` if empty.

    Word characters are Unicode ones, so accented letters are kept.
    """
    return re.sub(r"\W+", "_", name.lower()).strip("_") or "table"


def document_tables(
    records: DataFrame,
    column_types: dict[str, dict[str, str]],
    tables: list[str] | None = None,
    explode: dict[str, list[str]] | None = None,
) -> tuple[dict[str, DataFrame], dict[tuple[str, str], DataFrame], list[Relation]]:
    """Decoded tables, bridges keyed by (table, column), and the references between them."""
    explode = explode or {}
    chosen = tables or sorted(column_types)
    decoded, bridges, relations = {}, {}, []
    for table in chosen:
        decoded[table] = decode_typed_columns(records.where(F.col("table") == table), column_types[table])
        for name, declared in column_types[table].items():
            col = parse_column(name, declared)
            if col.ref_table and not col.is_list and col.ref_table in chosen:
                relations.append(Relation(table, name, col.ref_table))
        for name in explode.get(table, []):
            col = parse_column(name, column_types[table].get(name, "Text"))
            if name in column_types[table] and not col.is_list:
                raise TypeError(f"column {table}.{name} of type {col.declared} is not a list")
            bridge = explode_bridge(decoded[table], name)
            bridges[(table, name)] = bridge
            key = f"{table}_exploded_by_{name}"
            relations.append(Relation(key, "id", table))
            if col.ref_table and col.ref_table in chosen:
                relations.append(Relation(key, f"target_{name}", col.ref_table))
    return decoded, bridges, relations


def document_violations(
    decoded: dict[str, DataFrame], bridges: dict[tuple[str, str], DataFrame], relations: list[Relation]
) -> tuple[DataFrame, DataFrame]:
    """Primary-key violations of every table and foreign-key violations of every relation."""
    pk = reduce(
        DataFrame.unionByName,
        [primary_key_violations(df, "id").select(F.lit(t).alias("table"), "id", "kind", "rows") for t, df in decoded.items()],
    )
    frames = dict(decoded)
    frames.update({f"{t}_exploded_by_{c}": b for (t, c), b in bridges.items()})
    fk = (
        foreign_key_violations(frames, relations)
        if relations
        else pk.sparkSession.createDataFrame([], "relation string, missing_id bigint, rows bigint")
    )
    return pk, fk


def load_document(
    spark: SparkSession,
    records: DataFrame,
    column_types: dict[str, dict[str, str]],
    database: str,
    prefix: str,
    tables: list[str] | None = None,
    explode: dict[str, list[str]] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Write the document's tables and bridges and check their keys.

    Returns ``table_name, kind, rows, loaded``: one row per table and bridge, and one row
    per failed check (kind ``primary_key`` or ``foreign_key``, rows = violating rows).
    Violations are reported beside the loaded tables. With ``strict`` they raise
    ``ConstraintViolation`` before anything is written.
    """
    decoded, bridges, relations = document_tables(records, column_types, tables, explode)
    pk, fk = document_violations(decoded, bridges, relations)
    failed = [
        (f"{r.table}.id", "primary_key", r.rows) for r in pk.groupBy("table").agg(F.sum("rows").alias("rows")).collect()
    ] + [(r.relation, "foreign_key", r.rows) for r in fk.groupBy("relation").agg(F.sum("rows").alias("rows")).collect()]
    schema = "table_name string, kind string, rows bigint, loaded boolean"
    if failed and strict:
        raise ConstraintViolation(f"key checks failed: {failed}")
    manifest = [(name, kind, int(rows), False) for name, kind, rows in sorted(failed)]
    for table, df in decoded.items():
        name = f"{prefix}_{slug(table)}"
        write_table(df, f"{database}.{name}", mode="replace")
        manifest.append((name, "table", spark.table(f"{database}.{name}").count(), True))
    for (table, column), bridge in bridges.items():
        name = f"{prefix}_{slug(table)}_exploded_by_{slug(column)}"
        write_table(bridge, f"{database}.{name}", mode="replace")
        manifest.append((name, "bridge", spark.table(f"{database}.{name}").count(), True))
    return spark.createDataFrame(manifest, schema)
