"""Properties that hold for every input: tenant isolation, partitioning, idempotency, plan shape."""

import re

import pytest
from pyspark.sql import functions as F

from civitas.operators.tables import fresh_database
from civitas.operators.upsert import merge_keyed, upsert_table
from civitas.plans import accounting, tenants, usage


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


TENANT_JOBS = [
    ("participations", lambda t: tenants.participations_summary(t["participations"], t["components"])),
    ("participating_users", lambda t: tenants.participating_users(t["members"], t["participations"])),
    ("users_growth", lambda t: tenants.users_growth(t["members"], "2025-06-15 00:00:00")),
    ("form_answerers_status", lambda t: tenants.form_answerers_status(t["form_answers"], t["components"])),
    ("daily_active_participants", lambda t: tenants.daily_active_participants(t["participations"])),
]


@pytest.mark.parametrize("name,job", TENANT_JOBS, ids=[n for n, _ in TENANT_JOBS])
def test_all_tenants_together_equal_each_alone(spark, odd, name, job):
    tables = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in ["participations", "components", "members", "form_answers"]}
    together = _rows(job(tables))
    chosen = ["valbrune", "corbay", "ardeline"]
    alone = []
    for client in chosen:
        alone += _rows(job({n: df.where(F.col("client") == client) for n, df in tables.items()}))
    assert sorted([r for r in together if r[0] in chosen], key=str) == sorted(alone, key=str)


PARTITION_JOBS = [
    ("daily_usage_by_day", "model_calls", usage.usage_by_day),
    ("comment_authors", "participations", lambda p: tenants.participation_date(p)),
    ("journal_rejects_pending", "invoices", accounting.pending_invoices),
]


@pytest.mark.parametrize("name,table,job", PARTITION_JOBS, ids=[n for n, _, _ in PARTITION_JOBS])
def test_results_do_not_depend_on_partitioning(spark, odd, name, table, job):
    df = spark.read.parquet(f"{odd}/{table}.parquet")
    assert _rows(job(df)) == _rows(job(df.repartition(13, F.rand(5)))) == _rows(job(df.coalesce(1)))


def test_upsert_twice_changes_nothing_and_null_overwrites(spark):
    target = spark.createDataFrame([("a", None, 1, "keep"), ("b", "x", 2, "keep")], "k1 string, k2 string, v long, other string")
    batch = spark.createDataFrame([("a", None, None), ("c", "y", 3)], "k1 string, k2 string, v long")
    merged = _rows(merge_keyed(target, batch, ["k1", "k2"]))
    assert merged == [("a", None, None, "keep"), ("b", "x", 2, "keep"), ("c", "y", 3, None)]
    database = fresh_database(spark, "property_upsert")
    upsert_table(spark, f"{database}.t", target, ["k1", "k2"])
    upsert_table(spark, f"{database}.t", batch, ["k1", "k2"])
    once = _rows(spark.table(f"{database}.t"))
    upsert_table(spark, f"{database}.t", batch, ["k1", "k2"])
    assert _rows(spark.table(f"{database}.t")) == once


PYTHON_OPERATORS = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")
# A window without PARTITION BY (or any other global gather) plans as a single-partition exchange.
SINGLE_TASK = re.compile(r"Exchange SinglePartition")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
