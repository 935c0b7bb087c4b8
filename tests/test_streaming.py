import datetime as dt
import time

import pytest

from civitas.operators.tables import fresh_database
from civitas.plans import usage as U
from civitas.session import new_checkpoint_folder
from civitas.streaming import platforms as SP
from civitas.streaming import prospects as PR
from civitas.streaming import streaming_sql as S
from civitas.streaming import usage as SU
from civitas.streaming.common import file_stream, run_available
from oracle import assert_matches_sql

CASES = [
    (PR.run_stream_new_prospects, S.STREAM_NEW_PROSPECTS_SQL),
    (SP.run_stream_version_changes, S.STREAM_VERSION_CHANGES_SQL),
    (SU.run_stream_daily_usage, S.STREAM_DAILY_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_equals_batch(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


CALLS = (
    "ts timestamp, host string, content_type string, provider string, model string, input_tokens long, "
    "output_tokens long, cost decimal(18,6), latency_ms int, metadata string"
)


def _write_files(spark, folder, batches):
    # The file stream takes files in modification-time order; space them so it is the write order.
    for i, rows in enumerate(batches):
        if i:
            time.sleep(1.5)
        spark.createDataFrame(rows, CALLS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


def _usage(spark, table):
    return sorted(tuple(r) for r in spark.table(table).select(*U.USAGE_COLUMNS).collect())


@pytest.mark.parametrize("ledger_files", [None, 1, 3])
def test_late_rows_are_repaired_whatever_the_batches_and_after_a_restart(spark, scratch_dir, ledger_files):
    def call(d, h=12, latency=10):
        return (dt.datetime(2025, 3, d, h), "h", "c", "p", "m", 1, 1, None, latency, None)

    source = f"{scratch_dir}/calls"
    # Made-up late row: day 1 arrives after the watermark passed day 8.
    _write_files(spark, source, [[call(1)], [call(5)], [call(9)], [call(9, 13), call(1, 13, 30)]])
    database = fresh_database(spark, "stream_usage_test")
    usage_table, ledger_table = f"{database}.daily_usage", f"{database}.ledger"
    rollup_state, ledger_state = new_checkpoint_folder(spark, "t_rollup"), new_checkpoint_folder(spark, "t_ledger")

    def run():
        run_available(SU.start_rollup(spark, file_stream(spark, source, 1), usage_table, rollup_state))
        run_available(SU.start_ledger(spark, file_stream(spark, source, ledger_files), ledger_table, ledger_state))

    def exact():
        return sorted(tuple(r) for r in U.usage_by_day(spark.read.parquet(source)).select(*U.USAGE_COLUMNS).collect())

    run()
    assert _usage(spark, usage_table) != exact()
    assert SU.reconcile(spark, spark.read.parquet(source), usage_table, ledger_table) == 1
    assert _usage(spark, usage_table) == exact()

    # Made-up rows after a restart: one on time, one late for a day that had been complete.
    time.sleep(1.5)
    spark.createDataFrame([call(10), call(5, 14, 50)], CALLS).coalesce(1).write.parquet(f"{source}/part=009")
    run()
    SU.reconcile(spark, spark.read.parquet(source), usage_table, ledger_table)
    assert _usage(spark, usage_table) == exact()
    assert SU.reconcile(spark, spark.read.parquet(source), usage_table, ledger_table) == 0


def _land(spark, source, number, rows, schema):
    time.sleep(1.5)  # The stream takes files in the order of their modification times.
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/part={number:03d}")


def test_prospects_are_added_once_over_two_runs(spark, scratch_dir):
    def account(day, email, name="Ann"):
        return (dt.date(2025, 1, day), email, name, None)

    schema, source = "export_day date, email string, firstName string, lastName string", f"{scratch_dir}/exports"
    table = f"{fresh_database(spark, 'prospects_test')}.seen"
    state = new_checkpoint_folder(spark, "t_prospects")

    def run():
        run_available(PR.start_first_seen_stream(spark, file_stream(spark, source, 1), table, state))
        spark.catalog.refreshTable(table)
        rows = spark.table(table)
        return {(r.email, r.first_seen.day) for r in PR.first_seen(rows).collect()}, rows.count(), rows.select("batch_id").distinct().count()

    # Made-up accounts.
    _land(spark, source, 1, [account(8, "A@x "), account(8, "b@x"), account(15, "a@x"), account(8, None)], schema)
    assert run() == ({("a@x", 8), ("b@x", 8), (None, 8)}, 3, 1)
    _land(spark, source, 2, [account(22, "a@x"), account(22, "b@x")], schema)
    assert run() == ({("a@x", 8), ("b@x", 8), (None, 8)}, 3, 1)
    _land(spark, source, 3, [account(1, "b@x"), account(22, "c@x")], schema)
    assert run() == ({("a@x", 8), ("b@x", 1), (None, 8), ("c@x", 22)}, 5, 2)


def test_version_changes_go_on_after_a_restart(spark, scratch_dir, sf001):
    schema = spark.read.parquet(f"{sf001}/platform_observations.parquet").schema
    source, table = f"{scratch_dir}/polls", f"{fresh_database(spark, 'versions_test')}.history"
    state = new_checkpoint_folder(spark, "t_versions")

    def poll(minute, version):
        # Made-up observation of one platform.
        return (dt.datetime(2025, 11, 1, 10, minute), "v1", "Decidim", {"namespace": "n", "name": "p"}, None, {"version": version, "conditions": []})

    def run():
        run_available(SP.start_version_change_stream(spark, file_stream(spark, source, 1), table, state))
        spark.catalog.refreshTable(table)
        rows = spark.table(table)
        return sorted((r.Changed_At.minute, r.Old_Version, r.New_Version, r.Change_Type) for r in rows.collect()), rows.select("batch_id").distinct().count()

    first, second = (0, "", "1.0", "new"), (30, "1.0", "1.1", "updated")
    _land(spark, source, 1, [poll(0, "1.0"), poll(15, "1.0")], schema)
    assert run() == ([first], 1)
    _land(spark, source, 2, [poll(20, "1.0"), poll(10, "0.9")], schema)
    assert run() == ([first], 1)
    _land(spark, source, 3, [poll(30, "1.1")], schema)
    assert run() == ([first, second], 2)
