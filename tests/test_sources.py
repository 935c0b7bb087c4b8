import datetime as dt
import json

import pytest

from civitas.operators.tables import fresh_database
from civitas.operators.typed import coerce_numeric, decode_typed_columns
from civitas.plans.documents import load_document, slug
from civitas.sources.jdbc import sql_scan
from civitas.sources.json_entities import read_json_entity
from civitas.sources.tenants import scan_tenants, tenant_union
from civitas.sources.typed_records import read_column_types, read_typed_records


def test_tenant_union_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id long, name string")
    b = spark.createDataFrame([(1, True)], "id long, admin boolean")
    rows = sorted(tuple(r) for r in tenant_union({"a": a, "b": b}).collect())
    assert tenant_union({"a": a, "b": b}).columns == ["client", "id", "name", "admin"]
    assert rows == [("a", 1, "x", None), ("a", 1, "x", None), ("b", 1, None, True)]


def test_snapshot_json_defaults_missing_fields(spark, scratch_dir):
    path = f"{scratch_dir}/snapshot"
    with open(f"{scratch_dir}/snapshot.json", "w") as fh:
        fh.write(json.dumps({"Namespace": "a", "Name": "x", "Version": "v1"}) + "\n")
    row = read_json_entity(spark, f"{scratch_dir}/snapshot.json", "platform_snapshot").collect()[0]
    assert (row.Namespace, row.Version, row.Host, row.Ready, row.Image) == ("a", "v1", "", "", "")
    assert path


def test_sql_scan_needs_bounds_for_partitioned_reads(spark):
    with pytest.raises(ValueError):
        sql_scan(spark, "jdbc:postgresql://db.example.test/x", "users", partition_column="id")


def _document(scratch_dir, records, columns):
    with open(f"{scratch_dir}/records.json", "w") as fh:
        fh.writelines(json.dumps(r) + "\n" for r in records)
    with open(f"{scratch_dir}/columns.json", "w") as fh:
        fh.writelines(json.dumps(c) + "\n" for c in columns)
    return f"{scratch_dir}/records.json", f"{scratch_dir}/columns.json"


COLUMNS = [
    {"table": "Trajets", "col": "titre", "type": "Text"},
    {"table": "Trajets", "col": "quand", "type": "Date"},
    {"table": "Trajets", "col": "depart", "type": "DateTime:Europe/Paris"},
    {"table": "Trajets", "col": "km", "type": "Numeric"},
    {"table": "Trajets", "col": "mode", "type": "Ref:Modes"},
    {"table": "Trajets", "col": "transport", "type": "RefList:Modes"},
    {"table": "Trajets", "col": "tags", "type": "ChoiceList"},
    {"table": "Trajets", "col": "notes", "type": "Any"},
    {"table": "Trajets", "col": "photo", "type": "Attachments"},
    {"table": "Modes", "col": "nom", "type": "Text"},
    {"table": "_grist_Tables", "col": "tableId", "type": "Text"},
]


def test_typed_records_decode_and_load(spark, scratch_dir):
    records = [
        {"table": "Trajets", "id": 1, "fields": {"id": 99, "titre": "Aller", "quand": 1700006400, "depart": 1700010000,
         "km": 12.5, "mode": 2, "transport": ["L", 1, 2, 2], "tags": ["L", "vélo"], "notes": {"a": [1]}, "photo": ["L", 5]}},
        {"table": "Trajets", "id": 2, "fields": {"titre": "Retour", "quand": None, "km": "n/a", "mode": 0,
         "transport": None, "tags": None, "notes": "x"}},
        {"table": "Modes", "id": 1, "fields": {"nom": "Vélo"}},
        {"table": "Modes", "id": 2, "fields": {"nom": "Bus"}},
        {"table": "_grist_Tables", "id": 1, "fields": {"tableId": "Trajets"}},
    ]
    rec_path, col_path = _document(scratch_dir, records, COLUMNS)
    read = read_typed_records(spark, rec_path)
    assert {r.table for r in read.collect()} == {"Trajets", "Modes"}
    types = read_column_types(spark, col_path)
    decoded = {r.id: r for r in decode_typed_columns(read.where("table = 'Trajets'"), types["Trajets"]).collect()}
    first, second = decoded[1], decoded[2]
    assert "photo" not in first.asDict()
    assert (first.titre, first.quand, first.km, first.mode) == ("Aller", dt.date(2023, 11, 15), 12.5, 2)
    assert first.depart == dt.datetime(2023, 11, 15, 1, 0) and first.transport == [1, 2, 2] and first.tags == ["vélo"]
    assert json.loads(first.notes) == {"a": [1]}
    assert (second.km, second.mode, second.transport, second.quand) == (None, None, None, None)
    database = fresh_database(spark, "doc_test")
    manifest = {r.table_name: r for r in load_document(
        spark, read, types, database, "mobilite", explode={"Trajets": ["transport"]}
    ).collect()}
    assert manifest["mobilite_trajets_exploded_by_transport"].rows == 3
    assert manifest["mobilite_trajets"].rows == 2 and manifest["mobilite_modes"].loaded
    broken = records + [{"table": "Trajets", "id": 3, "fields": {"mode": 7, "transport": ["L", 9]}}]
    rec_path, _ = _document(scratch_dir, broken, COLUMNS)
    report = {r.table_name: r for r in load_document(
        spark, read_typed_records(spark, rec_path), types, fresh_database(spark, "doc_test"), "mobilite",
        explode={"Trajets": ["transport"]}, strict=False,
    ).collect()}
    assert report["Trajets.mode"].kind == "foreign_key" and report["Trajets_exploded_by_transport.target_transport"].rows == 1
    assert report["mobilite_trajets"].loaded and report["mobilite_trajets"].rows == 3
    assert not report["Trajets.mode"].loaded
    assert slug("Suivi CA / 2024 ") == "suivi_ca_2024" and slug("Éco-citoyenneté") == "éco_citoyenneté" and slug("!!") == "table"


def test_coerce_numeric_modes(spark):
    df = spark.createDataFrame([("1.5", "x", 3), (None, "2", 4)], "a string, b string, c long")
    assert [tuple(r) for r in coerce_numeric(df).collect()] == [(1.5, None, 3), (None, 2.0, 4)]
    with pytest.raises(Exception, match="not a number"):
        coerce_numeric(df, errors="raise").collect()


def test_outbox_delivery_sends_until_acknowledged_and_never_after(spark, scratch_dir):
    from civitas.operators.outbox import deliver, offers

    messages = [json.dumps({"n": i}) for i in range(25)]
    outbox = spark.createDataFrame([(m,) for m in [*messages, messages[0]]], "message string")
    ledger = f"{fresh_database(spark, 'outbox_test')}.offers"

    def receive(message, message_id, offer):
        # Made-up receiver: it keeps one file per offer and refuses every fifth message twice.
        with open(f"{scratch_dir}/{message_id}-{offer}", "x") as fh:
            fh.write(message)
        if json.loads(message)["n"] % 5 == 0 and offer == 1:
            raise ConnectionResetError
        return json.loads(message)["n"] % 5 != 0 or offer > 2

    assert deliver(outbox, ledger, receive, tasks=4, rounds=1) == 5
    assert deliver(outbox, ledger, receive) == 0
    assert deliver(outbox, ledger, receive) == 0
    assert sorted((r.offers, r.acknowledged) for r in offers(spark, ledger).collect()) == [(1, 1)] * 20 + [(3, 1)] * 5
    import os

    assert sorted({open(f"{scratch_dir}/{name}").read() for name in os.listdir(scratch_dir)}) == sorted(messages)
    assert len(os.listdir(scratch_dir)) == 20 + 15


def test_tenant_folders_are_read_in_one_scan(spark, scratch_dir):
    tables = {"a+b": ("id long, name string", [(1, "x"), (1, "x")]), "été 5%": ("id long, admin boolean", [(1, True)]), "c": ("id long", [(2,)])}
    folders = {name: f"{scratch_dir}/{name} db/members" for name in tables}
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(folders[name])
    stacked = scan_tenants(spark, folders)
    expected = tenant_union({name: spark.read.parquet(folder) for name, folder in folders.items()}).select(stacked.columns)
    assert sorted(map(str, stacked.collect())) == sorted(map(str, expected.collect())) and stacked.columns[0] == "client"
    plan = stacked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
