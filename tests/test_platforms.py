import json

import pytest

from civitas.operators.tables import fresh_database, write_table
from civitas.plans import platforms as P
from civitas.plans import platforms_sql as S
from oracle import assert_matches_sql

CASES = [
    (P.run_flatten_platforms, S.FLATTEN_PLATFORMS_SQL, ["Namespace", "Name"]),
    (P.run_platform_snapshot, S.PLATFORM_SNAPSHOT_SQL, ["Namespace", "Name"]),
    (P.run_version_changes, S.VERSION_CHANGES_SQL, None),
    (P.run_change_history, S.CHANGE_HISTORY_SQL, None),
    (P.run_platform_inventory_sync, S.PLATFORM_INVENTORY_SYNC_SQL, None),
]

OBS = (
    "observed_at timestamp, apiVersion string, kind string, metadata struct<namespace:string,name:string>, "
    "spec struct<host:string,image:string>, status struct<version:string,"
    "conditions:array<struct<type:string,status:string,message:string,lastTransitionTime:string>>>"
)


@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, order):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, ordered_by=order)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_outbox_messages_match_as_json(spark, request, which):
    from oracle import duck_rows

    folder = request.getfixturevalue(which)
    got = sorted(json.dumps(json.loads(r.message), sort_keys=True) for r in P.run_notification_outbox(spark, folder).collect())
    _, rows = duck_rows(folder, S.NOTIFICATION_OUTBOX_SQL)
    assert got == sorted(json.dumps(json.loads(r[2]), sort_keys=True) for r in rows)


def _obs(spark, rows):
    import datetime as dt

    t = dt.datetime(2025, 11, 20, 0, 5)
    return spark.createDataFrame([(t, "v1", "Decidim", *r) for r in rows], OBS)


def test_flatten_defaults_and_images(spark):
    conds = [("Ready", "False", "Reconciling", None), ("Ready", "True", "Deployed", "2025-11-19T10:00:00Z")]
    rows = [
        (("a", "x"), ("x.test", "ghcr.io/org/app:1.2.3"), ("v1", conds)),
        (("a", "y"), ("y.test", "busybox"), None),
        (("b", "z"), (None, "registry.io/foo/bar"), ("", [])),
        (("b", "w"), None, None),
        (("c", "p"), ("p.test", "reg:5000/app:1"), (None, None)),
    ]
    flat = {(r.Namespace, r.Name): r for r in P.snapshot_at(_obs(spark, rows), "2025-11-20 00:10:00").collect()}
    x = flat[("a", "x")]
    assert (x.Ready, x.Status, x.Version, x.LastTransitionTime, x.Image) == ("True", "Deployed", "v1", "2025-11-19T10:00:00Z", "app")
    y = flat[("a", "y")]
    assert (y.Ready, y.Status, y.Version, y.LastTransitionTime, y.Image) == ("Unknown", "", "", "", "busybox")
    assert (flat[("b", "z")].Host, flat[("b", "z")].Image) == ("", "bar")
    assert (flat[("b", "w")].Image, flat[("b", "w")].Version) == ("", "")
    assert (flat[("c", "p")].Image, flat[("c", "p")].Version) == ("reg", "1")
    snap = {(r.Namespace, r.Name): r.Last_Update.isoformat() for r in P.platform_snapshot(_obs(spark, rows), "2025-11-20 00:10:00").collect()}
    assert snap[("a", "x")] == "2025-11-19" and snap[("a", "y")] == "2025-11-20"


def test_diff_and_change_types(spark):
    old = spark.createDataFrame([("a", "x", "v1"), ("a", "y", "v2"), ("a", "gone", "v9")], "Namespace string, Name string, Version string")
    new = spark.createDataFrame(
        [(n, m, "", "True", "", v, "", "") for n, m, v in [("a", "x", "v1"), ("a", "y", " v3\t"), ("b", "z", "v0")]],
        ", ".join(f"{c} string" for c in P.PLATFORM_COLUMNS),
    )
    changes = P.version_changes(old, new)
    got = sorted((r.Namespace, r.Name, r.Old_Version, r.New_Version) for r in changes.collect())
    assert got == [("a", "y", "v2", "v3"), ("b", "z", "", "v0")]
    types = {r.Name: r.Change_Type for r in P.change_history(changes, "2025-11-20 10:07:31").collect()}
    assert types == {"y": "updated", "z": "new"}
    messages = {json.loads(r.message)["name"]: json.loads(r.message) for r in P.change_messages(changes).collect()}
    assert set(messages["y"]) == {
        "namespace", "name", "host", "old_version", "new_version", "ready", "status", "last_transition_time", "change_type"
    }


def test_sync_rerun_in_same_minute_appends_nothing(spark, sf001):
    observations = spark.read.parquet(f"{sf001}/platform_observations.parquet")
    database = fresh_database(spark, "platform_sync_test")
    write_table(P.platform_snapshot(observations, P.T_OLD), f"{database}.platform_snapshot", mode="fail")
    first = P.sync_poll(spark, observations, database, P.T_NEW).count()
    history = spark.table(f"{database}.platform_history").count()
    assert first > 0 and history == first
    assert P.sync_poll(spark, observations, database, P.T_NEW).count() == 0
    assert spark.table(f"{database}.platform_history").count() == history


def test_latest_poll_falls_back_beyond_the_lookback(spark):
    import datetime as dt

    rows = [(("a", "x"), ("x.test", "app:1"), ("v1", []))]
    obs = spark.createDataFrame([(dt.datetime(2025, 11, 1, 8, 3), "v1", "Decidim", *r) for r in rows], OBS)
    picked = P.latest_poll(obs, "2025-11-20 00:00:00").collect()
    assert len(picked) == 1 and picked[0].observed_at == dt.datetime(2025, 11, 1, 8, 3)
    assert P.latest_poll(obs, "2025-10-01 00:00:00").count() == 0
