"""Expected-result SQL (DuckDB dialect) for platform snapshots and version changes."""


def _snapshot(name: str, cutoff: str) -> str:
    """CTEs ``<name>_flat``: the flattened latest poll at or before ``cutoff`` (UTC)."""
    return f"""
{name}_obs AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, observed_at AT TIME ZONE 'UTC') AS slot FROM platform_observations
),
{name}_slot AS (
  SELECT max(slot) AS m FROM {name}_obs WHERE slot <= TIMESTAMP '{cutoff}'
),
{name}_rows AS (
  SELECT o.*, list_filter(o.status.conditions, lambda c: c.type = 'Ready')[-1] AS ready
  FROM {name}_obs o JOIN {name}_slot s ON o.slot = s.m
),
{name}_flat AS (
  SELECT coalesce(metadata.namespace, '') AS "Namespace", coalesce(metadata.name, '') AS "Name",
         coalesce(spec.host, '') AS "Host", coalesce(ready.status, 'Unknown') AS "Ready",
         coalesce(ready.message, '') AS "Status",
         CASE WHEN coalesce(status.version, '') <> '' THEN status.version
              WHEN contains(coalesce(spec.image, ''), ':') THEN string_split(spec.image, ':')[-1]
              ELSE '' END AS "Version",
         coalesce(ready.lastTransitionTime, '') AS "LastTransitionTime",
         string_split(string_split(coalesce(spec.image, ''), ':')[1], '/')[-1] AS "Image"
  FROM {name}_rows
  QUALIFY row_number() OVER (PARTITION BY "Namespace", "Name" ORDER BY observed_at DESC) = 1
)"""


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


_CHANGES = (
    "WITH"
    + _snapshot("old", "2025-11-10 00:00:00")
    + ","
    + _snapshot("new", "2025-11-20 00:00:00")
    + f""",
changes AS (
  SELECT {_strip('n."Namespace"')} AS "Namespace", {_strip('n."Name"')} AS "Name", {_strip('n."Host"')} AS "Host",
         {_strip('n."Image"')} AS "Image", coalesce({_strip('o."Version"')}, '') AS "Old_Version",
         {_strip('n."Version"')} AS "New_Version", n."Ready", n."Status", n."LastTransitionTime"
  FROM new_flat n LEFT JOIN old_flat o
    ON {_strip('o."Namespace"')} = {_strip('n."Namespace"')} AND {_strip('o."Name"')} = {_strip('n."Name"')}
  WHERE o."Name" IS NULL OR {_strip('o."Version"')} <> {_strip('n."Version"')}
)"""
)

FLATTEN_PLATFORMS_SQL = "WITH" + _snapshot("new", "2025-11-20 00:00:00") + """
SELECT * FROM new_flat ORDER BY "Namespace", "Name"
"""

PLATFORM_SNAPSHOT_SQL = "WITH" + _snapshot("new", "2025-11-20 00:00:00") + """
SELECT *, coalesce(CAST(TRY_CAST("LastTransitionTime" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE),
                   DATE '2025-11-20') AS "Last_Update"
FROM new_flat ORDER BY "Namespace", "Name"
"""

VERSION_CHANGES_SQL = _CHANGES + "\nSELECT * FROM changes"

CHANGE_HISTORY_SQL = _CHANGES + """
SELECT "Namespace", "Name", "Old_Version", "New_Version",
       CASE WHEN "Old_Version" = '' THEN 'new' ELSE 'updated' END AS "Change_Type",
       TIMESTAMPTZ '2025-11-20 00:00:00+00' AS "Changed_At"
FROM changes
"""

PLATFORM_INVENTORY_SYNC_SQL = CHANGE_HISTORY_SQL

NOTIFICATION_OUTBOX_SQL = _CHANGES + """
SELECT "Namespace", "Name",
       CAST(json_object('namespace', "Namespace", 'name', "Name", 'host', "Host", 'old_version', "Old_Version",
                        'new_version', "New_Version", 'ready', "Ready", 'status', "Status",
                        'last_transition_time', "LastTransitionTime",
                        'change_type', CASE WHEN "Old_Version" = '' THEN 'new' ELSE 'updated' END) AS VARCHAR)
         AS message
FROM changes
"""
