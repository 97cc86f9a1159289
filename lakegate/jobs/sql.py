"""Reference SQL for the jobs, written for DuckDB over the tables as views.

Each constant states, in plain SQL, what one job returns with its default
parameters; the tests compare every job with its SQL.  Staging and the
claims layers are stated once as CTE templates and reused.
"""

from __future__ import annotations

# Default parameters the SQL is written for (the jobs' defaults).
SLICE_DATE = "2025-06-08"
SLICE_HOUR = 12
RUN_DATE = "2025-06-10"
FIRST_DAY = "2025-06-01"
LAST_DAY = "2025-07-30"


def _staging(change_table: str, keys: tuple[str, ...], columns: tuple[str, ...], where: str) -> str:
    """Latest image per non-null key; rows with a null key part all kept (copies once)."""
    keyed = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    loose = " OR ".join(f"{k} IS NULL" for k in keys)
    cols = ", ".join(columns)
    part = ", ".join(keys)
    return f"""(SELECT {cols} FROM (
        SELECT *, row_number() OVER (PARTITION BY {part}, run_date, run_hour ORDER BY commit_ts DESC, change_seq DESC) AS rn
        FROM (SELECT DISTINCT * FROM {change_table} WHERE {where}) WHERE {keyed}) WHERE rn = 1
      UNION ALL
      SELECT {cols} FROM (SELECT DISTINCT * FROM {change_table} WHERE {where}) WHERE {loose})"""


EVENT_COLS = ("customer_id", "event_id", "event_type", "event_timestamp", "metadata")
PROFILE_COLS = ("customer_id", "segment", "risk_tier", "created_at", "updated_at")
SUB_COLS = ("customer_id", "subscription_id", "change_type", "effective_date")
EVENT_KEYS = ("customer_id", "event_id")
PROFILE_KEYS = ("customer_id",)
SUB_KEYS = ("customer_id", "subscription_id")
_SLICE = f"run_date = DATE '{SLICE_DATE}' AND run_hour = {SLICE_HOUR}"

STAGED_EVENTS = _staging("cdc_events", EVENT_KEYS, EVENT_COLS, _SLICE)
STAGED_PROFILES = _staging("cdc_profiles", PROFILE_KEYS, PROFILE_COLS, _SLICE)
STAGED_SUBSCRIPTIONS = _staging("cdc_subscriptions", SUB_KEYS, SUB_COLS, _SLICE)

STAGE_EVENTS = f"SELECT * FROM {STAGED_EVENTS}"
STAGE_PROFILES = f"SELECT * FROM {STAGED_PROFILES}"
STAGE_SUBSCRIPTIONS = f"SELECT * FROM {STAGED_SUBSCRIPTIONS}"


def _upsert(prod: str, staged: str, keys: tuple[str, ...]) -> str:
    match = " AND ".join(f"p.{k} = s.{k}" for k in keys)
    return f"""SELECT * FROM {prod} p WHERE NOT EXISTS (SELECT 1 FROM {staged} s WHERE {match})
UNION ALL SELECT * FROM {staged}"""


UPSERT_EVENTS = _upsert("prod_events", STAGED_EVENTS, EVENT_KEYS)
UPSERT_PROFILES = _upsert("prod_profiles", STAGED_PROFILES, PROFILE_KEYS)
UPSERT_SUBSCRIPTIONS = _upsert("prod_subscriptions", STAGED_SUBSCRIPTIONS, SUB_KEYS)
DELETE_MATCHING_EVENTS = (
    f"SELECT * FROM prod_events p WHERE NOT EXISTS (SELECT 1 FROM {STAGED_EVENTS} s "
    "WHERE p.customer_id = s.customer_id AND p.event_id = s.event_id)"
)
APPEND_STAGED_EVENTS = f"SELECT * FROM prod_events UNION ALL SELECT * FROM {STAGED_EVENTS}"


def _gate_rows(alias: str, table: str, first: int, nulls: tuple[str, ...], threshold: float, keys: tuple[str, ...], staged: str) -> str:
    counters = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in nulls)
    parts = [
        f"SELECT {first} AS check_order, '{table}' AS table_name, 'non_empty' AS check_name, "
        f"CAST(NULL AS VARCHAR) AS column_name, CAST(n AS DOUBLE) AS observed, 0.0 AS threshold, n > 0 AS passed FROM {alias}"
    ]
    for i, c in enumerate(nulls):
        rate = f"(CASE WHEN n = 0 THEN 0.0 ELSE CAST(n_{c} AS DOUBLE) / n END)"
        parts.append(
            f"SELECT {first + 1 + i}, '{table}', 'null_rate', '{c}', {rate}, {threshold}, {rate} <= {threshold} FROM {alias}"
        )
    group = ", ".join(keys)
    dups = f"(SELECT count(*) FROM (SELECT {group} FROM {staged} GROUP BY {group} HAVING count(*) > 1))"
    parts.append(
        f"SELECT {first + 1 + len(nulls)}, '{table}', 'duplicate_keys', CAST(NULL AS VARCHAR), "
        f"CAST({dups} AS DOUBLE), 0.0, {dups} = 0 FROM {alias}"
    )
    head = f"{alias} AS (SELECT count(*) AS n, {counters} FROM {staged})"
    return head, "\nUNION ALL ".join(parts)


_E_HEAD, _E_ROWS = _gate_rows("es", "customer_events", 1, ("customer_id", "event_type", "event_timestamp"), 0.05, EVENT_KEYS, STAGED_EVENTS)
_P_HEAD, _P_ROWS = _gate_rows("ps", "customer_profile", 6, ("customer_id", "segment"), 0.02, PROFILE_KEYS, STAGED_PROFILES)
QUALITY_GATE = f"WITH {_E_HEAD}, {_P_HEAD}\n{_E_ROWS}\nUNION ALL {_P_ROWS}"

# Slots of the time span and the three change tables by merged-table name.
SLOTS = f"""(SELECT CAST(d AS DATE) AS run_date, CAST(h AS INTEGER) AS run_hour
  FROM range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d), range(0, 24, 4) u(h))"""
_CHANGES = (
    ("customer_events", "cdc_events", EVENT_KEYS),
    ("customer_profile", "cdc_profiles", PROFILE_KEYS),
    ("subscription_changes", "cdc_subscriptions", SUB_KEYS),
)

FEED_HEALTH = f"""
WITH c AS (
  SELECT CAST(checked_at AS DATE) AS run_date, CAST(hour(checked_at) - hour(checked_at) % 4 AS INTEGER) AS run_hour,
         table_name, task_status, latency_seconds,
         row_number() OVER (PARTITION BY CAST(checked_at AS DATE), hour(checked_at) - hour(checked_at) % 4, table_name
                            ORDER BY checked_at DESC, check_id DESC) AS rn
  FROM feed_status WHERE table_name IN ('customer_events', 'customer_profile', 'subscription_changes')),
l AS (SELECT run_date, run_hour, count(*) AS present, count(*) FILTER (WHERE task_status <> 'running') AS nr,
             max(latency_seconds) AS max_latency FROM c WHERE rn = 1 GROUP BY ALL)
SELECT CAST(s.run_date AS TIMESTAMP) + s.run_hour * INTERVAL 1 HOUR AS slot_start,
       CAST(3 - coalesce(present, 0) AS INTEGER) AS missing_tables, CAST(coalesce(nr, 0) AS INTEGER) AS not_running,
       CASE WHEN 3 - coalesce(present, 0) > 0 THEN 'failed' WHEN coalesce(nr, 0) > 0 THEN 'halted' ELSE 'ok' END AS status,
       CAST(max_latency AS BIGINT) AS max_latency
FROM {SLOTS} s LEFT JOIN l USING (run_date, run_hour)"""

SCHEMA_DRIFT = """
WITH expected(table_name, cols) AS (VALUES
  ('customer_events', ['customer_id', 'event_id', 'event_type', 'event_timestamp', 'metadata']),
  ('customer_profile', ['customer_id', 'segment', 'risk_tier', 'created_at', 'updated_at']),
  ('subscription_changes', ['customer_id', 'subscription_id', 'change_type', 'effective_date'])),
grid AS (SELECT DISTINCT s.snapshot_id, e.table_name, e.cols FROM schema_snapshots s, expected e),
actual AS (SELECT snapshot_id, table_name, list(DISTINCT column_name) AS cols FROM schema_snapshots GROUP BY ALL),
j AS (SELECT g.snapshot_id, g.table_name, g.cols AS exp, a.cols AS act FROM grid g
      LEFT JOIN actual a ON a.snapshot_id = g.snapshot_id AND a.table_name = g.table_name)
SELECT snapshot_id, table_name,
  CASE WHEN act IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_sort(list_filter(act, lambda x: NOT list_contains(exp, x))) END AS added,
  CASE WHEN act IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_sort(list_filter(exp, lambda x: NOT list_contains(act, x))) END AS removed,
  CASE WHEN act IS NULL THEN 'unchecked'
       WHEN len(list_filter(act, lambda x: NOT list_contains(exp, x))) + len(list_filter(exp, lambda x: NOT list_contains(act, x))) > 0 THEN 'drift'
       ELSE 'ok' END AS status
FROM j"""


def _per_table(body: str) -> str:
    """UNION ALL of ``body`` for each change table; {t} table name, {src} change table, {keys} keys."""
    return "\nUNION ALL\n".join(
        body.format(t=t, src=src, keys=", ".join(keys), keyed=" AND ".join(f"{k} IS NOT NULL" for k in keys),
                    loose=" OR ".join(f"{k} IS NULL" for k in keys))
        for t, src, keys in _CHANGES
    )


ROW_COUNT_DELTA = f"""
WITH c AS ({_per_table("SELECT '{t}' AS table_name, s.run_date, s.run_hour, CAST(count(DISTINCT x.change_seq) AS BIGINT) AS changes FROM " + SLOTS.replace("{", "{{").replace("}", "}}") + " s LEFT JOIN {src} x USING (run_date, run_hour) GROUP BY ALL")}),
p AS (SELECT *, lag(changes) OVER (PARTITION BY table_name ORDER BY run_date, run_hour) AS previous FROM c)
SELECT table_name, run_date, run_hour, changes, previous,
  CASE WHEN previous > 0 THEN CAST(changes - previous AS DOUBLE) / previous END AS delta_ratio,
  NOT (changes = 0 OR coalesce(previous > 0 AND abs(CAST(changes - previous AS DOUBLE) / previous) > 0.5, false)) AS passed
FROM p"""

EMPTY_BATCHES = f"""
{_per_table("SELECT '{t}' AS table_name, run_date, run_hour FROM " + SLOTS.replace("{", "{{").replace("}", "}}") + " s WHERE NOT EXISTS (SELECT 1 FROM {src} x WHERE x.run_date = s.run_date AND x.run_hour = s.run_hour)")}"""

DUPLICATE_KEYS_BY_SLOT = f"""
{_per_table('''SELECT '{t}' AS table_name, run_date, run_hour, CAST(sum(n) AS BIGINT) AS changes,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows
FROM (SELECT run_date, run_hour, {keys}, count(*) AS n FROM (SELECT DISTINCT * FROM {src}) GROUP BY ALL) GROUP BY ALL''')}"""

SLICE_SUMMARY = f"""
{_per_table('''SELECT '{t}' AS table_name, run_date, run_hour,
  CAST((SELECT count(*) FROM {src} y WHERE y.run_date = d.run_date AND y.run_hour = d.run_hour) AS BIGINT) AS landed_rows,
  CAST((SELECT count(*) FROM {src} y WHERE y.run_date = d.run_date AND y.run_hour = d.run_hour) - count(*) AS BIGINT) AS redelivered,
  CAST(count(DISTINCT CASE WHEN {keyed} THEN ({keys}) END) AS BIGINT) AS keys,
  CAST(count(*) FILTER (WHERE {loose}) AS BIGINT) AS null_key_changes,
  CAST(count(*) FILTER (WHERE commit_ts < CAST(run_date AS TIMESTAMP) + run_hour * INTERVAL 1 HOUR) AS BIGINT) AS carried_in
FROM (SELECT DISTINCT * FROM {src}) d GROUP BY run_date, run_hour''')}"""


def _compact(src: str, keys: tuple[str, ...]) -> str:
    keyed = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    loose = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY commit_ts DESC, change_seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM {src}) WHERE {keyed}) WHERE rn = 1
UNION ALL SELECT * FROM (SELECT DISTINCT * FROM {src}) WHERE {loose}"""


COMPACT_EVENT_LOG = _compact("cdc_events", EVENT_KEYS)
COMPACT_PROFILE_LOG = _compact("cdc_profiles", PROFILE_KEYS)
COMPACT_SUBSCRIPTION_LOG = _compact("cdc_subscriptions", SUB_KEYS)

PRODUCTION_KEY_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE {" OR ".join(f"{k} IS NULL" for k in keys)}) AS BIGINT) AS null_key_rows,
  CAST((SELECT count(*) FROM (SELECT {", ".join(keys)} FROM {prod} WHERE {" AND ".join(f"{k} IS NOT NULL" for k in keys)} GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS duplicated_keys,
  CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {prod} WHERE {" AND ".join(f"{k} IS NOT NULL" for k in keys)} GROUP BY {", ".join(keys)} HAVING count(*) > 1)) AS BIGINT) AS surplus_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {prod})) AS BIGINT) AS exact_duplicate_rows
FROM {prod}"""
    for t, prod, keys in (
        ("customer_events", "prod_events", EVENT_KEYS),
        ("customer_profile", "prod_profiles", PROFILE_KEYS),
        ("subscription_changes", "prod_subscriptions", SUB_KEYS),
    )
)

# --- claims -------------------------------------------------------------------------

_TEXT = ("claim_id", "member_id", "provider_id", "service_date", "claim_amount", "diagnosis_code",
         "procedure_code", "claim_status", "loaded_at", "notes", "source_system", "file_name")


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


TIDY = "(SELECT " + ", ".join(
    "run_date" if c == "run_date" else (f"upper({_trim(c)}) AS {c}" if c == "claim_status" else f"{_trim(c)} AS {c}")
    for c in (*_TEXT[:-1], "run_date", _TEXT[-1])
) + " FROM claim_records)"
SILVER = f"(SELECT DISTINCT * FROM {TIDY})"
GOLD = f"(SELECT * FROM {SILVER} WHERE claim_amount IS NOT NULL AND claim_amount <> '')"
_SD = f"CASE WHEN regexp_full_match({_trim('service_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({_trim('service_date')} AS DATE) END"
_AMT = f"CASE WHEN regexp_full_match({_trim('claim_amount')}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({_trim('claim_amount')} AS DOUBLE) END"
_TS = f"CASE WHEN regexp_full_match({_trim('loaded_at')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST({_trim('loaded_at')} AS TIMESTAMP) END"
_BAD = (f"(({_trim('service_date')} IS NOT NULL AND ({_SD}) IS NULL) OR ({_trim('claim_amount')} IS NOT NULL AND ({_AMT}) IS NULL)"
        f" OR ({_trim('loaded_at')} IS NOT NULL AND ({_TS}) IS NULL))")


def _typed(source: str, partition_date: str = "run_date") -> str:
    return f"""SELECT {_trim('claim_id')} AS claim_id, {_trim('member_id')} AS member_id, {_trim('provider_id')} AS provider_id,
  {_SD} AS service_date, {_AMT} AS claim_amount, {_trim('diagnosis_code')} AS diagnosis_code,
  {_trim('procedure_code')} AS procedure_code, {_trim('claim_status')} AS claim_status, {_TS} AS loaded_at,
  CAST({partition_date} AS DATE) AS partition_date FROM {source}"""


TYPED_CLAIMS = _typed(f"(SELECT * FROM claim_records WHERE run_date = DATE '{RUN_DATE}')")
BRONZE_TO_SILVER = f"SELECT * FROM {SILVER} WHERE run_date = DATE '{RUN_DATE}'"
SILVER_TO_GOLD = f"SELECT * FROM {GOLD} WHERE run_date = DATE '{RUN_DATE}'"

SILVER_GOLD_RECONCILE = f"""
WITH s AS (SELECT run_date, count(*) AS n FROM {SILVER} GROUP BY ALL), g AS (SELECT run_date, count(*) AS n FROM {GOLD} GROUP BY ALL)
SELECT run_date, CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows, CAST(coalesce(g.n, 0) AS BIGINT) AS gold_rows,
  CASE WHEN coalesce(s.n, 0) = 0 THEN 0.0 ELSE CAST(s.n - coalesce(g.n, 0) AS DOUBLE) / s.n END AS drop_ratio,
  (CASE WHEN coalesce(s.n, 0) = 0 THEN 0.0 ELSE CAST(s.n - coalesce(g.n, 0) AS DOUBLE) / s.n END) <= 0.05 AS passed
FROM s FULL JOIN g USING (run_date)"""

BRONZE_SILVER_RECONCILE = f"""
WITH b AS (SELECT run_date, count(*) AS n FROM claim_records GROUP BY ALL), s AS (SELECT run_date, count(*) AS n FROM {SILVER} GROUP BY ALL)
SELECT run_date, CAST(b.n AS BIGINT) AS bronze_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows,
  CASE WHEN b.n = 0 THEN 0.0 ELSE CAST(b.n - coalesce(s.n, 0) AS DOUBLE) / b.n END AS drop_ratio,
  (CASE WHEN b.n = 0 THEN 0.0 ELSE CAST(b.n - coalesce(s.n, 0) AS DOUBLE) / b.n END) <= 0.05 AS passed
FROM b LEFT JOIN s USING (run_date)"""

# The backfill's fact table: per run date with bronze data objects and at most 5%
# silver-to-gold loss, every gold row of files without a bad value.
_DAYS = f"""(SELECT d.run_date,
    EXISTS (SELECT 1 FROM lake_objects o WHERE o.layer = 'bronze' AND o.run_date = d.run_date
            AND o.file_name <> '_SUCCESS' AND NOT suffix(o.file_name, '.tmp')) AS has_data,
    (SELECT count(*) FROM {SILVER} s WHERE s.run_date = d.run_date) AS silver_rows,
    (SELECT count(*) FROM {GOLD} g WHERE g.run_date = d.run_date) AS gold_rows
  FROM (SELECT CAST(x AS DATE) AS run_date FROM range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)) d)"""
_STATUS = """(SELECT *, CASE WHEN NOT has_data THEN 'skipped'
    WHEN silver_rows > 0 AND CAST(silver_rows - gold_rows AS DOUBLE) / silver_rows > 0.05 THEN 'halted'
    ELSE 'succeeded' END AS status FROM {days})""".format(days=_DAYS)
_GOLD_FILES = f"(SELECT run_date, source_system, file_name, count(*) AS n, bool_or({_BAD}) AS bad FROM {GOLD} GROUP BY ALL)"
FACT = f"""(SELECT g.* FROM {GOLD} g
  JOIN {_STATUS} st ON st.run_date = g.run_date AND st.status = 'succeeded'
  JOIN {_GOLD_FILES} f ON f.run_date = g.run_date AND f.source_system = g.source_system AND f.file_name = g.file_name AND NOT f.bad)"""
FACT_TYPED = f"({_typed(FACT)})"

CLAIMS_BACKFILL = f"SELECT * FROM {FACT_TYPED}"
LOAD_VALIDATION = f"""
SELECT d.run_date AS partition_date, CAST(count(f.partition_date) AS BIGINT) AS total_records,
  CAST(count(DISTINCT f.member_id) AS BIGINT) AS unique_members,
  CAST(sum(CAST(f.claim_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_claim_amount,
  CAST(count(*) FILTER (WHERE f.partition_date IS NOT NULL AND f.claim_id IS NULL) AS BIGINT) AS null_claim_ids
FROM {_DAYS} d LEFT JOIN {FACT_TYPED} f ON f.partition_date = d.run_date GROUP BY d.run_date"""
CLAIMS_RUN_REPORT = f"""
SELECT st.run_date, st.status,
  CAST(CASE WHEN st.has_data THEN st.silver_rows ELSE 0 END AS BIGINT) AS silver_rows,
  CAST(CASE WHEN st.has_data THEN st.gold_rows ELSE 0 END AS BIGINT) AS gold_rows,
  CAST(CASE WHEN st.status = 'succeeded' THEN (SELECT count(*) FROM {_GOLD_FILES} f WHERE f.run_date = st.run_date AND NOT f.bad) ELSE 0 END AS BIGINT) AS files_loaded,
  CAST(CASE WHEN st.status = 'succeeded' THEN (SELECT count(*) FROM {_GOLD_FILES} f WHERE f.run_date = st.run_date AND f.bad) ELSE 0 END AS BIGINT) AS files_skipped,
  CAST((SELECT count(*) FROM {FACT} x WHERE x.run_date = st.run_date) AS BIGINT) AS rows_loaded
FROM {_STATUS} st"""
CLAIMS_SOURCE_TO_FACT = f"""
WITH b AS (SELECT run_date, count(*) AS n, count(*) FILTER (WHERE claim_id IS NULL) AS missing FROM claim_records GROUP BY ALL),
s AS (SELECT run_date, count(*) AS n FROM {SILVER} GROUP BY ALL),
g AS (SELECT run_date, count(*) AS n FROM {GOLD} GROUP BY ALL),
f AS (SELECT g.run_date, count(*) AS n, sum({_AMT}) AS amount FROM {GOLD} g JOIN {_GOLD_FILES} k
  ON g.run_date = k.run_date AND g.source_system IS NOT DISTINCT FROM k.source_system AND g.file_name IS NOT DISTINCT FROM k.file_name
  WHERE NOT k.bad GROUP BY ALL),
d AS (SELECT run_date, [coalesce(b.n, 0), b.n, s.n, coalesce(g.n, 0), coalesce(f.n, 0)] AS counts, f.amount,
    CASE WHEN b.n IS NULL THEN 1 WHEN b.missing / b.n > 0.05 THEN 2 WHEN (s.n - coalesce(g.n, 0)) / s.n > 0.05 THEN 4 ELSE 6 END AS stop
  FROM (SELECT CAST(t.d AS DATE) AS run_date FROM range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + 1, INTERVAL 1 DAY) t(d))
  LEFT JOIN b USING (run_date) LEFT JOIN s USING (run_date) LEFT JOIN g USING (run_date) LEFT JOIN f USING (run_date))
SELECT run_date, ['source', 'bronze', 'silver', 'gold', 'fact'][i] AS step,
  CASE WHEN i > stop THEN 'not_run' WHEN i = stop THEN ['skipped', 'failed', '', 'halted'][i] ELSE 'succeeded' END AS status,
  CASE WHEN i > stop THEN 0 ELSE counts[i] END AS rows, CASE WHEN i = 5 AND stop = 6 THEN amount END AS total_claim_amount
FROM d, range(1, 6) r(i)"""
PROVIDER_DAILY_ROLLUP = f"""
SELECT partition_date, provider_id, CAST(count(*) AS BIGINT) AS claims, CAST(count(DISTINCT member_id) AS BIGINT) AS members,
  CAST(sum(CAST(claim_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount,
  CAST(count(*) FILTER (WHERE claim_status = 'PAID') AS BIGINT) AS paid_claims
FROM {FACT_TYPED} GROUP BY ALL"""
LATE_CLAIM_SHARE = f"""
SELECT partition_date, CAST(count(service_date) AS BIGINT) AS dated_claims,
  CAST(count(*) FILTER (WHERE date_diff('day', service_date, partition_date) > 30) AS BIGINT) AS late_claims,
  CASE WHEN count(service_date) > 0 THEN CAST(count(*) FILTER (WHERE date_diff('day', service_date, partition_date) > 30) AS DOUBLE) / count(service_date) END AS late_share,
  min(service_date) AS oldest_service_date
FROM {FACT_TYPED} GROUP BY ALL"""

CLAIM_DUPLICATE_KEYS = f"""
SELECT run_date, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys,
  CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows
FROM (SELECT run_date, {_trim('claim_id')} AS k, count(*) AS n FROM claim_records GROUP BY ALL) GROUP BY ALL"""

LAYER_FILE_AUDIT = """
SELECT source_system, run_date, CAST(count(*) FILTER (WHERE layer = 'bronze') AS BIGINT) AS bronze_objects,
  CAST(count(*) FILTER (WHERE layer = 'silver') AS BIGINT) AS silver_objects,
  CAST(count(*) FILTER (WHERE layer = 'gold') AS BIGINT) AS gold_objects,
  count(*) FILTER (WHERE layer = 'silver') > 0 AS passed
FROM lake_objects GROUP BY ALL HAVING count(*) FILTER (WHERE layer = 'bronze') > 0"""

LISTING_VS_ROWS = """
WITH l AS (SELECT source_system, run_date, file_name, max(size_bytes) AS size_bytes FROM lake_objects
           WHERE layer = 'bronze' AND file_name <> '_SUCCESS' GROUP BY ALL),
r AS (SELECT source_system, run_date, file_name, count(*) AS n FROM claim_records GROUP BY ALL)
SELECT source_system, run_date, file_name, l.size_bytes IS NOT NULL AS listed, l.size_bytes,
  CAST(coalesce(r.n, 0) AS BIGINT) AS rows,
  CASE WHEN l.size_bytes IS NULL THEN 'unlisted' WHEN coalesce(r.n, 0) > 0 THEN 'ok' ELSE 'no_rows' END AS state
FROM l FULL JOIN r USING (source_system, run_date, file_name)"""

CLAIMS_METRICS_BY_SOURCE = f"""
SELECT source_system, run_date, CAST(count(*) AS BIGINT) AS total_records, CAST(count(DISTINCT {_trim('member_id')}) AS BIGINT) AS unique_members,
  CAST(sum(CAST(({_AMT}) AS DECIMAL(38, 6))) AS DOUBLE) AS total_claim_amount,
  CAST(count(*) FILTER (WHERE {_trim('claim_id')} IS NULL) AS BIGINT) AS null_claim_ids,
  CAST(count(*) FILTER (WHERE claim_amount IS NOT NULL AND ({_AMT}) IS NULL) AS BIGINT) AS bad_amounts
FROM claim_records GROUP BY ALL"""


# --- more change-log jobs ------------------------------------------------------------


def _staged_all(change_table: str, keys: tuple[str, ...], columns: tuple[str, ...]) -> str:
    return _staging(change_table, keys, ("run_date", "run_hour", *columns), "TRUE")


_NULL_CHECKS = (
    ("customer_events", "cdc_events", EVENT_KEYS, EVENT_COLS, ("customer_id", "event_type", "event_timestamp"), 0.05),
    ("customer_profile", "cdc_profiles", PROFILE_KEYS, PROFILE_COLS, ("customer_id", "segment"), 0.02),
)
NULL_RATES_BY_SLOT = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, run_date, run_hour, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS null_rate,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) <= {thr} AS passed
FROM {_staged_all(src, keys, cols)} GROUP BY run_date, run_hour"""
    for t, src, keys, cols, checked, thr in _NULL_CHECKS
    for c in checked
)


def _change_counts(t: str, src: str, prod: str, keys: tuple[str, ...], cols: tuple[str, ...]) -> str:
    k = ", ".join(keys)
    keyed = " AND ".join(f"{x} IS NOT NULL" for x in keys)
    loose = " OR ".join(f"{x} IS NULL" for x in keys)
    return f"""SELECT '{t}' AS table_name, a.run_date, a.run_hour, CAST(coalesce(r.removed, 0) AS BIGINT) AS rows_removed,
  CAST(a.added AS BIGINT) AS rows_added, CAST(a.nk AS BIGINT) AS null_key_added,
  CAST((SELECT count(*) FROM {prod}) - coalesce(r.removed, 0) + a.added AS BIGINT) AS rows_after
FROM (SELECT run_date, run_hour, count(*) AS added, count(*) FILTER (WHERE {loose}) AS nk FROM {_staged_all(src, keys, cols)} GROUP BY ALL) a
LEFT JOIN (SELECT s.run_date, s.run_hour, sum(p.n) AS removed
           FROM (SELECT DISTINCT run_date, run_hour, {k} FROM {_staged_all(src, keys, cols)} WHERE {keyed}) s
           JOIN (SELECT {k}, count(*) AS n FROM {prod} WHERE {keyed} GROUP BY ALL) p USING ({k}) GROUP BY ALL) r
USING (run_date, run_hour)"""


UPSERT_CHANGE_COUNTS = "\nUNION ALL\n".join(
    _change_counts(t, src, prod, keys, cols)
    for t, src, prod, keys, cols in (
        ("customer_events", "cdc_events", "prod_events", EVENT_KEYS, EVENT_COLS),
        ("customer_profile", "cdc_profiles", "prod_profiles", PROFILE_KEYS, PROFILE_COLS),
        ("subscription_changes", "cdc_subscriptions", "prod_subscriptions", SUB_KEYS, SUB_COLS),
    )
)

TOP_CUSTOMERS_BY_CHANGES = """
WITH d AS (SELECT DISTINCT change_seq, customer_id, event_id FROM cdc_events),
c AS (SELECT customer_id, count(*) AS changes, count(DISTINCT event_id) AS events FROM d WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, customer_id) AS INTEGER) AS rank, customer_id,
  CAST(changes AS BIGINT) AS changes, CAST(events AS BIGINT) AS events,
  CAST(changes AS DOUBLE) / (SELECT count(*) FROM d) AS share
FROM c ORDER BY changes DESC, customer_id LIMIT 20"""

CHANGE_LAG_BY_TABLE = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, max(commit_ts) AS last_commit_ts,
  CAST(max(date_sub('second', commit_ts, landed_ts)) AS BIGINT) AS max_lag_seconds,
  CAST(count(*) FILTER (WHERE date_sub('second', commit_ts, landed_ts) > 3600) AS DOUBLE) / nullif(count(*), 0) AS p_late,
  CAST(date_sub('second', max(commit_ts), TIMESTAMP '2025-07-31 00:00:00') AS BIGINT) AS stale_seconds
FROM (SELECT DISTINCT change_seq, commit_ts, landed_ts FROM {src} WHERE landed_ts < TIMESTAMP '2025-07-31 00:00:00')"""
    for t, src, _ in _CHANGES
)


def _latest_keyed(src: str, keys: tuple[str, ...]) -> str:
    keyed = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY commit_ts DESC, change_seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM {src}) WHERE {keyed}) WHERE rn = 1)"""


SUBSCRIPTION_MIX_BY_MONTH = f"""
SELECT CAST(date_trunc('month', effective_date) AS DATE) AS month, upper({_trim('change_type')}) AS change_type,
  CAST(count(*) AS BIGINT) AS subscriptions, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM {_latest_keyed('cdc_subscriptions', SUB_KEYS)} GROUP BY ALL"""

CUSTOMER_SNAPSHOT = f"""
WITH p AS (SELECT customer_id, lower({_trim('segment')}) AS segment, lower({_trim('risk_tier')}) AS risk_tier FROM {_latest_keyed('cdc_profiles', PROFILE_KEYS)}),
e AS (SELECT customer_id, count(*) AS events FROM {_latest_keyed('cdc_events', EVENT_KEYS)} GROUP BY ALL),
s AS (SELECT customer_id, count(*) AS subscriptions, count(*) FILTER (WHERE upper({_trim('change_type')}) = 'CANCEL') AS cancelled
      FROM {_latest_keyed('cdc_subscriptions', SUB_KEYS)} GROUP BY ALL)
SELECT customer_id, p.segment, p.risk_tier, CAST(coalesce(e.events, 0) AS BIGINT) AS events,
  CAST(coalesce(s.subscriptions, 0) AS BIGINT) AS subscriptions, CAST(coalesce(s.cancelled, 0) AS BIGINT) AS cancelled
FROM p FULL JOIN e USING (customer_id) FULL JOIN s USING (customer_id)"""

_PROFILE_IMAGES = f"""(SELECT customer_id, change_seq, commit_ts, lower({_trim('segment')}) AS segment, lower({_trim('risk_tier')}) AS risk_tier
  FROM (SELECT DISTINCT * FROM cdc_profiles) WHERE customer_id IS NOT NULL)"""
_HISTORY = f"""(SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, change_seq, segment, risk_tier,
  commit_ts AS valid_from, lead(commit_ts) OVER w AS valid_to
FROM {_PROFILE_IMAGES} WINDOW w AS (PARTITION BY customer_id ORDER BY commit_ts, change_seq))"""
PROFILE_HISTORY = f"SELECT * FROM {_HISTORY}"
EVENT_SEGMENT_ASOF = f"""
SELECT CAST(e.commit_ts AS DATE) AS day, h.segment, CAST(count(*) AS BIGINT) AS changes, CAST(count(DISTINCT e.customer_id) AS BIGINT) AS customers
FROM (SELECT DISTINCT change_seq, customer_id, commit_ts FROM cdc_events WHERE customer_id IS NOT NULL) e
LEFT JOIN {_HISTORY} h ON h.customer_id = e.customer_id AND h.valid_from <= e.commit_ts AND (h.valid_to IS NULL OR h.valid_to > e.commit_ts)
GROUP BY ALL"""

MERGE_SUMMARY = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {staged}) AS BIGINT) AS staged_rows,
  CAST((SELECT count(*) FROM ({_upsert(prod, staged, keys)})) AS BIGINT) AS production_rows,
  (SELECT CAST(latency_seconds AS BIGINT) FROM feed_status WHERE table_name = '{t}'
     AND checked_at >= TIMESTAMP '{SLICE_DATE} {SLICE_HOUR:02d}:00:00' AND checked_at < TIMESTAMP '{SLICE_DATE} {SLICE_HOUR:02d}:00:00' + INTERVAL 4 HOUR
   ORDER BY checked_at DESC, check_id DESC LIMIT 1) AS latency_seconds"""
    for t, prod, staged, keys in (
        ("customer_events", "prod_events", STAGED_EVENTS, EVENT_KEYS),
        ("customer_profile", "prod_profiles", STAGED_PROFILES, PROFILE_KEYS),
        ("subscription_changes", "prod_subscriptions", STAGED_SUBSCRIPTIONS, SUB_KEYS),
    )
)

# --- streams' final results -----------------------------------------------------------

STREAM_FEED_LAG = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, run_date, run_hour, CAST(count(*) AS BIGINT) AS changes,
  CAST(max(date_sub('second', commit_ts, landed_ts)) AS BIGINT) AS max_lag_seconds,
  CAST(count(*) FILTER (WHERE CAST(commit_ts AS DATE) + (hour(commit_ts) - hour(commit_ts) % 4) * INTERVAL 1 HOUR
                            < CAST(landed_ts AS DATE) + (hour(landed_ts) - hour(landed_ts) % 4) * INTERVAL 1 HOUR) AS BIGINT) AS late_changes,
  max(commit_ts) AS last_commit_ts
FROM (SELECT DISTINCT change_seq, run_date, run_hour, commit_ts, landed_ts FROM {src}) GROUP BY ALL"""
    for t, src, _ in _CHANGES
)
EVENT_TYPE_HOURLY_STREAM = f"""
SELECT date_trunc('hour', commit_ts) AS hour, lower({_trim('event_type')}) AS event_type,
  CAST(count(*) AS BIGINT) AS changes, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM (SELECT DISTINCT * FROM cdc_events) GROUP BY ALL"""

# --- more claims jobs -----------------------------------------------------------------

_TYPED_ALL = f"""(SELECT *, {_SD} AS _sd, {_AMT} AS _amt, {_TS} AS _ts FROM {TIDY})"""
_VERSIONS = f"(SELECT DISTINCT * FROM {_TYPED_ALL} WHERE claim_id IS NOT NULL)"
# Version order; a null ranks lowest in every field.
_ORDER = ", ".join(
    f"{c} {{d}} NULLS {{n}}"
    for c in ("run_date", "_ts", "claim_status", "claim_amount", "file_name", "member_id", "provider_id", "_sd", "_amt")
)
_CURRENT = f"""(SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY claim_id) AS versions,
    row_number() OVER (PARTITION BY claim_id ORDER BY {_ORDER.format(d="DESC", n="LAST")}) AS rn FROM {_VERSIONS}) WHERE rn = 1)"""
CLAIM_CURRENT_STATE = f"""SELECT claim_id, member_id, provider_id, _sd AS service_date, _amt AS claim_amount, claim_status,
  _ts AS loaded_at, run_date, CAST(versions AS BIGINT) AS versions FROM {_CURRENT}"""
CLAIM_CORRECTIONS = f"""
WITH v AS (SELECT *, count(*) OVER (PARTITION BY claim_id) AS versions,
  row_number() OVER (PARTITION BY claim_id ORDER BY {_ORDER.format(d="ASC", n="FIRST")}) AS first_rn,
  row_number() OVER (PARTITION BY claim_id ORDER BY {_ORDER.format(d="DESC", n="LAST")}) AS last_rn FROM {_VERSIONS})
SELECT f.claim_id, CAST(f.versions AS BIGINT) AS versions, f.run_date AS first_run_date, l.run_date AS last_run_date,
  f._amt AS first_amount, l._amt AS last_amount, f.claim_status AS first_status, l.claim_status AS last_status
FROM v f JOIN v l ON f.claim_id = l.claim_id AND f.first_rn = 1 AND l.last_rn = 1 WHERE f.versions >= 2"""
CLAIMS_RUNOFF = f"""
SELECT valuation_date, CAST(date_trunc('month', _sd) AS DATE) AS service_month, count(*) AS claims, sum(_amt) AS total_amount
FROM (SELECT d.valuation_date, v.*, row_number() OVER (PARTITION BY d.valuation_date, claim_id ORDER BY
    run_date DESC, _ts DESC NULLS LAST, claim_status DESC NULLS LAST, claim_amount DESC NULLS LAST, file_name DESC NULLS LAST, _sd DESC NULLS LAST) AS rn
  FROM (SELECT CAST(d AS DATE) AS valuation_date FROM range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + 1, INTERVAL 1 DAY) t(d)) d
  JOIN {_VERSIONS} v ON v.run_date <= d.valuation_date)
WHERE rn = 1 GROUP BY ALL"""
MEMBER_CLAIM_TOTALS = f"""
SELECT member_id, CAST(count(*) AS BIGINT) AS claims, CAST(sum(CAST(_amt AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount,
  CAST(count(DISTINCT provider_id) AS BIGINT) AS providers, CAST(count(*) FILTER (WHERE claim_status = 'DENIED') AS BIGINT) AS denied,
  min(_sd) AS first_service, max(_sd) AS last_service
FROM {_CURRENT} WHERE member_id IS NOT NULL GROUP BY ALL"""

CLAIMS_AMOUNT_ROLLUP = f"""
SELECT CASE GROUPING(partition_date, claim_status) WHEN 0 THEN 'detail' WHEN 1 THEN 'date' ELSE 'total' END AS level,
  partition_date, claim_status, CAST(count(*) AS BIGINT) AS claims,
  CAST(sum(CAST(claim_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount,
  CAST(count(*) FILTER (WHERE claim_status = 'DENIED') AS DOUBLE) / count(*) AS denied_share
FROM {FACT_TYPED} GROUP BY ROLLUP (partition_date, claim_status)"""
TOP_PROVIDERS_BY_AMOUNT = f"""
WITH p AS (SELECT provider_id, CAST(sum(CAST(claim_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount, CAST(count(*) AS BIGINT) AS claims
           FROM {FACT_TYPED} WHERE provider_id IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, provider_id) AS INTEGER) AS rank, provider_id, total_amount, claims
FROM p ORDER BY total_amount DESC NULLS LAST, provider_id LIMIT 10"""

BRONZE_READINESS = f"""
WITH grid AS (SELECT s.source_system, CAST(d AS DATE) AS run_date FROM (SELECT DISTINCT source_system FROM lake_objects) s,
              range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
o AS (SELECT source_system, run_date, count(*) AS objects,
      count(*) FILTER (WHERE file_name <> '_SUCCESS' AND NOT suffix(file_name, '.tmp')) AS data_objects,
      count(*) FILTER (WHERE file_name = '_SUCCESS') > 0 AS has_marker FROM lake_objects WHERE layer = 'bronze' GROUP BY ALL),
r AS (SELECT source_system, run_date, count(*) AS n FROM claim_records GROUP BY ALL)
SELECT source_system, run_date, CAST(coalesce(objects, 0) AS BIGINT) AS objects, CAST(coalesce(data_objects, 0) AS BIGINT) AS data_objects,
  coalesce(has_marker, false) AS has_marker, coalesce(objects, 0) > 0 AS available, coalesce(has_marker, false) AS complete,
  CAST(coalesce(r.n, 0) AS BIGINT) AS bronze_rows
FROM grid LEFT JOIN o USING (source_system, run_date) LEFT JOIN r USING (source_system, run_date)"""

_BAD_DAY = f"(SELECT min(run_date) FROM claim_records WHERE {_BAD})"
_FILES = f"""(SELECT source_system, file_name FROM lake_objects WHERE layer = 'bronze' AND file_name <> '_SUCCESS' AND run_date = {_BAD_DAY}
  UNION SELECT source_system, file_name FROM claim_records WHERE run_date = {_BAD_DAY})"""
_FILE_COUNTS = f"""(SELECT source_system, file_name, count(*) AS n, count(*) FILTER (WHERE {_BAD}) AS bad
  FROM claim_records WHERE run_date = {_BAD_DAY} GROUP BY ALL)"""
FILE_LOAD_REPORT = f"""
SELECT f.source_system, f.file_name, CAST(coalesce(c.n, 0) AS BIGINT) AS rows, CAST(coalesce(c.bad, 0) AS BIGINT) AS bad_rows,
  CASE WHEN coalesce(c.n, 0) = 0 THEN 'empty' WHEN c.bad > 0 THEN 'skipped' ELSE 'loaded' END AS status
FROM {_FILES} f LEFT JOIN {_FILE_COUNTS} c USING (source_system, file_name)"""
SKIPPED_FILE_QUARANTINE = f"""
SELECT r.source_system, r.file_name, {_trim('r.claim_id')} AS claim_id,
  ({_trim('service_date')} IS NOT NULL AND ({_SD}) IS NULL) AS bad_service_date,
  ({_trim('claim_amount')} IS NOT NULL AND ({_AMT}) IS NULL) AS bad_amount,
  ({_trim('loaded_at')} IS NOT NULL AND ({_TS}) IS NULL) AS bad_loaded_at,
  CAST(CAST(({_trim('service_date')} IS NOT NULL AND ({_SD}) IS NULL) AS INTEGER)
     + CAST(({_trim('claim_amount')} IS NOT NULL AND ({_AMT}) IS NULL) AS INTEGER)
     + CAST(({_trim('loaded_at')} IS NOT NULL AND ({_TS}) IS NULL) AS INTEGER) AS INTEGER) AS bad_fields
FROM claim_records r JOIN {_FILE_COUNTS} c USING (source_system, file_name)
WHERE r.run_date = {_BAD_DAY} AND c.bad > 0"""
FACT_LOAD = _typed(f"""(SELECT r.* FROM claim_records r WHERE r.run_date = DATE '{RUN_DATE}' AND NOT EXISTS (
  SELECT 1 FROM claim_records b WHERE b.run_date = r.run_date AND b.source_system = r.source_system AND b.file_name = r.file_name AND {_BAD.replace('service_date', 'b.service_date').replace('claim_amount', 'b.claim_amount').replace('loaded_at', 'b.loaded_at')}))""")
CLAIMS_DAILY_RUN = f"SELECT * FROM {FACT_TYPED} WHERE partition_date = DATE '{RUN_DATE}'"
BRONZE_INGEST = f"SELECT * FROM claim_records WHERE run_date = DATE '{RUN_DATE}'"

_SOUND = f"""(claim_amount IS NOT NULL AND claim_amount <> '' AND NOT {_BAD})"""
CLAIMS_LOST_ROWS = f"""
SELECT * FROM (
  SELECT s.run_date, s.source_system, s.file_name, s.claim_id, s.member_id, s.claim_amount,
    CASE WHEN st.status IS NULL THEN 'not_run' WHEN st.status <> 'succeeded' THEN st.status
         WHEN s.claim_amount IS NULL OR s.claim_amount = '' THEN 'no_amount' WHEN f.bad THEN 'bad_file' END AS cause, s.sound
  FROM (SELECT *, {_SOUND} AS sound FROM {SILVER}) s LEFT JOIN {_STATUS} st USING (run_date)
  LEFT JOIN {_GOLD_FILES} f ON f.run_date = s.run_date AND f.source_system = s.source_system AND f.file_name = s.file_name)
WHERE cause IS NOT NULL"""

_RULES = {
    "claim_id_present": "coalesce(claim_id, '') = ''",
    "claim_amount_present": "coalesce(claim_amount, '') = ''",
    "service_date_valid": f"service_date IS NOT NULL AND ({_SD}) IS NULL",
    "claim_amount_valid": f"claim_amount IS NOT NULL AND ({_AMT}) IS NULL",
    "loaded_at_valid": f"loaded_at IS NOT NULL AND ({_TS}) IS NULL",
}
CLAIMS_RULES_RUN = f"""
WITH j AS (SELECT run_date, {", ".join(f"CAST({broken} AS INTEGER) AS {name}" for name, broken in _RULES.items())} FROM {SILVER}),
k AS (SELECT *, {" + ".join(_RULES)} AS n FROM j)
""" + "\nUNION ALL ".join(
    f"""SELECT run_date, '{name}' AS rule, count(*) AS checked, CAST(sum({name}) AS BIGINT) AS broken,
  count(*) FILTER (WHERE {name} = 1 AND n = 1) AS broken_alone, count(*) FILTER (WHERE n = 0) AS accepted FROM k GROUP BY run_date"""
    for name in _RULES
)

PROVIDER_SHARED_MEMBERS = f"""
WITH v AS (SELECT DISTINCT {_trim('member_id')} AS m, {_trim('provider_id')} AS p, {_SD} AS d FROM claim_records),
w AS (SELECT * FROM v WHERE m <> '' AND p <> '' AND d IS NOT NULL)
SELECT a.p AS provider_a, b.p AS provider_b, count(DISTINCT a.m) AS shared_members, count(*) AS visit_pairs,
  count(*) FILTER (WHERE a.d < b.d) AS a_first, count(*) FILTER (WHERE a.d = b.d) AS same_day
FROM w a JOIN w b ON a.m = b.m AND a.p < b.p AND abs(a.d - b.d) <= 30 GROUP BY ALL"""

FEED_ANOMALIES = f"""
WITH c AS ({" UNION ALL ".join(
    f"""SELECT DISTINCT '{t}' AS table_name, run_date, run_hour, change_seq, landed_ts - commit_ts > INTERVAL 3600 SECOND AS late,
      {" OR ".join(f"{c} IS NULL" for c in cols)} AS missing FROM {src}"""
    for (t, src, _), cols in zip(_CHANGES, (EVENT_COLS, PROFILE_COLS, SUB_COLS), strict=True)
)}),
n AS (SELECT table_name, run_date, run_hour, count(*) AS n, avg(CAST(late AS INTEGER)) AS late, avg(CAST(missing AS INTEGER)) AS missing FROM c GROUP BY ALL),
s AS (SELECT * FROM {SLOTS}, (VALUES ('customer_events'), ('customer_profile'), ('subscription_changes')) t(table_name)),
v AS (SELECT table_name, run_date, run_hour, metric,
        CASE metric WHEN 'changes' THEN coalesce(n, 0) WHEN 'late_share' THEN late ELSE missing END AS value,
        CASE metric WHEN 'changes' THEN 1 ELSE 0.01 END AS least
      FROM s LEFT JOIN n USING (table_name, run_date, run_hour), (VALUES ('changes'), ('late_share'), ('null_share')) m(metric)),
h AS (SELECT v.*, (SELECT list(o.value) FROM v o WHERE o.table_name = v.table_name AND o.metric = v.metric AND o.run_hour = v.run_hour
        AND o.run_date BETWEEN v.run_date - 14 AND v.run_date - 1 AND o.value IS NOT NULL) AS earlier FROM v),
b AS (SELECT *, CASE WHEN len(earlier) >= 7 THEN list_median(earlier) END AS baseline FROM h),
d AS (SELECT *, CASE WHEN baseline IS NOT NULL THEN greatest(list_median(list_transform(earlier, lambda x: abs(x - baseline))), least) END AS spread FROM b)
SELECT table_name, run_date, run_hour, metric, CAST(value AS DOUBLE), baseline, spread,
  coalesce(abs(value - baseline) > 5 * spread + 1e-9, false) AS flagged FROM d"""

BY_QUERY = {
    "stage_events": STAGE_EVENTS,
    "stage_profiles": STAGE_PROFILES,
    "stage_subscriptions": STAGE_SUBSCRIPTIONS,
    "upsert_events": UPSERT_EVENTS,
    "upsert_profiles": UPSERT_PROFILES,
    "upsert_subscriptions": UPSERT_SUBSCRIPTIONS,
    "delete_matching_events": DELETE_MATCHING_EVENTS,
    "append_staged_events": APPEND_STAGED_EVENTS,
    "quality_gate": QUALITY_GATE,
    "feed_health": FEED_HEALTH,
    "schema_drift": SCHEMA_DRIFT,
    "row_count_delta": ROW_COUNT_DELTA,
    "empty_batches": EMPTY_BATCHES,
    "duplicate_keys_by_slot": DUPLICATE_KEYS_BY_SLOT,
    "slice_summary": SLICE_SUMMARY,
    "compact_event_log": COMPACT_EVENT_LOG,
    "compact_profile_log": COMPACT_PROFILE_LOG,
    "compact_subscription_log": COMPACT_SUBSCRIPTION_LOG,
    "production_key_audit": PRODUCTION_KEY_AUDIT,
    "typed_claims": TYPED_CLAIMS,
    "bronze_to_silver": BRONZE_TO_SILVER,
    "silver_to_gold": SILVER_TO_GOLD,
    "silver_gold_reconcile": SILVER_GOLD_RECONCILE,
    "bronze_silver_reconcile": BRONZE_SILVER_RECONCILE,
    "claims_backfill": CLAIMS_BACKFILL,
    "load_validation": LOAD_VALIDATION,
    "claims_source_to_fact": CLAIMS_SOURCE_TO_FACT,
    "claims_run_report": CLAIMS_RUN_REPORT,
    "claims_lost_rows": CLAIMS_LOST_ROWS,
    "claims_rules_run": CLAIMS_RULES_RUN,
    "provider_shared_members": PROVIDER_SHARED_MEMBERS,
    "feed_anomalies": FEED_ANOMALIES,
    "provider_daily_rollup": PROVIDER_DAILY_ROLLUP,
    "late_claim_share": LATE_CLAIM_SHARE,
    "claim_duplicate_keys": CLAIM_DUPLICATE_KEYS,
    "layer_file_audit": LAYER_FILE_AUDIT,
    "listing_vs_rows": LISTING_VS_ROWS,
    "claims_metrics_by_source": CLAIMS_METRICS_BY_SOURCE,
    "claims_stream_to_silver": f"SELECT * FROM {SILVER}",
    "stream_dedupe_changes": "SELECT DISTINCT * FROM cdc_events",
    "null_rates_by_slot": NULL_RATES_BY_SLOT,
    "upsert_change_counts": UPSERT_CHANGE_COUNTS,
    "top_customers_by_changes": TOP_CUSTOMERS_BY_CHANGES,
    "change_lag_by_table": CHANGE_LAG_BY_TABLE,
    "subscription_mix_by_month": SUBSCRIPTION_MIX_BY_MONTH,
    "customer_snapshot": CUSTOMER_SNAPSHOT,
    "profile_history": PROFILE_HISTORY,
    "event_segment_asof": EVENT_SEGMENT_ASOF,
    "merge_summary": MERGE_SUMMARY,
    "stream_feed_lag": STREAM_FEED_LAG,
    "event_type_hourly_stream": EVENT_TYPE_HOURLY_STREAM,
    "claim_current_state": CLAIM_CURRENT_STATE,
    "claim_corrections": CLAIM_CORRECTIONS,
    "claims_runoff": CLAIMS_RUNOFF,
    "member_claim_totals": MEMBER_CLAIM_TOTALS,
    "claims_amount_rollup": CLAIMS_AMOUNT_ROLLUP,
    "top_providers_by_amount": TOP_PROVIDERS_BY_AMOUNT,
    "bronze_readiness": BRONZE_READINESS,
    "file_load_report": FILE_LOAD_REPORT,
    "skipped_file_quarantine": SKIPPED_FILE_QUARANTINE,
    "fact_load": FACT_LOAD,
    "claims_daily_run": CLAIMS_DAILY_RUN,
    "bronze_ingest": BRONZE_INGEST,
}
