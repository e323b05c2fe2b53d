"""SQL statements of the cleaning and staging-check results, for checking the Spark jobs.

They run on any engine with views named after the input tables; string trimming uses the
same character set as the jobs.
"""

from __future__ import annotations

from roadwise.functions.text import NULL_TOKENS, WHITESPACE
from roadwise.schema import FLAG_COLUMNS, RECORD_COLUMNS


def _sql_text_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _sql_strip(expr: str) -> str:
    return f"NULLIF(trim({expr}, {_sql_text_literal(WHITESPACE)}), '')"


def _sql_normalized(col: str) -> str:
    tokens = ", ".join(_sql_text_literal(t) for t in NULL_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {_sql_strip(col)} END"


def _sql_flag(col: str) -> str:
    return f"CASE WHEN {col} = 'True' THEN true WHEN {col} = 'False' THEN false END"


def _sql_ok(lat: str, lng: str) -> str:
    def one(c: str, lim: int) -> str:
        return (
            f"coalesce(regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"AND TRY_CAST({c} AS DOUBLE) BETWEEN -{lim} AND {lim}, false)"
        )

    return f"({one(lat, 90)} AND {one(lng, 180)})"


def _sql_trimmed(col: str) -> str:
    return f"trim({col}, {_sql_text_literal(WHITESPACE)})"


def _sql_classified() -> str:
    values = ",\n    ".join(
        (_sql_flag(_sql_normalized(c)) if c in FLAG_COLUMNS else _sql_normalized(c)) + f" AS {c}"
        for c in RECORD_COLUMNS
    )
    return f"""
WITH n AS (
  SELECT line_no, file_name, arrived_at,
    {_sql_trimmed('id')} AS trimmed_id,
    {values}
  FROM accident_feed),
f AS (SELECT min(line_no) AS first_line FROM n GROUP BY id)
SELECT n.*, CASE WHEN f.first_line IS NULL THEN 'duplicate_id'
                 WHEN {_sql_ok('n.start_lat', 'n.start_lng')} THEN 'kept'
                 ELSE 'bad_coordinates' END AS outcome
FROM n LEFT JOIN f ON n.line_no = f.first_line
"""


def _record_list() -> str:
    return ", ".join(RECORD_COLUMNS)


CLEAN_ACCIDENT_FEED_SQL = f"SELECT {_record_list()} FROM ({_sql_classified()}) WHERE outcome = 'kept'"

FEED_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS raw_rows, count(*) FILTER (WHERE outcome = 'kept') AS clean_rows,
       count(*) - count(*) FILTER (WHERE outcome = 'kept') AS removed_rows,
       count(*) FILTER (WHERE outcome = 'kept' AND description IS NULL) AS null_description,
       count(*) FILTER (WHERE outcome = 'kept' AND city IS NULL) AS null_city,
       count(*) FILTER (WHERE outcome = 'kept' AND weather_condition IS NULL) AS null_weather_condition
FROM ({_sql_classified()})
"""

FEED_REJECTS_SQL = f"""
SELECT line_no, file_name, trimmed_id AS id, outcome AS reason
FROM ({_sql_classified()}) WHERE outcome <> 'kept'
"""

FEED_FILE_AUDIT_SQL = f"""
SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'kept') AS kept,
       count(*) FILTER (WHERE outcome = 'duplicate_id') AS duplicate_rejects,
       count(*) FILTER (WHERE outcome = 'bad_coordinates') AS coordinate_rejects
FROM ({_sql_classified()}) GROUP BY file_name ORDER BY arrived_at, file_name
"""


def _trim_and_blank_sql() -> str:
    values = ", ".join(f"{_sql_strip(c)} AS {c}" for c in RECORD_COLUMNS)
    return f"SELECT line_no, file_name, arrived_at, {values} FROM accident_feed"


TRIM_AND_BLANK_FEED_SQL = _trim_and_blank_sql()

DEDUPE_FEED_KEEP_FIRST_SQL = f"""
SELECT * FROM accident_feed WHERE line_no IN (
  SELECT min(line_no) FROM accident_feed GROUP BY {_sql_trimmed('id')})
"""

PARSE_FEED_FLAGS_SQL = "SELECT line_no, " + ", ".join(f"{_sql_flag(f)} AS {f}" for f in FLAG_COLUMNS) + " FROM accident_feed"

VALID_START_COORDINATES_SQL = f"""
SELECT line_no, CAST({_sql_trimmed('start_lat')} AS DOUBLE) AS start_lat,
       CAST({_sql_trimmed('start_lng')} AS DOUBLE) AS start_lng
FROM accident_feed WHERE {_sql_ok(_sql_trimmed('start_lat'), _sql_trimmed('start_lng'))}
"""


def _duplicate_report_sql() -> str:
    values = ", ".join(_sql_strip(c) for c in RECORD_COLUMNS)
    return f"""
SELECT {_sql_trimmed('id')} AS id, count(*) AS copies, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no, count(DISTINCT file_name) AS files,
       count(DISTINCT row({values})) > 1 AS differing
FROM accident_feed GROUP BY 1 HAVING count(*) >= 2
"""


DUPLICATE_ID_REPORT_SQL = _duplicate_report_sql()

ACCIDENT_CONSTRAINT_CHECK_SQL = """
SELECT * FROM (VALUES
  ('id_unique', (SELECT count(id) - count(DISTINCT id) FROM accident_landing)),
  ('id_not_null', (SELECT count(*) FILTER (WHERE id IS NULL) FROM accident_landing)),
  ('source_not_null', (SELECT count(*) FILTER (WHERE source IS NULL) FROM accident_landing)),
  ('severity_not_null', (SELECT count(*) FILTER (WHERE severity IS NULL) FROM accident_landing)),
  ('start_time_not_null', (SELECT count(*) FILTER (WHERE start_time IS NULL) FROM accident_landing)),
  ('start_lat_not_null', (SELECT count(*) FILTER (WHERE start_lat IS NULL) FROM accident_landing)),
  ('start_lng_not_null', (SELECT count(*) FILTER (WHERE start_lng IS NULL) FROM accident_landing)),
  ('severity_range', (SELECT count(*) FILTER (WHERE severity NOT BETWEEN 1 AND 4) FROM accident_landing)),
  ('state_length', (SELECT count(*) FILTER (WHERE length(state) > 2) FROM accident_landing)),
  ('country_length', (SELECT count(*) FILTER (WHERE length(country) > 2) FROM accident_landing))
) AS t(rule, violations)
"""

FEED_DELIVERY_LATENESS_SQL = f"""
WITH t AS (
  SELECT CAST(year(arrived_at) AS INTEGER) AS arrival_year,
         CASE WHEN regexp_full_match({_sql_trimmed('start_time')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?')
              THEN (epoch(arrived_at) - epoch(CAST(substr({_sql_trimmed('start_time')}, 1, 19) AS TIMESTAMP))) / 86400.0 END AS d
  FROM accident_feed)
SELECT arrival_year, count(*) AS lines, count(d) AS timed_lines,
       count(*) FILTER (WHERE d > 30) AS late_lines,
       CASE WHEN count(d) > 0 THEN ((20000 * count(*) FILTER (WHERE d > 30) + count(d)) // (2 * count(d))) / 100.0 END AS late_share,
       max(d) AS max_days_late
FROM t GROUP BY arrival_year ORDER BY arrival_year
"""

# The streaming cleaner ends with exactly the batch cleaner's rows.
STREAM_CLEAN_FEED_SQL = CLEAN_ACCIDENT_FEED_SQL

STREAM_DAILY_SEVERITY_COUNTS_SQL = f"""
SELECT CAST(substr(start_time, 1, 10) AS DATE) AS day, CAST(severity AS INTEGER) AS severity,
       count(*) AS accident_count
FROM ({CLEAN_ACCIDENT_FEED_SQL}) GROUP BY 1, 2 ORDER BY 1, 2
"""


def _typed_value(c: str) -> str:
    from roadwise.schema import DOUBLE_COLUMNS, INT_COLUMNS, TIME_COLUMNS

    if c in INT_COLUMNS:
        return f"CAST({c} AS INTEGER) AS {c}"
    if c in DOUBLE_COLUMNS:
        return f"CAST({c} AS DOUBLE) AS {c}"
    if c in TIME_COLUMNS:
        # Fractions of a second are kept to the microsecond (truncated).
        return f"CAST(regexp_extract({c}, '^([^.]*(\\.[0-9]{{1,6}})?)', 1) AS TIMESTAMP) AS {c}"
    return c


TYPED_ACCIDENT_LOAD_SQL = (
    "SELECT " + ", ".join(_typed_value(c) for c in RECORD_COLUMNS) + f" FROM ({CLEAN_ACCIDENT_FEED_SQL})"
)

# The staging table holds exactly the typed rows.
STAGE_ACCIDENTS_DATABASE_SQL = TYPED_ACCIDENT_LOAD_SQL


def _warehouse_order() -> str:
    return ", ".join([c for c in RECORD_COLUMNS if c != "state"] + ["state"])


INGEST_TO_WAREHOUSE_SQL = (
    f"SELECT {_warehouse_order()} FROM ({TYPED_ACCIDENT_LOAD_SQL}) WHERE state IS NOT NULL"
)

# Incremental runs over the whole feed end with the full ingest's table.
RESUME_FEED_INGEST_SQL = INGEST_TO_WAREHOUSE_SQL

REPEAT_DELIVERY_RATE_BY_MONTH_SQL = f"""
SELECT strftime(arrived_at, '%Y-%m') AS arrival_month, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'duplicate_id') AS repeated_lines,
       ((20000 * count(*) FILTER (WHERE outcome = 'duplicate_id') + count(*)) // (2 * count(*))) / 100.0 AS repeat_share
FROM ({_sql_classified()}) GROUP BY 1 ORDER BY 1
"""


def _version_history_sql() -> str:
    values = ", ".join(f"{_sql_normalized(c)} AS {c}" for c in RECORD_COLUMNS)
    changed = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in RECORD_COLUMNS)
    return f"""
WITH n AS (SELECT line_no, arrived_at, {values} FROM accident_feed),
c AS (
  SELECT id, line_no, arrived_at, row_number() OVER w = 1 AS is_first,
         [x FOR x IN [{changed}] IF x IS NOT NULL] AS changed
  FROM n WINDOW w AS (PARTITION BY id ORDER BY line_no)),
v AS (
  SELECT *, sum((is_first OR len(changed) > 0)::INT) OVER (PARTITION BY id ORDER BY line_no) AS version FROM c),
s AS (
  SELECT id, version, min(line_no) AS line_no, arg_min(arrived_at, line_no) AS valid_from, count(*) AS deliveries,
         CASE WHEN version = 1 THEN [] ELSE arg_min(changed, line_no) END AS changed_columns
  FROM v GROUP BY id, version)
SELECT id, version::INT AS version, line_no, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, deliveries, changed_columns
FROM s
"""


INCIDENT_VERSION_HISTORY_SQL = _version_history_sql()
