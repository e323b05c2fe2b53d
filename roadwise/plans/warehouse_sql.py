"""SQL statements of the warehouse jobs' results, for checking them on another engine."""

from __future__ import annotations

from roadwise.schema import RECORD_COLUMNS, TIME_COLUMNS, warehouse_columns


def _landing_as_warehouse() -> str:
    cols = ", ".join(
        f"make_timestamp({c} * 1000) AS {c}" if c in TIME_COLUMNS else c for c in warehouse_columns()
    )
    return f"SELECT {cols} FROM accident_landing WHERE state IS NOT NULL"


LANDING_TO_WAREHOUSE_ROWS_SQL = _landing_as_warehouse()
LOAD_WAREHOUSE_TABLE_SQL = LANDING_TO_WAREHOUSE_ROWS_SQL

LAND_ACCIDENTS_AVRO_SQL = "SELECT " + ", ".join(
    f"epoch_ms({c}) AS {c}" if c in TIME_COLUMNS else c for c in RECORD_COLUMNS
) + " FROM accident_rows"

_WAREHOUSE_LIST = ", ".join(warehouse_columns())

RELOAD_WAREHOUSE_PARTITIONS_SQL = f"""
WITH batch AS ({_landing_as_warehouse()})
SELECT {_WAREHOUSE_LIST} FROM accident_rows WHERE state NOT IN (SELECT state FROM batch)
UNION ALL SELECT * FROM batch
"""

MERGE_LANDING_INTO_WAREHOUSE_SQL = f"""
WITH batch AS (SELECT DISTINCT * FROM ({_landing_as_warehouse()}))
SELECT {_WAREHOUSE_LIST} FROM accident_rows WHERE id NOT IN (SELECT id FROM batch)
UNION ALL SELECT * FROM batch
"""

# Column names, SQL types, positions and partition role of a table loaded from the
# warehouse rows, read from the engine's own catalog of that table.
DESCRIBE_WAREHOUSE_TABLE_SQL = """
SELECT column_name AS col_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type,
       CAST(ordinal_position AS INTEGER) AS position,
       column_name = 'state' AS is_partition
FROM information_schema.columns WHERE table_name = 'accident_rows'
"""

# The exported road-feature impact read back as text.
def _export_sql() -> str:
    from roadwise.plans.analytics import ROAD_FEATURE_IMPACT_SQL

    return (
        "SELECT road_feature, CAST(accident_count AS VARCHAR) AS accident_count, "
        f"CAST(high_severity_pct AS VARCHAR) AS high_severity_pct FROM ({ROAD_FEATURE_IMPACT_SQL})"
    )


EXPORT_RESULT_CSV_SQL = _export_sql()
