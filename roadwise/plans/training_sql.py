"""SQL statements of the feature-preparation and model-quality results."""

from __future__ import annotations

import math

from roadwise.functions.geo import WGS84_A, WGS84_E2
from roadwise.plans.warehouse_sql import LANDING_TO_WAREHOUSE_ROWS_SQL
from roadwise.schema import CATEGORICAL_COLUMNS, FLAG_COLUMNS, NUMERIC_COLUMNS, REQUIRED_COLUMNS

_TWO_PI = 2.0 * math.pi

CYCLICAL_TIME_FEATURES_SQL = f"""
SELECT id, CAST(year(start_time) AS DOUBLE) AS year_num,
  sin((month(start_time) - 1) * {_TWO_PI} / 11) AS month_sin, cos((month(start_time) - 1) * {_TWO_PI} / 11) AS month_cos,
  sin((day(start_time) - 1) * {_TWO_PI} / 30) AS day_sin, cos((day(start_time) - 1) * {_TWO_PI} / 30) AS day_cos,
  sin(hour(start_time) * {_TWO_PI} / 23) AS hour_sin, cos(hour(start_time) * {_TWO_PI} / 23) AS hour_cos
FROM accident_rows
"""

ECEF_COORDINATES_SQL = f"""
SELECT id,
  {WGS84_A} / sqrt(1 - {WGS84_E2} * sin(radians(start_lat)) ^ 2) * cos(radians(start_lat)) * cos(radians(start_lng)) AS ecef_x,
  {WGS84_A} / sqrt(1 - {WGS84_E2} * sin(radians(start_lat)) ^ 2) * cos(radians(start_lat)) * sin(radians(start_lng)) AS ecef_y,
  {WGS84_A} / sqrt(1 - {WGS84_E2} * sin(radians(start_lat)) ^ 2) * (1 - {WGS84_E2}) * sin(radians(start_lat)) AS ecef_z
FROM accident_rows
"""

_TRAINABLE = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS) + " AND severity BETWEEN 1 AND 4"

SELECT_TRAINING_COLUMNS_SQL = (
    "SELECT id, " + ", ".join(REQUIRED_COLUMNS + CATEGORICAL_COLUMNS + NUMERIC_COLUMNS + FLAG_COLUMNS)
    + " FROM accident_rows"
)

TRAINABLE_ROWS_SQL = f"SELECT * FROM accident_rows WHERE {_TRAINABLE}"

_IMPUTED = ", ".join(
    [f"coalesce({c}, 'unknown') AS {c}" for c in CATEGORICAL_COLUMNS]
    + [f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" for c in NUMERIC_COLUMNS]
)

IMPUTE_TRAINING_DEFAULTS_SQL = (
    f"SELECT id, {_IMPUTED}, " + ", ".join(f"coalesce({f}, false) AS {f}" for f in FLAG_COLUMNS)
    + " FROM accident_rows"
)

ENCODE_LABEL_AND_FLAGS_SQL = (
    "SELECT id, CAST(severity - 1 AS DOUBLE) AS label, "
    + ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in FLAG_COLUMNS)
    + " FROM accident_rows"
)

TRAINING_FRAME_SQL = (
    f"SELECT id, {_IMPUTED}, "
    + ", ".join(f"CAST(coalesce({f}, false) AS DOUBLE) AS {f}" for f in FLAG_COLUMNS)
    + f", severity, CAST(severity - 1 AS DOUBLE) AS label, start_time, start_lat, start_lng"
    f" FROM accident_rows WHERE {_TRAINABLE}"
)

CATEGORY_INDEXES_SQL = f"""
WITH frame AS ({TRAINING_FRAME_SQL}),
pairs AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value FROM frame" for c in CATEGORICAL_COLUMNS)}),
counts AS (SELECT feature, value, count(*) AS value_count FROM pairs GROUP BY feature, value)
SELECT feature, value,
  CAST(row_number() OVER (PARTITION BY feature ORDER BY value_count DESC, value) - 1 AS INTEGER) AS idx,
  value_count
FROM counts
"""

MAJORITY_CLASS_BASELINE_SQL = """
WITH c AS (SELECT severity, count(*) AS n FROM accident_rows WHERE severity BETWEEN 1 AND 4 GROUP BY severity),
t AS (SELECT sum(n) AS total FROM c),
top AS (SELECT severity, n FROM c ORDER BY n DESC, severity LIMIT 1)
SELECT CAST(severity - 1 AS DOUBLE) AS majority_label, n / total AS accuracy,
       (n / total) * 2 * (n / total) / (1 + n / total) AS f1
FROM top, t
"""

CONFUSION_COUNTS_SQL = """
SELECT model_name, label, prediction, count(*) AS rows FROM scored_rows GROUP BY ALL
"""

PER_CLASS_METRICS_SQL = """
WITH classes AS (SELECT DISTINCT model_name, label AS c FROM scored_rows
                 UNION SELECT DISTINCT model_name, prediction FROM scored_rows),
m AS (
  SELECT k.model_name, k.c AS class_label,
    (SELECT count(*) FROM scored_rows s WHERE s.model_name = k.model_name AND s.label = k.c) AS support,
    (SELECT count(*) FROM scored_rows s WHERE s.model_name = k.model_name AND s.prediction = k.c) AS predicted,
    (SELECT count(*) FROM scored_rows s WHERE s.model_name = k.model_name AND s.label = k.c AND s.prediction = k.c) AS correct
  FROM classes k),
r AS (SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS recall FROM m)
SELECT model_name, class_label, support, predicted, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM r
"""

EVALUATE_PREDICTIONS_SQL = f"""
WITH p AS ({PER_CLASS_METRICS_SQL})
SELECT model_name,
  (SELECT count(*) FILTER (WHERE label = prediction) / count(*) FROM scored_rows s WHERE s.model_name = p.model_name) AS accuracy,
  sum(f1 * support) / sum(support) AS f1
FROM p GROUP BY model_name
"""


def _feature_vectors_sql() -> str:
    # After the training defaults only the position features (list items 18-20, from a
    # NaN coordinate) can be NaN; such rows are dropped as the assembler drops them.
    ranks = "\n".join(
        f"LEFT JOIN (SELECT value, idx FROM ranks WHERE feature = '{c}') r_{c} ON r_{c}.value = f.{c}"
        for c in CATEGORICAL_COLUMNS
    )
    parts = (
        [f"CAST(r_{c}.idx AS DOUBLE)" for c in CATEGORICAL_COLUMNS]
        + [
            "CAST(year(start_time) AS DOUBLE)",
            f"sin((month(start_time) - 1) * {_TWO_PI} / 11)", f"cos((month(start_time) - 1) * {_TWO_PI} / 11)",
            f"sin((day(start_time) - 1) * {_TWO_PI} / 30)", f"cos((day(start_time) - 1) * {_TWO_PI} / 30)",
            f"sin(hour(start_time) * {_TWO_PI} / 23)", f"cos(hour(start_time) * {_TWO_PI} / 23)",
            f"{WGS84_A} / sqrt(1 - {WGS84_E2} * sin(radians(start_lat)) ^ 2) * cos(radians(start_lat)) * cos(radians(start_lng))",
            f"{WGS84_A} / sqrt(1 - {WGS84_E2} * sin(radians(start_lat)) ^ 2) * cos(radians(start_lat)) * sin(radians(start_lng))",
            f"{WGS84_A} / sqrt(1 - {WGS84_E2} * sin(radians(start_lat)) ^ 2) * (1 - {WGS84_E2}) * sin(radians(start_lat))",
        ]
        + [f"f.{c}" for c in NUMERIC_COLUMNS]
        + [f"f.{c}" for c in FLAG_COLUMNS]
    )
    return f"""
WITH f AS ({TRAINING_FRAME_SQL}),
ranks AS ({CATEGORY_INDEXES_SQL}),
v AS (SELECT f.id, f.label, list_value({", ".join(parts)}) AS features FROM f
{ranks})
SELECT id, label, features FROM v
WHERE NOT (isnan(features[18]) OR isnan(features[19]) OR isnan(features[20]))
"""


FEATURE_VECTORS_SQL = _feature_vectors_sql()

SCALED_FEATURE_VECTORS_SQL = f"""
WITH v AS ({FEATURE_VECTORS_SQL}),
e AS (SELECT id, label, i, features[i] AS x FROM v, range(1, 42) t(i)),
s AS (SELECT i, stddev_samp(x) AS sd FROM e GROUP BY i)
SELECT id, label, list(CASE WHEN sd = 0 OR sd IS NULL THEN 0.0 ELSE x / sd END ORDER BY e.i) AS scaled
FROM e JOIN s USING (i) GROUP BY id, label
"""


def _drift_sql() -> str:
    batch = TRAINING_FRAME_SQL.replace("accident_rows", "batch_rows")
    texts = CATEGORICAL_COLUMNS + FLAG_COLUMNS
    values = ", ".join(f"{{'f': '{c}', 't': {c}::VARCHAR, 'x': NULL::DOUBLE}}" for c in texts)
    numbers = ", ".join(f"{{'f': '{c}', 't': NULL, 'x': {c}}}" for c in NUMERIC_COLUMNS)
    cuts = "(SELECT count(DISTINCT c.x) FROM cuts c WHERE c.f = v.f AND c.x < v.x)"
    return f"""
WITH batch_rows AS (SELECT DISTINCT * FROM ({LANDING_TO_WAREHOUSE_ROWS_SQL})),
v AS (
  SELECT side, unnest([{values}, {numbers}], recursive := true) FROM (
    SELECT 0 AS side, * FROM ({TRAINING_FRAME_SQL}) UNION ALL SELECT 1, * FROM ({batch}))),
ranked AS (
  SELECT f, x, count(*) OVER (PARTITION BY f ORDER BY x) AS upto, count(*) OVER (PARTITION BY f) AS n
  FROM v WHERE side = 0 AND x IS NOT NULL),
cuts AS (SELECT f, k, min(x) AS x FROM ranked, range(1, 10) t(k) WHERE 10 * upto >= k * n GROUP BY f, k),
d AS (SELECT DISTINCT f, t, x FROM v),
binned AS (SELECT f, t, x, coalesce(t, {cuts}::VARCHAR) AS bin FROM d v),
shares AS (
  SELECT v.f, bin,
    greatest(count_if(side = 0) / (SELECT count(*) FROM v WHERE side = 0 AND f = 'state'), 0.0001) AS a,
    greatest(count_if(side = 1) / (SELECT count(*) FROM v WHERE side = 1 AND f = 'state'), 0.0001) AS b
  FROM v JOIN binned ON v.f = binned.f AND v.t IS NOT DISTINCT FROM binned.t AND v.x IS NOT DISTINCT FROM binned.x
  GROUP BY v.f, bin)
SELECT f AS feature, sum((b - a) * ln(b / a)) AS psi FROM shares GROUP BY f
"""


LANDING_DRIFT_REPORT_SQL = _drift_sql()
