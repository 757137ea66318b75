"""DuckDB SQL stating what each exactly-defined job returns.

These are independent restatements of the jobs' rules in plain SQL over
views named like the stored tables (``tap_samples``, ``ems_dispatches``,
``value_notices``, ``feed_lines``).  The tests run them with DuckDB and
compare with the Spark jobs.  Jobs whose result is not fixed (sketch
medians) or that SQL cannot state simply (quoted CSV parsing) have none;
their tests compare against brute-force Python instead.

Regular expressions are RE2, where ``$`` matches only at the very end.
Rounding to two decimals goes through the shortest decimal text of the
double, halves away from zero, as Spark's ``round`` does.
"""

from __future__ import annotations

# --- shared pieces -------------------------------------------------------------

_DECIMAL = r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$'"
_INT = r"'^\s*([+-]?[0-9]+)\s*$'"


def _num(col: str) -> str:
    """Finite number read from text, else NULL."""
    v = f"TRY_CAST(regexp_extract({col}, {_DECIMAL}, 1) AS DOUBLE)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def _round2(expr: str) -> str:
    return f"CAST(round(CAST(format('{{}}', {expr}) AS DECIMAL(38,18)), 2) AS DOUBLE)"


_WATER_ZIP_OK = (
    f"coalesce(TRY_CAST(regexp_extract(zip, {_INT}, 1) AS INTEGER) NOT IN (11358, 11421, 11225, 11428, 11433), false)"
)
_FIVE = "coalesce(regexp_full_match(zip, '[0-9]{5}'), false)"
_DIGITS = "coalesce(regexp_full_match(market_value, '[0-9]+'), false)"
_SENTINEL = "coalesce(regexp_full_match(market_value, '0*2?'), false)"
_WIDTH = "(mail_flag IS NOT NULL AND mail_flag <> '')"
_BOROUGHS = "('MANHATTAN', 'BRONX', 'BROOKLYN', 'QUEENS', 'STATEN ISLAND')"

def _clean_water_cte(source: str) -> str:
    return f"""clean_water AS (
  SELECT zip,
         CASE WHEN upper(borough) = 'NEW YORK' THEN 'MANHATTAN' ELSE upper(borough) END AS borough,
         {_num('lead_text')} AS lead_level,
         {_num('copper_text')} AS copper_level
  FROM {source}
  WHERE {_WATER_ZIP_OK} AND {_num('lead_text')} IS NOT NULL AND {_num('copper_text')} IS NOT NULL
)"""


CLEAN_WATER_CTE = _clean_water_cte("tap_samples")

CLEAN_EMS_CTE = f"""clean_ems AS (
  SELECT zip,
         CASE WHEN upper(borough) = 'RICHMOND / STATEN ISLAND' THEN 'STATEN ISLAND' ELSE upper(borough) END AS borough,
         incident_id, initial_call_type, incident_at, loaded_at
  FROM ems_dispatches
  WHERE {_FIVE} AND borough IS NOT NULL
)"""

def _valid_property_cte(source: str) -> str:
    return f"""valid_property AS (
  SELECT zip, borough, market_value, TRY_CAST(market_value AS BIGINT) AS value,
         TRY_CAST(market_value AS DOUBLE) AS property_value
  FROM {source}
  WHERE {_WIDTH} AND {_DIGITS} AND NOT {_SENTINEL}
)"""


def _clean_property_cte(source: str) -> str:
    return f"""{_valid_property_cte(source)},
clean_property AS (
  SELECT zip,
         CASE WHEN upper(borough) = 'STATEN IS' THEN 'STATEN ISLAND' ELSE upper(borough) END AS borough,
         property_value
  FROM valid_property
)"""


VALID_PROPERTY_CTE = _valid_property_cte("value_notices")
CLEAN_PROPERTY_CTE = _clean_property_cte("value_notices")

AREA_TABLES_CTE = f"""{CLEAN_WATER_CTE},
{CLEAN_EMS_CTE},
{CLEAN_PROPERTY_CTE},
water_by_area AS (
  SELECT zip, borough, avg(lead_level) AS lead_avg, avg(copper_level) AS copper_avg, count(*) AS samples
  FROM clean_water GROUP BY zip, borough
),
ems_by_area AS (
  SELECT zip, borough, count(*) AS ems_count FROM clean_ems GROUP BY zip, borough
),
property_by_area AS (
  SELECT zip, borough, avg(property_value) AS property_avg, count(*) AS notices
  FROM clean_property
  WHERE zip IS NOT NULL AND zip <> '' AND borough IS NOT NULL AND borough <> ''
  GROUP BY zip, borough
)"""

INDICATORS_CTE = f"""{AREA_TABLES_CTE},
area_indicators AS (
  SELECT p.zip, p.borough, p.property_avg, e.ems_count, w.lead_avg, w.copper_avg
  FROM property_by_area p
  JOIN water_by_area w ON p.zip = w.zip AND p.borough = w.borough
  JOIN ems_by_area e ON p.zip = e.zip AND p.borough = e.borough
  WHERE p.borough IN {_BOROUGHS}
)"""


def _components_cte(wp=10, we=10, wl=5, wc=5, indicators="area_indicators") -> str:
    def n(col, pre):
        return (
            f"(CASE WHEN b.{pre}_max = b.{pre}_min THEN 0.5 "
            f"ELSE (CAST({col} AS DOUBLE) - b.{pre}_min) / (b.{pre}_max - b.{pre}_min) END)"
        )

    return f"""bounds AS (
  SELECT min(CAST(property_avg AS DOUBLE)) AS property_min, max(CAST(property_avg AS DOUBLE)) AS property_max,
         min(CAST(ems_count AS DOUBLE)) AS ems_min, max(CAST(ems_count AS DOUBLE)) AS ems_max,
         min(lead_avg) AS lead_min, max(lead_avg) AS lead_max,
         min(copper_avg) AS copper_min, max(copper_avg) AS copper_max
  FROM {indicators}
),
area_components AS (
  SELECT i.*,
         {float(wp)} * {n('property_avg', 'property')} AS property_points,
         {float(we)} * (1.0 - {n('ems_count', 'ems')}) AS ems_points,
         {float(wl)} * (1.0 - {n('lead_avg', 'lead')}) AS lead_points,
         {float(wc)} * (1.0 - {n('copper_avg', 'copper')}) AS copper_points
  FROM {indicators} i CROSS JOIN bounds b
),
area_scores AS (
  SELECT *, {_round2('property_points + ems_points + lead_points + copper_points')} AS score
  FROM area_components
)"""


SCORES_CTE = f"""{INDICATORS_CTE},
{_components_cte()}"""

_ORDER = "ORDER BY score DESC NULLS LAST, zip, borough"

# Indicators with repeated records counted once: identical water and
# property rows once, and each incident once per area.
DISTINCT_INDICATORS_CTE = f"""{_clean_water_cte('(SELECT DISTINCT * FROM tap_samples)')},
{CLEAN_EMS_CTE},
{_clean_property_cte('(SELECT DISTINCT * FROM value_notices)')},
water_by_area AS (
  SELECT zip, borough, avg(lead_level) AS lead_avg, avg(copper_level) AS copper_avg
  FROM clean_water GROUP BY zip, borough
),
ems_by_area AS (
  SELECT zip, borough, count(DISTINCT incident_id) AS ems_count FROM clean_ems GROUP BY zip, borough
),
property_by_area AS (
  SELECT zip, borough, avg(property_value) AS property_avg
  FROM clean_property
  WHERE zip IS NOT NULL AND zip <> '' AND borough IS NOT NULL AND borough <> ''
  GROUP BY zip, borough
),
area_indicators AS (
  SELECT p.zip, p.borough, p.property_avg, e.ems_count, w.lead_avg, w.copper_avg
  FROM property_by_area p
  JOIN water_by_area w ON p.zip = w.zip AND p.borough = w.borough
  JOIN ems_by_area e ON p.zip = e.zip AND p.borough = e.borough
  WHERE p.borough IN {_BOROUGHS}
)"""

# Indicators per calendar year of each record's own time, joined within
# the year, with bounds fitted per year.
AREA_RANKING_BY_YEAR = f"""WITH water_area AS (
  SELECT CAST(year(collected_at) AS INTEGER) AS year, zip,
         CASE WHEN upper(borough) = 'NEW YORK' THEN 'MANHATTAN' ELSE upper(borough) END AS borough,
         avg({_num('lead_text')}) AS lead_avg, avg({_num('copper_text')}) AS copper_avg
  FROM tap_samples
  WHERE {_WATER_ZIP_OK} AND {_num('lead_text')} IS NOT NULL AND {_num('copper_text')} IS NOT NULL
    AND collected_at IS NOT NULL
  GROUP BY 1, 2, 3
),
ems_area AS (
  SELECT CAST(year(incident_at) AS INTEGER) AS year, zip,
         CASE WHEN upper(borough) = 'RICHMOND / STATEN ISLAND' THEN 'STATEN ISLAND' ELSE upper(borough) END AS borough,
         count(*) AS ems_count
  FROM ems_dispatches
  WHERE {_FIVE} AND borough IS NOT NULL AND incident_at IS NOT NULL
  GROUP BY 1, 2, 3
),
property_rows AS (
  SELECT CAST(year(notice_date) AS INTEGER) AS year, zip,
         CASE WHEN upper(borough) = 'STATEN IS' THEN 'STATEN ISLAND' ELSE upper(borough) END AS borough,
         TRY_CAST(market_value AS DOUBLE) AS property_value
  FROM value_notices
  WHERE {_WIDTH} AND {_DIGITS} AND NOT {_SENTINEL} AND notice_date IS NOT NULL
),
property_area AS (
  SELECT year, zip, borough, avg(property_value) AS property_avg
  FROM property_rows
  WHERE zip IS NOT NULL AND zip <> '' AND borough IS NOT NULL AND borough <> ''
  GROUP BY 1, 2, 3
),
joined AS (
  SELECT p.year, p.zip, p.borough, p.property_avg, e.ems_count, w.lead_avg, w.copper_avg
  FROM property_area p
  JOIN water_area w ON p.year = w.year AND p.zip = w.zip AND p.borough = w.borough
  JOIN ems_area e ON p.year = e.year AND p.zip = e.zip AND p.borough = e.borough
  WHERE p.borough IN {_BOROUGHS}
),
bounds AS (
  SELECT year,
         min(property_avg) AS property_min, max(property_avg) AS property_max,
         min(CAST(ems_count AS DOUBLE)) AS ems_min, max(CAST(ems_count AS DOUBLE)) AS ems_max,
         min(lead_avg) AS lead_min, max(lead_avg) AS lead_max,
         min(copper_avg) AS copper_min, max(copper_avg) AS copper_max
  FROM joined GROUP BY year
),
points AS (
  SELECT j.year, j.zip, j.borough,
         10.0 * (CASE WHEN b.property_max = b.property_min THEN 0.5
                 ELSE (j.property_avg - b.property_min) / (b.property_max - b.property_min) END)
       + 10.0 * (1.0 - CASE WHEN b.ems_max = b.ems_min THEN 0.5
                 ELSE (CAST(j.ems_count AS DOUBLE) - b.ems_min) / (b.ems_max - b.ems_min) END)
       + 5.0 * (1.0 - CASE WHEN b.lead_max = b.lead_min THEN 0.5
                ELSE (j.lead_avg - b.lead_min) / (b.lead_max - b.lead_min) END)
       + 5.0 * (1.0 - CASE WHEN b.copper_max = b.copper_min THEN 0.5
                ELSE (j.copper_avg - b.copper_min) / (b.copper_max - b.copper_min) END) AS total
  FROM joined j JOIN bounds b ON j.year = b.year
),
scored AS (SELECT year, zip, borough, {_round2('total')} AS score FROM points)
SELECT year, zip, borough, score,
       CAST(rank() OVER (PARTITION BY year ORDER BY score DESC NULLS LAST) AS INTEGER) AS rank
FROM scored ORDER BY year, score DESC NULLS LAST, zip, borough"""

# --- area jobs -----------------------------------------------------------------------

WATER_BY_AREA = f"WITH {AREA_TABLES_CTE} SELECT zip, borough, lead_avg, copper_avg, samples FROM water_by_area"
EMS_BY_AREA = f"WITH {AREA_TABLES_CTE} SELECT zip, borough, ems_count FROM ems_by_area"
PROPERTY_BY_AREA = f"WITH {AREA_TABLES_CTE} SELECT zip, borough, property_avg, notices FROM property_by_area"
AREA_INDICATORS = f"WITH {INDICATORS_CTE} SELECT * FROM area_indicators"
INDICATOR_BOUNDS = f"WITH {SCORES_CTE} SELECT * FROM bounds"
AREA_COMPONENTS = (
    f"WITH {SCORES_CTE} SELECT zip, borough, property_points, ems_points, lead_points, copper_points FROM area_components"
)
AREA_RANKING = f"WITH {SCORES_CTE} SELECT zip, borough, score FROM area_scores {_ORDER}"
AREA_RANKING_WATER_FIRST = (
    f"WITH {INDICATORS_CTE}, {_components_cte(5, 5, 10, 10)} SELECT zip, borough, score FROM area_scores {_ORDER}"
)
AREA_RANKING_DISTINCT = f"WITH {DISTINCT_INDICATORS_CTE}, {_components_cte()} SELECT zip, borough, score FROM area_scores {_ORDER}"
AREA_SCORECARD = f"""WITH {SCORES_CTE}
SELECT zip, borough, property_avg, ems_count, lead_avg, copper_avg,
       property_points, ems_points, lead_points, copper_points, score,
       CAST(rank() OVER (ORDER BY score DESC NULLS LAST) AS INTEGER) AS rank
FROM area_scores {_ORDER}"""
TOP_AREAS = f"""WITH {SCORES_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER ({_ORDER}) AS INTEGER) AS position, zip, borough, score FROM area_scores
) WHERE position <= 10 ORDER BY position"""
BEST_AREA_PER_BOROUGH = f"""WITH {SCORES_CTE},
ordered AS (
  SELECT borough, zip, score,
         row_number() OVER (PARTITION BY borough ORDER BY score DESC NULLS LAST, zip) AS r,
         count(*) OVER (PARTITION BY borough) AS areas,
         avg(score) OVER (PARTITION BY borough) AS mean_score
  FROM area_scores
)
SELECT borough, zip AS best_zip, score AS best_score, areas, mean_score FROM ordered WHERE r = 1"""
AREA_JOIN_COVERAGE = f"""WITH {AREA_TABLES_CTE},
tagged AS (
  SELECT zip, borough, 1 AS w, 0 AS e, 0 AS p FROM water_by_area
  UNION ALL SELECT zip, borough, 0, 1, 0 FROM ems_by_area
  UNION ALL SELECT zip, borough, 0, 0, 1 FROM property_by_area
),
g AS (
  SELECT zip, borough, max(w) = 1 AS in_water, max(e) = 1 AS in_ems, max(p) = 1 AS in_property
  FROM tagged GROUP BY zip, borough
)
SELECT zip, borough, in_water, in_ems, in_property,
       in_water AND in_ems AND in_property AND coalesce(borough IN {_BOROUGHS}, false) AS ranked
FROM g"""

# --- cleaning jobs ---------------------------------------------------------------------

CLEAN_WATER = f"WITH {CLEAN_WATER_CTE} SELECT zip, borough, lead_level, copper_level FROM clean_water"
CLEAN_EMS = f"WITH {CLEAN_EMS_CTE} SELECT zip, borough FROM clean_ems"
CLEAN_EMS_CALLS = f"""SELECT zip, upper(borough) AS borough, initial_call_type AS call_type
FROM ems_dispatches WHERE {_FIVE} AND borough IS NOT NULL"""
CLEAN_PROPERTY = f"WITH {CLEAN_PROPERTY_CTE} SELECT zip, borough, property_value FROM clean_property"
WATER_LEVEL_QUARANTINE = f"""SELECT kit_id, zip, borough, lead_text, copper_text,
       CASE WHEN {_num('lead_text')} IS NULL AND {_num('copper_text')} IS NULL THEN 'both'
            WHEN {_num('lead_text')} IS NULL THEN 'lead' ELSE 'copper' END AS reason
FROM tap_samples WHERE {_num('lead_text')} IS NULL OR {_num('copper_text')} IS NULL"""
EMS_REJECTS = f"""SELECT incident_id, loaded_at, zip, borough,
       CASE WHEN NOT {_FIVE} THEN 'zip' ELSE 'borough' END AS reason
FROM ems_dispatches WHERE NOT ({_FIVE} AND borough IS NOT NULL)"""
PROPERTY_REJECTS = f"""SELECT parcel_key, market_value, borough, zip,
       CASE WHEN NOT {_WIDTH} THEN 'width' WHEN NOT {_DIGITS} THEN 'digits' ELSE 'sentinel' END AS reason
FROM value_notices WHERE NOT ({_WIDTH} AND {_DIGITS} AND NOT {_SENTINEL})"""
CLEANING_REPORT = f"""WITH w AS (
  SELECT count(*) AS input,
         count(*) FILTER ({_WATER_ZIP_OK} AND {_num('lead_text')} IS NOT NULL AND {_num('copper_text')} IS NOT NULL) AS kept,
         count(*) FILTER (NOT {_WATER_ZIP_OK}) AS zip,
         count(*) FILTER ({_num('lead_text')} IS NULL) AS lead,
         count(*) FILTER ({_num('copper_text')} IS NULL) AS copper
  FROM tap_samples),
e AS (
  SELECT count(*) AS input, count(*) FILTER ({_FIVE} AND borough IS NOT NULL) AS kept,
         count(*) FILTER (NOT {_FIVE}) AS zip, count(*) FILTER (borough IS NULL) AS borough
  FROM ems_dispatches),
p AS (
  SELECT count(*) AS input, count(*) FILTER ({_WIDTH} AND {_DIGITS} AND NOT {_SENTINEL}) AS kept,
         count(*) FILTER (NOT {_WIDTH}) AS width, count(*) FILTER (NOT {_DIGITS}) AS digits,
         count(*) FILTER ({_DIGITS} AND {_SENTINEL}) AS sentinel
  FROM value_notices)
SELECT 'water' AS source, 'input' AS rule, input AS rows FROM w
UNION ALL SELECT 'water', 'kept', kept FROM w
UNION ALL SELECT 'water', 'zip', zip FROM w
UNION ALL SELECT 'water', 'lead', lead FROM w
UNION ALL SELECT 'water', 'copper', copper FROM w
UNION ALL SELECT 'ems', 'input', input FROM e
UNION ALL SELECT 'ems', 'kept', kept FROM e
UNION ALL SELECT 'ems', 'zip', zip FROM e
UNION ALL SELECT 'ems', 'borough', borough FROM e
UNION ALL SELECT 'property', 'input', input FROM p
UNION ALL SELECT 'property', 'kept', kept FROM p
UNION ALL SELECT 'property', 'width', width FROM p
UNION ALL SELECT 'property', 'digits', digits FROM p
UNION ALL SELECT 'property', 'sentinel', sentinel FROM p"""
BOROUGH_HARMONIZATION = f"""WITH raw AS (
  SELECT 'water' AS source, borough AS raw_borough,
         CASE WHEN upper(borough) = 'NEW YORK' THEN 'MANHATTAN' ELSE upper(borough) END AS borough FROM tap_samples
  UNION ALL
  SELECT 'ems', borough,
         CASE WHEN upper(borough) = 'RICHMOND / STATEN ISLAND' THEN 'STATEN ISLAND' ELSE upper(borough) END FROM ems_dispatches
  UNION ALL
  SELECT 'property', borough,
         CASE WHEN upper(borough) = 'STATEN IS' THEN 'STATEN ISLAND' ELSE upper(borough) END FROM value_notices
)
SELECT source, raw_borough, any_value(borough) AS borough, count(*) AS rows,
       coalesce(any_value(borough) IN {_BOROUGHS}, false) AS joinable
FROM raw GROUP BY source, raw_borough"""

# --- profiles and per-key summaries ------------------------------------------------------


def _mode(table: str, col: str) -> str:
    return (
        f"(SELECT {{'value': {col}, 'n': count(*)}} FROM {table} WHERE {col} IS NOT NULL "
        f"GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1)"
    )


PROFILE_WATER = f"""WITH {CLEAN_WATER_CTE},
lm AS (SELECT {_mode('tap_samples', 'lead_text')} AS m),
cm AS (SELECT {_mode('tap_samples', 'copper_text')} AS m)
SELECT (SELECT count(*) FROM tap_samples) AS raw_rows,
       (SELECT avg({_num('lead_text')}) FROM tap_samples) AS raw_lead_mean,
       (SELECT avg({_num('copper_text')}) FROM tap_samples) AS raw_copper_mean,
       (SELECT m.value FROM lm) AS raw_lead_mode,
       (SELECT m.n FROM lm) AS raw_lead_mode_rows,
       (SELECT m.value FROM cm) AS raw_copper_mode,
       (SELECT m.n FROM cm) AS raw_copper_mode_rows,
       (SELECT quantile_disc(lead_level, 0.5) FROM clean_water) AS clean_lead_median,
       (SELECT quantile_disc(copper_level, 0.5) FROM clean_water) AS clean_copper_median"""
PROFILE_EMS = f"""WITH calls AS (
  SELECT zip, upper(borough) AS borough, initial_call_type AS call_type
  FROM ems_dispatches WHERE {_FIVE} AND borough IS NOT NULL),
per_zip AS (SELECT zip, count(*) AS n FROM calls GROUP BY zip),
busiest AS (SELECT zip, n FROM per_zip ORDER BY n DESC, zip LIMIT 1)
SELECT (SELECT count(DISTINCT zip) FROM calls) AS distinct_zips,
       (SELECT count(DISTINCT borough) FROM calls) AS distinct_boroughs,
       (SELECT count(DISTINCT call_type) + max(CASE WHEN call_type IS NULL THEN 1 ELSE 0 END) FROM calls) AS distinct_call_types,
       (SELECT avg(n) FROM per_zip) AS mean_per_zip,
       (SELECT quantile_disc(n, 0.5) FROM per_zip) AS median_per_zip,
       (SELECT zip FROM busiest) AS busiest_zip,
       (SELECT n FROM busiest) AS busiest_zip_rows"""
PROFILE_PROPERTY = f"""WITH {VALID_PROPERTY_CTE},
m AS (SELECT value, count(*) AS n FROM valid_property GROUP BY value ORDER BY n DESC, value LIMIT 1)
SELECT (SELECT count(*) FROM valid_property) AS value_rows,
       (SELECT avg(value) FROM valid_property) AS mean_value,
       (SELECT quantile_disc(value, 0.5) FROM valid_property) AS median_value,
       (SELECT value FROM m) AS mode_value,
       (SELECT n FROM m) AS mode_rows"""
EMS_RECORD_CENSUS = """SELECT zip, count(*) AS records, sum(count(*)) OVER () AS total_records
FROM ems_dispatches GROUP BY zip"""
WATER_VALUE_COUNTS = """SELECT 'borough' AS column_name, borough AS value, count(*) AS rows FROM tap_samples GROUP BY borough
UNION ALL SELECT 'zip', zip, count(*) FROM tap_samples GROUP BY zip
UNION ALL SELECT 'lead_text', lead_text, count(*) FROM tap_samples GROUP BY lead_text
UNION ALL SELECT 'copper_text', copper_text, count(*) FROM tap_samples GROUP BY copper_text"""
EMS_COLUMN_VALUE_COUNTS = """SELECT 'borough' AS column_name, borough AS value, count(*) AS rows FROM ems_dispatches GROUP BY borough
UNION ALL SELECT 'zip', zip, count(*) FROM ems_dispatches GROUP BY zip
UNION ALL SELECT 'initial_call_type', initial_call_type, count(*) FROM ems_dispatches GROUP BY initial_call_type"""
WATER_TOTALS_BY_ZIP = f"""SELECT zip, sum({_num('lead_text')}) AS lead_total, sum({_num('copper_text')}) AS copper_total,
       count(*) AS samples
FROM tap_samples WHERE {_num('lead_text')} IS NOT NULL AND {_num('copper_text')} IS NOT NULL GROUP BY zip"""
PROPERTY_MEAN_BY_ZIP_DISTINCT = f"""WITH {VALID_PROPERTY_CTE},
combos AS (SELECT DISTINCT zip, upper(borough) AS borough, value FROM valid_property)
SELECT zip, avg(value) AS mean_value, count(*) AS combinations FROM combos GROUP BY zip"""
PROPERTY_MEAN_BY_BOROUGH = f"""WITH {VALID_PROPERTY_CTE}
SELECT upper(borough) AS borough, avg(value) AS mean_value, count(*) AS value_rows
FROM valid_property GROUP BY upper(borough)"""
EMS_TOP_ZIPS = f"""WITH {CLEAN_EMS_CTE},
per_zip AS (SELECT zip, count(*) AS incidents FROM clean_ems GROUP BY zip)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY incidents DESC, zip) AS INTEGER) AS position, zip, incidents FROM per_zip
) WHERE position <= 10 ORDER BY position"""
EMS_CALL_TYPE_BY_AREA = f"""WITH {CLEAN_EMS_CTE},
c AS (SELECT zip, borough, initial_call_type AS call_type, count(*) AS incidents
      FROM clean_ems GROUP BY zip, borough, initial_call_type)
SELECT zip, borough, call_type, incidents,
       incidents / sum(incidents) OVER (PARTITION BY zip, borough) AS share
FROM c"""
EMS_INCIDENTS_BY_AREA_DISTINCT = f"""WITH {CLEAN_EMS_CTE}
SELECT zip, borough, count(*) AS records, count(DISTINCT incident_id) AS incidents
FROM clean_ems GROUP BY zip, borough"""
EMS_RESPONSE_BY_AREA = f"""WITH timed AS (
  SELECT zip,
         CASE WHEN upper(borough) = 'RICHMOND / STATEN ISLAND' THEN 'STATEN ISLAND' ELSE upper(borough) END AS borough,
         response_seconds
  FROM ems_dispatches
  WHERE {_FIVE} AND borough IS NOT NULL
)
SELECT zip, borough, count(*) AS records, count(response_seconds) AS timed,
       avg(response_seconds) AS mean_response,
       CAST(quantile_disc(response_seconds, 0.5) AS BIGINT) AS median_response,
       CAST(quantile_disc(response_seconds, 0.9) AS BIGINT) AS p90_response
FROM timed GROUP BY zip, borough"""
# Columns of the three raw feeds, (name, is text), in stored order.
RAW_COLUMNS = {
    "tap_samples": [
        ("kit_id", True), ("borough", True), ("zip", True), ("collected_at", False),
        ("received_at", False), ("lead_text", True), ("copper_text", True),
    ],
    "ems_dispatches": [
        ("incident_id", False), ("incident_at", False), ("initial_call_type", True), ("initial_severity", False),
        ("final_call_type", True), ("final_severity", False), ("first_assigned_at", False),
        ("valid_dispatch_flag", True), ("dispatch_seconds", False), ("first_activated_at", False),
        ("first_on_scene_at", False), ("valid_incident_flag", True), ("response_seconds", False),
        ("travel_seconds", False), ("to_hospital_at", False), ("hospital_arrival_at", False),
        ("closed_at", False), ("held_flag", True), ("disposition_code", False), ("borough", True),
        ("dispatch_area", True), ("zip", True), ("precinct", True), ("reopen_flag", True),
        ("transfer_flag", True), ("loaded_at", False),
    ],
    "value_notices": [
        (c, c != "notice_date") for c in (
            "parcel_key boro_code block lot easement owner_name building_class tax_class lot_front "
            "lot_depth stories prior_value market_value assessed_value exempt_value notice_date "
            "house_number street_name unit land_area gross_sqft year_built units_residential "
            "units_total condo_number change_reason community_board council_district census_tract "
            "borough zip mail_flag"
        ).split()
    ],
}

RAW_COLUMN_PROFILE = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) - count({c}) AS null_count, "
    + (f"count(*) FILTER ({c} = '')" if text else "CAST(NULL AS BIGINT)")
    + f" AS empty_count, count(DISTINCT {c}) AS distinct_count FROM {t}"
    for t, cols in RAW_COLUMNS.items()
    for c, text in cols
)

# --- feed lines ------------------------------------------------------------------------------

FEED_DATA_CTE = r"""prepared AS (
  SELECT file_name, line_no, feed, line, regexp_replace(line, '\r$', '') AS text FROM feed_lines
),
headers AS (SELECT file_name, text AS header FROM prepared WHERE line_no = 1),
flagged AS (
  SELECT p.*, h.header, coalesce(p.text = h.header, false) AS is_header
  FROM prepared p LEFT JOIN headers h ON p.file_name = h.file_name
),
data AS (
  SELECT *,
         CASE WHEN regexp_replace(text, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS fields
  FROM flagged WHERE NOT is_header
)"""


def _f(i: int) -> str:
    """Zero-based field ``i`` of ``fields`` (DuckDB lists start at 1)."""
    return f"fields[{i + 1}]"


WATER_LINES_CTE = f"""water_lines AS (
  SELECT file_name, line_no, feed, text, len(fields) AS n,
         {_f(2)} AS zip, {_f(1)} AS borough, {_num(_f(5))} AS lead_level, {_num(_f(6))} AS copper_level
  FROM data WHERE feed = 'water'
),
water_read AS (
  SELECT *, CASE WHEN n < 7 THEN 'short' WHEN lead_level IS NULL OR copper_level IS NULL THEN 'bad_level' END AS reject
  FROM water_lines
)"""
EMS_LINES_CTE = f"""ems_read AS (
  SELECT file_name, line_no, feed, text, len(fields) AS n,
         {_f(2)} AS call_type, {_f(19)} AS borough, {_f(21)} AS zip,
         CASE WHEN len(fields) < 22 THEN 'short' END AS reject
  FROM data WHERE feed = 'ems'
)"""
PROPERTY_LINES_CTE = f"""property_read AS (
  SELECT file_name, line_no, CAST(len(fields) AS INTEGER) AS n_fields,
         {_f(12)} AS value_text, {_f(29)} AS borough, {_f(30)} AS zip
  FROM data WHERE feed = 'property'
)"""

SPLIT_FEED_FIELDS = f"""WITH {FEED_DATA_CTE}
SELECT file_name, line_no, feed, fields, CAST(len(fields) AS INTEGER) AS n_fields FROM data"""
FEED_HEADER_REMOVAL = f"""WITH {FEED_DATA_CTE}
SELECT file_name, any_value(feed) AS feed, max(header) AS header, count(*) AS total_lines,
       count(*) FILTER (is_header) AS header_lines, count(*) - count(*) FILTER (is_header) AS data_lines
FROM flagged GROUP BY file_name"""
INGEST_WATER_FEED = f"""WITH {FEED_DATA_CTE}, {WATER_LINES_CTE}
SELECT file_name, line_no, zip, borough, lead_level, copper_level FROM water_read WHERE reject IS NULL"""
INGEST_EMS_FEED = f"""WITH {FEED_DATA_CTE}, {EMS_LINES_CTE}
SELECT file_name, line_no, call_type, borough, zip FROM ems_read WHERE reject IS NULL"""
INGEST_PROPERTY_FEED = f"""WITH {FEED_DATA_CTE}, {PROPERTY_LINES_CTE}
SELECT file_name, line_no, n_fields, value_text, borough, zip FROM property_read"""
FEED_REJECTS = f"""WITH {FEED_DATA_CTE}, {WATER_LINES_CTE}, {EMS_LINES_CTE}
SELECT file_name, line_no, feed, text AS line, reject AS reason FROM water_read WHERE reject IS NOT NULL
UNION ALL
SELECT file_name, line_no, feed, text, reject FROM ems_read WHERE reject IS NOT NULL"""
FEED_SPOT_CHECKS = f"""WITH {FEED_DATA_CTE}
SELECT feed, file_name, line_no, line FROM data
WHERE (feed = 'water' AND contains(line, '11209')) OR (feed = 'ems' AND contains(line, '10003'))"""
FEED_INGEST_SUMMARY = f"""WITH {FEED_DATA_CTE}, {WATER_LINES_CTE}, {EMS_LINES_CTE}, {PROPERTY_LINES_CTE},
status AS (
  SELECT file_name, feed, 'header' AS s FROM flagged WHERE is_header
  UNION ALL SELECT file_name, feed, coalesce(CASE reject WHEN 'short' THEN 'short' WHEN 'bad_level' THEN 'level' END, 'accepted') FROM water_read
  UNION ALL SELECT file_name, feed, coalesce(reject, 'accepted') FROM ems_read
  UNION ALL SELECT file_name, 'property', 'accepted' FROM property_read
)
SELECT file_name, any_value(feed) AS feed, count(*) AS total_lines,
       count(*) FILTER (s = 'header') AS header_lines, count(*) FILTER (s = 'accepted') AS accepted,
       count(*) FILTER (s = 'short') AS rejected_short, count(*) FILTER (s = 'level') AS rejected_level
FROM status GROUP BY file_name"""

AREA_RANKING_FROM_FILES = f"""WITH {FEED_DATA_CTE}, {WATER_LINES_CTE}, {EMS_LINES_CTE}, {PROPERTY_LINES_CTE},
w AS (
  SELECT zip, CASE WHEN upper(borough) = 'NEW YORK' THEN 'MANHATTAN' ELSE upper(borough) END AS borough,
         lead_level, copper_level
  FROM water_read WHERE reject IS NULL AND {_WATER_ZIP_OK}
),
e AS (
  SELECT zip, CASE WHEN upper(borough) = 'RICHMOND / STATEN ISLAND' THEN 'STATEN ISLAND' ELSE upper(borough) END AS borough
  FROM ems_read WHERE reject IS NULL AND {_FIVE} AND borough IS NOT NULL
),
p AS (
  SELECT zip, CASE WHEN upper(borough) = 'STATEN IS' THEN 'STATEN ISLAND' ELSE upper(borough) END AS borough,
         TRY_CAST(value_text AS DOUBLE) AS property_value
  FROM property_read
  WHERE n_fields >= 32 AND coalesce(regexp_full_match(value_text, '[0-9]+'), false)
    AND NOT coalesce(regexp_full_match(value_text, '0*2?'), false)
),
wa AS (SELECT zip, borough, avg(lead_level) AS lead_avg, avg(copper_level) AS copper_avg FROM w GROUP BY zip, borough),
ea AS (SELECT zip, borough, count(*) AS ems_count FROM e GROUP BY zip, borough),
pa AS (SELECT zip, borough, avg(property_value) AS property_avg FROM p
       WHERE zip IS NOT NULL AND zip <> '' AND borough IS NOT NULL AND borough <> '' GROUP BY zip, borough),
file_indicators AS (
  SELECT pa.zip, pa.borough, pa.property_avg, ea.ems_count, wa.lead_avg, wa.copper_avg
  FROM pa JOIN wa ON pa.zip = wa.zip AND pa.borough = wa.borough
  JOIN ea ON pa.zip = ea.zip AND pa.borough = ea.borough
  WHERE pa.borough IN {_BOROUGHS}
),
{_components_cte(indicators='file_indicators')}
SELECT zip, borough, score FROM area_scores {_ORDER}"""


WATER_OUTLIER_ZIPS = f"""WITH means AS (
  SELECT zip, count(*) AS samples, avg({_num('lead_text')}) AS lead_avg, avg({_num('copper_text')}) AS copper_avg
  FROM tap_samples WHERE {_FIVE} AND {_num('lead_text')} IS NOT NULL AND {_num('copper_text')} IS NOT NULL GROUP BY zip
),
sorted AS (SELECT list_sort(list(lead_avg)) AS l, list_sort(list(copper_avg)) AS c, count(*) AS k FROM means),
quartiles AS (
  SELECT l[(k + 3) // 4] AS l1, l[(3 * k + 3) // 4] AS l3, c[(k + 3) // 4] AS c1, c[(3 * k + 3) // 4] AS c3 FROM sorted
),
judged AS (
  SELECT means.*, lead_avg > (l3 + 3 * (l3 - l1)) * (1 + 1e-9) AS lead_high, copper_avg > (c3 + 3 * (c3 - c1)) * (1 + 1e-9) AS copper_high
  FROM means, quartiles
)
SELECT *, lead_high OR copper_high AS outlier, zip IN ('11358', '11421', '11225', '11428', '11433') AS excluded_now FROM judged"""

_SPACE = r"[\s\x0b\x{85}\pZ]"


def _trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _common_borough(col: str) -> str:
    return f"""CASE WHEN source = 'water' AND upper({col}) = 'NEW YORK' THEN 'MANHATTAN'
      WHEN source = 'ems' AND upper({col}) = 'RICHMOND / STATEN ISLAND' THEN 'STATEN ISLAND'
      WHEN source = 'property' AND upper({col}) = 'STATEN IS' THEN 'STATEN ISLAND' ELSE upper({col}) END"""


AREA_REPAIRS = f"""WITH input AS (
  SELECT 'water' AS source, kit_id AS record_id, zip, borough, NULL AS dispatch_area, NULL AS precinct FROM tap_samples
  UNION ALL SELECT 'ems', CAST(incident_id AS VARCHAR), zip, borough, dispatch_area, precinct FROM ems_dispatches
  UNION ALL SELECT 'property', parcel_key, zip, borough, NULL, NULL FROM value_notices
),
judged AS (
  SELECT *, {_FIVE} AS zip_good, {_common_borough('borough')} AS name, coalesce(name IN {_BOROUGHS}, false) AS borough_good,
    nullif(regexp_extract({_trimmed('zip')}, '^([0-9]{{5}})(\\.0|-[0-9]{{4}})?$', 1), '') AS read_zip,
    regexp_replace({_trimmed('borough')}, '{_SPACE}+', ' ', 'g') AS plain, {_common_borough('plain')} AS read_name
  FROM input
),
places AS (
  SELECT dispatch_area, precinct, zip AS place_zip FROM judged
  WHERE source = 'ems' AND zip_good AND dispatch_area IS NOT NULL AND precinct IS NOT NULL GROUP BY dispatch_area, precinct, zip
  QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY dispatch_area, precinct)
),
homes AS (
  SELECT zip AS home_zip, name AS home FROM judged WHERE zip_good AND borough_good GROUP BY zip, name
  QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, name) = 1
),
placed AS (
  SELECT judged.*, coalesce(read_zip, place_zip) AS final_zip FROM judged LEFT JOIN places USING (dispatch_area, precinct)
  WHERE NOT (zip_good AND borough_good)
)
SELECT source, record_id, zip AS raw_zip, borough AS raw_borough, final_zip AS zip,
  CASE WHEN read_name IN {_BOROUGHS} THEN read_name ELSE home END AS borough
FROM placed LEFT JOIN homes ON final_zip = home_zip"""
