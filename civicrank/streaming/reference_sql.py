"""DuckDB SQL stating what the streaming jobs publish once all input is read.

A stream's final result equals a batch result over the whole table, so the
streams that keep a batch job current are stated by that job's statement;
the two results only a stream produces are stated here.  The views are
named like the stored tables, as in ``civicrank.plans.reference_sql``.
"""

from __future__ import annotations

from civicrank.plans.reference_sql import (
    AREA_RANKING,
    CLEAN_EMS_CTE,
    EMS_BY_AREA,
    EMS_INCIDENTS_BY_AREA_DISTINCT,
    INGEST_EMS_FEED,
    WATER_BY_AREA,
)

# Streams whose final result is a batch job's result.
EMS_AREA_COUNTS_STREAM = EMS_BY_AREA
EMS_AREA_INCIDENTS_STREAM = EMS_INCIDENTS_BY_AREA_DISTINCT
WATER_AREA_MEANS_STREAM = WATER_BY_AREA
AREA_RANKING_STREAM = AREA_RANKING
EMS_FEED_INGEST_STREAM = INGEST_EMS_FEED

# On-time dispatches (loaded at most 48 hours after the incident) per
# borough and incident hour.
EMS_HOURLY_COUNTS = f"""WITH {CLEAN_EMS_CTE}
SELECT borough, date_trunc('hour', incident_at) AS hour_start, count(*) AS incidents
FROM clean_ems WHERE loaded_at - incident_at <= INTERVAL 48 HOURS
GROUP BY borough, date_trunc('hour', incident_at)"""
# The preferred version of each incident, with the number of its rows.
EMS_INCIDENT_UPSERT = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY incident_id
             ORDER BY loaded_at DESC, closed_at DESC NULLS LAST, final_call_type ASC NULLS LAST,
                      incident_at ASC NULLS LAST, initial_call_type ASC NULLS LAST,
                      disposition_code ASC NULLS LAST, borough ASC NULLS LAST, zip ASC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY incident_id) AS versions
  FROM ems_dispatches)
SELECT incident_id, incident_at, initial_call_type, final_call_type, closed_at, disposition_code,
       borough, zip, loaded_at, versions
FROM ranked WHERE r = 1"""

