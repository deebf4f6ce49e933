"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can
state, over views named after the input tables. Tests compare each job
with its statement; the spatial, JSON and URL jobs have none, since SQL
would have to restate their algorithms.
"""

from __future__ import annotations

from pinloom import config

_ANCHOR = "TIMESTAMPTZ '2026-01-16 18:30:00+00'"
_ALLOWED = ", ".join(f"'{a}'" for a in config.ALLOWED_API_TYPES)
_SESSION = ", ".join(f"'{a}'" for a in config.SESSION_API_TYPES)

SCAN_REQUESTS_SQL = f"""
SELECT id, requestid, api_type, api_version, bunit_id, tenant_id, path, query_string, created_at, status
FROM request_logs
WHERE created_at >= {_ANCHOR} AND api_type IN ({_ALLOWED})
"""

SCAN_SESSIONS_SQL = f"""
SELECT id, session_id, api_type, path, query_string, searched_latitude, searched_longitude,
       created_at, CAST(NULL AS VARCHAR) AS tenant_id
FROM session_activities
WHERE created_at >= {_ANCHOR} AND api_type IN ({_SESSION})
  AND searched_latitude IS NOT NULL AND searched_longitude IS NOT NULL
  AND searched_latitude <> 0 AND searched_longitude <> 0
"""

SCAN_SUBMISSIONS_SQL = f"""
SELECT id, CAST(content AS VARCHAR) AS content, survey_id, server_created_at
FROM submissions WHERE server_created_at >= {_ANCHOR}
"""

ACTIVE_BOUNDARIES_SQL = """
SELECT b.aa_id, b.geom FROM boundaries b
WHERE b.to_date IS NULL AND b.aa_order = 55
  AND b.aa_id IN (SELECT id FROM areas WHERE to_date IS NULL AND aa_order = 55)
"""

VALID_POINTS_SQL = """
SELECT id, searched_latitude AS latitude, searched_longitude AS longitude
FROM session_activities
WHERE searched_latitude BETWEEN -90 AND 90 AND searched_longitude BETWEEN -180 AND 180
  AND searched_latitude <> 0 AND searched_longitude <> 0
  AND NOT isnan(searched_latitude) AND NOT isnan(searched_longitude)
"""

SESSION_POINT_QUALITY_SQL = """
SELECT api_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE searched_latitude IS NULL OR searched_longitude IS NULL) AS BIGINT) AS missing,
  CAST(count(*) FILTER (WHERE searched_latitude IS NOT NULL AND searched_longitude IS NOT NULL
        AND (searched_latitude = 0 OR searched_longitude = 0)) AS BIGINT) AS zero,
  CAST(count(*) FILTER (WHERE searched_latitude IS NOT NULL AND searched_longitude IS NOT NULL
        AND searched_latitude <> 0 AND searched_longitude <> 0
        AND NOT (searched_latitude BETWEEN -90 AND 90 AND searched_longitude BETWEEN -180 AND 180)) AS BIGINT) AS out_of_range,
  CAST(count(*) FILTER (WHERE searched_latitude BETWEEN -90 AND 90 AND searched_longitude BETWEEN -180 AND 180
        AND searched_latitude <> 0 AND searched_longitude <> 0) AS BIGINT) AS valid
FROM session_activities GROUP BY api_type
"""

ASSIGN_WINDOWS_SQL = f"""
SELECT id, created_at,
  CASE WHEN created_at >= {_ANCHOR} THEN
    {_ANCHOR} + to_seconds(CAST(floor((epoch_us(created_at) - epoch_us({_ANCHOR})) / 259200000000.0) AS BIGINT) * 259200)
  END AS window_start,
  CASE WHEN created_at >= {_ANCHOR} THEN
    {_ANCHOR} + to_seconds((CAST(floor((epoch_us(created_at) - epoch_us({_ANCHOR})) / 259200000000.0) AS BIGINT) + 1) * 259200)
  END AS window_end
FROM request_logs
"""

ATTACH_RESPONSES_SQL = f"""
SELECT r.id, r.requestid, r.api_type, r.api_version, r.bunit_id, r.tenant_id, r.path, r.query_string,
       r.created_at, r.status, s.data AS response_data, s.created_at AS response_created_at
FROM request_logs r LEFT JOIN response_logs s ON s.requestid = r.requestid
WHERE r.created_at >= {_ANCHOR} AND r.api_type IN ({_ALLOWED})
"""

TEXT_POINT_SQL = r"""
WITH m AS (
  SELECT id,
    TRY_CAST(NULLIF(regexp_extract(content, '(-?[0-9]{1,2}\.[0-9]+),\s*(-?[0-9]{1,3}\.[0-9]+)', 1), '') AS DOUBLE) AS lat,
    TRY_CAST(NULLIF(regexp_extract(content, '(-?[0-9]{1,2}\.[0-9]+),\s*(-?[0-9]{1,3}\.[0-9]+)', 2), '') AS DOUBLE) AS lng
  FROM submissions)
SELECT id, lat, lng FROM m
WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND lat <> 0 AND lng <> 0
"""

BRAND_AND_VERSION_SQL = r"""
WITH u AS (
  SELECT 'session' AS source, id, path, api_type FROM session_activities
  UNION ALL
  SELECT 'request' AS source, id, path, api_type FROM request_logs)
SELECT source, id,
  TRY_CAST(NULLIF(regexp_extract(path, '/brands/([0-9]+)(?:/|\.|\?|$)', 1), '') AS BIGINT) AS bunit_from_path,
  'v' || NULLIF(regexp_extract(api_type, '/v([0-9]+\.[0-9]+)', 1), '') AS version_from_api
FROM u
"""

TOUCHED_MONTHS_SQL = """
SELECT pipeline_name, window_start, CAST(m AS DATE) AS month
FROM (SELECT pipeline_name, window_start,
             unnest(generate_series(date_trunc('month', window_start),
                                    date_trunc('month', window_end - INTERVAL 1 MICROSECOND),
                                    INTERVAL 1 MONTH)) AS m
      FROM window_ledger WHERE window_end > window_start)
"""

WINDOW_PROGRESS_SQL = f"""
WITH r AS (
  SELECT id, timezone('UTC', created_at) + INTERVAL 330 MINUTE AS wall FROM request_logs
  WHERE api_type IN ({_ALLOWED}) AND created_at IS NOT NULL),
c AS (
  SELECT l.pipeline_name, l.window_start,
    CAST(count(r.id) AS BIGINT) AS total,
    CAST(count(r.id) FILTER (WHERE r.id <= l.last_processed_id) AS BIGINT) AS done
  FROM window_ledger l LEFT JOIN r ON r.wall >= l.window_start AND r.wall < l.window_end
  GROUP BY l.pipeline_name, l.window_start)
SELECT pipeline_name, window_start, total, done,
  CASE WHEN total = 0 THEN 100.0 ELSE least(100.0, done * 100.0 / total) END AS percent
FROM c
"""

DUPLICATE_REQUEST_AUDIT_SQL = """
WITH r AS (SELECT requestid, count(*) AS request_rows, min(id) AS min_id, max(id) AS max_id
           FROM request_logs WHERE requestid IS NOT NULL GROUP BY requestid),
g AS (SELECT requestid, count(*) AS n FROM response_logs WHERE requestid IS NOT NULL
      GROUP BY requestid, data, created_at),
s AS (SELECT requestid, sum(n) AS response_rows, sum(n - 1) AS repeated_responses FROM g GROUP BY requestid),
j AS (SELECT coalesce(r.requestid, s.requestid) AS requestid,
             CAST(coalesce(r.request_rows, 0) AS BIGINT) AS request_rows, r.min_id, r.max_id,
             CAST(coalesce(s.response_rows, 0) AS BIGINT) AS response_rows,
             CAST(coalesce(s.repeated_responses, 0) AS BIGINT) AS repeated_responses
      FROM r FULL OUTER JOIN s ON r.requestid = s.requestid)
SELECT * FROM j WHERE request_rows > 1 OR repeated_responses > 0
"""

ATTACH_SURVEYS_SQL = f"""
SELECT s.id, CAST(s.content AS VARCHAR) AS content, s.survey_id, s.server_created_at, v.name,
       CAST(v.bunit_id AS VARCHAR) AS bunit_id, v.id IS NOT NULL AS survey_matched
FROM submissions s LEFT JOIN surveys v ON v.id = s.survey_id
WHERE s.server_created_at >= {_ANCHOR}
"""

LATE_RESPONSE_AUDIT_SQL = f"""
WITH r AS (
  SELECT requestid, api_type,
    {_ANCHOR} + to_seconds(CAST(floor((epoch_us(created_at) - epoch_us({_ANCHOR})) / 259200000000.0) AS BIGINT) * 259200) AS window_start
  FROM request_logs WHERE created_at >= {_ANCHOR} AND api_type IN ({_ALLOWED}))
SELECT r.window_start, r.api_type, CAST(count(DISTINCT r.requestid) AS BIGINT) AS requests,
  CAST(count(s.created_at) AS BIGINT) AS responses,
  CAST(count(*) FILTER (WHERE s.created_at >= r.window_start + INTERVAL 3 DAY) AS BIGINT) AS late_responses
FROM r LEFT JOIN response_logs s ON s.requestid = r.requestid
GROUP BY r.window_start, r.api_type
"""

ROWS_IN_LAST_SUCCESS_SQL = """
WITH w AS (SELECT window_start, window_end FROM window_ledger
           WHERE pipeline_name = 'api_enrichment' AND status = 'SUCCESS'
           ORDER BY window_end DESC LIMIT 1)
SELECT s.id, CAST(s.content AS VARCHAR) AS content, s.survey_id, s.server_created_at
FROM submissions s, w
WHERE timezone('UTC', s.server_created_at) + INTERVAL 330 MINUTE >= w.window_start
  AND timezone('UTC', s.server_created_at) + INTERVAL 330 MINUTE < w.window_end
"""


def _is_error(data: str) -> str:
    """SQL for: the payload is a JSON object whose top-level status string,
    trimmed and lower-cased, is a failure spelling (invalid JSON is not)."""
    j = f"(CASE WHEN json_valid({data}) THEN {data} END)"
    return (f"coalesce(json_type({j}) = 'OBJECT' AND json_type({j}, '$.status') = 'VARCHAR' "
            f"AND lower(trim(json_extract_string({j}, '$.status'))) IN ('failure', 'failed', 'error', 'err'), false)")


API_ERROR_RATES_SQL = f"""
WITH e AS (SELECT requestid, max(CASE WHEN {_is_error('data')} THEN 1 ELSE 0 END) AS err
           FROM response_logs WHERE requestid IS NOT NULL GROUP BY requestid)
SELECT CAST(timezone('UTC', r.created_at) + INTERVAL 330 MINUTE AS DATE) AS day, r.api_type,
  CAST(count(*) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE e.err = 1) AS BIGINT) AS error_requests,
  CAST(count(*) FILTER (WHERE e.requestid IS NULL) AS BIGINT) AS no_response
FROM request_logs r LEFT JOIN e ON e.requestid = r.requestid
WHERE r.api_type IN ({_ALLOWED}) AND r.created_at IS NOT NULL
GROUP BY 1, 2
"""

FLAG_ERRORS_SQL = f"""
SELECT r.id, r.requestid, s.created_at AS response_created_at,
  {_is_error('s.data')} AS is_error
FROM request_logs r LEFT JOIN response_logs s ON s.requestid = r.requestid
WHERE r.created_at >= {_ANCHOR} AND r.api_type IN ({_ALLOWED})
"""

AREA_ANCESTORS_SQL = """
WITH RECURSIVE cur AS (SELECT id, parent_id, display_name, aa_order FROM areas WHERE to_date IS NULL),
chain AS (
  SELECT id AS start_id, 1 AS depth, id AS node_id, parent_id, display_name, aa_order
  FROM cur WHERE aa_order = 55
  UNION ALL
  SELECT c.start_id, c.depth + 1, a.id, a.parent_id, a.display_name, a.aa_order
  FROM chain c JOIN cur a ON a.id = c.parent_id
  WHERE c.depth < 10)
SELECT start_id, CAST(depth AS INTEGER) AS depth, node_id, display_name, aa_order FROM chain
"""

ORACLES = {
    "scan_requests": SCAN_REQUESTS_SQL,
    "scan_sessions": SCAN_SESSIONS_SQL,
    "scan_submissions": SCAN_SUBMISSIONS_SQL,
    "active_boundaries": ACTIVE_BOUNDARIES_SQL,
    "valid_points": VALID_POINTS_SQL,
    "session_point_quality": SESSION_POINT_QUALITY_SQL,
    "assign_windows": ASSIGN_WINDOWS_SQL,
    "attach_responses": ATTACH_RESPONSES_SQL,
    "text_point": TEXT_POINT_SQL,
    "brand_and_version": BRAND_AND_VERSION_SQL,
    "touched_months": TOUCHED_MONTHS_SQL,
    "window_progress": WINDOW_PROGRESS_SQL,
    "duplicate_request_audit": DUPLICATE_REQUEST_AUDIT_SQL,
    "attach_surveys": ATTACH_SURVEYS_SQL,
    "late_response_audit": LATE_RESPONSE_AUDIT_SQL,
    "rows_in_last_success": ROWS_IN_LAST_SUCCESS_SQL,
    "api_error_rates": API_ERROR_RATES_SQL,
    "flag_errors": FLAG_ERRORS_SQL,
    "area_ancestors": AREA_ANCESTORS_SQL,
}
