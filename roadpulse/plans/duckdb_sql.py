"""SQL (DuckDB dialect) stating what several jobs return, used by
the tests as an independent second implementation. Each constant is a
complete query over the input tables registered as views under their
names; it is written for clarity, not speed."""

from __future__ import annotations


def _num(field: str) -> str:
    """A JSON number, or the strings NaN / Infinity / -Infinity."""
    return (
        f"CASE WHEN is_obj AND try(json_type(txt, '$.{field}')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(txt ->> '$.{field}' AS DOUBLE) "
        f"WHEN is_obj AND try(json_type(txt, '$.{field}')) = 'VARCHAR' AND (txt ->> '$.{field}') IN ('NaN', 'Infinity', '-Infinity') "
        f"THEN CAST(txt ->> '$.{field}' AS DOUBLE) END AS {field}"
    )


def _text(field: str, alias: str | None = None) -> str:
    return (
        f"CASE WHEN is_obj AND try(json_type(txt, '$.{field}')) = 'VARCHAR' THEN txt ->> '$.{field}' END AS {alias or field}"
    )


# Message decoding: UTF-8 JSON objects only; typed fields or null.
DECODED_MESSAGES = f"""
decoded_text AS (
    SELECT msg_partition, msg_offset, msg_ts, msg_value, try(decode(msg_value)) AS txt
    FROM traffic_messages
),
decoded_flags AS (
    SELECT *, coalesce(txt IS NOT NULL AND json_valid(txt) AND try(json_type(txt)) = 'OBJECT', false) AS is_obj
    FROM decoded_text
),
decoded AS (
    SELECT msg_partition, msg_offset, msg_ts, msg_value, is_obj,
        {_text('location')},
        CASE WHEN is_obj AND try(json_type(txt, '$.vehicles')) IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(txt ->> '$.vehicles' AS INTEGER) END AS vehicles,
        {_text('congestion_level', 'sent_level')},
        {_num('current_speed')}, {_num('freeflow_speed')}, {_num('ratio')}, {_num('confidence')},
        {_text('timestamp')}
    FROM decoded_flags
),
screened AS (
    SELECT *,
        CASE WHEN NOT is_obj THEN 'not_json'
             WHEN location IS NULL OR location = '' THEN 'no_location'
             WHEN vehicles IS NULL OR vehicles <= 0 THEN 'bad_vehicles'
             WHEN ratio IS NULL THEN 'no_ratio' END AS reason
    FROM decoded
),
classified AS (
    SELECT msg_partition, msg_offset, msg_ts, msg_value, location, vehicles, sent_level,
        CASE WHEN current_speed < 12 OR ratio < 0.6 THEN 'HIGH'
             WHEN current_speed < 20 OR ratio < 0.8 THEN 'MEDIUM' ELSE 'LOW' END AS congestion_level,
        current_speed, freeflow_speed, ratio, confidence, timestamp,
        CASE WHEN regexp_full_match(timestamp, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
             THEN TRY_CAST(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time
    FROM screened WHERE reason IS NULL
),
first_copies AS (
    SELECT arg_min(msg_partition, (msg_ts, msg_partition, msg_offset)) AS msg_partition,
           arg_min(msg_offset, (msg_ts, msg_partition, msg_offset)) AS msg_offset
    FROM traffic_messages GROUP BY msg_value
),
first_classified AS (
    SELECT c.* FROM classified c JOIN first_copies f USING (msg_partition, msg_offset)
)
"""

_ORDER = "(coalesce(event_time, TIMESTAMP '0001-01-01 00:00:00'), msg_ts, msg_partition, msg_offset)"


def _latest(where: str = "") -> str:
    cols = ["vehicles", "congestion_level", "current_speed", "freeflow_speed", "ratio", "confidence", "timestamp"]
    picks = ",\n        ".join(f"arg_max({c}, {_ORDER}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in cols)
    return f"SELECT location,\n        {picks}\n    FROM classified {where} GROUP BY location"


STREAM_CLASSIFY_SQL = f"""WITH {DECODED_MESSAGES}
SELECT msg_partition, msg_offset, location, vehicles, congestion_level, current_speed,
       freeflow_speed, ratio, confidence, timestamp
FROM classified"""

INVALID_MESSAGES_SQL = f"""WITH {DECODED_MESSAGES}
SELECT msg_partition, msg_offset, reason, msg_value FROM screened WHERE reason IS NOT NULL"""

LATEST_SNAPSHOT_SQL = f"""WITH {DECODED_MESSAGES}
{_latest()}"""

SNAPSHOT_AS_OF_SQL = f"""WITH {DECODED_MESSAGES}
{_latest("WHERE event_time IS NOT NULL AND event_time <= TIMESTAMP '2026-03-16 08:00:00'")}"""

DEDUP_MESSAGES_SQL = """
SELECT arg_min(msg_partition, (msg_ts, msg_partition, msg_offset)) AS msg_partition,
       arg_min(msg_offset, (msg_ts, msg_partition, msg_offset)) AS msg_offset,
       min(msg_ts) AS msg_ts,
       count(*)::BIGINT AS copies,
       max(msg_ts) AS last_ts
FROM traffic_messages GROUP BY msg_value"""

LEVEL_DISAGREEMENT_SQL = f"""WITH {DECODED_MESSAGES}
SELECT msg_partition, msg_offset, location, sent_level, congestion_level AS stored_level, current_speed, ratio
FROM classified WHERE sent_level IS DISTINCT FROM congestion_level"""

LATE_MESSAGES_SQL = f"""WITH {DECODED_MESSAGES}
SELECT msg_partition, msg_offset, location, event_time, msg_ts,
       epoch_us(msg_ts - event_time) / 1e6 AS delay_seconds
FROM classified
WHERE event_time IS NOT NULL AND epoch_us(msg_ts - event_time) > 300000000::BIGINT"""

RATIO_HISTOGRAM_SQL = f"""WITH {DECODED_MESSAGES}
SELECT CASE WHEN isnan(ratio) THEN 'nan' WHEN ratio < 0 THEN 'below' WHEN ratio > 1 THEN 'above'
            WHEN ratio = 1 THEN '10'
            ELSE CAST((SELECT max(k) FROM range(10) t(k) WHERE ratio >= k / 10.0) AS VARCHAR) END AS bucket,
       congestion_level, count(*)::BIGINT AS readings
FROM classified GROUP BY ALL"""

FREEFLOW_CHANGES_SQL = f"""WITH {DECODED_MESSAGES}
SELECT location, count(DISTINCT freeflow_speed)::BIGINT AS distinct_values,
       min(freeflow_speed) AS min_freeflow, max(freeflow_speed) AS max_freeflow,
       count(*) FILTER (WHERE freeflow_speed <= 0)::BIGINT AS zero_readings
FROM classified GROUP BY location
HAVING count(DISTINCT freeflow_speed) > 1 OR count(*) FILTER (WHERE freeflow_speed <= 0) > 0"""

WORST_LOCATIONS_TOP10_SQL = f"""WITH {DECODED_MESSAGES},
per AS (
    SELECT location, count(*)::BIGINT AS readings,
           count(*) FILTER (WHERE congestion_level = 'HIGH') / count(*) AS high_share
    FROM first_classified GROUP BY location HAVING count(*) >= 20
)
SELECT CAST(row_number() OVER (ORDER BY high_share DESC, readings DESC, location) AS INTEGER) AS rank,
       location, readings, high_share
FROM per ORDER BY rank LIMIT 10"""

DAILY_TOP_CONGESTED_SQL = f"""WITH {DECODED_MESSAGES},
per AS (
    SELECT CAST(event_time AS DATE) AS day, location,
           count(*) FILTER (WHERE congestion_level = 'HIGH')::BIGINT AS high_readings,
           count(*)::BIGINT AS readings
    FROM first_classified WHERE event_time IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY high_readings DESC,
               high_readings / readings DESC, location) AS INTEGER) AS rank
    FROM per WHERE high_readings > 0
)
SELECT day, rank, location, high_readings, readings FROM ranked WHERE rank <= 10"""

SITE_COORDINATES_SQL = """
WITH parts AS (
    SELECT location, lat, lon, string_split(point, ',') AS p FROM sites
),
parsed AS (
    SELECT location, lat, lon,
        CASE WHEN len(p) = 2 AND regexp_full_match(trim(p[1]), '[+-]?(\\d+\\.?\\d*|\\.\\d+)')
                  AND regexp_full_match(trim(p[2]), '[+-]?(\\d+\\.?\\d*|\\.\\d+)')
             THEN CAST(trim(p[1]) AS DOUBLE) END AS point_lat,
        CASE WHEN len(p) = 2 AND regexp_full_match(trim(p[1]), '[+-]?(\\d+\\.?\\d*|\\.\\d+)')
                  AND regexp_full_match(trim(p[2]), '[+-]?(\\d+\\.?\\d*|\\.\\d+)')
             THEN CAST(trim(p[2]) AS DOUBLE) END AS point_lon
    FROM parts
)
SELECT location, point_lat, point_lon,
       coalesce(point_lat = lat AND point_lon = lon, false) AS agrees
FROM parsed"""

RESPONSE_DEDUP_SQL = """
SELECT location, sweep_ts, status, body, count(*)::BIGINT AS copies
FROM flow_responses GROUP BY ALL"""

SITE_COVERAGE_SQL = f"""WITH {DECODED_MESSAGES},
per AS (
    SELECT location, count(*)::BIGINT AS readings, count(DISTINCT msg_value)::BIGINT AS distinct_messages,
           max(event_time) AS last_seen
    FROM classified GROUP BY location
)
SELECT s.location, coalesce(p.readings, 0)::BIGINT AS readings,
       coalesce(p.distinct_messages, 0)::BIGINT AS distinct_messages, p.last_seen
FROM sites s LEFT JOIN per p ON s.location = p.location"""

STALE_LOCATIONS_SQL = f"""WITH {DECODED_MESSAGES},
timed AS (SELECT * FROM classified WHERE event_time IS NOT NULL),
last AS (SELECT location, max(event_time) AS last_seen FROM timed GROUP BY location),
newest AS (SELECT max(event_time) AS t FROM timed)
SELECT location, last_seen, CAST(floor(epoch_us(t - last_seen) / 1e6) AS BIGINT) AS age_seconds
FROM last, newest WHERE epoch_us(t - last_seen) > 3600000000::BIGINT"""

_TRIAGE = """
triaged AS (
    SELECT location, sweep_ts, status, body,
        try(json_type(body)) AS body_type,
        try(json_type(body, '$.flowSegmentData')) AS seg_type,
        try(json_type(body, '$.flowSegmentData.currentSpeed')) AS cur_type,
        try(json_type(body, '$.flowSegmentData.freeFlowSpeed')) AS ff_type,
        try(json_type(body, '$.flowSegmentData.confidence')) AS conf_type
    FROM flow_responses
),
reasoned AS (
    SELECT *,
        CASE WHEN status IS NULL THEN 'other'
             WHEN status >= 400 THEN 'http_error'
             WHEN body IS NULL OR NOT coalesce(try(json_valid(body)), false) OR body_type IS DISTINCT FROM 'OBJECT' THEN 'other'
             WHEN seg_type IS NULL THEN 'missing_key'
             WHEN seg_type <> 'OBJECT' THEN 'other'
             WHEN cur_type IS NULL OR ff_type IS NULL THEN 'missing_key'
             WHEN cur_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR ff_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'other'
        END AS reason
    FROM triaged
)"""

RESPONSE_REJECTS_SQL = f"""WITH {_TRIAGE}
SELECT location, sweep_ts, status, reason FROM reasoned WHERE reason IS NOT NULL"""

RESPONSE_INGEST_SQL = f"""WITH {_TRIAGE},
speeds AS (
    SELECT location, sweep_ts,
        CAST(body ->> '$.flowSegmentData.currentSpeed' AS DOUBLE) AS cur,
        CAST(body ->> '$.flowSegmentData.freeFlowSpeed' AS DOUBLE) AS ff,
        CASE WHEN conf_type IS NULL THEN 1.0::DOUBLE
             WHEN conf_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(body ->> '$.flowSegmentData.confidence' AS DOUBLE)
        END AS confidence
    FROM reasoned WHERE reason IS NULL
),
derived AS (
    SELECT *, greatest(0.0::DOUBLE, least(1.0::DOUBLE, CASE WHEN ff > 0 THEN cur / ff ELSE 1.0::DOUBLE END)) AS r
    FROM speeds
)
SELECT location,
    CAST(trunc(50.0::DOUBLE + (1.0::DOUBLE - r) * 450.0::DOUBLE) AS INTEGER) AS vehicles,
    CASE WHEN cur < 12 OR r < 0.6 THEN 'HIGH' WHEN cur < 20 OR r < 0.8 THEN 'MEDIUM' ELSE 'LOW' END AS congestion_level,
    cur AS current_speed, ff AS freeflow_speed,
    CAST(printf('%.3f', r) AS DOUBLE) AS ratio,
    confidence,
    regexp_replace(strftime(sweep_ts, '%Y-%m-%dT%H:%M:%S.%f'), '\\.000000$', '') AS timestamp
FROM derived"""

SWEEP_COMPLETENESS_SQL = f"""WITH {_TRIAGE}
SELECT sweep_ts, count(*)::BIGINT AS responses, count(DISTINCT location)::BIGINT AS sites,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected,
       count(DISTINCT location) FILTER (WHERE reason IS NULL)::BIGINT AS accepted_sites
FROM reasoned GROUP BY sweep_ts"""

RESPONSE_ERROR_RATES_SQL = f"""WITH {_TRIAGE},
days AS (SELECT CAST(sweep_ts AS DATE) AS day, count(*) AS n FROM reasoned GROUP BY 1)
SELECT CAST(r.sweep_ts AS DATE) AS day, reason, count(*)::BIGINT AS failures,
       count(DISTINCT location)::BIGINT AS sites, count(*) / any_value(d.n) AS share
FROM reasoned r JOIN days d ON CAST(r.sweep_ts AS DATE) = d.day
WHERE reason IS NOT NULL GROUP BY 1, 2"""

SITE_OUTAGES_SQL = f"""WITH {_TRIAGE},
ok AS (SELECT DISTINCT location, sweep_ts FROM reasoned WHERE reason IS NULL),
pairs AS (
    SELECT location, sweep_ts AS gap_start,
           lead(sweep_ts) OVER (PARTITION BY location ORDER BY sweep_ts) AS gap_end
    FROM ok
),
gaps AS (
    SELECT * FROM pairs WHERE gap_end IS NOT NULL AND epoch_us(gap_end - gap_start) > 3600000000::BIGINT
)
SELECT g.location, g.gap_start, g.gap_end,
       CAST(floor(epoch_us(g.gap_end - g.gap_start) / 1e6) AS BIGINT) AS gap_seconds,
       (SELECT count(*) FROM reasoned r WHERE r.reason IS NOT NULL AND r.location = g.location
          AND r.sweep_ts > g.gap_start AND r.sweep_ts < g.gap_end)::BIGINT AS failed
FROM gaps g"""

DUCKDB_SQL = {
    "invalid_messages": INVALID_MESSAGES_SQL,
    "latest_snapshot": LATEST_SNAPSHOT_SQL,
    "snapshot_as_of": SNAPSHOT_AS_OF_SQL,
    "dedup_messages": DEDUP_MESSAGES_SQL,
    "level_disagreement": LEVEL_DISAGREEMENT_SQL,
    "late_messages": LATE_MESSAGES_SQL,
    "ratio_histogram": RATIO_HISTOGRAM_SQL,
    "freeflow_changes": FREEFLOW_CHANGES_SQL,
    "worst_locations_top10": WORST_LOCATIONS_TOP10_SQL,
    "daily_top_congested": DAILY_TOP_CONGESTED_SQL,
    "site_coordinates": SITE_COORDINATES_SQL,
    "site_coverage": SITE_COVERAGE_SQL,
    "stale_locations": STALE_LOCATIONS_SQL,
}
