"""DuckDB SQL for the expected results of the jobs in ``readings``."""

from tallycast.plans.frames_sql import FRAMES_RESYNCED
from tallycast.plans.inputs_sql import WITH_FRAMES, scoring_ctes, reading_windows_sql

READINGS_UPSERT = f"{WITH_FRAMES} FROM readings"

READINGS_TO_MESSAGES = f"""{WITH_FRAMES}
SELECT sensor, slot_end,
    array_to_string(flows, ';') || ';0;' || floor(epoch(slot_end))::BIGINT AS message
FROM ({reading_windows_sql(12)})"""

_WINDOWS = f"SELECT *, 'live' AS model_name, flows::DOUBLE[] AS inputs FROM ({reading_windows_sql(12)})"

FORECAST_FROM_READINGS_STREAM = f"""{WITH_FRAMES}, {scoring_ctes("forecasts", _WINDOWS)}
SELECT sensor, slot_end, inputs AS flows, forecast FROM forecasts"""

STUCK_COUNTERS = f"""{WITH_FRAMES},
paused AS (
    SELECT sensor, flow, date_trunc('second', slot_end) AS slot,
        slot - lag(slot) OVER (PARTITION BY sensor, flow ORDER BY slot) AS pause
    FROM good_readings WHERE flow > 0),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE)
        OVER (PARTITION BY sensor, flow ORDER BY slot) AS run
    FROM paused)
SELECT sensor, min(slot) AS first_slot_end, max(slot) AS last_slot_end, flow, count(*) AS readings
FROM numbered GROUP BY sensor, flow, run HAVING count(*) >= 6"""

FIT_SCALE = f"""{WITH_FRAMES}
SELECT sensor, count(*) AS readings, max(flow) AS max_flow,
    count(*) FILTER (flow > 197) AS above_fixed, 1 / nullif(max(flow), 0) AS sensor_scale,
    1 / nullif((SELECT max(flow) FROM good_readings), 0) AS overall_scale
FROM good_readings GROUP BY sensor"""

TIME_OF_DAY_BASELINE = f"""{WITH_FRAMES},
means AS (
    SELECT *, slot_end < '2024-03-06' AS earlier,
        avg(flow) FILTER (earlier) OVER (PARTITION BY sensor, hour(slot_end)) AS hourly,
        avg(flow) FILTER (earlier) OVER (PARTITION BY sensor) AS overall
    FROM good_readings)
SELECT sensor, slot_end, flow AS observed, coalesce(hourly, overall) AS forecast,
    CASE WHEN hourly IS NOT NULL THEN 'hour' WHEN overall IS NOT NULL THEN 'sensor'
        ELSE 'none' END AS basis
FROM means WHERE NOT earlier"""

LEARNING_EXAMPLES = f"""{WITH_FRAMES}
SELECT sensor, slot_end, flows[13] AS observed, flows[1:12] AS flows,
    slot_end < '2024-03-06' AS for_training
FROM ({reading_windows_sql(13)})"""

READINGS_REPAIR = f"""{WITH_FRAMES},
stated AS (
    SELECT sensor, unnest(flows) AS flow, generate_subscripts(flows, 1) AS k, frame_time
    FROM ({FRAMES_RESYNCED})
    WHERE sensor IS NOT NULL AND frame_time % 300 = 0 AND frame_time < 253402300800),
voted AS (
    SELECT sensor, make_timestamp((frame_time::BIGINT - 300 * (12 - k)) * 1000000) AS slot_end,
        flow, count(*) AS votes
    FROM stated WHERE flow >= 0 GROUP BY ALL),
known AS (
    SELECT sensor, slot_end, flow::DOUBLE AS flow, 'archive' AS source FROM good_readings
    UNION ALL
    SELECT sensor, slot_end, first(flow ORDER BY votes DESC, flow), 'topic'
    FROM voted ANTI JOIN good_readings USING (sensor, slot_end) GROUP BY sensor, slot_end),
gaps AS (
    SELECT *, lead(flow) OVER later AS next_flow,
        epoch(lead(slot_end) OVER later - slot_end) / 300 AS slots
    FROM known WINDOW later AS (PARTITION BY sensor ORDER BY slot_end))
FROM known UNION ALL
SELECT sensor, slot_end + to_minutes(5 * step), flow + (next_flow - flow) * (step / slots),
    'interpolated'
FROM (SELECT *, unnest(range(1, slots::INT)) AS step FROM gaps WHERE slots IN (2, 3, 4))"""

_CLEAN_EXAMPLES = f"""
    SELECT *, 'live' AS model_name, flows[1:12]::DOUBLE[] AS inputs FROM ({reading_windows_sql(13)}) e
    WHERE slot_end >= '2024-03-05' AND NOT EXISTS (
        FROM stuck WHERE stuck.sensor = e.sensor
            AND list_contains(range(0, 3601, 300)::DOUBLE[], epoch(e.slot_end - stuck.slot_end)))"""

EXAMPLES_FOR_RELEASE = f"""{WITH_FRAMES},
stuck AS (
    SELECT sensor, slot_end FROM good_readings JOIN ({STUCK_COUNTERS}) USING (sensor, flow)
    WHERE date_trunc('second', slot_end) BETWEEN first_slot_end AND last_slot_end),
{scoring_ctes("forecasts", _CLEAN_EXAMPLES)}
SELECT sensor, slot_end, flows[13] AS observed,
    if(slot_end < '2024-03-06', 'trial', 'served') AS phase, forecast AS live_forecast,
    flows[12] AS newest
FROM forecasts"""
