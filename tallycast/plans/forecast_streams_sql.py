"""DuckDB reference queries for the final output of the jobs in ``forecast_streams``."""

from tallycast.plans.inputs_sql import (
    SCALE,
    WITH_FORECASTS,
    WITH_FRAMES,
    calibrated,
    framing_sql,
    scoring_ctes,
    reading_windows_sql,
)


def _live_forecasts_sql(frames_sql: str) -> str:
    valid_frames_sql = f"SELECT *, 'live' AS model_name, flows AS inputs FROM ({frames_sql}) WHERE valid"
    return scoring_ctes("forecasts", valid_frames_sql)


TRAFFIC_FORECAST_STREAM_RESTART = f"""{WITH_FORECASTS}
SELECT partition_id, frame_no, flows, forecast, frame_time FROM forecasts"""

_SINGLE_BUFFER_FRAMES = framing_sql(
    "strict_numbers", "true", "batch_start, partition_id, record_offset, pos"
)

TRAFFIC_FORECAST_SINGLE_BUFFER = f"""{WITH_FRAMES}, {_live_forecasts_sql(_SINGLE_BUFFER_FRAMES)}
SELECT frame_no, batch_start, flows, forecast, frame_time FROM forecasts"""

TRAFFIC_FORECAST_STREAM_LATEST = f"""{WITH_FRAMES},
starts AS (
    SELECT partition_id, min(record_offset) AS start FROM records
    WHERE logged_at >= '2024-03-04 08:00:00' GROUP BY partition_id),
consumed AS (FROM numbers JOIN starts USING (partition_id) WHERE record_offset >= start),
{_live_forecasts_sql(framing_sql("consumed", "partition_id"))}
SELECT partition_id, frame_no, record_offset, frame_time, forecast FROM forecasts"""

_FRAMES_BY_ROLLOUT = """
SELECT *, if(logged_at < '2024-03-05 12:00:00', 'live', 'deep') AS model_name, flows AS inputs
FROM valid_frames"""

FORECAST_MODEL_SWAP_STREAM = f"""{WITH_FRAMES}, {scoring_ctes("forecasts", _FRAMES_BY_ROLLOUT)}
SELECT partition_id, frame_no, model_name, forecast FROM forecasts"""

TRAFFIC_FORECAST_HANDOVER = f"""{WITH_FORECASTS},
starts AS (
    SELECT partition_id, min(record_offset) AS start FROM records
    WHERE logged_at >= '2024-03-06' GROUP BY partition_id)
SELECT partition_id, frame_no, frame_time, forecast,
    if(record_offset >= start, 'stream', 'backfill') AS made_by
FROM forecasts LEFT JOIN starts USING (partition_id)"""

LATEST_FORECAST_UPSERT = f"""{WITH_FORECASTS}
SELECT sensor, partition_id, frame_no, frame_time, forecast FROM forecasts WHERE sensor IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor ORDER BY frame_time DESC, partition_id DESC, frame_no DESC) = 1"""

CONGESTION_EPISODES_STREAM = f"""{WITH_FORECASTS},
congested AS (
    SELECT sensor, frame_time, forecast,
        frame_time - lag(frame_time) OVER (PARTITION BY sensor ORDER BY frame_time) AS pause
    FROM forecasts JOIN sensors USING (sensor) WHERE forecast > capacity),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > 600) OVER (PARTITION BY sensor ORDER BY frame_time) AS episode
    FROM congested)
SELECT sensor, min(frame_time) AS first_time, max(frame_time) AS last_time,
    count(*) AS forecasts, max(forecast) AS peak
FROM numbered GROUP BY sensor, episode"""

FORECAST_OUTCOMES_STREAM = f"""{WITH_FORECASTS}
SELECT partition_id, frame_no, sensor, slot_end, forecast, observed, error FROM outcomes"""

_CUSTOM_NETWORK_INPUTS = (
    "SELECT *, 'live' AS model_name, flows AS inputs FROM valid_frames"
)

FORECAST_OWN_NETWORK_STREAM = f"""{WITH_FRAMES},
last_layer AS (SELECT max(depth) AS depth FROM layers WHERE model_name = 'live'),
own_layers AS (
    FROM layers UNION ALL
    SELECT 'live', 'dense', activation, depth + step, kernel::DOUBLE[], NULL, bias::DOUBLE[]
    FROM last_layer, (VALUES (1, 'relu', [1, -1], [-0.5, 0.4]), (2, 'tanh', [0.4, -0.25], [0.05]),
        (3, 'linear', [8], [0.06])) added(step, activation, kernel, bias)),
{scoring_ctes("forecasts", _CUSTOM_NETWORK_INPUTS, "own_layers", "0.005::DOUBLE")}
SELECT partition_id, frame_no, frame_time, raw AS forecast FROM forecasts"""

FORECAST_ANY_LAG_STREAM = f"""{WITH_FRAMES}
SELECT sensor, epoch_us(slot_end) / 1e6 AS frame_time, flows::DOUBLE[] AS flows,
    list_reduce(list_transform(flows, lambda flow: flow * {SCALE}),
        lambda earlier, newer: (earlier + newer) / 2) / {SCALE} AS raw,
    {calibrated("raw")} AS forecast
FROM ({reading_windows_sql(24)})"""
