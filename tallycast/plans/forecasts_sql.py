"""DuckDB reference queries for the jobs in ``forecasts``."""

from tallycast.plans.inputs_sql import (
    WITH_FORECASTS,
    WITH_FORECASTS_AHEAD,
    WITH_FRAMES,
    calibrated,
    scoring_ctes,
)

_SCALED = (
    "list_transform(flows, lambda flow: flow * 0.005076142131979695::DOUBLE) AS scaled"
)

TRAFFIC_FORECAST = f"""{WITH_FORECASTS}
SELECT partition_id, frame_no, sensor, logged_at, frame_time, raw, forecast FROM forecasts"""

SCALE_FLOWS = (
    f"{WITH_FRAMES} SELECT partition_id, frame_no, {_SCALED} FROM valid_frames"
)

LSTM_SCORE = (
    f"{WITH_FORECASTS} SELECT partition_id, frame_no, last_output, raw FROM forecasts"
)

CALIBRATE_FORECAST = f"""{WITH_FORECASTS}
SELECT partition_id, frame_no, raw, branch, forecast FROM branched"""

_LATEST_FLOWS = """
SELECT partition_id, frame_no, model_name, flows[12:] AS inputs, forecast AS sequence_forecast
FROM forecasts"""

LSTM_SCORE_INDEPENDENT = f"""{WITH_FORECASTS}, {scoring_ctes("alone", _LATEST_FLOWS)}
SELECT partition_id, frame_no, raw, forecast, sequence_forecast FROM alone"""

FORECAST_CUSTOM_PREDICTOR = f"""{WITH_FRAMES}
SELECT partition_id, frame_no, {_SCALED}, scaled[12] / 0.005076142131979695::DOUBLE AS raw,
    {calibrated("raw")} AS forecast
FROM valid_frames"""

_FRAMES_WITH_MODELS = """
SELECT partition_id, frame_no, sensor, coalesce(model_name, 'live') AS model_name, flows AS inputs
FROM valid_frames
LEFT JOIN (FROM sensors SEMI JOIN model_weights USING (model_name)) USING (sensor)"""

FORECAST_MODEL_PER_SENSOR = f"""{WITH_FRAMES}, {scoring_ctes("chosen", _FRAMES_WITH_MODELS)}
SELECT partition_id, frame_no, sensor, model_name, forecast FROM chosen"""

FORECAST_MULTI_STEP = f"{WITH_FORECASTS_AHEAD} FROM ahead"


def _format_double_sql(number: str) -> str:
    digits = rf"trim(regexp_replace(abs({number})::VARCHAR, '\.|e.*', '', 'g'), '0')"
    mantissa = f"({digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0'))"
    return f"""CASE WHEN {number} = 0 OR abs({number}) >= 0.001 AND abs({number}) < 1e7
        THEN {number}::VARCHAR
        ELSE if({number} < 0, '-', '') || {mantissa} || 'E'
            || round(log10(abs({number})) - log10({mantissa}::DOUBLE))::INT END"""


# Omit the full message because a forecast's least significant digits differ between engines.
FORECAST_MESSAGE_PARTS = f"""{WITH_FORECASTS}
SELECT partition_id, frame_no, 'forecasts' AS topic,
    array_to_string(list_transform(flows, lambda flow: {_format_double_sql("flow")}), ';') AS flows_text,
    forecast, {_format_double_sql("frame_time")} AS time_text
FROM forecasts"""

FORECAST_REPORT = f"""{WITH_FORECASTS}
SELECT partition_id, frame_no, forecast AS predicted, flows[12] AS actual, frame_time AS time
FROM forecasts"""

ROAD_FORECAST_HOURLY = f"""{WITH_FORECASTS}
SELECT coalesce(road, 'unknown') AS road, date_trunc('hour', logged_at) AS hour_start,
    count(*) AS forecasts, count(DISTINCT sensor) AS sensor_count,
    count(*) FILTER (forecast > capacity) AS over_capacity,
    avg(forecast) AS mean_forecast, max(forecast) AS peak_forecast
FROM forecasts LEFT JOIN sensors USING (sensor) GROUP BY 1, 2"""
