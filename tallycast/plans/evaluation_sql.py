"""DuckDB reference queries for the jobs in ``evaluation``."""

from tallycast.plans.inputs_sql import (
    WITH_FORECASTS,
    WITH_FORECASTS_AHEAD,
    WITH_FRAMES,
    scoring_ctes,
)

_ERROR_METRICS = """count(*) AS outcomes, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse"""

FORECAST_ACCURACY = f"""{WITH_FORECASTS}
SELECT sensor, {_ERROR_METRICS}, avg(abs(error) / observed) FILTER (observed > 0) AS mape
FROM outcomes GROUP BY sensor"""

CALIBRATION_EFFECT = f"""{WITH_FORECASTS}
SELECT branch, count(*) AS outcomes,
    avg(raw - observed) AS raw_bias, avg(abs(raw - observed)) AS raw_mae,
    avg(error) AS bias, avg(abs(error)) AS mae
FROM outcomes GROUP BY branch"""

FIT_CALIBRATION = f"""{WITH_FORECASTS},
sided AS (
    SELECT *, if(raw < 82, 'low', 'high') AS side, raw - if(raw < 82, 82, 100) AS distance
    FROM outcomes WHERE branch <> 'middle'),
gains AS (
    SELECT side, sum(distance * (observed - raw)) / sum(distance * distance) AS gain
    FROM sided GROUP BY side)
SELECT side, count(*) AS outcomes, gain,
    sqrt(avg(pow(raw + gain * distance - observed, 2))) AS rmse,
    sqrt(avg(error * error)) AS current_rmse
FROM sided JOIN gains USING (side) GROUP BY side, gain"""

_COMPARISON_INPUTS = """
SELECT model_name, layout, observed, if(layout = 'sequence', flows, flows[12:]) AS inputs
FROM (
    SELECT *, unnest((SELECT list(DISTINCT model_name) FROM model_weights)) AS model_name
    FROM (SELECT flows, observed, unnest(['sequence', 'independent']) AS layout FROM outcomes))"""

MODEL_COMPARISON = f"""{WITH_FORECASTS}, {scoring_ctes("trials", _COMPARISON_INPUTS)}
SELECT model_name, layout, {_ERROR_METRICS}
FROM (SELECT *, forecast - observed AS error FROM trials) GROUP BY model_name, layout"""

FORECAST_HORIZON_ACCURACY = f"""{WITH_FORECASTS_AHEAD}
SELECT step, {_ERROR_METRICS}, avg(abs(error) / flow) FILTER (flow > 0) AS mape
FROM (
    SELECT step, flow, forecast - flow AS error
    FROM ahead JOIN valid_frames f USING (partition_id, frame_no) JOIN good_readings r
        ON f.sensor = r.sensor AND epoch(slot_end) = (floor(frame_time / 300) + step) * 300)
GROUP BY step"""

ABSOLUTE_ERRORS_BY_HOUR = f"""{WITH_FORECASTS}
SELECT hour(slot_end)::INT AS hour_of_day, abs(error) AS abs_error FROM outcomes"""

FORECAST_ANOMALIES = f"""{WITH_FORECASTS}
SELECT partition_id, frame_no, sensor, slot_end, observed, forecast,
    (error - avg(error) OVER history) / greatest(stddev_samp(error) OVER history, 1) AS score
FROM outcomes
WINDOW history AS (
    PARTITION BY sensor ORDER BY slot_end
    RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY count(*) OVER history >= 12 AND abs(score) > 3"""

FORECAST_INTERVALS = f"""{WITH_FORECASTS},
bands AS (
    SELECT branch, list_sort(list(error))[(count(*) + 19) // 20] AS small_error,
        list_sort(list(error))[(19 * count(*) + 19) // 20] AS large_error
    FROM outcomes WHERE slot_end < '2024-03-06' GROUP BY branch)
SELECT partition_id, frame_no, branch, observed, forecast,
    forecast - large_error AS band_low, forecast - small_error AS band_high
FROM outcomes LEFT JOIN bands USING (branch) WHERE slot_end >= '2024-03-06'"""

FORECAST_SENDER_PARITY = f"""{WITH_FORECASTS}
SELECT sensor, count(*) AS frames, count(*) FILTER (abs(forecast - slot13) <= 10) AS close_frames,
    median(forecast - slot13) AS median_gap
FROM forecasts WHERE sensor IS NOT NULL AND slot13 <> 0 GROUP BY sensor"""

FLOW_RANGE_DRIFT = f"""{WITH_FRAMES},
days AS (
    SELECT sensor, logged_at::DATE AS log_date, count(*) AS frames,
        count(*) FILTER (list_min(flows) < 0 OR list_max(flows) > 197) AS out_of_range,
        median(flows[12]) AS median_flow
    FROM valid_frames WHERE sensor IS NOT NULL GROUP BY 1, 2)
SELECT today.*, today.median_flow - yesterday.median_flow AS median_shift
FROM days today LEFT JOIN days yesterday
    ON today.sensor = yesterday.sensor AND today.log_date = yesterday.log_date + 1"""
