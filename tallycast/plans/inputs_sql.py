"""DuckDB SQL for the derived tables shared by the jobs, written for clarity rather than scale."""

SCALE = "0.005076142131979695::DOUBLE"

# Regexes over hex-encoded UTF-8. The longest valid prefix of a truncated sequence is one match.
_UTF8_CONTINUATION = "(?:[89AB].)"
_UTF8_TWO_BYTE_PREFIX = "(?:C[2-9A-F]|D.)"
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION})"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION}|F48.)"
_UTF8_WELL_FORMED = f"(?:[0-7].)+|{_UTF8_TWO_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
_UTF8_SEQUENCE = f"{_UTF8_WELL_FORMED}|{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION}?|.."


def decode_utf8_sql(blob: str) -> str:
    """Build SQL to decode UTF-8 with U+FFFD for each malformed sequence (no DuckDB built-in)."""
    return f"""coalesce(try(decode({blob})), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex({blob}), '{_UTF8_SEQUENCE}'),
        lambda part: if(regexp_full_match(part, '{_UTF8_WELL_FORMED}'), part, 'EFBFBD')), ''))))"""


def calibrated(raw: str) -> str:
    adjusted = f"{raw} + ({raw} - 100) * 2.25"
    return f"""CASE WHEN {raw} < 82 THEN {raw} - (82 - {raw}) * 1.25 WHEN {raw} <= 100 THEN {raw}
        WHEN {adjusted} > 400 THEN {adjusted} - 20 ELSE {adjusted} END"""


def scoring_ctes(
    name: str, input_sql: str, layers_table: str = "layers", scale: str = SCALE
) -> str:
    """Build CTEs that score each row from its model_name and inputs. The final CTE is ``name``."""
    return f"""
{name}_rows AS MATERIALIZED ({input_sql}),
{name}_steps(model_name, inputs, depth, xs, hs, c) AS (
    SELECT DISTINCT model_name, inputs, 1,
        list_transform(inputs, lambda flow: [flow * {scale}]),
        []::DOUBLE[][], []::DOUBLE[]
    FROM {name}_rows
    UNION ALL (
        WITH summed AS (
            SELECT *, len(bias) // 4 AS width, len(hs) + 1 = len(xs) AS layer_done,
                list_transform(bias, lambda b, j: b
                    + list_sum(list_transform(
                        xs[len(hs) + 1], lambda x, k: x * kernel[(k - 1) * len(bias) + j]))
                    + coalesce(list_sum(list_transform(
                        hs[-1], lambda h, k: h * recurrent[(k - 1) * len(bias) + j])), 0)) AS z
            FROM {name}_steps JOIN {layers_table} USING (model_name, depth)),
        activated AS (
            SELECT *, list_transform(z, lambda v: CASE activation
                WHEN 'sigmoid' THEN 1 / (1 + exp(least(-v, 700)))
                WHEN 'relu' THEN greatest(v, 0) WHEN 'tanh' THEN tanh(v)
                WHEN 'hard_sigmoid' THEN least(greatest(0.2 * v + 0.5, 0), 1) ELSE v END) AS a
            FROM summed),
        remembered AS (
            SELECT *, list_transform(range(1, width + 1), lambda j:
                a[width + j] * coalesce(c[j], 0) + a[j] * tanh(z[2 * width + j])) AS cell
            FROM activated),
        stepped AS (
            SELECT *, list_append(hs, if(kind = 'dense', a,
                list_transform(cell, lambda v, j: a[3 * width + j] * tanh(v)))) AS outputs
            FROM remembered)
        SELECT model_name, inputs, depth + layer_done::INT, if(layer_done, outputs, xs),
            if(layer_done, [], outputs), if(layer_done, [], cell)
        FROM stepped)),
{name} AS MATERIALIZED (
    SELECT {name}_rows.*, xs[-1][1] AS last_output,
        last_output / {scale} AS raw, {calibrated("raw")} AS forecast
    FROM {name}_rows JOIN {name}_steps USING (model_name, inputs)
    ANTI JOIN {layers_table} USING (model_name, depth))"""


WITH_WORDS = f"""
WITH deliveries AS (SELECT * EXCLUDE (body), {decode_utf8_sql("body")} AS message FROM queue_messages),
word_lists AS (
    SELECT *, string_split(rtrim(message, ' '), ' ') AS words FROM deliveries
    WHERE message = '' OR rtrim(message, ' ') <> ''),
tokens AS (
    SELECT * EXCLUDE (message, words), (generate_subscripts(words, 1) - 1)::INT AS pos,
        unnest(words) AS word
    FROM word_lists),
post_tokens AS (FROM tokens WHERE topic = 'posts' AND channel = 'counter'),
post_counts AS (
    SELECT date_trunc('second', received_at) AS batch_start, word, count(*) AS n
    FROM post_tokens GROUP BY ALL)"""

_RECORDS = rf"""
records AS (
    SELECT *, {decode_utf8_sql("payload")} AS message, date_trunc('second', logged_at) AS batch_start,
        list_filter(string_split(coalesce(message, ''), ';'), lambda field: field <> '') AS fields
    FROM (SELECT DISTINCT * FROM flow_records WHERE topic = 'flows')),
fields AS (
    SELECT partition_id, record_offset, sensor, logged_at, batch_start,
        (generate_subscripts(fields, 1) - 1)::INT AS pos, unnest(fields) AS field
    FROM records),
numbers AS (
    SELECT *, try_cast(regexp_extract(field,
            '^[\x00- ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|-?Infinity)[\x00- ]*$', 1)
        AS DOUBLE) AS number,
        coalesce(isfinite(number), false) AS finite
    FROM fields),
strict_numbers AS (
    FROM numbers WHERE batch_start NOT IN (SELECT batch_start FROM numbers WHERE number IS NULL))"""


def framing_sql(
    numbers_table: str, partition_by: str, order_by: str = "record_offset, pos"
) -> str:
    """Build a query for every 14th number in each window partition and the frame it completes."""
    return f"""
    SELECT * EXCLUDE (place, frame), place // 14 - 1 AS frame_no,
        frame[1:12] AS flows, frame[13] AS slot13, frame[14] AS frame_time
    FROM (
        SELECT *, row_number() OVER recent AS place, list(number) OVER recent AS frame,
            bool_and(finite) OVER recent AS valid
        FROM {numbers_table} WINDOW recent AS (PARTITION BY {partition_by} ORDER BY {order_by} ROWS 13 PRECEDING))
    WHERE place % 14 = 0"""


def reading_windows_sql(window_size: int) -> str:
    """Build a query for the flows in each sliding window of good readings with no missing slots."""
    return f"""
    SELECT sensor, slot_end + to_minutes(5 * back) AS slot_end,
        list(flow ORDER BY back DESC) AS flows
    FROM (SELECT *, unnest(range({window_size})) AS back FROM good_readings)
    GROUP BY 1, 2 HAVING count(*) = {window_size}"""


WITH_FRAMES = f"""
WITH RECURSIVE {_RECORDS},
frames AS ({framing_sql("numbers", "partition_id")}),
valid_frames AS (FROM frames WHERE valid),
readings AS (
    SELECT sensor, slot_end, reading_id, flow, reported_at, coalesce(flow >= 0, false) AS good
    FROM sensor_readings
    QUALIFY row_number() OVER (
        PARTITION BY sensor, slot_end ORDER BY reported_at DESC, reading_id DESC) = 1),
good_readings AS (SELECT sensor, slot_end, flow FROM readings WHERE good),
layers AS (
    SELECT model_name, kind, activation,
        (rank() OVER (PARTITION BY model_name ORDER BY layer_no))::INT AS depth,
        any_value(weights) FILTER (tensor = 'kernel') AS kernel,
        any_value(weights) FILTER (tensor = 'recurrent') AS recurrent,
        any_value(weights) FILTER (tensor = 'bias') AS bias
    FROM model_weights GROUP BY model_name, layer_no, kind, activation)"""

WITH_FORECASTS = f"""{WITH_FRAMES},
{scoring_ctes("forecasts", "SELECT *, 'live' AS model_name, flows AS inputs FROM valid_frames")},
branched AS (
    SELECT *, CASE WHEN raw < 82 THEN 'low' WHEN raw <= 100 THEN 'middle'
        WHEN raw + (raw - 100) * 2.25 > 400 THEN 'top' ELSE 'high' END AS branch
    FROM forecasts),
outcomes AS (
    SELECT f.*, slot_end, flow AS observed, forecast - flow AS error
    FROM branched f JOIN good_readings r
        ON f.sensor = r.sensor AND epoch(slot_end) = (floor(frame_time / 300) + 1) * 300)"""


def _next_step_ctes(step: int) -> str:
    next_input_sql = f"""
    SELECT partition_id, frame_no, model_name, list_append(inputs[2:], forecast) AS inputs
    FROM step{step}"""
    return scoring_ctes(f"step{step + 1}", next_input_sql)


_LATER_STEPS = ", ".join(_next_step_ctes(step) for step in range(1, 6))
_ALL_STEPS = " UNION ALL ".join(
    f"SELECT partition_id, frame_no, {step} AS step, forecast FROM step{step}"
    for step in range(1, 7)
)

WITH_FORECASTS_AHEAD = f"""{WITH_FORECASTS},
step1 AS (FROM forecasts), {_LATER_STEPS}, ahead AS ({_ALL_STEPS})"""
