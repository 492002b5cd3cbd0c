"""DuckDB SQL for the expected results of the jobs in ``frames``."""

from tallycast.plans.inputs_sql import WITH_FRAMES, framing_sql

FRAMES_TABLE = f"""{WITH_FRAMES}
SELECT partition_id, frame_no, record_offset, sensor, logged_at, flows, slot13, frame_time, valid
FROM frames"""

FRAMES_STREAM = FRAMES_TABLE

FRAME_FIELDS = f"""{WITH_FRAMES}
SELECT partition_id, frame_no, flows, slot13, frame_time FROM valid_frames"""

FRAMES_PER_SENSOR_STREAM = f"""{WITH_FRAMES}
SELECT partition_id, record_offset, pos, sensor, frame_no, flows, slot13, frame_time, valid
FROM ({framing_sql("numbers", "partition_id, sensor")})"""

FRAMES_PENDING = f"""{WITH_FRAMES}
SELECT partition_id, last_offset, coalesce(len(stream), 0) // 14 AS frames_done,
    coalesce(stream[frames_done * 14 + 1:], []) AS pending
FROM (SELECT partition_id, max(record_offset) AS last_offset FROM records GROUP BY ALL)
LEFT JOIN (
    SELECT partition_id, list(number ORDER BY record_offset, pos) AS stream
    FROM numbers GROUP BY ALL) USING (partition_id)"""

FRAMES_ALIGNED = f"""{WITH_FRAMES},
accepted AS (
    FROM numbers WINDOW record AS (PARTITION BY partition_id, record_offset)
    QUALIFY count(*) OVER record % 14 = 0 AND bool_and(finite) OVER record)
SELECT partition_id, record_offset, frame_no::INT AS frame_index, sensor, flows, slot13, frame_time
FROM ({framing_sql("accepted", "partition_id, record_offset")})"""

FRAMES_RESYNCED = f"""{WITH_FRAMES},
marked AS (
    SELECT *, finite AND number >= 1e9 AS mark,
        sum(mark::INT) OVER (PARTITION BY partition_id ORDER BY record_offset, pos) - mark::INT
            AS run_no
    FROM numbers),
accepted AS (
    FROM marked WINDOW run AS (PARTITION BY partition_id, run_no)
    QUALIFY count(*) OVER run = 14 AND bool_and(finite) OVER run AND bool_or(mark) OVER run)
SELECT partition_id, record_offset, pos, sensor, flows, slot13, frame_time
FROM ({framing_sql("accepted", "partition_id, run_no")})"""

FRAME_MISALIGNMENT_SPANS = f"""{WITH_FRAMES},
counted AS (
    SELECT partition_id, record_offset, len(fields) AS size,
        sum(size) OVER (PARTITION BY partition_id ORDER BY record_offset) AS so_far,
        (so_far - size) % 14 <> 0 AS shifted
    FROM records WHERE size > 0),
grouped AS (
    SELECT *, count(*) FILTER (NOT shifted)
        OVER (PARTITION BY partition_id ORDER BY record_offset) AS span
    FROM counted)
SELECT partition_id, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    count(*) AS records, count(*) FILTER (size % 14 = 0) AS whole_records,
    max(so_far) % 14 = 0 AS healed
FROM grouped WHERE shifted GROUP BY partition_id, span HAVING whole_records > 0"""
