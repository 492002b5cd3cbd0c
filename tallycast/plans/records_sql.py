"""DuckDB SQL for the expected results of the jobs in ``records``."""

from tallycast.plans.inputs_sql import WITH_FRAMES

TOPIC_SOURCE = f"""{WITH_FRAMES}
SELECT partition_id, record_offset, logged_at, sensor, message FROM records"""

PAYLOAD_TEXT = f"{WITH_FRAMES} SELECT partition_id, record_offset, message FROM records"

FIELD_TOKENS = f"""{WITH_FRAMES}
SELECT partition_id, record_offset, (generate_subscripts(parts, 1) - 1)::INT AS pos,
    unnest(parts) AS field
FROM (SELECT *, string_split(message, ';') AS parts FROM records)"""

NONEMPTY_FIELDS = (
    f"{WITH_FRAMES} SELECT partition_id, record_offset, pos, field FROM fields"
)

NUMBERS_LENIENT = f"""{WITH_FRAMES}
SELECT partition_id, record_offset, pos, field, number FROM numbers"""

NUMBERS_STRICT = f"""{WITH_FRAMES}
SELECT partition_id, record_offset, pos, batch_start, number FROM strict_numbers"""

FLOW_RECORD_QUARANTINE = f"""{WITH_FRAMES},
bad AS (
    SELECT partition_id, record_offset, count(*) AS bad_count, min(pos) AS first_bad_pos,
        if(bool_or(number IS NULL), 'not_a_number', 'not_finite') AS problem
    FROM numbers WHERE NOT finite GROUP BY ALL)
SELECT partition_id, record_offset, sensor,
    CASE WHEN payload IS NULL THEN 'null_payload' WHEN len(fields) = 0 THEN 'no_fields'
        ELSE problem END AS reason,
    len(fields)::INT AS field_count, coalesce(bad_count, 0)::INT AS bad_count, first_bad_pos
FROM records LEFT JOIN bad USING (partition_id, record_offset) WHERE reason IS NOT NULL"""

TOPIC_OFFSET_AUDIT = """
WITH records AS (
    SELECT *, lag(record_offset) OVER log AS previous_offset, lag(payload) OVER log AS previous
    FROM (SELECT *, count(*) AS copies FROM flow_records GROUP BY ALL)
    WINDOW log AS (PARTITION BY topic, partition_id ORDER BY record_offset))
SELECT topic, partition_id, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    count(*) AS records, sum(copies - 1)::BIGINT AS replayed,
    last_offset - first_offset + 1 - count(*) AS missing_offsets,
    count(*) FILTER (record_offset - previous_offset > 1) AS gaps,
    count(*) FILTER (payload = previous AND octet_length(payload) > 0) AS resent
FROM records GROUP BY topic, partition_id"""

BATCH_LOAD_PROFILE = f"""{WITH_FRAMES},
spoiled AS (
    SELECT DISTINCT partition_id, record_offset, true AS bad FROM numbers WHERE number IS NULL),
loads AS (
    SELECT batch_seconds, floor(epoch(logged_at) / batch_seconds) AS batch, partition_id,
        count(*) AS records, sum(len(fields)) AS field_count, count(bad) AS bad
    FROM (
        SELECT *, unnest([1, 5, 30, 300]) AS batch_seconds
        FROM records LEFT JOIN spoiled USING (partition_id, record_offset))
    GROUP BY 1, 2, 3),
batches AS (
    SELECT batch_seconds, sum(records) AS size, sum(field_count) AS all_fields,
        max(field_count) AS partition_fields, sum(bad) > 0 AS failed
    FROM loads GROUP BY batch_seconds, batch)
SELECT batch_seconds, count(*) AS batches, max(size)::BIGINT AS max_records,
    max(all_fields)::BIGINT AS max_fields, max(partition_fields)::BIGINT AS max_partition_fields,
    count(*) FILTER (failed) AS failed_batches, sum(if(failed, size, 0))::BIGINT AS lost_records
FROM batches GROUP BY batch_seconds"""

SENSOR_SILENCES_STREAM = """
WITH heard AS (SELECT DISTINCT sensor, logged_at FROM flow_records WHERE topic = 'flows')
SELECT sensor, logged_at AS last_heard,
    lead(logged_at) OVER (PARTITION BY sensor ORDER BY logged_at) AS heard_again
FROM heard WHERE sensor IS NOT NULL
QUALIFY coalesce(heard_again, (SELECT max(logged_at) FROM heard))
    > logged_at + INTERVAL 900 SECOND"""
