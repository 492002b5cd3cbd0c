"""Jobs that ingest, parse and validate topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.config import ConsumerSettings
from tallycast.operators import records
from tallycast.operators.records import RECORD
from tallycast.plans import inputs
from tallycast.sources.tables import micro_batch_bytes, read_table, table_path
from tallycast.sources.topic import open_topic
from tallycast.streaming.records import LandingJob, InactivityDetectionJob
from tallycast.workspace import output_folder, store, write_with_quarantine


def topic_source(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the flows topic into a landing table as text, with one row per partition and offset.

    The table outlives the topic's retention, and replayed records are deduplicated. The consumer
    stops when it has caught up, and a rerun resumes from its checkpoint.
    """
    consumer_settings = ConsumerSettings(
        address=table_path(data_dir, "flow_records"),
        topic=inputs.FLOWS_TOPIC,
        group_id="landing",
        reset="earliest",
        max_bytes_per_batch=micro_batch_bytes(spark),
    )
    job = LandingJob(spark, output_folder(spark, out_dir, "landed-records"))
    stream_df = open_topic(spark, consumer_settings, job.folder)
    inputs.run_on_files(
        job, data_dir, "flow_records", inputs.only_flows, bool(out_dir), stream_df
    )
    # Catching up can be slow, so run once more to pick up records that arrived in the meantime.
    return job.run_available(stream_df)


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record of the flows topic as text, replacing malformed bytes with U+FFFD."""
    return inputs.flow_records(spark, data_dir).select(*RECORD, "message")


def field_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode records into fields, keeping empty ones to help locate extra delimiters."""
    return records.all_fields(inputs.flow_records(spark, data_dir))


def nonempty_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode records into the non-empty fields that make up frames, as unparsed strings."""
    return records.explode_nonempty_fields(inputs.flow_records(spark, data_dir))


def numbers_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every non-empty field as a number.

    Unparseable fields are kept with a null ``number``, so that subsequent fields keep their
    positions.
    """
    return records.try_parse_numbers(inputs.flow_records(spark, data_dir))


def numbers_strict(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_at_failure: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse fields as numbers, dropping any one-second batch that has an unparseable field.

    This shows what remains when a parse error fails its whole batch. Failed batches are written to
    a table, and with ``stop_at_failure`` the job also raises an error for the first one.
    """
    raw_df = inputs.read_raw_flow_records(spark, data_dir, "logged_at")
    batched_df = records.with_batch_start(raw_df, inputs.BATCH_SECONDS)
    folder = output_folder(spark, out_dir, "strict-numbers")
    failed_batches_df = store(
        records.failed_batches(records.decode_payloads(batched_df)),
        f"{folder}/failed_batches",
    )
    if stop_at_failure:
        records.raise_on_failed_batch(failed_batches_df)
    valid_df = records.drop_failed_batches(
        records.deduplicate_records(batched_df), failed_batches_df
    )
    return records.try_parse_numbers(valid_df).select(
        *RECORD, "pos", "batch_start", "number"
    )


def flow_record_quarantine(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Split the topic's records into accepted and quarantine tables, and return the latter.

    A record is rejected if it has no payload, no fields, or a field that is not a finite number.
    Its raw payload is kept for debugging the producer.
    """
    folder = output_folder(spark, out_dir, "checked-records")
    raw_df = inputs.read_raw_flow_records(spark, data_dir, "logged_at", "sensor")
    validated_df = records.validate_records(raw_df.distinct())
    _, quarantined_df = write_with_quarantine(
        validated_df, f"{folder}/records", col("reason").isNotNull()
    )
    return quarantined_df.select(
        *RECORD, "sensor", "reason", "field_count", "bad_count", "first_bad_pos"
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the offsets of every topic partition for gaps and duplicates.

    ``replayed`` rows and ``missing_offsets`` indicate unclean consumer restarts. A payload that is
    ``resent`` at the next offset indicates a producer retry.
    """
    return records.audit_offsets(read_table(spark, data_dir, "flow_records"))


def batch_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the load for batch intervals of 1, 5, 30 and 300 seconds.

    Use this to choose a batch interval: longer intervals give fewer batches, but have higher peak
    load and lose more records when a parse error fails a batch.
    """
    return records.compute_load_profile(
        inputs.flow_records(spark, data_dir, "logged_at"), [1, 5, 30, 300]
    )


def sensor_silences_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Detect gaps of more than 15 minutes in each sensor's records.

    These periods have no forecasts. ``heard_again`` is null while a sensor is still inactive.
    """
    job = InactivityDetectionJob(spark, output_folder(spark, out_dir, "silences"))
    return inputs.run_on_files(
        job, data_dir, "flow_records", inputs.only_flows, bool(out_dir)
    )
