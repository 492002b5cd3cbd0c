"""Jobs that split the flows topic into frames using each framing strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import alignment, frames
from tallycast.operators.records import RECORD, decode_payloads, deduplicate_records
from tallycast.plans import inputs
from tallycast.plans.inputs import FRAME_KEY
from tallycast.streaming.framing import FramingJob, open_positions_table
from tallycast.workspace import output_folder, store, write_with_quarantine

_CONTENT = ("flows", "slot13", "frame_time")
_FULL_FRAME = (*FRAME_KEY, "record_offset", "sensor", "logged_at", *_CONTENT, "valid")


def frames_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each partition's values into 14-field frames, ignoring record boundaries.

    These frames are the input to all forecasts. Each frame takes its offset, sensor and log
    timestamp from the record that completed it, and is ``valid`` if all its values are finite.
    """
    return inputs.read_complete_frames(spark, data_dir, "sensor", "logged_at").select(
        *_FULL_FRAME
    )


def frame_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows, sensor estimate and timestamp of each valid frame."""
    return inputs.valid_frames(spark, data_dir).select(*FRAME_KEY, *_CONTENT)


def frames_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Assemble frames per partition in a streaming job. The output matches ``frames_table``."""
    return _run_framing_job(spark, data_dir, out_dir, "partition").select(*_FULL_FRAME)


def frames_per_sensor_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Assemble frames per sensor in a streaming job.

    When sensors share a partition and split frames across records, framing by partition interleaves
    their values. Buffering per sensor limits misalignment to the sensor that caused it.
    """
    sensor_frames = _run_framing_job(spark, data_dir, out_dir, "sensor")
    return sensor_frames.select(
        *RECORD, "pos", "sensor", "frame_no", *_CONTENT, "valid"
    )


def frames_pending(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Save each partition's final framing position, including any partial frame.

    Set a forecast job's ``start_from`` to the output folder to resume from these positions.
    """
    table = open_positions_table(spark, output_folder(spark, out_dir, "positions"))
    table.replace(frames.final_positions(inputs.flow_records(spark, data_dir)))
    return table.read()


def frames_aligned(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Extract frames only from records that consist of complete frames of finite values.

    This prevents a malformed record from misaligning others, but loses frames that span records.
    All other non-empty records are written to a quarantine table.
    """
    raw_records = inputs.read_raw_flow_records(spark, data_dir, "sensor")
    folder = output_folder(spark, out_dir, "aligned-frames")
    store(
        alignment.find_malformed_records(decode_payloads(raw_records)),
        f"{folder}/quarantine",
    )
    return alignment.extract_aligned_frames(deduplicate_records(raw_records))


def frames_resynced(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Realign frames by splitting on timestamp fields instead of counting fields.

    A timestamp is far larger than any flow, so it marks the end of a frame. Segments that do not
    consist of exactly 14 finite values are written to a quarantine table.
    """
    folder = output_folder(spark, out_dir, "resynced-frames")
    segments = alignment.split_at_timestamps(
        inputs.flow_records(spark, data_dir, "sensor")
    )
    valid_segments, _ = write_with_quarantine(
        segments, f"{folder}/runs", segments.reason.isNotNull()
    )
    return alignment.recover_frames(valid_segments)


def frame_misalignment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges in which records start mid-frame.

    Forecasts in these ranges are based on misaligned fields and are unreliable.
    """
    return alignment.find_misaligned_spans(inputs.flow_records(spark, data_dir))


def _run_framing_job(
    spark: SparkSession, data_dir: str, out_dir: str | None, buffer: str
) -> DataFrame:
    job = FramingJob(
        spark, output_folder(spark, out_dir, "frames"), frames.BUFFERINGS[buffer]
    )
    return job.run_replay(inputs.replay_flows(spark, data_dir, out_dir))
