import random

import pytest

from tallycast.config import ConfigError
from tallycast.operators import alignment, frames, records
from tallycast.streaming.framing import FramingJob, open_positions_table
from tests.rows import numbers, make_flow_records, collect_sorted_tuples

CONTENT_COLUMNS = ("flows", "slot13", "frame_time")


def create_distinct_records(spark, *partitions):
    rows = [
        (partition, offset, offset, None, payload)
        for partition, payloads in enumerate(partitions)
        for offset, payload in enumerate(payloads)
    ]
    return records.deduplicate_records(make_flow_records(spark, rows))


def test_framing_ignores_record_boundaries(spark):
    input_df = create_distinct_records(
        spark,
        [numbers(1, 28)],
        [numbers(1, 5), None, ";", numbers(6, 14), ""],
        [numbers(1, 13), numbers(101, 114)],
        ["1;NA;3"],
        [None],
        [*map(str, range(27)), ";"],
    )
    frames_df = frames.cut(input_df)
    flows = list(range(1, 13))
    assert collect_sorted_tuples(
        frames.complete_frames(frames_df),
        "partition_id",
        "record_offset",
        *CONTENT_COLUMNS,
    ) == [
        (0, 0, flows, 13, 14),
        (0, 0, list(range(15, 27)), 27, 28),
        (1, 3, flows, 13, 14),
        (2, 1, flows, 13, 101),
        (5, 13, list(range(12)), 12, 13),
    ]
    assert collect_sorted_tuples(frames.final_positions(input_df)) == [
        (0, 0, 2, []),
        (1, 4, 1, []),
        (2, 1, 1, list(range(102, 115))),
        (3, 0, 0, [1, None, 3]),
        (4, 0, 0, []),
        (5, 27, 1, list(range(14, 27))),
    ]
    assert collect_sorted_tuples(frames.get_buffer_positions(frames_df)) == [
        (0, 0, 2, []),
        (1, 3, 1, []),
        (2, 1, 1, list(range(102, 115))),
        (3, 0, 0, [1, None, 3]),
        (5, 26, 1, list(range(14, 27))),
    ]


def test_framing_handles_many_empty_records_within_one_frame(spark):
    payload_expr = f"if(id IN (0, 299999), binary('{numbers(1, 7)}'), NULL) AS payload"
    input_df = spark.range(300_000).selectExpr(
        "0L AS partition_id", "id AS record_offset", payload_expr
    )
    frames_df = frames.cut(records.deduplicate_records(input_df))
    assert collect_sorted_tuples(frames_df, "record_offset", "frame_time") == [
        (299_999, 7)
    ]


@pytest.mark.parametrize("buffer", frames.BUFFERINGS)
def test_streaming_frames_match_reference_regardless_of_batch_boundaries(
    spark, folder, buffer
):
    rng = random.Random(buffer)
    rows = []
    for i in range(300):
        num_fields = rng.choice([0, 1, 5, 14, 40])
        fields = rng.choices([*map(str, range(90)), "x", "", "0.1"], k=num_fields)
        sensor = rng.choice(["a", "b", None])
        rows.append((rng.randrange(3), i * 500, i // 4, sensor, ";".join(fields)))

    expected, buffers = [], {}
    for partition, offset, _, sensor, payload in sorted(
        rows, key=lambda row: (row[2], *row[:2])
    ):
        key = {"partition": partition, "sensor": (partition, sensor), "single": None}[
            buffer
        ]
        values = buffers.setdefault(key, [])
        for pos, field in enumerate(filter(None, payload.split(";"))):
            values.append(None if field == "x" else float(field))
            if len(values) % 14 == 0:
                frame = (values[-14:-2], *values[-2:], None not in values[-14:])
                expected.append((offset, pos, len(values) // 14 - 1, *frame))

    for batch_id, batch_rows in enumerate([rows[:100] * 2, [], rows[100:120], rows]):
        batch_df = make_flow_records(spark, batch_rows)
        job = FramingJob(spark, folder, frames.BUFFERINGS[buffer])
        job.process(batch_df, batch_id)
        job.process(batch_df, batch_id)
    job.finish()
    columns = ("record_offset", "pos", "frame_no", *CONTENT_COLUMNS, "valid")
    assert collect_sorted_tuples(job.result(), *columns) == sorted(expected)
    assert collect_sorted_tuples(job.quarantine(), *columns) == sorted(
        row for row in expected if not row[-1]
    )


def test_stream_resumes_from_backfill_positions(spark, folder):
    with pytest.raises(ConfigError, match="no table of positions"):
        FramingJob(spark, f"{folder}/job", start_from=f"{folder}/backfill")

    rows = [
        (0, offset, 0, None, numbers(20 * offset + 1, 20 * offset + 20))
        for offset in range(3)
    ]
    backfill_df = frames.cut(
        records.deduplicate_records(make_flow_records(spark, rows[:1]))
    )
    open_positions_table(spark, f"{folder}/backfill").replace(
        frames.get_buffer_positions(backfill_df)
    )
    job = FramingJob(spark, f"{folder}/job", start_from=f"{folder}/backfill")
    job.process(make_flow_records(spark, rows[:2]), 0)
    job.process(make_flow_records(spark, rows), 1)
    assert collect_sorted_tuples(job.result(), "frame_no", "frame_time") == [
        (1, 28),
        (2, 42),
        (3, 56),
    ]


def test_aligned_records_are_framed_and_malformed_records_quarantined(spark):
    input_df = create_distinct_records(
        spark, [numbers(1, 13), numbers(1, 28), f"NaN;{numbers(2, 14)}", ";", None]
    )
    aligned_df = alignment.extract_aligned_frames(input_df)
    assert collect_sorted_tuples(
        aligned_df, "record_offset", "frame_index", "frame_time"
    ) == [(1, 0, 14), (1, 1, 28)]
    malformed_df = alignment.find_malformed_records(input_df)
    assert collect_sorted_tuples(malformed_df, "record_offset", "reason") == [
        (0, "partial_frame"),
        (2, "bad_number"),
    ]


def test_realignment_drops_only_malformed_frames(spark):
    payloads = [
        f"{numbers(1, 12)};2e9;{numbers(1, 6)}",
        f"{numbers(7, 13)};3e9",
        f"{numbers(1, 14)};4e9",
        f"Infinity;{numbers(2, 13)};5e9;1;2",
    ]
    segments_df = alignment.split_at_timestamps(
        create_distinct_records(spark, payloads)
    )
    assert collect_sorted_tuples(
        segments_df, "first_offset", "first_pos", "fields", "reason"
    ) == [
        (0, 0, 13, "too_short"),
        (0, 13, 14, None),
        (2, 0, 15, "too_long"),
        (3, 0, 14, "bad_number"),
        (3, 14, 2, "no_time_mark"),
    ]
    assert collect_sorted_tuples(
        alignment.recover_frames(segments_df), *CONTENT_COLUMNS
    ) == [(list(range(1, 13)), 13, 3e9)]


def test_failed_batch_reports_first_invalid_field(spark):
    input_df = records.with_batch_start(
        create_distinct_records(spark, ["1", "2", "NaN"], ["3", "4; ;NA"]), 1
    )
    failed_df = records.failed_batches(input_df)
    assert collect_sorted_tuples(failed_df, *records.RECORD, "pos", "field") == [
        (1, 1, 1, " ")
    ]
    assert collect_sorted_tuples(
        records.drop_failed_batches(input_df, failed_df), "message"
    ) == [("1",), ("3",), ("NaN",)]
    with pytest.raises(
        records.BadNumberError, match="field 1 at offset 1 of partition 1 is ' '"
    ):
        records.raise_on_failed_batch(failed_df)
    records.raise_on_failed_batch(failed_df.limit(0))
