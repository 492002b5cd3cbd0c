"""Tests for rerunning a job into the same output directory, with and without new input rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallycast.config import ConfigError
from tallycast.plans.catalog import PLANS
from tallycast.sources.tables import SCHEMAS, table_path
from tests.compare import assert_same_rows

# The column that increases as rows are appended to each table.
INCREMENTAL_COLUMNS = {
    "flow_records": "record_offset",
    "queue_messages": "message_id",
    "sensor_readings": "reported_at",
}
RESUMABLE_PLANS = [
    "topic_source",
    "sensor_silences_stream",
    "queue_source",
    "word_count_stream",
    "word_count_once_stream",
    "forecast_messages",
    "traffic_forecast_stream",
    "readings_to_messages",
    "readings_upsert",
]


def write_archive(target_dir, source_dir, select_rows=lambda rows, column: rows):
    """Overwrite the archive with the source tables, applying `select_rows` to incremental ones."""
    Path(target_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        rows = pq.read_table(table_path(source_dir, name))
        selected_rows = (
            select_rows(rows, INCREMENTAL_COLUMNS[name])
            if name in INCREMENTAL_COLUMNS
            else rows
        )
        pq.write_table(selected_rows, table_path(target_dir, name))


def first_half(rows, column):
    return rows.sort_by(column)[: len(rows) // 2]


@pytest.fixture(scope="module")
def reruns(spark, sample_dir, tmp_path_factory):
    def run_scenario(name, folder):
        def run_plan():
            return PLANS[name](
                spark, f"{folder}/archive", out_dir=f"{folder}/out"
            ).toArrow()

        write_archive(f"{folder}/archive", sample_dir, first_half)
        partial = run_plan()
        write_archive(f"{folder}/archive", sample_dir)
        return (
            partial,
            run_plan(),
            run_plan(),
            PLANS[name](spark, sample_dir).toArrow(),
            folder,
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_scenario, name, tmp_path_factory.mktemp(name))
            for name in RESUMABLE_PLANS
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", RESUMABLE_PLANS)
def test_rerun_ingests_new_rows_and_is_idempotent(reruns, name):
    partial, incremental, repeated, full_load, _ = reruns[name].result()
    assert partial != incremental
    assert_same_rows(incremental, full_load)
    assert_same_rows(repeated, full_load)


def test_reruns_publish_each_forecast_once(spark, reruns):
    *_, full_load, folder = reruns["forecast_messages"].result()
    assert spark.read.parquet(f"{folder}/out", recursiveFileLookup=True).count() == len(
        full_load
    )


@pytest.mark.parametrize(
    "name", ["frames_stream", "traffic_forecast_single_buffer", "forecast_messages"]
)
def test_rejects_new_records_before_processed_offsets(spark, sample_dir, folder, name):
    write_archive(
        f"{folder}/archive", sample_dir, lambda rows, column: rows.sort_by(column)[9:]
    )
    PLANS[name](spark, f"{folder}/archive", out_dir=f"{folder}/out")
    write_archive(f"{folder}/archive", sample_dir)
    with pytest.raises(ConfigError, match="use a new"):
        PLANS[name](spark, f"{folder}/archive", out_dir=f"{folder}/out")


@pytest.mark.parametrize("new_name", ["first.parquet", "compacted.parquet"])
def test_file_stream_ingests_new_files_and_rejects_rewritten_files(
    spark, sample_dir, tmp_path, new_name
):
    def run_and_get_total():
        plan = PLANS["frequent_words_approx_stream"]
        return plan(spark, str(tmp_path), out_dir=f"{tmp_path}/out").first().total

    table_dir = Path(table_path(tmp_path, "queue_messages"))
    table_dir.mkdir()
    rows = pq.read_table(table_path(sample_dir, "queue_messages"))
    rows = rows.filter(pc.field("received_at") > datetime(2024, 3, 6))
    pq.write_table(rows, table_dir / "first.parquet")
    single_file_total = run_and_get_total()
    pq.write_table(rows, table_dir / "second.parquet")
    assert run_and_get_total() == 2 * single_file_total
    pq.write_table(pa.concat_tables([rows, rows]), table_dir / "first.parquet")
    (table_dir / "first.parquet").rename(table_dir / new_name)
    with pytest.raises(ConfigError, match="was rewritten"):
        run_and_get_total()
