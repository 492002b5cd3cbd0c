"""Test that splitting the same input into 8x as many micro-batches at most doubles a job's row I/O."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from threading import get_ident

import pytest
from pyspark.sql import DataFrameWriter

from tallycast.config import WordCountConfig
from tallycast.plans import inputs, word_streams
from tallycast.sinks.changes import MergeOnReadTable
from tallycast.sinks.tables import BatchLog, CopyOnWriteTable
from tallycast.streaming import apps, monitors, readings, records, word_stats
from tallycast.streaming.word_count import WordCountJob
from tests.rows import (
    START_SECONDS,
    deliveries,
    numbers,
    make_sensor_reports,
    make_flow_records,
)

# Number of timestamps in each job's input, spaced one minute or one slot apart.
NUM_TIMESTAMPS = 384
FEW, MANY = 2, 16


def posts(spark, moments):
    """Create a micro-batch of posts with unique words per minute and one redelivery of the oldest post."""
    rows = [(n, 1, 60 * n, f"common a{n} b{n} c{n}") for n in moments]
    return deliveries(spark, [*rows, (0, 2, 60 * moments[-1], "common")])


def counts(spark, moments):
    return make_sensor_reports(spark, [("a", n, n, 50 + n % 30) for n in moments])


def frames(spark, moments):
    payloads = (f"{numbers(1, 13)};{START_SECONDS + 300 * n}" for n in moments)
    return make_flow_records(
        spark, [(0, n, 300 * n, "a", payload) for n, payload in zip(moments, payloads)]
    )


def both(spark, moments):
    return monitors.OutcomeJob.combine(frames(spark, moments), counts(spark, moments))


def counter(folder, **kwargs):
    base_config = {"app_name": "test", "topic": "posts", "channel": "counter"}
    return WordCountConfig(
        **base_config, batch_seconds=1, output_folder=folder, **kwargs
    )


def word_count_job(spark, folder, folder_seconds):
    return WordCountJob(spark, counter(folder, batches_per_folder=folder_seconds))


def apps_job(spark, folder, folder_seconds):
    return apps.AppsJob(spark, folder, [counter(f"{folder}/app")], folder_seconds)


# Maps each job factory to its input builder and the arguments it needs besides spark and folder.
JOBS = {
    word_count_job: (posts, "folder_seconds"),
    apps_job: (posts, "folder_seconds"),
    word_stats.WordTotalsJob: (posts,),
    word_stats.TopWordsJob: (posts,),
    word_stats.DeduplicatedWordCountJob: (posts,),
    records.LandingJob: (frames,),
    readings.ReadingsJob: (counts,),
    readings.RollingForecastJob: (counts, "model"),
    readings.FineTuningJob: (counts, "model"),
    monitors.OutcomeJob: (both, "model"),
}


@pytest.fixture(scope="module")
def work(spark, sample_dir, tmp_path_factory):
    """Return futures of total rows read from tables and written, keyed by (job, micro-batch count)."""
    row_counts_by_thread = Counter()
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def track_row_count(method, get_df):
        def wrapper(self, *args, **kwargs):
            result = method(self, *args, **kwargs)
            row_counts_by_thread[get_ident()] += get_df(self, result).count()
            return result

        return wrapper

    def measure_row_io(job_factory, num_batches, folder):
        build_input, *arg_names = JOBS[job_factory]
        all_posts_df = posts(session, range(NUM_TIMESTAMPS))
        available_args = {
            "model": inputs.live_model_settings(sample_dir),
            "folder_seconds": word_streams._folder_seconds(
                all_posts_df, folder, num_batches
            ),
        }
        job = job_factory(
            session, folder, *(available_args[name] for name in arg_names)
        )
        row_counts_by_thread[get_ident()], batch_size = 0, NUM_TIMESTAMPS // num_batches
        for batch_id in range(num_batches):
            job.process(
                job.prepare(
                    build_input(
                        session,
                        range(batch_id * batch_size, (batch_id + 1) * batch_size),
                    )
                ),
                batch_id,
            )
        return row_counts_by_thread[get_ident()]

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(8) as pool:
        for table_cls, method_name in [
            (MergeOnReadTable, "_scan"),
            (BatchLog, "read"),
            (CopyOnWriteTable, "read"),
        ]:
            patch.setattr(
                table_cls,
                method_name,
                track_row_count(getattr(table_cls, method_name), lambda _, df: df),
            )
        for method_name in ("parquet", "text"):
            tracked_write = track_row_count(
                getattr(DataFrameWriter, method_name), lambda writer, _: writer._df
            )
            patch.setattr(DataFrameWriter, method_name, tracked_write)
        runs = product(reversed(JOBS), (MANY, FEW))
        return {
            key: pool.submit(measure_row_io, *key, str(tmp_path_factory.mktemp("job")))
            for key in runs
        }


@pytest.mark.parametrize("kind", JOBS)
def test_micro_batch_io_is_proportional_to_batch_size(work, kind):
    assert NUM_TIMESTAMPS <= work[kind, MANY].result() <= 2 * work[kind, FEW].result()
