"""Streaming word statistics over deliveries that may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode

from tallycast.functions import clock
from tallycast.functions.text import split_words
from tallycast.operators import words
from tallycast.operators.counts import sum_partial_counts
from tallycast.operators.deliveries import (
    DELIVERY_KEY,
    MESSAGE_KEY,
    SUBSCRIPTION_KEY,
    get_first_attempts,
)
from tallycast.operators.sketches import MisraGriesSketch
from tallycast.operators.skew import lookup
from tallycast.sinks.changes import MergeOnReadTable, UpsertTable
from tallycast.sinks.tables import BatchLog, CopyOnWriteTable
from tallycast.streaming.job import StreamJob

_DELIVERY_KEY_SCHEMA = "topic string, channel string, message_id bigint, attempt int"


class WordTotalsJob(StreamJob):
    """Maintains each word's running total and its first-seen and last-seen timestamps."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "word string, n bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
        )
        self.totals = MergeOnReadTable(spark, f"{folder}/totals", schema, self._combine)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("received_at", "message")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        occurrences_df = words.tokens(batch_df).selectExpr(
            "word", "1 AS n", "received_at AS first_seen", "received_at AS last_seen"
        )
        self.totals.add(self._combine(occurrences_df), batch_id)

    @staticmethod
    def _combine(occurrences_df: DataFrame) -> DataFrame:
        return occurrences_df.groupBy("word").agg(
            F.sum("n").alias("n"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class DeduplicatedWordCountJob(StreamJob):
    """Counts each message's words once per channel, using its lowest-numbered delivery attempt.

    A ledger tracks the deliveries already counted. If a lower-numbered attempt arrives later, the
    previous counts are retracted. Stored message bodies are only reread for these retractions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        ledger_schema = f"{_DELIVERY_KEY_SCHEMA}, message string, replaces int"
        self.ledger = MergeOnReadTable(
            spark, f"{folder}/counted", ledger_schema, order=col("message_id")
        )
        totals_schema = (
            "topic string, channel string, word string, n bigint, messages bigint"
        )
        self.totals = MergeOnReadTable(
            spark, f"{folder}/totals", totals_schema, self._combine
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*DELIVERY_KEY, "message")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.ledger.near(batch_df, before=batch_id)
        counted_attempts_df = existing_df.groupBy(*MESSAGE_KEY).agg(
            F.min("attempt").alias("replaces")
        )
        joined_df = get_first_attempts(batch_df, "message").join(
            counted_attempts_df, list(MESSAGE_KEY), "left"
        )
        self.ledger.add(
            joined_df.filter("replaces IS NULL OR attempt < replaces"), batch_id
        )

        accepted_df = self.ledger.newest()
        replaced_keys_df = accepted_df.selectExpr(
            *MESSAGE_KEY, "replaces AS attempt"
        ).dropna(subset="attempt")
        stored_df = self.ledger.near(replaced_keys_df, before=batch_id)
        retracted_df = lookup(
            stored_df, replaced_keys_df, DELIVERY_KEY, "left_semi", salts=1
        )
        changelog_df = accepted_df.selectExpr("*", "1 AS sign").union(
            retracted_df.selectExpr("*", "-1")
        )
        self.totals.add(self._combine(self._word_changes(changelog_df)), batch_id)

    @staticmethod
    def _word_changes(changelog_df: DataFrame) -> DataFrame:
        word_arrays_df = changelog_df.withColumn(
            "words", split_words(col("message"))
        ).selectExpr(
            *SUBSCRIPTION_KEY,
            "stack(2, words, sign, 0, array_distinct(words), 0, sign) AS (words, n, messages)",
        )
        return word_arrays_df.withColumn("word", explode("words")).drop("words")

    @staticmethod
    def _combine(deltas_df: DataFrame) -> DataFrame:
        return sum_partial_counts(deltas_df, "n", "messages")

    def result(self) -> DataFrame:
        return self.totals.read().filter("n > 0")


class EventTimeCountJob(StreamJob):
    """Counts words per minute of publish time. Late deliveries are counted and stored separately.

    A delivery is late if it is received ``late_after_seconds`` or more after its minute began.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after_seconds: int = 2 * clock.MINUTE,
    ):
        super().__init__(spark, folder)
        self.open_seconds = late_after_seconds
        counts_schema = (
            "minute_start timestamp_ntz, word string, n bigint, late_n bigint"
        )
        late_schema = f"{_DELIVERY_KEY_SCHEMA}, published_at timestamp_ntz, received_at timestamp_ntz, message string"
        self.counts = BatchLog(spark, f"{folder}/counts", counts_schema)
        self.late_deliveries = BatchLog(spark, f"{folder}/late", late_schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        late_cutoff = clock.add_seconds(col("minute_start"), self.open_seconds)
        flagged_df = batch_df.withColumn(
            "minute_start", clock.interval_start(col("published_at"), clock.MINUTE)
        ).withColumn("late", col("received_at") >= late_cutoff)
        counts_df = (
            words.tokens(flagged_df)
            .groupBy("minute_start", "word")
            .agg(count_if(~col("late")).alias("n"), count_if("late").alias("late_n"))
        )
        self.counts.write(counts_df, batch_id)
        self.late_deliveries.write(flagged_df.filter("late"), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read_sums("n", "late_n")


class TopWordsJob(StreamJob):
    """Maintains the most frequent words in sliding windows that advance by one minute.

    Words are pre-aggregated per minute. Each micro-batch then re-ranks the windows that contain
    any of its minutes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, minutes: int = 5, places: int = 20
    ):
        super().__init__(spark, folder)
        self.minutes, self.places = minutes, places
        self.minute_counts = MergeOnReadTable(
            spark,
            f"{folder}/minutes",
            "batch_start timestamp_ntz, word string, n bigint",
            combine=lambda counts_df: sum_partial_counts(counts_df, "n"),
            order=clock.interval_index(col("batch_start"), clock.MINUTE),
        )
        schema = "window_start timestamp_ntz, place int, word string, n bigint"
        self.top = UpsertTable(
            spark, f"{folder}/top", schema, ["window_start", "place"]
        )

    def fixed_settings(self) -> dict:
        return {"minutes": self.minutes, "places": self.places}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return words.with_batch_start(stream_df, clock.MINUTE).select(
            "batch_start", "message"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.minute_counts.add(words.count_words(batch_df, ["batch_start"]), batch_id)
        changed_minutes_df = self.minute_counts.newest().select("batch_start")
        changed_windows_df = words.assign_sliding_windows(
            changed_minutes_df.distinct(), clock.MINUTE, self.minutes
        ).distinct()
        nearby_df = self.minute_counts.near(changed_minutes_df, margin=self.minutes - 1)
        counts_df = sum_partial_counts(
            words.assign_sliding_windows(nearby_df, clock.MINUTE, self.minutes), "n"
        )
        ranked_df = words.get_top_words(counts_df, ["window_start"], self.places)
        self.top.add(
            ranked_df.join(changed_windows_df, "window_start", "left_semi"), batch_id
        )

    def result(self) -> DataFrame:
        return self.top.read()


class FrequentWordsJob(StreamJob):
    """Finds heavy hitters: words that make up at least ``share`` of a stream.

    Uses a Misra-Gries sketch of size ``counters``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        share: float = 1 / 200,
        counters: int = 2000,
    ):
        super().__init__(spark, folder)
        self.share = share
        self.sketch = MisraGriesSketch(counters)
        self.summary = CopyOnWriteTable(
            spark, f"{folder}/summary", "word string, n bigint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("message")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_df = self.sketch.update(
            self.summary.read(), words.count_words(batch_df)
        )
        self.summary.replace(updated_df, batch_id)

    def result(self) -> DataFrame:
        return self.sketch.report(self.summary.read(), self.share)
