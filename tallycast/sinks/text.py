"""Text sink that writes word counts as unescaped ``(word,count)`` lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallycast import files
from tallycast.functions import clock
from tallycast.functions.text import format_count_line
from tallycast.operators.skew import rebalance_for_write


def stretch(folder_seconds: int) -> Column:
    """Return the index of the time partition that ``batch_start`` belongs to."""
    return clock.interval_index(col("batch_start"), folder_seconds)


def write_lines(counts: DataFrame, folder: str, folder_seconds: int) -> None:
    """Write one line per batch and word, partitioned by time interval.

    Lines do not identify their batch, so each partition is overwritten in full and ``counts`` must
    include all of its counts. Other partitions are preserved, and the write is idempotent.
    """
    lines = counts.select(
        format_count_line(col("word"), col("n")).alias("line"),
        stretch(folder_seconds).alias("stretch"),
    )
    writer = rebalance_for_write(lines, "stretch").write.partitionBy("stretch")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(
        folder, lineSep="\n"
    )


def clear_stale_partitions(
    batches: DataFrame, counts: DataFrame, folder: str, folder_seconds: int
) -> None:
    """Truncate existing partitions that are covered by ``batches`` but no longer have counts."""
    spark = batches.sparkSession
    partition_expr = stretch(folder_seconds)
    if existing_partitions := files.list_partition_values(spark, folder, "stretch"):
        affected = batches.filter(partition_expr.isin(existing_partitions)).select(
            partition_expr
        )
        empty_df = spark.range(0).select(lit("").alias("line"))
        for (stale_partition,) in affected.subtract(
            counts.select(partition_expr)
        ).collect():
            empty_df.write.mode("overwrite").text(f"{folder}/stretch={stale_partition}")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read text files into a ``line`` column, splitting on line feeds only."""
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).toDF("line")
