"""Join and partitioning helpers for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from tallycast.workspace import materialize

SALTS = 16
# Input up to this size yields too few tasks and blocks to need rebalancing or a second block level.
MODEST_INPUT_BYTES = 1 << 30
_FEW_FOLDERS = 16
_TYPICAL_ROW_GROUP_BYTES = 128 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the DataFrame's source files or micro-batch from plan statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def has_small_input(df: DataFrame) -> bool:
    return estimate_input_bytes(df) <= MODEST_INPUT_BYTES


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(df) <= threshold


def with_size_stats(summary: DataFrame) -> DataFrame:
    """Materialize a summary if its input is too big to broadcast, so ``lookup`` sees its real size."""
    return summary if _fits_broadcast(summary) else materialize(summary)


def lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: int = SALTS,
) -> DataFrame:
    """Join possibly skewed facts to a lookup table with few rows per key, using null-safe equality.

    The lookup table is broadcast if its input is within the session's broadcast threshold.
    Otherwise the join is salted: each lookup row is replicated ``salts`` times and each fact
    matches one copy, which spreads a hot key across that many tasks. Pass ``salts=1`` if both
    sides are of similar size. The salt then still forces a dedicated shuffle on each side, without
    which adaptive query execution (AQE) cannot split a skewed partition.
    """
    join_keys = list(on)
    if _fits_broadcast(lookup_df):
        lookup_df = broadcast(lookup_df)
    else:
        facts = facts.withColumn("_salt", pmod(F.hash(*facts.columns), lit(salts)))
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), lit(salts - 1)))
        )
        join_keys.append("_salt")
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined = facts.join(lookup_df.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined.drop("_salt", *key_aliases.values())


def repartition_small_scan(
    df: DataFrame, like: DataFrame | None = None, light_work: bool = False
) -> DataFrame:
    """Repartition a Parquet scan across all cores if it reads only a few small files.

    A row group is read by one task, so such files would leave most cores idle. Partitioning by row
    index is deterministic without the sort that round-robin partitioning needs. For a stream, pass
    a batch DataFrame of the same files as ``like``. Set ``light_work`` for cheap transformations,
    where the files must be larger to justify the shuffle.
    """
    batch_df = df if like is None else like
    input_bytes = estimate_input_bytes(batch_df)
    min_bytes_per_task = 4 << 20 if light_work else 256 << 10
    num_partitions = min(
        batch_df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // min_bytes_per_task,
    )
    if (
        input_bytes < num_partitions * _TYPICAL_ROW_GROUP_BYTES
        and 0 < 2 * len(batch_df.inputFiles()) <= num_partitions
    ):
        return df.repartition(num_partitions, "_metadata.row_index")
    return df


def rebalance_for_write(
    df: DataFrame, partition_col: str, num_output_partitions: int = 0
) -> DataFrame:
    """Rebalance rows by output partition, so that each is written as a few large files.

    AQE coalesces small partitions and splits large ones. Small input skips the shuffle, unless
    ``num_output_partitions`` indicates that it is written to many partitions.
    """
    if num_output_partitions <= _FEW_FOLDERS and has_small_input(df):
        return df
    return df.hint("rebalance", partition_col)
