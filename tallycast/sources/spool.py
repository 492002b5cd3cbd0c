"""A queue client backed by spool files, for consuming archived deliveries without a broker."""

from __future__ import annotations

import zlib
from urllib.parse import quote, unquote

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tallycast import files
from tallycast.operators.skew import rebalance_for_write
from tallycast.sources.queue import DeliveryBatch

_ACK_SUFFIX = ".acknowledged"


def write_spool(
    deliveries: DataFrame, folder: str, brokers: int, parcel_rows: int = 20_000
) -> str:
    """Append deliveries to a spool, hashed across brokers, and return its lookup address."""
    with_broker = deliveries.withColumn(
        "broker", pmod(F.hash("message_id"), lit(brokers))
    )
    writer = rebalance_for_write(with_broker, "broker").write.option(
        "maxRecordsPerFile", parcel_rows
    )
    writer.mode("append").partitionBy("broker", "topic", "channel").parquet(folder)
    for broker in range(brokers):
        files.make_folder(deliveries.sparkSession, f"{folder}/broker={broker}")
    return files.to_uri(deliveries.sparkSession, folder)


def find_unspooled_deliveries(deliveries: DataFrame, folder: str) -> DataFrame:
    """Return deliveries not yet written to the spool, counting duplicate rows separately."""
    spark = deliveries.sparkSession
    if not files.exists(spark, folder):
        return deliveries
    spooled = spark.read.schema(deliveries.schema).parquet(
        folder, pathGlobFilter="*.parquet"
    )
    return deliveries.exceptAll(spooled.select(*deliveries.columns))


def _list_entries(
    filesystem: fs.FileSystem, folder: str, recursive: bool = False
) -> list[fs.FileInfo]:
    return filesystem.get_file_info(fs.FileSelector(folder, recursive=recursive))


class SpoolClient:
    """Treats each ``broker=`` partition as a broker and each Parquet file as a delivery batch."""

    def lookup(self, address: str, topic: str) -> list[str]:
        names = (
            entry.base_name for entry in _list_entries(*fs.FileSystem.from_uri(address))
        )
        return sorted(
            f"{address}/{quote(n, '=')}" for n in names if n.startswith("broker=")
        )

    def subscribe(self, broker: str, topic: str, channel: str, slot: int, slots: int):
        filesystem, folder = fs.FileSystem.from_uri(broker)
        paths = {
            entry.path for entry in _list_entries(filesystem, folder, recursive=True)
        }
        partition_path = f"/topic={topic}/channel={channel}"
        pending_paths = [
            path
            for path in sorted(paths)
            if unquote(path[len(folder) :].rpartition("/")[0]) == partition_path
            and path.endswith(".parquet")
            and path + _ACK_SUFFIX not in paths
            and zlib.crc32(path.encode()) % slots == slot
        ]
        return SpoolConsumer(filesystem, pending_paths)


class SpoolConsumer:
    """Reads spool files and acknowledges each by writing an empty marker file next to it."""

    def __init__(self, filesystem: fs.FileSystem, pending_paths: list[str]):
        self._system = filesystem
        self._waiting = iter(pending_paths)

    def poll(self) -> DeliveryBatch | None:
        for path in self._waiting:
            with pq.ParquetFile(path, filesystem=self._system) as file:
                return DeliveryBatch(path, file.read(use_threads=False))
        return None

    def acknowledge(self, batch: DeliveryBatch) -> None:
        self._system.open_output_stream(batch.receipt + _ACK_SUFFIX).close()

    def close(self) -> None:
        self._waiting = iter(())
