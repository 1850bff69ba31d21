"""Backfill a stream from historical data, one delivery at a time.

The stream is restarted for each delivery and stops after processing it, so a backfill never needs
more resources than its largest delivery.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from sitewatch.operators.runs import collect_batch_ids, in_batches, split_into_loads
from sitewatch.plans.warehouse import Warehouse
from sitewatch.session import run_in_parallel, new_shared_path
from sitewatch.sources import filesystem
from sitewatch.sources.landing import write_landing

DELIVERIES = 3

# Starts a stream from a landing folder into a warehouse.
Stream = Callable[[Warehouse, str], StreamingQuery]


def split_by_hash(df: DataFrame, key: str, count: int = DELIVERIES) -> list[DataFrame]:
    """Split rows into deliveries by a hash of ``key``, for order-independent streams."""
    return [df.filter(pmod(xxhash64(key), count) == bucket) for bucket in range(count)]


def split_by_runs(
    raw: DataFrame, runs: DataFrame, count: int = DELIVERIES
) -> list[DataFrame]:
    """Split rows into deliveries of complete runs, in run order. Unlogged batches go first."""
    later_loads = split_into_loads(runs, count)[1:]
    first_delivery = raw.filter(
        ~in_batches([batch_id for load in later_loads for batch_id in load])
    )
    return [first_delivery, *(raw.filter(in_batches(load)) for load in later_loads)]


def split_by_batches(
    files: DataFrame, runs: DataFrame, count: int = DELIVERIES
) -> list[DataFrame]:
    """Split files into deliveries of complete batches, in run order. Unlisted batches go last."""
    earlier_loads = split_into_loads(
        runs.filter(in_batches(collect_batch_ids(files))), count
    )[:-1]
    last_delivery = files.filter(
        ~in_batches([batch_id for load in earlier_loads for batch_id in load])
    )
    return [*(files.filter(in_batches(load)) for load in earlier_loads), last_delivery]


def backfill_rows(
    warehouse: Warehouse, start_stream: Stream, deliveries: Sequence[DataFrame]
) -> None:
    """Replay deliveries of rows into a stream through a dedicated landing folder."""
    spark = warehouse.spark
    staging = new_shared_path(spark, "staging")
    landing = new_shared_path(spark, "landing")
    writes = (
        partial(df.write.parquet, f"{staging}/{n}") for n, df in enumerate(deliveries)
    )
    run_in_parallel(spark, *writes)
    filesystem.make_folder(spark, landing)
    for index in range(len(deliveries)):
        filesystem.move(spark, f"{staging}/{index}", f"{landing}/{index}")
        start_stream(warehouse, landing).awaitTermination()


def backfill_files(
    warehouse: Warehouse, start_stream: Stream, deliveries: Sequence[DataFrame]
) -> None:
    """Replay deliveries of archived files into a stream through a dedicated landing folder."""
    landing = new_shared_path(warehouse.spark, "landing")
    for files in deliveries:
        write_landing(files, landing)
        start_stream(warehouse, landing).awaitTermination()
