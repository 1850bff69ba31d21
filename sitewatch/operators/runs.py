"""Operators on the run log, which has one row per run and is the warehouse's only time source.

The log grows with time, not data volume, so it is the only table globally sorted or collected.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sitewatch.functions.dates import to_utc_date
from sitewatch.operators.joins import broadcast_if_small

RUN_KEY = ("ingestion_batch_id", "source")
RUN_ORDER = "run_ts, ingestion_batch_id"

# A struct that identifies a run and sorts in run order.
RUN_STRUCT = f"struct({RUN_ORDER})"

_INITIAL_SCAN_BATCHES = 8


def with_run(raw: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Join raw rows to the run log on both batch id and source, so that sources cannot mix."""
    return raw.join(runs, list(RUN_KEY), how)


def in_batches(
    batch_ids: Sequence[str] | None, column: str = "ingestion_batch_id"
) -> Column:
    """Return a predicate matching the given batches, or all rows if ``batch_ids`` is None."""
    return lit(True) if batch_ids is None else col(column).isin(list(batch_ids))


def collect_batch_ids(df: DataFrame) -> list[str]:
    """Collect the distinct batch ids to the driver."""
    return [
        batch_id for (batch_id,) in df.select("ingestion_batch_id").distinct().collect()
    ]


def get_nonempty_runs(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the runs that have at least one raw row, with the row count as ``raw_rows``."""
    return with_run(raw.groupBy(*RUN_KEY).agg(expr("count(*) AS raw_rows")), runs)


def get_ordered_batch_ids(runs: DataFrame) -> list[str]:
    """Return the batch ids of the runs in chronological order."""
    return [batch_id for _, batch_id in _collect_run_timestamps(runs)]


def find_latest_batch_id(df: DataFrame, runs: DataFrame) -> str | None:
    """Return the latest batch id in ``df``, scanning older batches only if newer ones are empty."""
    remaining = get_ordered_batch_ids(runs)
    scan_size = _INITIAL_SCAN_BATCHES
    while remaining:
        remaining, recent = remaining[:-scan_size], remaining[-scan_size:]
        if found := collect_batch_ids(df.filter(in_batches(recent))):
            return max(found, key=recent.index)
        scan_size *= 2
    return None


def get_batches_older_than(runs: DataFrame, age: timedelta) -> list[str]:
    """Return the ids of batches loaded more than ``age`` before the latest run."""
    run_times = _collect_run_timestamps(runs)
    return [
        batch_id
        for ts, batch_id in run_times
        if timedelta(microseconds=run_times[-1][0] - ts) > age
    ]


def get_same_day_batches(runs: DataFrame, batch_ids: Sequence[str]) -> list[str]:
    """Expand ``batch_ids`` to include all batches loaded on the same UTC dates."""
    day_by_batch = {
        batch_id: timedelta(microseconds=ts).days
        for ts, batch_id in _collect_run_timestamps(runs)
    }
    target_days = {day_by_batch.get(batch_id) for batch_id in batch_ids}
    return [batch_id for batch_id, day in day_by_batch.items() if day in target_days]


def _collect_run_timestamps(runs: DataFrame) -> list[tuple[int, str]]:
    return sorted(
        runs.selectExpr("unix_micros(run_ts)", "ingestion_batch_id").collect()
    )


def split_into_loads(runs: DataFrame, num_loads: int) -> list[list[str]]:
    """Split the batch ids, in run order, into ``num_loads`` consecutive groups."""
    ids = get_ordered_batch_ids(runs)
    return [
        ids[len(ids) * i // num_loads : len(ids) * (i + 1) // num_loads]
        for i in range(num_loads)
    ]


def get_latest_run_date(runs: DataFrame) -> date | None:
    """Return the latest run's UTC date, used as the current date to keep results reproducible."""
    return runs.agg(F.max(to_utc_date("run_ts"))).first()[0]


def build_snapshot_calendar(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each batch's ``previous_snapshot`` and ``next_snapshot`` that have rows in ``raw``.

    An empty full snapshot indicates a failed download, not that no documents are in force.
    """
    nonempty_runs = raw.select(*RUN_KEY).distinct().withColumn("delivered", lit(True))
    snapshot = f"if(is_full_snapshot AND delivered, {RUN_STRUCT}, NULL)"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    calendar = runs.join(nonempty_runs, list(RUN_KEY), "left").selectExpr(
        "ingestion_batch_id",
        f"max({snapshot}) OVER (ORDER BY {RUN_STRUCT} {frame}) AS previous_snapshot",
        f"min({snapshot}) OVER (ORDER BY {RUN_STRUCT} DESC {frame}) AS next_snapshot",
    )
    return broadcast_if_small(calendar, bound=runs)
