"""Streaming jobs that load a landing folder into a warehouse.

Spark checkpoints each stream under the warehouse root and may replay a micro-batch after a failure.
Every write here is idempotent, which gives exactly-once semantics. There are no watermarks, so late
rows are never dropped.

Each function starts and returns a streaming query. Without an ``interval`` such as ``"5 minutes"``,
the query processes the available data and stops, which suits scheduled execution.

Streams that evaluate runs sequentially require complete runs, in order. Write each delivery to a
staging folder and move it into the landing folder once it is complete.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sitewatch import schemas
from sitewatch.operators.alerts import summarize_deliveries
from sitewatch.operators.runs import collect_batch_ids, in_batches
from sitewatch.operators.validation import valid_rows
from sitewatch.plans import bronze, full_run, gold, ingest, monitoring, silver
from sitewatch.plans.warehouse import Warehouse
from sitewatch.session import run_in_parallel, materialize, scratch_scope
from sitewatch.sources.landing import STREAM_OPTIONS, read_arrivals, watch_landing
from sitewatch.sources.specs import SourceSpec
from sitewatch.sources.workbooks import ALL_FORMATS

_ROCKSDB_STATE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
}


def ingest_workbooks(
    warehouse: Warehouse,
    landing: str,
    specs: Sequence[SourceSpec],
    interval: str | None = None,
    formats: Sequence[str] = ALL_FORMATS,
) -> StreamingQuery:
    """Load incoming workbooks into the raw layer and report those that fail to load."""

    def process_batch(arrivals: DataFrame) -> None:
        ingest.ingest_files(warehouse, read_arrivals(arrivals, landing), specs, formats)

    return _start_query(
        warehouse,
        "workbooks",
        watch_landing(warehouse.spark, landing),
        process_batch,
        interval,
    )


def run_workbooks(
    warehouse: Warehouse,
    landing: str,
    specs: Sequence[SourceSpec],
    audience: monitoring.Audience,
    schedule: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Process workbooks through every layer to the outboxes. Requires complete batches, in order.

    ``schedule`` has the run log's schema. It supplies each batch's run time and identifies the full
    snapshots; batches missing from it are only loaded into raw. Without a schedule, each batch is
    logged as a partial run at its arrival time.
    """

    def process_batch(arrivals: DataFrame) -> None:
        ingest_stats = ingest.ingest_files(
            warehouse, read_arrivals(arrivals, landing), specs
        )
        if schedule is None:
            ingest.log_unscheduled_runs(warehouse, ingest_stats)
        else:
            ingest.log_scheduled_runs(warehouse, schedule, ingest_stats)
        full_run.publish_and_notify(warehouse, audience)

    return _start_query(
        warehouse,
        "runs",
        watch_landing(warehouse.spark, landing),
        process_batch,
        interval,
    )


def validate_rows(
    warehouse: Warehouse, landing: str, interval: str | None = None
) -> StreamingQuery:
    """Route each incoming raw row to bronze or quarantine. Rows may arrive in any order."""

    def process_batch(raw: DataFrame) -> None:
        bronze.load_rows(warehouse, raw, collect_batch_ids(raw))

    return _start_query(
        warehouse,
        "validation",
        _read_raw_stream(warehouse, landing),
        process_batch,
        interval,
    )


def merge_documents(
    warehouse: Warehouse, landing: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each document. Rows may arrive in any order."""

    def process_batch(raw: DataFrame) -> None:
        silver.merge_documents(warehouse, valid_rows(raw, warehouse.runs.read()))

    stream_df = _read_document_stream(warehouse, landing)
    return _start_query(warehouse, "documents", stream_df, process_batch, interval)


def raise_alerts(
    warehouse: Warehouse, landing: str, interval: str | None = None
) -> StreamingQuery:
    """Alert exactly once per new report and merge documents. Requires complete runs, in order."""

    def process_batch(raw: DataFrame) -> None:
        new_bronze = materialize(valid_rows(raw, warehouse.runs.read()))
        full_run.alert_and_merge_documents(warehouse, new_bronze)

    stream_df = _read_document_stream(warehouse, landing)
    return _start_query(warehouse, "alerts", stream_df, process_batch, interval)


def monitor_exports(
    warehouse: Warehouse, landing: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally merge incoming runs into every layer. Requires complete runs, in order."""

    def process_batch(raw: DataFrame) -> None:
        batch_ids = collect_batch_ids(raw)
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.raw.append(raw, in_batches(batch_ids)),
            lambda: bronze.load_rows(warehouse, raw, batch_ids),
        )
        full_run.merge_runs(warehouse, batch_ids)

    return _start_query(
        warehouse,
        "monitor",
        _read_raw_stream(warehouse, landing),
        process_batch,
        interval,
    )


def log_events(
    warehouse: Warehouse, landing: str, interval: str | None = None
) -> StreamingQuery:
    """Log detections and resolutions, and update site status. Requires complete runs, in order."""

    def process_batch(raw: DataFrame) -> None:
        new_bronze = valid_rows(raw, warehouse.runs.read())
        run_in_parallel(
            warehouse.spark,
            lambda: monitoring.log_events(warehouse, raw),
            lambda: warehouse.sites.upsert(
                silver.get_site_upserts(warehouse, new_bronze)
            ),
        )
        monitoring.rebuild_status(warehouse)

    return _start_query(
        warehouse,
        "events",
        _read_raw_stream(warehouse, landing),
        process_batch,
        interval,
    )


def watch_countries(
    warehouse: Warehouse, landing: str, interval: str | None = None
) -> StreamingQuery:
    """Log events and update 30-day country counts and flags. Requires complete runs, in order."""

    def process_batch(raw: DataFrame) -> None:
        monitoring.log_events(warehouse, raw)
        monitoring.update_geo_risk(warehouse, collect_batch_ids(raw))

    stream_df = _read_document_stream(warehouse, landing)
    return _start_query(warehouse, "countries", stream_df, process_batch, interval)


def track_receipts(
    warehouse: Warehouse,
    landing: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Update stored alerts from receipts, which may be late, duplicated or out of order.

    The RocksDB state store keeps the receipts seen and each document's running outcome on disk
    rather than on the heap, and only changed outcomes are emitted. The number of state partitions
    defaults to one per core and is fixed when the stream first starts.
    """

    def process_batch(outcomes: DataFrame) -> None:
        gold.update_alerts(warehouse, outcomes)

    session = warehouse.spark.newSession()
    num_partitions = state_partitions or session.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    for key, value in _ROCKSDB_STATE_CONFIG.items():
        session.conf.set(f"spark.sql.streaming.stateStore.{key}", value)
    outcomes = summarize_deliveries(
        _read_landing_stream(session, landing, schemas.RECEIPTS)
    )
    return _start_query(
        warehouse, "receipts", outcomes, process_batch, interval, output_mode="update"
    )


def _read_raw_stream(warehouse: Warehouse, landing: str) -> DataFrame:
    return _read_landing_stream(warehouse.spark, landing, schemas.RAW)


def _read_document_stream(warehouse: Warehouse, landing: str) -> DataFrame:
    """Select the document columns up front, since column pruning does not cross foreachBatch."""
    return _read_raw_stream(warehouse, landing).select(*schemas.DOCUMENT_FIELDS)


def _read_landing_stream(
    spark: SparkSession, landing: str, schema: schemas.Schema
) -> DataFrame:
    return (
        spark.readStream.schema(schemas.to_ddl(schema))
        .options(**STREAM_OPTIONS)
        .parquet(landing)
    )


def _start_query(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    def process_batch_with_cleanup(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
