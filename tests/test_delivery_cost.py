"""Test that processing a file delivery avoids per-file tasks and redundant computation."""

from unittest import mock

from sitewatch import schemas
from sitewatch.plans import full_run, monitoring, silver
from sitewatch.sources.landing import watch_landing
from tests.support.tables import assert_rows


def test_landing_stream_reads_multiple_files_per_task(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "2m"})
    cores = spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    (landing_dir := tmp_path / "landing").mkdir()
    for i in range(40 * cores):
        (landing_dir / f"{i}.xlsx").write_text("made up for the test")
    original_conf = spark.conf.getAll
    observed_batches = []

    def record_batch(batch_df, _):
        max_partition_bytes = batch_df.sparkSession.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
        observed_batches.append((batch_df.count(), max_partition_bytes))

    writer = watch_landing(spark, str(landing_dir)).writeStream.foreachBatch(
        record_batch
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()

    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert max(task_counts) <= 2 * cores
    assert observed_batches == [(40 * cores, "2m")]
    assert spark.conf.getAll == original_conf


def test_initial_document_load_skips_merge_with_empty_table(tangle, tangle_sql):
    warehouse = tangle.warehouse()
    with mock.patch.object(silver, "materialize", side_effect=AssertionError):
        silver.merge_documents(warehouse, tangle.bronze)
    documents = warehouse.documents.read().select(*schemas.DOCUMENT)
    assert_rows(documents, tangle_sql["silver_documents"])


def test_events_read_update_dates_from_persisted_bronze(warehouse, tangle, tangle_sql):
    with mock.patch.object(monitoring, "valid_rows", side_effect=AssertionError):
        full_run.publish_and_notify(warehouse, tangle.audience)
    update_dates = tangle_sql["document_winners"].select(
        ["doc_ref", "last_updated_date"]
    )
    assert_rows(warehouse.tracked.read(), update_dates)
    assert_rows(warehouse.events.read(), tangle_sql["ncr_event_log"])
