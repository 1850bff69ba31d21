"""Queries for current and historical versions of sites and documents."""

from pyspark.sql import DataFrame, SparkSession

from sitewatch import schemas
from sitewatch.operators import history
from sitewatch.operators.runs import in_batches, split_into_loads
from sitewatch.operators.versions import find_source_conflicts, get_latest_metadata
from sitewatch.plans import bronze, maintenance, silver
from sitewatch.queries.layers import Layers
from sitewatch.sources.inputs import Folder

NUM_LOADS = 3


def silver_sites(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rebuild the site table with the latest version of each site, before registry matching."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(bronze=data.bronze)
    silver.rebuild_sites(warehouse)
    return warehouse.sites.read().select(
        *schemas.SITE, "registry_site_id", "match_confidence"
    )


def silver_documents(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rebuild the document table with the latest version of each certificate and report."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(bronze=data.bronze)
    silver.rebuild_documents(warehouse)
    return warehouse.documents.read().select(*schemas.DOCUMENT)


def source_metadata(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each document's source-specific fields as a single JSON column."""
    return get_latest_metadata(Layers(spark, data_dir).bronze)


def source_conflicts(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Find sources whose version of a document is stale or conflicts with the silver version."""
    return find_source_conflicts(Layers(spark, data_dir).bronze)


def multi_source_documents(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Load each provider separately, then union their documents in the common schema."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(runs=data.runs)
    bronze.load_providers(warehouse, data.raw, data.audit_records)
    silver.rebuild_provider_documents(warehouse)
    return warehouse.provider_documents.read()


def incremental_documents_merge(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Upsert documents incrementally and return them with their ingestion batch and timestamp."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse()
    for batch_ids in split_into_loads(data.runs, NUM_LOADS):
        silver.merge_documents(warehouse, data.bronze.filter(in_batches(batch_ids)))
    return warehouse.documents.read().select(
        *schemas.DOCUMENT, "ingestion_batch_id", "ingested_at"
    )


def incremental_sites_merge(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Upsert sites incrementally and return the inserted, replaced and ignored counts per run."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(bronze=data.bronze, runs=data.runs)
    for batch_ids in split_into_loads(data.runs, NUM_LOADS):
        silver.merge_sites(warehouse, batch_ids)
    return warehouse.site_merge_log.read()


def site_history_scd2(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Store an SCD Type 2 history of every site's name, address and owner."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(bronze=data.bronze)
    silver.rebuild_site_history(warehouse)
    return warehouse.site_history.read()


def document_site_as_of(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Join each document to its site's name, address and owner as of the inspection date."""
    data = Layers(spark, data_dir)
    inspections = data.documents.select(
        "source_document_id", "location_id", "inspection_date"
    )
    inspections, versions = data.computed(
        inspections, history.site_history(data.bronze)
    )
    return history.sites_at_inspection(inspections, versions)


def snapshot_diff(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Find documents added, removed or changed between consecutive full snapshots."""
    data = Layers(spark, data_dir)
    return history.snapshot_changes(data.raw, data.runs)


def retention_purge(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Apply twelve-month retention to raw and bronze, and return the retained rows.

    Older rows are retained if silver depends on them.
    """
    data = Layers(spark, data_dir)
    retained_rows = maintenance.purge(
        data.warehouse(raw=data.raw, runs=data.runs), target=data.warehouse()
    )
    return retained_rows.select(*schemas.ROW_KEY, "keep_reason", "in_bronze")
