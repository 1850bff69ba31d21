"""Queries for the client-facing compliance table and the end-to-end runs that build it."""

from pyspark.sql import DataFrame, SparkSession

from sitewatch.operators import compliance
from sitewatch.operators.curation import apply_review_decisions
from sitewatch.operators.joins import union_all
from sitewatch.operators.matching import with_site_match
from sitewatch.operators.runs import get_ordered_batch_ids, get_nonempty_runs
from sitewatch.plans import bronze, gold, maintenance
from sitewatch.plans.full_run import publish_all_providers, resume, run_files
from sitewatch.plans.warehouse import Warehouse
from sitewatch.queries.layers import Layers
from sitewatch.session import materialize
from sitewatch.sources.inputs import Folder
from sitewatch.sources.workbooks import XLSX

_RUN_TABLES = ("bronze", "rejected", "sites", "documents", "compliance", "alerts")


def gold_site_compliance(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Publish every registry site with its compliance documents."""
    warehouse = _build_silver_warehouse(Layers(spark, data_dir))
    gold.publish_compliance(warehouse)
    return warehouse.compliance.read()


def site_compliance_accepted(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Publish every registry site with its documents, filtered to accepted document types."""
    warehouse = _build_silver_warehouse(Layers(spark, data_dir))
    gold.publish_accepted_compliance(warehouse)
    return warehouse.compliance.read()


def _build_silver_warehouse(data: Layers) -> Warehouse:
    sites, documents = data.matches_and(data.documents)
    return data.warehouse(
        sites=sites,
        documents=documents,
        registry=data.registry,
        accepted_types=data.accepted_types,
    )


def site_compliance_curated(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return every registry site with its documents after applying match review decisions."""
    data = Layers(spark, data_dir)
    data.drop_superseded()
    sites, documents, decisions = data.matches_and(data.documents, data.verdicts)
    curated_sites = materialize(apply_review_decisions(sites, decisions))
    return compliance.site_compliance(data.registry, curated_sites, documents)


def multi_source_site_compliance(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Load each provider separately, then publish a combined compliance table."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(
        runs=data.runs, registry=data.registry, accepted_types=data.accepted_types
    )
    bronze.load_providers(warehouse, data.raw, data.audit_records)
    publish_all_providers(warehouse)
    return warehouse.compliance.read()


def attach_registry_id(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return every document with its site's registry ID, or null if the site is unmatched."""
    data = Layers(spark, data_dir)
    sites, documents = data.matches_and(data.documents)
    return with_site_match(documents, sites).drop("match_score")


def compliance_coverage(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Compute the public data's coverage of the registry, per country."""
    data = Layers(spark, data_dir)
    sites, documents = data.matches_and(
        data.documents.select("location_id", "document_type")
    )
    return compliance.registry_coverage(data.registry, sites, documents)


def full_run(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Add pending files to the raw history, run the full pipeline and publish the result."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(raw=data.raw, runs=data.runs, registry=data.registry)
    run_files(warehouse, data.landed_files(), data.specs, data.accepted_types, [XLSX])
    return warehouse.compliance.read()


def full_run_restart(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Test recovery: stop the last run after bronze, restart it twice and count rows per table."""
    data = Layers(spark, data_dir)
    inputs = {
        name: getattr(data, name)
        for name in ("raw", "runs", "registry", "accepted_types")
    }
    batch_ids = get_ordered_batch_ids(get_nonempty_runs(data.raw, data.runs))
    earlier_batches = batch_ids[:-1]
    last_batch = batch_ids[-1:]

    stopped_warehouse = data.warehouse(**inputs)
    resume(stopped_warehouse, earlier_batches)
    bronze.load_rows(stopped_warehouse, data.raw, last_batch)

    restarted_warehouse = Warehouse(spark, stopped_warehouse.root, **inputs)
    resume(restarted_warehouse, last_batch)
    resume(restarted_warehouse, last_batch)
    return union_all(
        *(_count_table_rows(restarted_warehouse, name) for name in _RUN_TABLES)
    )


def _count_table_rows(warehouse: Warehouse, name: str) -> DataFrame:
    df = getattr(warehouse, name).read()
    return df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")


def replay_from_raw(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rebuild bronze, silver and the compliance table from raw, as in failure recovery."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(raw=data.raw, runs=data.runs, registry=data.registry)
    maintenance.replay(warehouse)
    return warehouse.compliance.read()
