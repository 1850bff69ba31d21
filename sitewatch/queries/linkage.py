"""Queries for site-to-registry matching and match curation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch import schemas
from sitewatch.functions.dates import to_utc_date
from sitewatch.models.same_place import predict_recent_pairs
from sitewatch.operators import curation, identity, matching
from sitewatch.operators.runs import get_batches_older_than, in_batches
from sitewatch.plans import silver
from sitewatch.queries.layers import Layers
from sitewatch.session import materialize
from sitewatch.sources.inputs import Folder

_MATCHED_SITE_COLUMNS = ("location_id", "site_name", "country", *schemas.MATCH)


def site_matching(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Match sites to the registry by location ID, falling back to name within the same country."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(bronze=data.bronze, registry=data.registry)
    silver.rebuild_sites(warehouse)
    silver.run_matching(warehouse)
    return warehouse.sites.read().select(*_MATCHED_SITE_COLUMNS)


def site_matching_approx(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Match sites to a very large registry, blocking on rare name trigrams to limit comparisons."""
    data = Layers(spark, data_dir)
    rules = matching.MatchRules(approximate=True)
    return matching.match_sites(data.site_names, data.registry, rules)


def incremental_site_matching(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Match sites from batches over a year old, then merge the rest and match only the changes."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(registry=data.registry)
    is_old_batch = in_batches(get_batches_older_than(data.runs, timedelta(days=365)))
    silver.merge_and_match_sites(warehouse, data.bronze.filter(is_old_batch))
    changes = silver.merge_and_match_sites(warehouse, data.bronze.filter(~is_old_batch))
    sites = warehouse.sites.read().select(*_MATCHED_SITE_COLUMNS)
    return sites.join(changes, "location_id", "left").fillna({"change_kind": "kept"})


def registry_change_matching(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Match sites to the previous registry, then apply registry inserts, updates and deletes."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(registry=data.registry)
    warehouse.sites.replace(matching.match_sites(data.sites, data.previous_registry))
    initial_matches = warehouse.sites.read()

    silver.apply_registry_changes(warehouse, data.previous_registry)
    previous_ids = initial_matches.selectExpr(
        "location_id", "registry_site_id AS previous_registry_site_id"
    )
    return (
        warehouse.sites.read()
        .select(*_MATCHED_SITE_COLUMNS)
        .join(previous_ids, "location_id")
    )


def match_exact(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each site's exact match on location ID and the count of registry rows with that ID."""
    data = Layers(spark, data_dir)
    return matching.find_exact_matches(data.site_ids, data.registry)


def match_summary(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Count exact matches, fuzzy name matches and unmatched sites."""
    return matching.count_matches(Layers(spark, data_dir).matches)


def audit_site_matching(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Match the audit firm's facilities, many of which lack a location ID, to the registry."""
    data = Layers(spark, data_dir)
    return matching.match_facilities(data.audit_records, data.registry)


def name_similarity(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Compute the fuzzy match score (0-100) for each reviewed pair of names."""
    data = Layers(spark, data_dir)
    return curation.score_reviews(data.reviews, data.registry)


def threshold_calibration(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Compute precision and recall against review decisions for each threshold from 50 to 100."""
    data = Layers(spark, data_dir)
    return curation.calibrate_threshold(
        curation.labelled_pairs(data.reviews, data.registry)
    )


def match_model(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Train a match probability model on review decisions and score the latest 180 days' pairs."""
    data = Layers(spark, data_dir)
    last_review_date = data.reviews.agg(F.max(to_utc_date("decided_at"))).first()[0]
    labelled = curation.labelled_pairs(data.reviews, data.registry)
    return predict_recent_pairs(data.warehouse(), labelled, last_review_date)


def review_queue(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Store the top three registry candidates for each site without an exact match."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(sites=data.sites, registry=data.registry)
    silver.rebuild_review_queue(warehouse)
    return warehouse.review_queue.read()


def apply_review_decisions(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Override the stored automatic matches with manual review decisions."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(registry=data.registry, reviews=data.reviews)
    warehouse.sites.replace(matching.match_sites(data.sites, data.registry))
    silver.apply_reviews(warehouse)
    sites = warehouse.sites.read()
    return sites.select(
        "location_id", "registry_site_id", "match_confidence", "related_site_id"
    )


def registry_rebuild(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rebuild the master site table from the registry and new sites confirmed in review."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(
        sites=data.sites, registry=data.registry, reviews=data.reviews
    )
    silver.rebuild_master_sites(warehouse)
    return warehouse.master_sites.read()


def registry_duplicates(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Find pairs of registry entries that are likely duplicates."""
    return curation.find_duplicate_entries(Layers(spark, data_dir).registry)


def site_identity_clusters(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Cluster location IDs and registry entries that refer to the same physical site."""
    data = Layers(spark, data_dir)
    return identity.identity_clusters(
        materialize(data.site_ids), data.registry, data.verdicts
    )


def company_groups(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Group sites into companies, and count each company's non-compliance reports."""
    data = Layers(spark, data_dir)
    sites, documents = data.computed(
        data.sites.select("location_id", "organisation_id"),
        data.documents.select("location_id", "document_type"),
    )
    return identity.company_membership(sites, documents, data.registry, data.verdicts)
