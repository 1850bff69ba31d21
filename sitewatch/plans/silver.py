"""Maintain the site and document tables, registry matches and site history."""

import logging

from pyspark.sql import DataFrame

from sitewatch.operators import curation, history, matching, versions
from sitewatch.operators.runs import in_batches
from sitewatch.plans.bronze import BatchIds
from sitewatch.plans.warehouse import Warehouse
from sitewatch.session import run_in_parallel, materialize

logger = logging.getLogger(__name__)


def rebuild_sites(warehouse: Warehouse) -> None:
    """Rebuild the site table from the full bronze history. The rebuilt sites are unmatched."""
    warehouse.sites.replace(versions.get_latest_sites(warehouse.bronze.read()))


def rebuild_documents(warehouse: Warehouse) -> None:
    """Rebuild the document table from the full bronze history."""
    warehouse.documents.replace(versions.get_latest_documents(warehouse.bronze.read()))


def rebuild_provider_documents(warehouse: Warehouse) -> None:
    """Rebuild the combined provider document table. Run once, after all providers are loaded."""
    bronze = warehouse.bronze.read()
    audits = warehouse.audit_bronze.read()
    warehouse.provider_documents.replace(
        versions.union_provider_documents(bronze, audits)
    )


def run_matching(warehouse: Warehouse) -> dict[str, int]:
    """Rematch all stored sites, and return site counts by ``match_confidence``."""
    sites = warehouse.sites.read()
    registry = warehouse.registry.read()
    matched = matching.match_sites(sites, registry, warehouse.match_rules)
    return _store_matches(warehouse, matched)


def rebuild_matched_sites(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild and match the sites in a single write, so a failure never leaves them unmatched."""
    sites = versions.get_latest_sites(warehouse.bronze.read())
    registry = warehouse.registry.read()
    return _store_matches(
        warehouse, matching.match_sites(sites, registry, warehouse.match_rules)
    )


def apply_registry_changes(
    warehouse: Warehouse, previous_registry: DataFrame
) -> dict[str, int]:
    """Update matches computed against ``previous_registry`` with the registry changes since."""
    sites = warehouse.sites.read()
    registry = warehouse.registry.read()
    matched = matching.rematch_sites(
        sites, previous_registry, registry, warehouse.match_rules
    )
    return _store_matches(warehouse, matched)


def _store_matches(warehouse: Warehouse, matched: DataFrame) -> dict[str, int]:
    warehouse.sites.replace(_apply_review_overrides(warehouse, matched))
    count_rows = warehouse.sites.read().groupBy("match_confidence").count().collect()
    counts = dict.fromkeys(matching.CONFIDENCE_LEVELS, 0) | dict(count_rows)
    logger.info("Matched the sites: %s", counts)
    return counts


def apply_reviews(warehouse: Warehouse) -> None:
    """Apply the curators' review decisions to the stored matches, without rematching."""
    warehouse.sites.replace(_apply_review_overrides(warehouse, warehouse.sites.read()))


def _apply_review_overrides(warehouse: Warehouse, sites: DataFrame) -> DataFrame:
    """Override automatic matches with review decisions, if the warehouse has any."""
    if not warehouse.reviews.exists():
        return sites
    return curation.apply_review_decisions(sites, _read_review_decisions(warehouse))


def _read_review_decisions(warehouse: Warehouse) -> DataFrame:
    return curation.verdicts(warehouse.reviews.read(), warehouse.registry.read())


def merge_documents(warehouse: Warehouse, new_bronze: DataFrame) -> None:
    """Upsert new bronze rows into the document table. Only changed documents are written."""
    warehouse.documents.upsert(get_document_upserts(warehouse, new_bronze))


def get_document_upserts(warehouse: Warehouse, new_bronze: DataFrame) -> DataFrame:
    """Return the documents to upsert for new bronze rows, without reading older bronze history."""
    incoming_documents = versions.get_latest_documents(new_bronze)
    if not warehouse.documents.exists():
        return incoming_documents
    return versions.get_document_changes(
        warehouse.documents.read(), materialize(incoming_documents)
    )


def get_site_upserts(warehouse: Warehouse, new_bronze: DataFrame) -> DataFrame:
    """Return the sites to upsert for new bronze rows, each with its ``change_kind``."""
    incoming_sites = versions.get_latest_sites(new_bronze)
    if not warehouse.sites.exists():
        return incoming_sites.selectExpr("*", "'new' AS change_kind")
    return versions.get_site_changes(
        warehouse.sites.read(), materialize(incoming_sites)
    )


def merge_sites(warehouse: Warehouse, batch_ids: BatchIds) -> None:
    """Upsert the given runs' bronze rows into the site table, and log merge counts per run."""
    batch_filter = in_batches(batch_ids)
    existing_sites = warehouse.sites.read()
    new_bronze = warehouse.bronze.read().filter(batch_filter)
    counts = versions.count_site_merge_outcomes(
        existing_sites, new_bronze, warehouse.runs.read().filter(batch_filter)
    )
    # Write the log before the upsert, so a retry never logs counts against the merged table.
    _, changes = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.site_merge_log.append(counts),
        lambda: get_site_upserts(warehouse, new_bronze),
    )
    warehouse.sites.upsert(changes)


def merge_and_match_sites(warehouse: Warehouse, new_bronze: DataFrame) -> DataFrame:
    """Upsert new bronze rows into the site table, matching only the new and changed sites.

    Returns the ``change_kind`` of each site written. Other sites are not rematched, so call
    ``apply_registry_changes`` first if the registry has changed, and ``apply_reviews`` after new
    reviews.
    """
    changes = materialize(get_site_upserts(warehouse, new_bronze))
    unchanged_sites = changes.filter("change_kind = 'kept'")
    sites_to_match = changes.filter("change_kind <> 'kept'")
    matched = matching.match_sites(
        sites_to_match, warehouse.registry.read(), warehouse.match_rules
    )
    warehouse.sites.upsert(
        _apply_review_overrides(warehouse, unchanged_sites.unionByName(matched))
    )
    return changes.select("location_id", "change_kind")


def rebuild_site_history(warehouse: Warehouse) -> None:
    """Rebuild the SCD Type 2 site history. Late-arriving rows are ordered by their own date."""
    warehouse.site_history.replace(history.site_history(warehouse.bronze.read()))


def rebuild_review_queue(warehouse: Warehouse) -> None:
    """Rebuild the review queue of match candidates for sites without an exact match."""
    queue = curation.review_candidates(
        warehouse.sites.read(), warehouse.registry.read()
    )
    warehouse.review_queue.replace(queue)


def rebuild_master_sites(warehouse: Warehouse) -> None:
    """Rebuild the master site table from the registry and the new sites confirmed by curators."""
    registry = warehouse.registry.read()
    sites = warehouse.sites.read()
    warehouse.master_sites.replace(
        curation.extend_registry(registry, sites, _read_review_decisions(warehouse))
    )
