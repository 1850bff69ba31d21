"""Gold layer: registry sites joined to their compliance documents.

Every registry site must appear in the output, which suggests left joins from the registry. However,
documents are the skewed side, and Spark cannot split skewed partitions on the nullable side of an
outer join. Documents are therefore inner joined, and sites without any are added by an anti join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sitewatch import schemas
from sitewatch.operators.joins import lookup, union_all

_REGISTRY_COLUMNS = ("registry_site_id", "canonical_name", "country")
_DOCUMENT_COLUMNS = tuple(
    name for name in schemas.COMPLIANCE if name not in _REGISTRY_COLUMNS
)


def site_compliance(
    registry: DataFrame, sites: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return one row per registry entry and document of its matched sites.

    Each entry without a matched site, and each matched site without documents, produces one row
    with null document columns. Documents of unmatched sites are excluded.
    """
    entries = registry.select(*_REGISTRY_COLUMNS)
    matches = sites.select("location_id", "registry_site_id").filter(
        "registry_site_id IS NOT NULL"
    )
    matched = lookup(matches, entries, "registry_site_id", "inner")
    return union_all(
        lookup(
            documents.select("location_id", *_DOCUMENT_COLUMNS),
            matched,
            "location_id",
            "inner",
        ),
        _anti_join(matched, documents, "location_id"),
        _anti_join(entries, matches, "registry_site_id"),
    ).selectExpr(*schemas.COMPLIANCE)


def fan_out_by_accepted_type(
    compliance: DataFrame, accepted_types: DataFrame
) -> DataFrame:
    """Left join to the accepted types, repeating a document once per match. No rows are dropped."""
    return lookup(compliance, accepted_types.select("document_type"), "document_type")


def accepted_compliance(
    registry: DataFrame, linked_documents: DataFrame, accepted_types: DataFrame
) -> DataFrame:
    """Return one row per linked document of an accepted type, plus one per entry without any."""
    entries = registry.select(*_REGISTRY_COLUMNS)
    linked = linked_documents.select("registry_site_id", *_DOCUMENT_COLUMNS)
    linked = linked.filter("registry_site_id IS NOT NULL")
    accepted = lookup(
        linked, accepted_types.select("document_type"), "document_type", "left_semi"
    )
    return union_all(
        lookup(accepted, entries, "registry_site_id", "inner"),
        _anti_join(entries, accepted, "registry_site_id"),
    ).selectExpr(*schemas.COMPLIANCE)


def find_unknown_types(documents: DataFrame, accepted_types: DataFrame) -> DataFrame:
    """Return the document types missing from the accepted list, with their ``occurrences``."""
    counts = documents.groupBy("document_type").agg(expr("count(*) AS occurrences"))
    accepted = accepted_types.selectExpr("document_type", "true AS listed")
    return (
        counts.join(accepted, "document_type", "left")
        .filter("listed IS NULL")
        .drop("listed")
    )


def registry_coverage(
    registry: DataFrame, sites: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count registry entries per country with a match, certificate or report in the public data."""
    document_flags = documents.groupBy("location_id").agg(
        expr(f"any(document_type = '{schemas.CERTIFICATE}') AS certified"),
        expr(f"any(document_type = '{schemas.REPORT}') AS reported"),
    )
    matched_entries = (
        sites.filter("registry_site_id IS NOT NULL")
        .join(document_flags, "location_id", "left")
        .groupBy("registry_site_id")
        .agg(
            expr("every(match_confidence = 'fuzzy') AS fuzzy_only"),
            expr("any(certified) AS certified"),
            expr("any(reported) AS reported"),
        )
    )
    return (
        registry.join(matched_entries, "registry_site_id", "left")
        .groupBy("country")
        .agg(
            expr("count(*) AS registry_sites"),
            expr("count(fuzzy_only) AS matched_sites"),
            expr("count_if(fuzzy_only) AS fuzzy_only_sites"),
            expr("count_if(certified) AS certified_sites"),
            expr("count_if(reported) AS reported_sites"),
        )
        .withColumn("coverage", expr("matched_sites / registry_sites"))
    )


def _anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return left.join(right.select(key).distinct(), key, "left_anti")
