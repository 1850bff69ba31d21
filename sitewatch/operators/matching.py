"""Match sites to the registry by location id, then by fuzzy name match within the country."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from sitewatch import schemas
from sitewatch.operators.joins import lookup, union_all
from sitewatch.operators.name_index import best_names, best_strong_names
from sitewatch.operators.validation import AUDIT_SOURCE
from sitewatch.session import run_in_parallel, materialize

CONFIDENCE_LEVELS = ("exact", "fuzzy", "unmatched")

FACILITY_COLUMNS = ("location_id", "facility_name", "facility_country")

# The only registry columns that affect matching.
_REGISTRY_MATCH_COLUMNS = (
    "registry_site_id",
    "location_id",
    "canonical_name",
    "country",
)


@dataclass(frozen=True)
class MatchRules:
    """Minimum score and search mode for fuzzy name matching.

    Exact search compares a site that has no strong match with every name in its country.
    ``approximate`` search skips that fallback and is intended for countries with millions of
    names. It finds nearly all matches scoring 90 or more, but has lower recall for weaker ones.
    """

    threshold: float = 85
    approximate: bool = False


DEFAULT_MATCH_RULES = MatchRules()


def aggregate_registry_by_location(registry: DataFrame) -> DataFrame:
    """Return the lowest registry id and the registry row count for each location id."""
    by_location = registry.filter("location_id IS NOT NULL").groupBy("location_id")
    return by_location.agg(
        expr("min(registry_site_id) AS registry_site_id"),
        expr("count(*) AS registry_rows"),
    )


def with_registry_id(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``registry_site_id`` by location id, without duplicating rows."""
    return lookup(
        df,
        aggregate_registry_by_location(registry).drop("registry_rows"),
        "location_id",
    )


def find_exact_matches(sites: DataFrame, registry: DataFrame) -> DataFrame:
    """Match each site by location id only, and include the number of matching registry rows."""
    matches = lookup(
        sites.select("location_id"),
        aggregate_registry_by_location(registry),
        "location_id",
    )
    return matches.fillna(0, ["registry_rows"])


def match_sites(
    sites: DataFrame, registry: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Set each site's ``registry_site_id``, ``match_confidence`` and ``match_score``.

    A site whose location id is not in the registry falls back to the best-scoring name in its
    country, with ties broken by lowest id. Many sites may match the same entry. Each distinct name
    is searched once.
    """
    entries = (
        registry.filter("country <> '' AND canonical_name <> ''")
        .groupBy("country", expr("canonical_name AS name"))
        .agg(expr("min(registry_site_id) AS entry_id"))
    )
    joined = materialize(with_registry_id(sites.drop(*schemas.MATCH), registry))
    exact_matches = joined.filter("registry_site_id IS NOT NULL")
    unmatched = joined.filter("registry_site_id IS NULL")

    name_matches = _find_best_name_matches(
        unmatched.selectExpr("country", "site_name AS name"), entries, rules
    )
    match_exprs = {
        "registry_site_id": "coalesce(registry_site_id, entry_id)",
        "match_confidence": """CASE WHEN registry_site_id IS NOT NULL THEN 'exact'
                                    WHEN entry_id IS NOT NULL THEN 'fuzzy'
                                    ELSE 'unmatched' END""",
        "match_score": "score",
    }
    return (
        union_all(
            exact_matches, lookup(unmatched, name_matches, ["country", "site_name"])
        )
        .withColumns({name: expr(sql) for name, sql in match_exprs.items()})
        .drop("entry_id", "score")
    )


def _find_best_name_matches(
    names: DataFrame, entries: DataFrame, rules: MatchRules
) -> DataFrame:
    # Only identical names score 100, so those matches can skip the fuzzy search.
    probes = materialize(names.distinct().join(entries, ["country", "name"], "left"))
    exact_matches = probes.filter("entry_id IS NOT NULL").withColumn(
        "score", lit(100.0)
    )
    search = best_strong_names if rules.approximate else best_names
    fuzzy_matches = search(
        probes.filter("entry_id IS NULL").drop("entry_id"), entries, rules.threshold
    )
    return union_all(exact_matches, fuzzy_matches).selectExpr(
        "country", "name AS site_name", "entry_id", "score"
    )


def rematch_sites(
    sites: DataFrame,
    old_registry: DataFrame,
    registry: DataFrame,
    rules: MatchRules = DEFAULT_MATCH_RULES,
) -> DataFrame:
    """Incrementally rematch sites that were matched against ``old_registry``.

    The result equals that of ``match_sites``. A previous search stays valid unless its best match
    was deleted or updated. Sites with a valid search are compared only with new and updated
    entries, so the cost scales with the size of the change.
    ``sites`` is read twice, so it should be stored or materialized.
    """
    old_entries = old_registry.select(*_REGISTRY_MATCH_COLUMNS)
    new_entries = registry.select(*_REGISTRY_MATCH_COLUMNS)
    stale_ids = (
        old_entries.subtract(new_entries)
        .selectExpr("registry_site_id", "true AS withdrawn")
        .distinct()
    )
    was_searched = expr("(match_confidence IN ('fuzzy', 'unmatched')) IS TRUE")
    searched_sites = materialize(
        lookup(sites.filter(was_searched), stale_ids, "registry_site_id")
    )
    full_rematch_sites = union_all(
        sites.filter(~was_searched), searched_sites.filter("withdrawn")
    )

    incremental_sites = searched_sites.filter("withdrawn IS NULL").withColumn(
        "held", struct(*schemas.MATCH)
    )
    keep_previous = """match_confidence = 'unmatched' OR held.match_score > match_score
                  OR held.match_score = match_score AND held.registry_site_id < registry_site_id"""
    best_match_columns = {
        name: expr(f"if({keep_previous}, held.{name}, {name})")
        for name in schemas.MATCH
    }
    incremental_matches, full_matches = run_in_parallel(
        sites.sparkSession,
        lambda: match_sites(
            incremental_sites, materialize(new_entries.subtract(old_entries)), rules
        ),
        lambda: match_sites(full_rematch_sites, registry, rules),
    )
    return union_all(
        incremental_matches.withColumns(best_match_columns), full_matches
    ).select(*sites.columns)


def match_facilities(
    records: DataFrame, registry: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Match each facility as spelled in the audit feed, and count its ``records``."""
    named_records = records.filter(
        "facility_name IS NOT NULL AND facility_country IS NOT NULL"
    )
    facilities = named_records.groupBy(*FACILITY_COLUMNS).agg(
        expr("count(DISTINCT record_id) AS records")
    )
    column_mapping = {"facility_name": "site_name", "facility_country": "country"}
    matched = match_sites(
        facilities.withColumnsRenamed(column_mapping), registry, rules
    )
    return matched.withColumnsRenamed(
        {site_col: facility_col for facility_col, site_col in column_mapping.items()}
    )


def count_matches(sites: DataFrame) -> DataFrame:
    """Return a single row with the counts of exact, fuzzy and unmatched sites."""
    count_exprs = (
        f"count_if(match_confidence = '{level}') AS {level}_sites"
        for level in CONFIDENCE_LEVELS
    )
    return sites.selectExpr(*count_exprs)


def with_site_match(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the match columns of each row's site, keeping rows whose site is unmatched."""
    return lookup(df, sites.select("location_id", *schemas.MATCH), "location_id")


def link_documents(
    documents: DataFrame, sites: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Add the registry id to each document, using the matches for its provider."""
    is_audit = col("source") == AUDIT_SOURCE
    facility_matches = facilities.selectExpr(
        "location_id",
        "facility_name AS site_name",
        "facility_country AS country",
        "registry_site_id",
    )
    join_keys = ["location_id", "site_name", "country"]
    return union_all(
        lookup(
            documents.filter(is_audit), facility_matches, join_keys, match_nulls=True
        ),
        with_site_match(documents.filter(~is_audit), sites),
    )
