"""Manual match review: generate candidates for curators and apply their decisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor

from sitewatch import schemas
from sitewatch.functions.similarity import name_score
from sitewatch.operators.joins import fan_out, lookup
from sitewatch.operators.matching import with_registry_id
from sitewatch.operators.ranking import first_per_key, top_per_key
from sitewatch.operators.similarity_join import similar_names, find_similar_pairs
from sitewatch.session import materialize

DECISIONS = ("merge", "link", "separate", "defer")

PAIR_KEY = ("location_id", "registry_site_id")

_IS_NON_MATCH = "decision IN ('link', 'separate')"


def with_registry_entry(reviews: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the registry name, address and city to reviews, dropping unknown registry ids."""
    entries = registry.selectExpr(
        "registry_site_id",
        "canonical_name",
        "canonical_address",
        "city AS canonical_city",
    )
    return lookup(reviews, entries, "registry_site_id", "inner")


def verdicts(reviews: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the latest valid decision for each pair of site and existing registry entry."""
    valid_reviews = reviews.filter(col("decision").isin(*DECISIONS))
    latest = first_per_key(valid_reviews, PAIR_KEY, "decided_at DESC, review_id DESC")
    return with_registry_entry(latest, registry)


def labelled_pairs(reviews: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the non-deferred pairs, with ``label`` 1 for a merge and 0 otherwise."""
    decisions = verdicts(reviews, registry).filter("decision <> 'defer'")
    return decisions.withColumn("label", expr("int(decision = 'merge')"))


def score_reviews(reviews: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the name similarity score for each review of an existing registry entry."""
    distinct_reviews = reviews.select(
        "review_id", "registry_site_id", "site_name"
    ).distinct()
    name_columns = "site_name", "canonical_name"
    return with_registry_entry(distinct_reviews, registry).select(
        "review_id", *name_columns, name_score(*name_columns).alias("score")
    )


def calibrate_threshold(
    pairs: DataFrame, cutoffs: Sequence[int] = range(50, 101)
) -> DataFrame:
    """Compute precision and recall per integer cutoff from a score histogram of labelled pairs."""
    score_bin = floor(name_score("site_name", "canonical_name")).alias("points")
    histogram = pairs.select(score_bin, "label").groupBy("points", "label").count()

    def count_where(condition: str) -> str:
        return f"aggregate(bins, 0L, (sum, bin) -> sum + if({condition}, bin.count, 0))"

    return (
        histogram.selectExpr("collect_list(struct(points, label, count)) AS bins")
        .selectExpr("bins", f"explode(array({', '.join(map(str, cutoffs))})) AS cutoff")
        .selectExpr(
            "cutoff",
            f"{count_where('bin.label = 1 AND bin.points >= cutoff')} AS true_positives",
            f"{count_where('bin.label = 0 AND bin.points >= cutoff')} AS false_positives",
            f"{count_where('bin.label = 1 AND bin.points < cutoff')} AS false_negatives",
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS match_precision",
            "try_divide(true_positives, true_positives + false_negatives) AS match_recall",
        )
    )


def review_candidates(
    sites: DataFrame, registry: DataFrame, threshold: float = 70, top_k: int = 3
) -> DataFrame:
    """Rank same-country registry entries by name and address for each site with no exact match.

    A site without candidates gets one row with rank 0, since it may be a new site.
    """
    keys = ["country", "name", "address"]
    exact_lookup = with_registry_id(sites.drop("registry_site_id"), registry)
    unmatched = materialize(
        exact_lookup.filter("registry_site_id IS NULL").selectExpr(
            "location_id", "country", "site_name AS name", "address_1 AS address"
        )
    )
    entries = registry.selectExpr(
        "country",
        "canonical_name AS name",
        "canonical_address AS address",
        "registry_site_id AS entry_id",
    )
    # Ties between identical entries are broken by id, so only the first top_k can be candidates.
    entries = top_per_key(entries, keys, "entry_id", top_k, "_copy").drop("_copy")
    probes = unmatched.select(*keys).distinct()
    scored = similar_names(probes, entries, ["country"], threshold, top_k)
    ranked = top_per_key(
        scored, keys, "score DESC, distance NULLS LAST, entry_id", top_k, "rank"
    )
    return lookup(unmatched, ranked, keys, match_nulls=True).selectExpr(
        "location_id",
        "coalesce(rank, 0) AS candidate_rank",
        "entry_id AS registry_site_id",
        "score AS name_score",
        "distance AS address_distance",
    )


def apply_review_decisions(sites: DataFrame, decisions: DataFrame) -> DataFrame:
    """Override site matches: ``merge`` confirms a match; ``link`` or ``separate`` rejects it."""
    per_site = decisions.groupBy("location_id").agg(
        *(
            expr(f"""max_by(registry_site_id, struct(decided_at, review_id))
                       FILTER (WHERE decision = '{decision}') AS {name}""")
            for decision, name in (("merge", "merged_id"), ("link", "related_site_id"))
        )
    )
    rejected = decisions.filter(_IS_NON_MATCH).selectExpr(*PAIR_KEY, "true AS refused")
    joined = lookup(
        lookup(sites.drop("related_site_id"), per_site, "location_id"),
        rejected,
        PAIR_KEY,
    )
    overrides = {
        "registry_site_id": "coalesce(merged_id, if(refused, NULL, registry_site_id))",
        "match_confidence": """CASE WHEN merged_id IS NOT NULL THEN 'confirmed'
                                    WHEN refused THEN 'rejected'
                                    ELSE match_confidence END""",
        "match_score": "if(merged_id IS NOT NULL OR refused, NULL, match_score)",
    }
    columns = {name: expr(sql) for name, sql in overrides.items()}
    return joined.withColumns(columns).drop("merged_id", "refused")


def extend_registry(
    registry: DataFrame, sites: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Add a registry entry for each unregistered site whose decisions are all non-matches."""
    all_rejected = (
        decisions.groupBy("location_id")
        .agg(expr(f"every({_IS_NON_MATCH}) AS is_new"))
        .filter("is_new")
    )
    new_sites = with_registry_id(all_rejected, registry).filter(
        "registry_site_id IS NULL"
    )
    new_entries = sites.join(new_sites, "location_id", "left_semi").selectExpr(
        "concat('NEW-', location_id) AS registry_site_id",
        "location_id",
        "site_name AS canonical_name",
        "address_1 AS canonical_address",
        "city",
        "country",
        "'review' AS origin",
    )
    entries = registry.selectExpr(*schemas.REGISTRY_ENTRY, "'registry' AS origin")
    return entries.unionByName(new_entries)


def find_duplicate_entries(registry: DataFrame, threshold: float = 90) -> DataFrame:
    """Find pairs of entries with the same location id, or the same city and a similar name."""
    first = registry.selectExpr(
        "registry_site_id AS first_id",
        "location_id",
        "country",
        "city",
        "canonical_name AS name",
    )
    second = registry.selectExpr(
        "registry_site_id AS second_id", "location_id", "canonical_name AS second_name"
    )
    by_location = (
        fan_out(first.drop("country", "city"), second, "location_id")
        .filter("first_id < second_id")
        .withColumn("name_score", name_score("name", "second_name"))
        .selectExpr("first_id", "second_id", "true AS same_location_id", "name_score")
    )
    similar = find_similar_pairs(
        first, "first_id", ["country", "city"], threshold, tile_names=512
    )
    by_name = similar.withColumnRenamed("entry_id", "second_id")
    by_name_only = by_name.join(
        second, ["second_id", "location_id"], "left_anti"
    ).selectExpr(
        "least(first_id, second_id)", "greatest(first_id, second_id)", "false", "score"
    )
    return by_location.union(by_name_only)
