"""Recommend alternative suppliers to the clients of a blocked site.

Scopes are skewed: a few are held by most sites, so joining on any shared scope would be quadratic.
Instead, both sides are indexed by subsets of their scopes. A skewed subset keeps only its top
candidates and is split by adding one more scope. This pruning is lossless: a candidate dropped from
the subset it shares with a blocked site is outranked by enough others that share at least as many
scopes.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, expr, size

from sitewatch import schemas
from sitewatch.functions.dates import date_literal
from sitewatch.operators.joins import FAN_OUT_TILE_ROWS, fan_out, lookup, union_all
from sitewatch.operators.ranking import first_per_key, top_per_key
from sitewatch.operators.versions import latest
from sitewatch.session import materialize, materialize_counted

# A subset with fewer pairs than this is not worth splitting on its own. Smaller subsets are split
# only if their combined savings exceed PAIRS_PER_LEVEL, the cost of one more index level.
PAIRS_PER_SUBSET = FAN_OUT_TILE_ROWS**2
PAIRS_PER_LEVEL = 16 * PAIRS_PER_SUBSET

CASE = ("client_id", "location_id")
RECOMMENDATION_COLUMNS = (
    *CASE,
    "alternative_rank",
    "alternative_location_id",
    "shared_scopes",
    "total_ncr_count",
)

_NEVER_REPORTED = 2**31 - 1
_LOCATION_COLUMNS = ("canonical_name", "city", "country", "region")


def site_profiles(registry: DataFrame) -> DataFrame:
    """Return each site's name, location and sorted, distinct scopes from its lowest registry id."""
    with_location = registry.filter("location_id IS NOT NULL")
    entries = first_per_key(with_location, "location_id", "registry_site_id")
    scopes = "sort_array(array_distinct(array_compact(scopes))) AS scopes"
    return entries.selectExpr("location_id", *_LOCATION_COLUMNS, scopes).filter(
        "size(scopes) > 0"
    )


def certified_sites(bronze: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the sites with a certificate listed in or after the latest full snapshot."""
    cutoff = (
        runs.filter("is_full_snapshot").agg(expr("max(unix_micros(run_ts))")).first()[0]
    )
    recent = (
        bronze
        if cutoff is None
        else bronze.filter(f"ingested_at >= timestamp_micros({cutoff})")
    )
    listed_refs = recent.select("doc_ref").distinct()
    certificates = latest(bronze, "doc_ref").filter(
        f"document_type = '{schemas.CERTIFICATE}'"
    )
    return certificates.join(listed_refs, "doc_ref").select("location_id").distinct()


def candidate_sites(
    status: DataFrame, certified: DataFrame, profiles: DataFrame, today: date | None
) -> DataFrame:
    """Return certified sites with no active report and the full months since last resolution."""
    today_sql = date_literal(today)
    months = f"int(months_between(trunc({today_sql}, 'MM'), trunc(last_resolved_date, 'MM')))"
    full_months = (
        f"{months} - int(add_months(last_resolved_date, {months}) > {today_sql})"
    )
    return (
        status.filter("active_ncr_count = 0")
        .join(certified, "location_id")
        .join(profiles.filter("region IS NOT NULL"), "location_id")
        .selectExpr(
            "location_id AS alternative_location_id",
            "region",
            "scopes AS offered",
            "total_ncr_count",
            f"coalesce({full_months}, {_NEVER_REPORTED}) AS months_clear",
        )
    )


def select_top_alternatives(
    eligibility: DataFrame,
    profiles: DataFrame,
    candidates: DataFrame,
    preference: str = "total_ncr_count",
    fit: str = "shared_scopes DESC",
    count: int = 5,
) -> DataFrame:
    """Return the top ``count`` candidates for each client and blocked supplier.

    ``alternative_rank`` orders by ``fit``, then ``preference``, then id. Both are SQL ORDER BY
    expressions. ``preference`` may only reference candidate columns. ``fit`` must be monotonic: it
    must never rank a candidate below one that shares no more scopes and is less preferred.
    """
    preference = f"{preference}, alternative_location_id"
    shortlist = select_top_candidates(
        build_demands(eligibility, profiles), candidates, preference, fit, count
    )
    return top_per_key(
        shortlist.drop("region"),
        CASE,
        f"{fit}, {preference}",
        count,
        "alternative_rank",
    )


def build_demands(eligibility: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per client, blocked supplier and ``region`` the client can buy from."""
    blocked = eligibility.filter("eligibility = 'blocked'")
    return lookup(
        blocked, profiles.drop(*_LOCATION_COLUMNS), "location_id", "inner"
    ).selectExpr(
        *CASE, "scopes", "grace_months", "explode(array_distinct(regions)) AS region"
    )


def select_top_candidates(
    demands: DataFrame, candidates: DataFrame, preference: str, fit: str, count: int
) -> DataFrame:
    """Join each demand to the top ``count`` candidates in its region.

    Candidates are ranked once per distinct combination of region, grace period and scopes.
    """
    demands = materialize(demands)
    demand_key = ["region", "grace_months", "scopes"]
    pairs = _join_on_shared_scopes(
        demands.select(*demand_key).distinct(), candidates, preference, count
    )
    eligible = pairs.filter("months_clear >= grace_months")
    top_candidates = top_per_key(
        eligible, demand_key, f"{fit}, {preference}", count, "_rank"
    ).drop("_rank")
    return lookup(demands, top_candidates, demand_key, "inner")


def compare_with_blocked_sites(
    ranked: DataFrame, profiles: DataFrame, scores: DataFrame
) -> DataFrame:
    """Add each recommendation's location and compare its scopes and score to the blocked site's."""
    blocked = scores.selectExpr("location_id", "score AS blocked_score")
    alternatives = profiles.join(scores, "location_id").selectExpr(
        "location_id AS alternative_location_id",
        *_LOCATION_COLUMNS,
        "score AS alternative_score",
    )
    enriched = lookup(
        lookup(ranked, blocked, "location_id"), alternatives, "alternative_location_id"
    )
    return enriched.selectExpr(
        "client_id",
        "location_id",
        "alternative_rank",
        "alternative_location_id",
        *_LOCATION_COLUMNS,
        "array_intersect(scopes, offered) AS covered_scopes",
        "array_except(scopes, offered) AS missing_scopes",
        "blocked_score",
        "alternative_score",
    )


def _join_on_shared_scopes(
    demands: DataFrame, candidates: DataFrame, preference: str, count: int
) -> DataFrame:
    """Join each demand to all its possible top-``count`` candidates and add ``shared_scopes``.

    Subsets are only extended with scopes that sort later, so a pair matches on the prefixes of its
    shared scopes. A subset is split when the worst-case cost of splitting is below its pair count.
    """
    join_key = ["region", "subset"]
    entries = union_all(
        demands.withColumn("rest", col("scopes")),
        candidates.withColumn("rest", col("offered")),
    ).withColumn("subset", expr("slice(rest, 1, 0)"))
    extend_exprs = {
        "subset": "array_append(subset, scope)",
        "rest": "slice(rest, at + 2, size(rest))",
    }
    levels, has_skew = [], True
    while has_skew:
        entries = entries.selectExpr("*", "posexplode(rest) AS (at, scope)")
        entries = entries.withColumns(
            {name: expr(sql) for name, sql in extend_exprs.items()}
        )
        costs = entries.groupBy(*join_key).agg(
            expr("double(count(scopes)) * count(offered) AS pairs"),
            expr("sum(pow(2, size(rest))) AS splitting"),
        )
        costs = materialize(costs.filter("pairs > 0"))
        pairs_saved = (
            costs.selectExpr("sum(greatest(pairs - splitting, 0))").first()[0] or 0
        )
        split_threshold = 0 if pairs_saved > PAIRS_PER_LEVEL else PAIRS_PER_SUBSET
        skew_flags = costs.selectExpr(
            *join_key, f"pairs > greatest(splitting, {split_threshold}) AS is_crowded"
        )
        level = lookup(entries.drop("at", "scope"), skew_flags, join_key, "inner")
        level, has_skew = materialize_counted(level, "is_crowded")
        levels.append(level)
        entries = level.filter("is_crowded").drop("is_crowded")

    scope_index = union_all(*levels)
    demand_index = scope_index.filter("offered IS NULL").select(
        *demands.columns, "subset"
    )
    candidate_index = scope_index.filter("scopes IS NULL").select(
        *candidates.columns, "subset", "is_crowded"
    )
    if levels[1:]:
        shortlist = _shortlist_candidates(
            candidate_index.filter("is_crowded"), join_key, preference, count
        )
        candidate_index = materialize(
            candidate_index.filter("NOT is_crowded").unionByName(shortlist)
        )
    is_canonical_subset = (
        "subset = if(is_crowded, common, slice(common, 1, size(subset)))"
    )
    return (
        fan_out(demand_index, candidate_index, join_key)
        .withColumn("common", array_intersect("scopes", "offered"))
        .filter(is_canonical_subset)
        .withColumn("shared_scopes", size("common"))
        .drop("subset", "is_crowded", "common")
    )


def _shortlist_candidates(
    candidates: DataFrame, key: list[str], preference: str, count: int
) -> DataFrame:
    """Keep the candidates that could rank in their key's top ``count`` for some grace period."""
    top_by_months_clear = top_per_key(
        candidates, [*key, "months_clear"], preference, count, "_rank"
    )
    always_eligible_ahead = f"""count_if(months_clear = {_NEVER_REPORTED}) OVER (
        PARTITION BY {", ".join(key)} ORDER BY {preference}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    ranked = top_by_months_clear.withColumn("_ahead", expr(always_eligible_ahead))
    return ranked.filter(f"_ahead < {count}").drop("_rank", "_ahead")
