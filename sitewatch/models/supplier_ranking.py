"""Rank alternative suppliers by acceptance probability, using a model trained on past offers.

The model combines the baseline rule's inputs (shared scopes and prior reports) with the site's
acceptance history and three affinity features: same country as the blocked site, same owner, and
whether the site already supplies the client. Report and response features are point-in-time: they
use only data from before the offer date. Profiles, owners and client relationships have no history,
so their current values are used.
"""

from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    date_add,
    explode,
    expr,
    lit,
    to_json,
)

from sitewatch.functions.dates import date_literal, to_utc_date
from sitewatch.models.training import Classifier
from sitewatch.operators.alternatives import (
    CASE,
    RECOMMENDATION_COLUMNS,
    build_demands,
    select_top_candidates,
)
from sitewatch.operators.joins import as_of_join, lookup, union_all
from sitewatch.operators.notifications import get_client_site_pairs
from sitewatch.operators.ranking import top_per_key
from sitewatch.plans.warehouse import Warehouse
from sitewatch.session import materialize

HELD_OUT_DAYS = 180

_SITE_KEY = "alternative_location_id"

# Client-independent site features. Smoothing keeps "appeal" near zero for sites with few responses.
_SITE_FEATURES = {
    "reports": "log1p(total_ncr_count)",
    "appeal": "ln((coalesce(accepted, 0) + 4) / (coalesce(declined, 0) + 4))",
}

ACCEPTANCE_CLASSIFIER = Classifier(
    "takes_up",
    {
        "overlap": "shared_scopes",
        **_SITE_FEATURES,
        "same_country": "(country = blocked_country) IS TRUE",
        "same_owner": "(owner = blocked_owner) IS TRUE",
        "buys_there": "is_supplier IS TRUE",
    },
    baseline="shared_scopes - total_ncr_count / (total_ncr_count + 1)",
)


class RankingHistory(NamedTuple):
    """Past offers and responses, non-compliance episodes, site owners and client-site links."""

    offers: DataFrame
    episodes: DataFrame
    owners: DataFrame
    client_sites: DataFrame


def rank_alternatives(
    warehouse: Warehouse,
    history: RankingHistory,
    eligibility: DataFrame,
    profiles: DataFrame,
    candidates: DataFrame,
    top_n: int = 5,
) -> DataFrame:
    """Train the model and return the ``top_n`` eligible candidates per client and blocked supplier.

    Offers from the last ``HELD_OUT_DAYS`` are held out to compare the model with the baseline rule
    in ``model_reports``. Ties in predicted probability are broken by the baseline rule.
    """
    responses = history.offers.filter("taken_up IS NOT NULL").distinct()
    responses = materialize(responses.withColumn("day", to_utc_date("offered_at")))
    sites = materialize(
        lookup(profiles, history.owners, "location_id").selectExpr(
            "location_id",
            "scopes",
            "nullif(country, '') AS country",
            "nullif(organisation_id, '') AS owner",
        )
    )
    client_sites = get_client_site_pairs(history.client_sites).withColumnRenamed(
        "location_id", _SITE_KEY
    )

    examples = _add_ranking_features(
        _add_point_in_time_features(responses, history.episodes), sites, client_sites
    )
    examples = materialize(examples.withColumn("label", expr("int(taken_up)")))
    end_date = date_literal(examples.agg(F.max("day")).first()[0])
    is_recent = expr(f"datediff({end_date}, day) < {HELD_OUT_DAYS}")
    model = ACCEPTANCE_CLASSIFIER.train(
        warehouse, examples.filter(~is_recent), examples.filter(is_recent)
    )

    candidate_stats = lookup(
        candidates, _count_responses(responses, _SITE_KEY), _SITE_KEY
    )
    weights = dict(
        zip(ACCEPTANCE_CLASSIFIER.numbers, model.stages[-1].coefficients.tolist())
    )
    demands = build_demands(eligibility, profiles)
    shortlist = _generate_candidates(
        demands, candidate_stats, sites, client_sites, weights, top_n
    )
    predictions = ACCEPTANCE_CLASSIFIER.predict(
        model, _add_ranking_features(shortlist, sites, client_sites)
    )
    order = f"probability DESC, shared_scopes DESC, total_ncr_count, {_SITE_KEY}"
    ranked = top_per_key(predictions, CASE, order, top_n, "alternative_rank")
    return ranked.selectExpr(
        *RECOMMENDATION_COLUMNS, "probability AS take_up_probability"
    )


def _count_responses(responses: DataFrame, *keys: str) -> DataFrame:
    return responses.groupBy(*keys).agg(
        expr("count_if(taken_up) AS accepted"),
        expr("count_if(NOT taken_up) AS declined"),
    )


def _add_point_in_time_features(responses: DataFrame, episodes: DataFrame) -> DataFrame:
    """Add the site's cumulative report and response counts as of the day before each offer."""
    reports = episodes.select(
        col("location_id").alias(_SITE_KEY),
        to_utc_date("detected_at").alias("day"),
        lit(1).alias("total_ncr_count"),
    )
    running_window = f"(PARTITION BY {_SITE_KEY} ORDER BY day)"
    running_totals = (
        expr(f"sum(sum({name})) OVER {running_window} AS {name}")
        for name in ("accepted", "declined", "total_ncr_count")
    )
    by_site_day = union_all(
        _count_responses(responses, _SITE_KEY, "day"), reports
    ).groupBy(_SITE_KEY, "day")
    lagged_totals = by_site_day.agg(*running_totals).withColumn(
        "day", date_add("day", 1)
    )
    return as_of_join(responses, lagged_totals, _SITE_KEY, "day").fillna(
        0, ["total_ncr_count"]
    )


def _add_ranking_features(
    pairs: DataFrame, sites: DataFrame, client_sites: DataFrame
) -> DataFrame:
    """Add the model inputs for each (client, blocked site, alternative site) combination."""
    alternatives = sites.withColumnsRenamed(
        {"location_id": _SITE_KEY, "scopes": "offered"}
    )
    enriched = lookup(
        lookup(pairs, _rename_as_blocked(sites), "location_id"), alternatives, _SITE_KEY
    )
    suppliers = client_sites.withColumn("is_supplier", lit(True))
    overlap = expr("coalesce(array_size(array_intersect(scopes, offered)), 0)")
    return lookup(enriched, suppliers, ["client_id", _SITE_KEY]).withColumn(
        "shared_scopes", overlap
    )


def _rename_as_blocked(sites: DataFrame) -> DataFrame:
    return sites.withColumnsRenamed(
        {"country": "blocked_country", "owner": "blocked_owner"}
    )


def _generate_candidates(
    demands: DataFrame,
    candidate_stats: DataFrame,
    sites: DataFrame,
    client_sites: DataFrame,
    weights: dict[str, float],
    top_n: int,
) -> DataFrame:
    """Return the candidates that could rank in each demand's ``top_n``, avoiding a cross join.

    The scope index is queried once per combination of affinities, encoded as a blocking key in
    ``region``. A candidate outside the top N of the block matching all its affinities is also
    outside the overall top N, provided the affinity and shared-scope weights are non-negative.
    """

    def explode_blocking_keys(df: DataFrame, *affinities: tuple[str, ...]) -> DataFrame:
        blocking_keys = (
            to_json(expr(f"array(region, {', '.join(key_parts)})"))
            for key_parts in product(*affinities)
        )
        return df.withColumn("region", explode(array_distinct(array(*blocking_keys))))

    site_score = " + ".join(
        f"{weights[name]!r}D * {sql}" for name, sql in _SITE_FEATURES.items()
    )
    site_attrs = sites.selectExpr(f"location_id AS {_SITE_KEY}", "country", "owner")
    candidates = lookup(candidate_stats, site_attrs, _SITE_KEY).withColumn(
        "merit", expr(site_score)
    )
    existing_suppliers = lookup(client_sites, candidates, _SITE_KEY, "inner")
    candidates = explode_blocking_keys(
        union_all(candidates, existing_suppliers),
        ("NULL", "country"),
        ("NULL", "owner"),
        ("string(client_id)",),
    )
    keyed_demands = explode_blocking_keys(
        lookup(demands, _rename_as_blocked(sites).drop("scopes"), "location_id"),
        ("NULL", "blocked_country"),
        ("NULL", "blocked_owner"),
        ("NULL", "string(client_id)"),
    )
    shortlist = select_top_candidates(
        keyed_demands,
        candidates.drop("client_id"),
        preference=f"merit DESC, total_ncr_count, {_SITE_KEY}",
        fit=f"{max(weights['overlap'], 0.0)!r}D * shared_scopes + merit DESC, shared_scopes DESC",
        count=top_n,
    )
    return shortlist.select(
        *CASE, _SITE_KEY, "total_ncr_count", "accepted", "declined"
    ).distinct()
