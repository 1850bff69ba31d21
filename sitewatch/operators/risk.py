"""Risk signals derived from non-compliance episodes: per site, per country and over time."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sitewatch.functions.dates import date_literal, to_utc_date
from sitewatch.operators.joins import lookup
from sitewatch.operators.lifecycle import with_episode_dates

GEO_WINDOW_DAYS = 30
GEO_MIN_DETECTIONS = 3

HORIZON_MONTHS = 6
MONTHS_BACK = (0, 6, 12, 18, 24)


@dataclass(frozen=True)
class ScoreWeights:
    """Penalty weights for site scores, and the thresholds for medium and high severity.

    A site with one report resolved in a month three years ago scores about 92. A site with two
    active reports scores about 25.
    """

    per_active_report: float = 25
    per_report: float = 5
    per_year_to_resolve: float = 15
    for_a_report_today: float = 15
    recency_half_life_days: float = 365
    medium_below: float = 75
    high_below: float = 45


DEFAULT_WEIGHTS = ScoreWeights()


def score_sites(
    site_status: DataFrame, today: date | None, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score each site from 0 to 100 as a proxy for severity, which the regulator does not provide."""
    penalty_expr = f"""
        {weights.per_active_report}D * active_ncr_count
        + {weights.per_report}D * total_ncr_count
        + {weights.per_year_to_resolve}D * coalesce(avg_resolution_days / 365, 0)
        + {weights.for_a_report_today}D
          * coalesce(pow(0.5, days_since_last_ncr / {weights.recency_half_life_days}D), 0)"""
    severity_expr = f"""CASE WHEN total_ncr_count = 0 THEN 'none'
                        WHEN score < {weights.high_below} THEN 'high'
                        WHEN score < {weights.medium_below} THEN 'medium'
                        ELSE 'low' END"""
    return (
        site_status.selectExpr(
            "location_id",
            "active_ncr_count",
            "total_ncr_count",
            "avg_resolution_days",
            f"datediff({date_literal(today)}, last_ncr_date) AS days_since_last_ncr",
        )
        .withColumn("score", expr(f"greatest(100 - ({penalty_expr}), 0)"))
        .withColumn("severity_proxy", expr(severity_expr))
    )


def count_daily_detections(episodes: DataFrame) -> DataFrame:
    """Count ``detections`` per country and day, omitting days with none."""
    by_country_day = episodes.groupBy(
        "country", to_utc_date("detected_at").alias("detection_date")
    )
    return by_country_day.agg(expr("count(*) AS detections"))


def flag_countries(
    daily_counts: DataFrame, min_detections: int = GEO_MIN_DETECTIONS
) -> DataFrame:
    """Add each country's rolling 30-day detection count, and flag clusters.

    A cluster may indicate a change in a country's inspections rather than problems at single sites.
    """
    rolling_window = f"""PARTITION BY country ORDER BY unix_date(detection_date)
                    RANGE {GEO_WINDOW_DAYS - 1} PRECEDING"""
    rolling_counts = daily_counts.withColumn(
        "detections_30d", expr(f"sum(detections) OVER ({rolling_window})")
    )
    return rolling_counts.withColumn(
        "is_flagged", expr(f"detections_30d >= {min_detections}")
    )


def summarize_sites_per_run(bronze: DataFrame) -> DataFrame:
    """Return the latest row's update date and country, and the last inspection, per site and run."""
    newest_first = "last_updated_date IS NULL, -unix_date(last_updated_date)"
    sort_key = f"struct({newest_first}, source_file, row_ord)"
    return bronze.groupBy("location_id", "ingested_at", "ingestion_batch_id").agg(
        expr("max(last_updated_date) AS last_updated_date"),
        expr(f"min_by(country, {sort_key}) AS country"),
        expr("max(inspection_end_date) AS inspected_on"),
    )


def risk_features(
    sites_per_run: DataFrame,
    episodes: DataFrame,
    today: date | None,
    months_back: Sequence[int] = MONTHS_BACK,
) -> DataFrame:
    """Build point-in-time features for each cutoff and site known by then, using only earlier runs.

    ``label`` indicates whether a report followed within six months of the cutoff, and is null if
    that period has not yet elapsed.
    """
    cutoffs = ", ".join(
        f"""named_struct('months_back', {months},
                         'cutoff', add_months({date_literal(today)}, {-months}),
                         'horizon', add_months({date_literal(today)}, {HORIZON_MONTHS - months}))"""
        for months in months_back
    )
    explode_cutoffs_expr = f"inline(array({cutoffs}))"

    known_sites = (
        sites_per_run.selectExpr("*", explode_cutoffs_expr)
        .filter(to_utc_date("ingested_at") < col("cutoff"))
        .groupBy("location_id", "months_back", "cutoff")
        .agg(
            expr(
                """max_by(country, struct(last_updated_date, ingested_at, ingestion_batch_id))
                      AS country"""
            ),
            expr("max(inspected_on) AS inspected_on"),
        )
    )

    dated_episodes = with_episode_dates(episodes).selectExpr("*", explode_cutoffs_expr)
    episode_stats = dated_episodes.groupBy("location_id", "months_back").agg(
        expr("count_if(detected_on < cutoff) AS detected"),
        expr("count_if(resolved_on < cutoff) AS resolved"),
        expr(
            """avg(datediff(resolved_on, detected_on)) FILTER (WHERE resolved_on < cutoff)
                  AS avg_resolution_days"""
        ),
        expr("any(detected_on >= cutoff AND detected_on < horizon) AS reported_next"),
    )
    recent_episodes = dated_episodes.filter(
        f"datediff(cutoff, detected_on) BETWEEN 1 AND {GEO_WINDOW_DAYS}"
    )
    country_counts = recent_episodes.groupBy("country", "months_back").agg(
        expr("count(*) AS in_country")
    )

    sites = known_sites.join(episode_stats, ["location_id", "months_back"], "left")
    return lookup(sites, country_counts, ["country", "months_back"]).selectExpr(
        "months_back",
        "cutoff",
        "location_id",
        "country",
        "coalesce(detected, 0) AS total_ncr_count",
        "coalesce(detected - resolved, 0) AS active_ncr_count",
        "avg_resolution_days",
        "datediff(cutoff, inspected_on) AS days_since_inspection",
        f"coalesce(in_country, 0) >= {GEO_MIN_DETECTIONS} AS in_geo_risk",
        f"if(months_back >= {HORIZON_MONTHS}, int(reported_next IS TRUE), NULL) AS label",
    )
