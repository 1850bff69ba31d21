"""Predict the probability that a site gets a non-compliance report in the next six months."""

from pyspark.sql import DataFrame

from sitewatch.models.training import Classifier
from sitewatch.operators.risk import HORIZON_MONTHS
from sitewatch.plans.warehouse import Warehouse

HISTORY_FEATURES = {
    "ever_reported": "total_ncr_count > 0",
    "reports": "log1p(total_ncr_count)",
    "active_reports": "log1p(active_ncr_count)",
    "years_to_resolve": "log1p(coalesce(avg_resolution_days, 0) / 365)",
    "years_since_inspection": "log1p(greatest(days_since_inspection, 0) / 365)",
    "geo_risk": "in_geo_risk",
}

SITE_RISK_CLASSIFIER = Classifier(
    "site_risk",
    HISTORY_FEATURES,
    baseline="total_ncr_count",
    categories=("country",),
    shrinkage=10,
)


def forecast_risk(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Train on older cutoffs, then score the latest labelled cutoff (held out) and today's."""
    examples = features.filter(f"months_back > {HORIZON_MONTHS}")
    model = SITE_RISK_CLASSIFIER.train(
        warehouse, examples, features.filter(f"months_back = {HORIZON_MONTHS}")
    )
    forecast = SITE_RISK_CLASSIFIER.predict(
        model, features.filter(f"months_back <= {HORIZON_MONTHS}")
    )
    return forecast.select("months_back", "location_id", "label", "probability")
