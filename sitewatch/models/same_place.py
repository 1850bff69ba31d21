"""Predict the probability that a site matches a registry entry, trained on curator decisions.

The name score alone cannot distinguish a company's plants and is sensitive to case and to a single
shared word. The model therefore also compares normalized names (no case or punctuation), addresses
and cities.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    datediff,
    greatest,
    length,
    levenshtein,
    lit,
    regexp_replace,
    try_divide,
)

from sitewatch.functions.dates import to_utc_date
from sitewatch.functions.similarity import name_score
from sitewatch.functions.text import normalize_text
from sitewatch.models.training import Classifier
from sitewatch.plans.warehouse import Warehouse
from sitewatch.session import materialize

HELD_OUT_DAYS = 180

# Features range from -1 (evidence against a match) to 1 (evidence for). Missing values map to 0.
SAME_PLACE_CLASSIFIER = Classifier(
    "same_place",
    numbers={
        "name": "name_score / 50 - 1",
        "strong_name": "greatest(name_score - 85.5, 0) / 14.5",
        "plain_name": "plain_name_score / 50 - 1",
        "name_spelling": "coalesce(name_likeness * 2 - 1, 0)",
        "address": "if(address_score > 0, address_score / 50 - 1, 0)",
        "name_numbers": "coalesce(int(same_name_numbers) - 1, 0)",
        "house_number": "coalesce(int(same_house_number) * 2 - 1, 0)",
        "city_spelling": "coalesce(city_likeness * 2 - 1, 0)",
    },
    baseline="name_score",
)


def add_pair_features(pairs: DataFrame) -> DataFrame:
    """Add name, address and city similarity features to (site, registry entry) pairs."""
    names = normalize_text("site_name"), normalize_text("canonical_name")
    addresses = normalize_text("address_1"), normalize_text("canonical_address")
    return pairs.withColumns(
        {
            "name_score": name_score("site_name", "canonical_name"),
            "plain_name_score": name_score(*names),
            "address_score": name_score(*addresses),
            "name_likeness": _levenshtein_similarity(*names),
            "city_likeness": _levenshtein_similarity(
                normalize_text("city"), normalize_text("canonical_city")
            ),
            "same_name_numbers": _extract_digits("site_name")
            == _extract_digits("canonical_name"),
            "same_house_number": _extract_digits("address_1")
            == _extract_digits("canonical_address"),
        }
    )


def predict_recent_pairs(
    warehouse: Warehouse, labelled_pairs: DataFrame, end_date: date | None
) -> DataFrame:
    """Train on older curator decisions and score the held-out window ending at ``end_date``."""
    is_recent = datediff(lit(end_date), to_utc_date("decided_at")) < HELD_OUT_DAYS
    pairs = materialize(add_pair_features(labelled_pairs))
    model = SAME_PLACE_CLASSIFIER.train(
        warehouse, pairs.filter(~is_recent), pairs.filter(is_recent)
    )
    predictions = SAME_PLACE_CLASSIFIER.predict(model, pairs.filter(is_recent))
    return predictions.select("location_id", "registry_site_id", "label", "probability")


def _levenshtein_similarity(a: Column, b: Column) -> Column:
    return 1 - try_divide(levenshtein(a, b), greatest(length(a), length(b)))


def _extract_digits(column_name: str) -> Column:
    return regexp_replace(column_name, "[^0-9]", "")
