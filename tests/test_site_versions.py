"""Tests that the latest version of each site is selected without sorting the full history."""

from datetime import UTC, date, datetime, timedelta
from itertools import combinations, product
from unittest import mock

import pytest

from sitewatch import schemas
from sitewatch.operators import versions
from tests.support.tables import assert_rows, frame

NOON = datetime(2024, 3, 5, 12, tzinfo=UTC)


@pytest.fixture(autouse=True)
def every_history_is_large(monkeypatch):
    monkeypatch.setattr(versions, "SORTED_WHOLE_BYTES", 0, raising=False)


def make_history_df(spark, rows):
    columns = "location_id", "site_name", "last_updated_date", "ingested_at"
    return frame(
        spark, schemas.BRONZE, [dict(zip(columns, row)) for row in rows]
    ).coalesce(2)


def test_versions_from_superseded_loads_are_not_sorted(spark):
    rows = [
        (
            location_id,
            f"Name {age_days}",
            date(2024, 1, 1),
            NOON - timedelta(days=age_days),
        )
        for location_id in ("L1", "", None)
        for age_days in range(20)
    ]
    with mock.patch.object(
        versions, "first_per_key", wraps=versions.first_per_key
    ) as dedup_spy:
        latest_df = versions.get_latest_sites(make_history_df(spark, rows))
    assert_rows(latest_df.select("site_name"), [("Name 0",)] * 3)
    assert dedup_spy.call_args.args[0].count() == 3


def test_selects_latest_version_with_null_extreme_and_nearly_equal_timestamps(spark):
    dates = None, date.min, date(1969, 12, 31), date(2024, 1, 1), date.max
    times = (
        None,
        NOON.replace(year=1950),
        NOON,
        NOON + timedelta.resolution,
        NOON + timedelta(1),
    )
    version_pairs = list(combinations(product(dates, times), 2))
    rows = [
        (f"L{index}", name, *version)
        for index, (older, newer) in enumerate(version_pairs)
        for name, version in (("Loser", older), ("Winner", newer), ("Loser", older))
    ]
    latest_df = versions.get_latest_sites(make_history_df(spark, rows))
    assert_rows(latest_df.select("site_name"), [("Winner",)] * len(version_pairs))
