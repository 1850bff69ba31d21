"""Sites matched exactly on location id skip the joins needed only for fuzzy matching."""

from unittest import mock

import pytest

from sitewatch import schemas
from sitewatch.operators import matching
from tests.support.tables import assert_rows, frame

SITE_SCHEMA = "location_id string, site_name string, country string"
MATCH_SCHEMA = "registry_site_id string, match_confidence string, match_score double"

# The names are synthetic test data.
REGISTRY_ENTRIES = [
    ("R1", "L1", "Acme Labs", "Norland"),
    ("R2", None, "Zeta Works", "Norland"),
]
EXPECTED_MATCHES = [
    ("L1", "Zeta Works", "Norland", "R1", "exact", None),
    ("L1", "Zeta Works", "Norland", "R1", "exact", None),
    ("L2", "Zeta Works", "Norland", "R2", "fuzzy", 100.0),
    ("L3", "Works Zeta", "Norland", "R2", "fuzzy", 95.0),
    (None, None, "Norland", None, "unmatched", None),
]


def registry(spark, entries):
    columns = "registry_site_id", "location_id", "canonical_name", "country"
    return frame(
        spark, schemas.REGISTRY, [dict(zip(columns, entry)) for entry in entries]
    )


@pytest.fixture
def sites_joined_on():
    with mock.patch.object(matching, "lookup", wraps=matching.lookup) as lookup_spy:
        yield lambda join_keys: {
            site.location_id
            for call in lookup_spy.call_args_list
            if call.args[2] == join_keys
            for site in call.args[0].collect()
        }


def test_exact_matches_skip_join_with_removed_registry_entries(spark, sites_joined_on):
    orphan = "L4", "Acme Labs", "Norland"
    sites = spark.createDataFrame(
        [*EXPECTED_MATCHES, (*orphan, "R0", "fuzzy", 100.0)],
        f"{SITE_SCHEMA}, {MATCH_SCHEMA}",
    )
    old_registry = registry(
        spark, [*REGISTRY_ENTRIES, ("R0", None, "Acme Labs", "Norland")]
    )
    updated = matching.rematch_sites(
        sites.coalesce(1), old_registry, registry(spark, REGISTRY_ENTRIES)
    )
    assert_rows(updated, [*EXPECTED_MATCHES, (*orphan, "R1", "fuzzy", 100.0)])
    assert sites_joined_on("registry_site_id") == {"L2", "L3", "L4", None}


def test_exact_matches_skip_join_on_name(spark, sites_joined_on):
    sites = spark.createDataFrame([site[:3] for site in EXPECTED_MATCHES], SITE_SCHEMA)
    assert_rows(
        matching.match_sites(sites.coalesce(1), registry(spark, REGISTRY_ENTRIES)),
        EXPECTED_MATCHES,
    )
    assert sites_joined_on(["country", "site_name"]) == {"L2", "L3", None}
