"""The name index finds high-scoring matches among common words and prunes losslessly."""

import random

import pytest

from sitewatch.functions.similarity import weighted_ratio
from sitewatch.operators import name_index
from sitewatch.operators.similarity_join import similar_names, find_similar_pairs
from tests.support import brute_force
from tests.support.tables import assert_rows

WORDS = """Nordic Sterile Pharma Alpine Medical Labs Bio Global United Atlantic Central Vaccine
    Works Chemical Health Royal Pacific Generic Fine Active Clinical Supply Research Eastern Western
    Prime Modern Pure Vital GmbH""".split()

PROBES_SCHEMA = "country string, name string"
ENTRIES_SCHEMA = f"{PROBES_SCHEMA}, entry_id string"


def add_typos(rng, name, count):
    for _ in range(count):
        pos = rng.randrange(len(name))
        name = name[:pos] + rng.choice(["", "e", f"{name[pos]}a"]) + name[pos + 1 :]
    return name


VARIANTS = {
    "reordered": lambda rng, name: " ".join(reversed(name.split())),
    "one typo": lambda rng, name: add_typos(rng, name, 1),
    "three typos": lambda rng, name: add_typos(rng, name, 3),
    "word dropped": lambda rng, name: " ".join(sorted(name.split(), key=len)[1:]),
    "word added": lambda rng, name: f"{rng.choice(WORDS)} {name}",
    "stretch": lambda rng, name: name[3:13],
    "surrounded": lambda rng, name: f"The Old{name}-{rng.choice(WORDS)} of Quux Valley",
}


def tables(spark, probes, entries):
    return (
        spark.createDataFrame(
            [("Norland", name) for name in probes], PROBES_SCHEMA
        ).coalesce(1),
        spark.createDataFrame(
            [("Norland", *e) for e in entries.items()], ENTRIES_SCHEMA
        ).coalesce(1),
    )


def market(size, probes_per_variant):
    rng = random.Random(size)
    entries = {" ".join(rng.sample(WORDS, 3)): f"R{n:05}" for n in range(size)}
    probes = {
        transform(rng, name): variant
        for variant, transform in VARIANTS.items()
        for name in rng.sample(list(entries), probes_per_variant)
    }
    return probes, entries


@pytest.mark.parametrize("size", [500, 5000])
def test_approximate_search_has_high_recall_for_every_variant(spark, size):
    probes, entries = market(size, 40)
    dfs = tables(spark, probes, entries)
    exact = (
        similar_names(*dfs, ["country"], 90, best=1)
        .groupBy("name")
        .max("score")
        .collect()
    )
    approximate = dict(
        name_index.best_strong_names(*dfs, 85).select("name", "score").collect()
    )
    for variant in VARIANTS:
        hits = [
            approximate.get(name) == score
            for name, score in exact
            if probes[name] == variant
        ]
        assert sum(hits) >= 0.95 * len(hits) > 5, variant


def test_pruned_search_is_exact_and_tiles_only_low_scoring_probes(spark, monkeypatch):
    rng, (probes, entries) = random.Random(1), market(120, 12)
    edge_cases = [
        "".join(rng.choices("aab \t𠀋", k=rng.choice([1, 2, 5, 12, 13])))
        for _ in range(120)
    ]
    probes = {
        *probes,
        *edge_cases[:50],
        *(add_typos(rng, name, 1) for name in edge_cases[50:]),
    } - {""}
    entries |= {name: f"Q{n}" for n, name in enumerate(edge_cases[50:])}
    expected = []
    for name in probes:
        scores = weighted_ratio([name] * len(entries), list(entries))
        neg_score, entry_id = min(zip(-scores, entries.values()))
        expected += [(name, entry_id, round(-neg_score, 9))] * bool(-neg_score >= 85)

    tiled_probe_counts = []

    def similar_names_spy(unresolved_df, *args):
        tiled_probe_counts.append(unresolved_df.count())
        return similar_names(unresolved_df, *args)

    monkeypatch.setattr(name_index, "similar_names", similar_names_spy)
    monkeypatch.setattr(name_index, "INDEXED_FROM_TILES", 2)
    actual = name_index.best_names(*tables(spark, probes, entries), 85, tile_names=64)
    assert_rows(actual.select("name", "entry_id", "score"), expected)
    assert tiled_probe_counts[0] < len(probes) - 40


def test_self_join_returns_each_pair_once(spark):
    names = [*market(40, 8)[0], *market(40, 8)[1], "Twin", "Twin", "", None]
    rows = [("Norland", name, str(n)) for n, name in enumerate(names)]
    df = spark.createDataFrame(rows, f"{PROBES_SCHEMA}, id string")
    actual = find_similar_pairs(df, "id", ["country"], 90, tile_names=16)
    pairs = ((a, x, b, y) for _, x, a in rows for _, y, b in rows if a < b)
    expected = [(a, b) for a, x, b, y in pairs if brute_force.name_score(x, y) >= 90]
    assert_rows(
        actual.selectExpr("least(id, entry_id)", "greatest(id, entry_id)"), expected
    )


def test_index_is_skipped_when_rarest_trigrams_are_not_selective(spark, monkeypatch):
    probes, entries = market(2000, 100)
    dfs = tables(spark, probes, entries)
    expected = [tuple(row) for row in name_index.best_names(*dfs, 85).collect()]

    monkeypatch.setattr(name_index, "INDEXED_FROM_TILES", 1)
    monkeypatch.setattr(
        name_index, "_Index", lambda names: pytest.fail("The index was built")
    )
    assert sorted(map(tuple, name_index.best_names(*dfs, 85).collect())) == sorted(
        expected
    )
