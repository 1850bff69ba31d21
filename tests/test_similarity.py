import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitewatch.functions.packed_texts import PackedTexts
from sitewatch.functions.similarity import edit_distance, weighted_ratio
from sitewatch.functions.similarity_bounds import NameBounds, score_bounds
from sitewatch.operators import similarity_join
from sitewatch.operators.ranking import top_per_key
from sitewatch.operators.similarity_join import similar_names
from tests.support import brute_force
from tests.support.tables import assert_rows

LETTERS = "aabbc  \t \0é𠀋"
names = st.one_of(st.text(LETTERS, max_size=5), st.text(LETTERS, max_size=24))
name_pairs = st.lists(st.tuples(names, names), min_size=1, max_size=8)
name_lists = st.lists(names.filter(bool), min_size=1, max_size=8)


@pytest.mark.parametrize(
    ("a", "b", "score"),
    [
        ("Acme Labs Ltd", "Acme Labs Ltd", 100),
        ("Acme Labs Ltd", "Acme Labs Ltd.", 2600 / 27),
        ("Acme Labs Ltd", "Labs Acme Ltd", 95),
        ("Acme Labs Ltd", "ACME LABS LTD", 1000 / 26),
        ("Acme", "Acme Laboratories", 90),
        ("Zeta GmbH", "Northern Sterile Works GmbH", 85.5),
        ("A", "Northern A Works", 60),
        ("abcdefghijklmnopqrst", "abcdefghijklmnopqXYZ", 85),
        ("", "", 0),
        (None, "Acme", 0),
    ],
)
def test_worked_examples_are_exact(a, b, score):
    assert weighted_ratio([a, b], [b, a]).tolist() == [score, score]


@given(name_pairs)
@settings(deadline=None, max_examples=300, database=None)
def test_scores_and_distances_equal_the_textbook(pairs):
    assert weighted_ratio(*zip(*pairs)).tolist() == [
        brute_force.name_score(*p) for p in pairs
    ]
    assert edit_distance(*zip(*pairs)).tolist() == [
        brute_force.levenshtein(*p) for p in pairs
    ]


def test_long_names_are_compared_whole():
    dice = random.Random(3)
    lengths = [
        (63, 64),
        (64, 64),
        (64, 100),
        (65, 66),
        (70, 140),
        (129, 130),
        (20, 300),
        (300, 310),
    ]
    pairs = [
        tuple("".join(dice.choices("abcdefg ", k=n)) for n in pair) for pair in lengths
    ]
    assert weighted_ratio(*zip(*pairs)).tolist() == [
        brute_force.name_score(*p) for p in pairs
    ]


@given(name_lists, name_lists)
@settings(deadline=None, max_examples=300, database=None)
def test_bounds_never_exclude_the_true_score(left, right):
    floor, ceiling = score_bounds(left, right)
    scores = weighted_ratio(*zip(*((a, b) for a in left for b in right))).reshape(
        floor.shape
    )
    assert (scores >= floor).all()
    assert ((scores == floor) | (scores <= ceiling)).all()


@pytest.mark.parametrize("tile_names", [7, 2048])
@pytest.mark.parametrize(("threshold", "best"), [(85, 1), (70, 3), (90, None), (40, 2)])
def test_join_finds_what_scoring_all_pairs_finds(spark, threshold, best, tile_names):
    dice = random.Random(threshold)
    words = ["Acme", "Acne", "Labs", "GmbH", "Pharmaceuticals", "Zeta", "X"]

    def draw():
        name = " ".join(dice.choices(words, k=dice.randrange(5)))
        country = dice.choice(["big", "big", "big", "small", "", None])
        return (
            country,
            dice.choice([name] * 9 + [None]),
            dice.choice(["1 Way", "12 Way", "", None]),
        )

    probes = list({draw(): None for _ in range(40)})
    entries = [(*draw(), f"R{number}") for number in range(50)]
    expected = []
    for country, name, address in probes:
        found = []
        for other_country, other_name, other_address, entry_id in entries:
            score = brute_force.name_score(name, other_name)
            if country and country == other_country and score >= threshold:
                unknown = None in (address, other_address)
                distance = (
                    None if unknown else brute_force.levenshtein(address, other_address)
                )
                found.append((-score, unknown, distance, entry_id))
        expected += [
            (country, name, address, entry, gap)
            for _, _, gap, entry in sorted(found)[:best]
        ]

    schema = "country string, name string, address string"
    joined = similar_names(
        spark.createDataFrame(probes, schema),
        spark.createDataFrame(entries, f"{schema}, entry_id string"),
        ["country"],
        threshold,
        best,
        tile_names,
    )
    if best:
        order = "score DESC, distance NULLS LAST, entry_id"
        joined = top_per_key(
            joined, ["country", "name", "address"], order, best, "rank"
        )
    assert_rows(joined.drop("score", "rank"), expected)


def make_company_tile(size):
    """Probes and entries whose names and addresses are made up for the test."""
    dice = random.Random(size)

    def stem():
        return "".join(
            dice.choice("bdgklmnrst") + dice.choice("aeiou") for _ in range(3)
        )

    trades = ["Pharmaceuticals GmbH", "Laboratories GmbH", "Therapeutics", "GmbH"]
    rows = [
        (
            "Norland",
            f"{stem()} {dice.choice(trades)}",
            f"{stem()} Way {n % 9}",
            entry_id,
        )
        for n in range(size)
        for entry_id in (None, f"R{n:05}")
    ]
    return pd.DataFrame(rows, columns=["country", "name", "address", "entry_id"])


def spy_on_pair_counts(monkeypatch, target, measure):
    counts = []

    def counting(left, right):
        counts.append(len(left))
        return measure(left, right)

    monkeypatch.setattr(
        f"sitewatch.{target}.{measure.__name__}", counting, raising=False
    )
    return counts


def test_names_that_share_a_trade_are_ruled_out_unscored(monkeypatch):
    scored = spy_on_pair_counts(
        monkeypatch, "operators.similarity_join", weighted_ratio
    )
    found = similarity_join._search_tile(make_company_tile(1000), ["country"], 85, 1)
    assert len(found) > 900
    assert sum(scored) < 8 * 1000


@pytest.mark.parametrize("threshold", [30, 57, 70, 85, 85.5, 90, 95, 100])
@pytest.mark.parametrize("best", [1, 3, None])
def test_a_tile_loses_no_pair_of_odd_long_or_rare_names(threshold, best):
    dice = random.Random(f"{threshold} {best}")
    rare = [chr(0x4E00 + n) for n in range(400)]
    words = [
        "".join(dice.choices(of, k=dice.randint(1, 9)))
        for of in [LETTERS, "abc", rare] * 25
    ]
    sizes = dice.choices([1, 1, 2, 2, 3, 4, 10, 14, 60], k=60)
    texts = [" ".join(dice.choices(words[: 6 * size], k=size)) for size in sizes]
    probes = [text[dice.randrange(2) :] or "a" for text in texts[:30]]
    entries = texts[15:]
    expected = []
    for row, name in enumerate(probes):
        scores = weighted_ratio([name] * len(entries), entries)
        ranked = sorted(
            (-scores[n], f"R{n:02}") for n in np.flatnonzero(scores >= threshold)
        )
        expected += [(row, entry_id, -score) for score, entry_id in ranked[:best]]

    ids = [None] * len(probes) + [f"R{n:02}" for n in range(len(entries))]
    tile = pd.DataFrame(
        {"country": "Norland", "name": probes + entries, "entry_id": ids}
    )
    found = similarity_join._search_tile(tile, ["country"], threshold, best)
    assert sorted(zip(found.index, found["entry_id"], found["score"])) == sorted(
        expected
    )


@given(name_pairs, st.sampled_from([1, 3, 4]), st.sampled_from([4, 64]))
@settings(deadline=None, max_examples=200, database=None)
def test_packed_distances_equal_the_textbook(pairs, repeats, slots):
    pairs = [(a * repeats, b * repeats) for a, b in pairs]
    packed = PackedTexts([text for pair in pairs for text in pair], slots)
    found = packed.distances(np.arange(2 * len(pairs)).reshape(-1, 2).T)
    assert found.tolist() == [brute_force.levenshtein(*pair) for pair in pairs]


def test_tied_candidates_are_ranked_without_a_table_of_costs_for_each(monkeypatch):
    users = "operators.similarity_join", "functions.packed_texts"
    counts = [spy_on_pair_counts(monkeypatch, user, edit_distance) for user in users]
    found = similarity_join._search_tile(make_company_tile(300), ["country"], 70, 3)
    assert found["distance"].count() == 3 * 300
    assert sum(map(sum, counts)) == 0


def test_the_memory_of_a_tile_does_not_grow_with_its_pairs():
    def peak(size):
        tile = make_company_tile(size)
        tracemalloc.start()
        try:
            similarity_join._search_tile(tile, ["country"], 85, 1)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(2048) < min(2 * peak(1024), 64 << 20)


def test_the_letters_of_an_entry_are_indexed_in_bits_and_not_bytes():
    names = make_company_tile(2048)["name"].tolist()
    NameBounds(names[:1], names[:1])
    tracemalloc.start()
    try:
        bounds = NameBounds(names[:1], names)
        assert tracemalloc.get_traced_memory()[0] < 2000 * bounds.entries
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(("threshold", "best"), [(85, 1), (70, 3), (0, None)])
def test_a_tile_gives_the_same_rows_however_its_probes_are_batched(
    monkeypatch, threshold, best
):
    tile = make_company_tile(70).drop(columns="address")
    whole = similarity_join._search_tile(tile, ["country"], threshold, best)
    monkeypatch.setattr("sitewatch.functions.similarity_bounds.PAIRS_PER_BATCH", 50)
    monkeypatch.setattr("sitewatch.functions.similarity_bounds._PAIRS_AT_ONCE", 600)
    assert similarity_join._search_tile(tile, ["country"], threshold, best).equals(
        whole
    )


def test_long_names_with_common_wording_are_ruled_out_unscored(monkeypatch):
    # The names are made up for the test.
    firms = iter(make_company_tile(240)["name"])
    tile = make_company_tile(40).drop(columns="address")
    tile["name"] = [
        ", ".join(f"the {next(firms)} building" for _ in range(6)) for _ in range(80)
    ]
    tile.loc[0, "name"] = f"{tile.loc[1, 'name']}."
    scored = spy_on_pair_counts(
        monkeypatch, "operators.similarity_join", weighted_ratio
    )
    found = similarity_join._search_tile(tile, ["country"], 85, 1)
    assert found.loc[0, "entry_id"] == "R00000"
    assert sum(scored) <= 2 * len(found)
