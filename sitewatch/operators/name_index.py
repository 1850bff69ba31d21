"""Find each probe's best name match using a trigram index instead of an all-pairs comparison.

Trigrams are extracted within words, so they do not depend on word order. A pair scoring 90 or more
falls into one of two cases, each of which bounds how many of one name's trigrams can be missing
from the other. For a bound of k, looking up the name's k + 1 rarest trigrams is guaranteed to find
the match (prefix filtering).

* The names are nearly equal, or the probe is nearly contained in the entry. Deleting a character
  from the probe loses at most three trigrams and inserting one loses two, so the score bounds the
  loss.
* The entry is contained in the probe: either as a substring, which loses its two boundary
  trigrams, or as words, except for up to a tenth of their length.

The higher the best score so far, the fewer trigram lookups are needed to rule out a better match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from sitewatch.functions.similarity import LONG_PARTIAL_LENGTH_RATIO, name_score
from sitewatch.operators.joins import fan_out, lookup, union_all
from sitewatch.operators.ranking import first_per_key, top_per_key
from sitewatch.operators.similarity_join import NAMES_PER_TILE, Tiling, similar_names
from sitewatch.session import materialize

STRONG_SCORE = 90

# The index is not considered until one country has this many tiles.
INDEXED_FROM_TILES = 128

# Processing this many initial candidates, including later steps, costs about as much as one tile.
MAX_CANDIDATES_PER_TILE = 100_000

# Trigram loss allowed per probe character in approximate search: one edit per ten characters.
APPROXIMATE_LOSS = 0.3

_PROBE_KEY = ["country", "name"]

_PADDED_NAME = r"concat(' ', regexp_replace(name, r'(?U)[\s\x1c-\x1f]', ' '), ' ')"
_TRIGRAMS = rf"regexp_extract_all({_PADDED_NAME}, r'(?s)(?=(.[^ ].)).', 1)"

# A name of one or two characters can occur inside a word without sharing a trigram with it. Its
# full text is looked up among the substrings of names that are short enough to match it.
_IS_SHORT_NAME = "length(name) <= 2"
_SUBSTRINGS = f"""if(length(name) > {2 * LONG_PARTIAL_LENGTH_RATIO}, array(), flatten(
    transform(sequence(1, length(name)), at -> array(substr(name, at, 1), substr(name, at, 2)))))"""

_HASH_ARRAY_EXPR = "array_distinct(transform({}, text -> hash(text)))".format
_INDEX_KEYS = _HASH_ARRAY_EXPR(f"if({_IS_SHORT_NAME}, array(name), {_TRIGRAMS})")

_MAX_ENTRY_TRIGRAM_LOSS = "greatest(2, length({}) DIV 10)".format


def best_names(
    probes: DataFrame,
    entries: DataFrame,
    threshold: float,
    tile_names: int = NAMES_PER_TILE,
) -> DataFrame:
    """Return the best match per probe ``country`` and ``name``: top ``score``, lowest ``entry_id``.

    When cheaper than tiling, the index resolves probes with a match above ``STRONG_SCORE``, and
    only the rest are compared with every tile of entries. The result is the same either way.
    """
    tiling = Tiling(probes, entries, ["country"], tile_names)
    if tiling.widest_grid < INDEXED_FROM_TILES or not _should_use_index(tiling):
        return _select_best_matches(tiling.search(threshold, best=1))

    index = _Index(tiling.names)
    initial_matches = index.first_leads()
    strong_matches = initial_matches.filter(f"score > {STRONG_SCORE}")
    postings = index.postings_beyond(strong_matches, _max_probe_trigram_loss("score"))
    probe_costs = postings.groupBy(*_PROBE_KEY).agg(
        expr("sum(partners) AS pairs"),
        expr("max(may_lose < size(grams)) AS is_bounded"),
    )
    country_sizes = tiling.names.groupBy("country").agg(
        count("entry_id").alias("entries")
    )
    # Tiling is cheaper for a probe with more candidate pairs than its country has entries.
    resolved = lookup(probe_costs, country_sizes, "country").filter(
        "is_bounded AND pairs <= entries"
    )
    resolved = materialize(resolved.select(*_PROBE_KEY))
    extra_matches = index.follow(postings.join(resolved, _PROBE_KEY, "left_semi"))

    unresolved = tiling.names.filter("entry_id IS NULL").join(
        resolved, _PROBE_KEY, "left_anti"
    )
    entry_names = tiling.names.filter("entry_id IS NOT NULL")
    tiled_matches = similar_names(
        unresolved.select(*_PROBE_KEY),
        entry_names,
        ["country"],
        threshold,
        1,
        tile_names,
    )
    return _select_best_matches(
        union_all(initial_matches, extra_matches, tiled_matches)
    ).filter(col("score") >= threshold)


def best_strong_names(
    probes: DataFrame, entries: DataFrame, threshold: float
) -> DataFrame:
    """Approximate ``best_names`` using only the index, with no exhaustive fallback.

    A best match scoring at least ``STRONG_SCORE`` is guaranteed to be found if it differs by word
    order, added or dropped words, surrounding text or character substitutions, or if it scores at
    least 95. It can be missed only if more than one character in ten was edited. Weaker matches
    may be missed.
    """
    names = materialize(
        union_all(probes, entries).filter("country <> '' AND name <> ''")
    )
    index = _Index(names)
    initial_matches = index.first_leads()
    best_scores = lookup(
        names.filter("entry_id IS NULL").select(*_PROBE_KEY),
        initial_matches,
        _PROBE_KEY,
    )
    max_loss_expr = _max_probe_trigram_loss(f"greatest(score, {STRONG_SCORE})")
    postings = index.postings_beyond(
        best_scores, f"least({max_loss_expr}, length(name) * {APPROXIMATE_LOSS})"
    )
    return _select_best_matches(
        initial_matches.unionByName(index.follow(postings))
    ).filter(col("score") >= threshold)


def _should_use_index(tiling: Tiling) -> bool:
    """Estimate from counts alone whether the probes' rarest trigrams are selective enough.

    The index shuffles its candidate pairs, and the number of distinct trigrams is limited, so in a
    large country even the rarest ones may occur in too many names.
    """
    postings = tiling.names.selectExpr(
        *_PROBE_KEY, "entry_id", f"explode({_INDEX_KEYS}) AS gram"
    )
    entry_counts = (
        postings.filter("entry_id IS NOT NULL").groupBy("country", "gram").count()
    )
    probe_postings = lookup(
        postings.filter("entry_id IS NULL"), entry_counts, ["country", "gram"], "inner"
    )
    num_candidates = (
        top_per_key(probe_postings, _PROBE_KEY, "count", 4, "rank")
        .agg(F.sum("count"))
        .first()[0]
    )
    return (num_candidates or 0) <= MAX_CANDIDATES_PER_TILE * tiling.full_tiles


def _max_probe_trigram_loss(score: str) -> str:
    """Return SQL for a probe's maximum trigram loss in a pair scoring at least ``score``."""
    return f"greatest(2, floor(6 * length(name) * (100 - {score}) / (200 - {score}) + 1E-9))"


def _select_best_matches(scored_pairs: DataFrame) -> DataFrame:
    return first_per_key(scored_pairs, _PROBE_KEY, "score DESC, entry_id")


class _Index:
    """Inverted index from keys to names. ``rank`` orders each name's keys, rarest first."""

    def __init__(self, names: DataFrame):
        exploded = names.selectExpr("*", f"{_INDEX_KEYS} AS grams").selectExpr(
            "*", f"explode(array_union(grams, {_HASH_ARRAY_EXPR(_SUBSTRINGS)})) AS gram"
        )
        gram_counts = exploded.groupBy("country", "gram").agg(
            expr("count_if(entry_id IS NULL) AS probes"),
            expr("count(entry_id) AS entries"),
        )
        name_window = "PARTITION BY country, name, entry_id"
        ranked = (
            lookup(exploded, gram_counts, ["country", "gram"], "inner")
            .selectExpr(
                *exploded.columns,
                "if(entry_id IS NULL, entries, probes) AS partners",
                "array_contains(grams, gram) AS is_own",
            )
            .selectExpr(
                "*",
                f"row_number() OVER ({name_window} ORDER BY is_own DESC, partners, gram) AS rank",
                f"count_if(is_own AND partners = 0) OVER ({name_window}) AS unshared",
            )
        )
        # A probe's initial prefix has enough keys for one typo, and at least two found in entries.
        prefix_length = f"if(entry_id IS NULL, greatest(4, unshared + 2), {_MAX_ENTRY_TRIGRAM_LOSS('name')} + 1)"
        postings = ranked.withColumn(
            "is_first", expr(f"is_own AND rank <= {prefix_length}")
        )
        postings = materialize(postings.filter("partners > 0").drop("unshared"))
        self.probes = postings.filter("entry_id IS NULL")
        self.entries = postings.filter("entry_id IS NOT NULL")

    def first_leads(self) -> DataFrame:
        """Return each probe's best match among entries it contains or its initial prefix finds."""
        probes = self.probes.withColumn(
            "may_lose", expr(_max_probe_trigram_loss(str(STRONG_SCORE)))
        )
        pairs = _find_candidate_pairs(probes.filter("is_first"), self.entries).union(
            _find_candidate_pairs(
                probes.withColumn("may_lose", lit(0)), self.entries.filter("is_first")
            )
        )
        return materialize(_select_best_matches(_score_pairs(pairs)))

    def postings_beyond(self, best_scores: DataFrame, max_loss_expr: str) -> DataFrame:
        """Return the postings each probe must look up to find any match that beats its ``score``."""
        postings = self.probes.join(
            best_scores.select(*_PROBE_KEY, "score"), _PROBE_KEY
        )
        with_max_loss = postings.withColumn("may_lose", expr(max_loss_expr))
        return with_max_loss.filter("is_own AND rank <= may_lose + 1")

    def follow(self, postings: DataFrame) -> DataFrame:
        """Find and score candidates for ``postings``, skipping keys in the initial prefix."""
        return _score_pairs(
            _find_candidate_pairs(
                materialize(postings.filter("NOT is_first")), self.entries
            )
        )


def _find_candidate_pairs(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Join probes to entries by index key, keeping pairs within either side's trigram loss bound."""
    joined = fan_out(
        probes.select(*_PROBE_KEY, "gram", "grams", "may_lose"),
        entries.selectExpr(
            "country", "gram", "entry_id", "name AS entry_name", "grams AS held"
        ),
        ["country", "gram"],
    )
    min_overlap = f"least(size(grams) - may_lose, size(held) - {_MAX_ENTRY_TRIGRAM_LOSS('entry_name')})"
    candidates = joined.filter(f"size(array_intersect(grams, held)) >= {min_overlap}")
    return candidates.select(*_PROBE_KEY, "entry_id", "entry_name")


def _score_pairs(pairs: DataFrame) -> DataFrame:
    score = name_score("name", "entry_name")
    return pairs.distinct().select(*_PROBE_KEY, "entry_id", score.alias("score"))
