"""Mix sources to target weights with pivotal sampling, using only DataFrame operations.

A source's target divided by its size is the expected number of copies of each of its documents.
The fractional part is rounded with the pivotal method (Deville and Tillé, 1998): each step randomly
transfers mass between two undecided documents until one is rounded up or down, preserving their
total mass and each one's expected value. Every node of a reduction tree passes one undecided
document to its parent, so a source of any size misses its target by at most half a document.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sitewatch.operators.joins import lookup, union_all
from sitewatch.operators.ranking import number_in_order
from sitewatch.session import materialize

WORD_COUNT = r"coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0)"

_DOCUMENT_KEY = ["source", "doc_id"]


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are ordered by code point, with nulls last.
    """
    sources = docs.selectExpr(
        "0 AS corpus", "source IS NULL AS is_last", "source"
    ).distinct()
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    numbered = number_in_order(sources, "corpus", ["is_last", "source"])
    return numbered.select("source", get(lit(list(cycle)), cycle_index).alias("weight"))


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, total_share: float, max_copies: float
) -> DataFrame:
    """Add a ``target`` size for each ``source``, given its ``source_size``.

    A budget of ``total_share`` times the total size is allocated by weight. Each target is capped
    at ``max_copies`` times its source's size, and the excess is redistributed until no target
    exceeds its cap.
    """
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sources = materialize(
        lookup(sources, weights.filter("weight > 0"), "source", match_nulls=True)
    )
    cap = col("source_size") * float(max_copies)
    allocation = col("weight") * _words_per_weight(weighted_sources, cap, total_share)
    target = when(allocation.isNotNull(), least(cap, allocation)).otherwise(0.0)
    return weighted_sources.select(*sources.columns, target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: float = 2,
    size: str = WORD_COUNT,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Return ``size``, ``source_size``, ``target`` and ``copies`` per ``source`` and ``doc_id``.

    ``weights`` must have ``source`` and ``weight``, and ``size`` is a SQL expression over ``docs``.
    Each node of the reduction tree holds about ``fan_in`` documents. The result is deterministic
    for the same rows and settings, regardless of partitioning.

    A null source is treated like any other, and sources without a positive weight get no copies.
    Null or blank texts have size 0 and are never rounded up. Rows with the same source and id,
    including null, count as one document with their sizes summed. Empty input returns an empty
    result.
    """
    if fan_in < 2:
        raise ValueError("A node needs room for at least two documents")
    doc_sizes = docs.select(*_DOCUMENT_KEY, expr(size).cast("long").alias("size"))
    doc_sizes = materialize(
        doc_sizes.groupBy(*_DOCUMENT_KEY).agg(expr("coalesce(sum(size), 0) AS size"))
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), ceil(F.count("*") / fan_in).alias("leaves")
    )
    rate = expr("coalesce(try_divide(target, source_size), 0)")
    targets = compute_source_targets(
        sources, weights, total_share, max_copies
    ).withColumn("rate", rate)

    doc_rates = lookup(doc_sizes, targets, "source", "inner", match_nulls=True)
    undecided = doc_rates.select(
        *_DOCUMENT_KEY,
        "size",
        expr("size * (rate - floor(rate)) AS mass"),
        pmod(xxhash64("doc_id", lit(seed)), "leaves").alias("node"),
    ).filter("mass > 0")
    max_leaves = targets.agg(F.max("leaves")).first()[0] or 1
    rounded_up = _select_rounded_up_docs(
        undecided, max_leaves, fan_in, seed
    ).withColumn("extra", lit(1))
    return lookup(doc_rates, rounded_up, _DOCUMENT_KEY, match_nulls=True).selectExpr(
        *_DOCUMENT_KEY,
        "size",
        "source_size",
        "target",
        "floor(rate) + coalesce(extra, 0) AS copies",
    )


def mix(docs: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """Resample ``docs``, emitting each row the number of times given by ``plan_mix``."""
    plan = (
        plan_mix(docs, weights, **settings)
        .filter("copies > 0")
        .select(*_DOCUMENT_KEY, "copies")
    )
    rows = docs.select(*_DOCUMENT_KEY, struct("*").alias("row"))
    sampled_rows = lookup(rows, plan, _DOCUMENT_KEY, "inner", match_nulls=True)
    return sampled_rows.selectExpr("row", "explode(sequence(1, copies))").select(
        "row.*"
    )


def _words_per_weight(
    weighted_sources: DataFrame, cap: Column, total_share: float
) -> float:
    """Return the words allocated per unit of weight to sources that stay below their ``cap``.

    Uses water-filling: each pass caps the sources that the current allocation would saturate and
    redistributes the remaining budget among the others. Each pass is a single aggregation, so this
    scales to as many sources as there are documents.
    """
    unit_allocation, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * unit_allocation
        total_words, num_capped, capped_words, uncapped_weight = weighted_sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return unit_allocation
        unit_allocation = (total_words * total_share - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _select_rounded_up_docs(
    undecided: DataFrame, max_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Select the documents that get an extra copy. ``mass`` is each one's expected extra words."""
    rounded_up_dfs = []
    for level in count():
        hash_bits = xxhash64(*_DOCUMENT_KEY, lit(seed), lit(level))
        draw = (shiftrightunsigned(hash_bits, 11) / 2.0**53).alias("draw")
        # Process the longest documents first so that the one left undecided tends to be short.
        candidates = sort_array(
            collect_list(struct("size", "doc_id", "mass", draw)), False
        )
        nodes = undecided.groupBy("source", "node").agg(candidates.alias("entrants"))
        nodes = materialize(
            nodes.select(
                "source", "node", _pivotal_sample(col("entrants")).alias("end")
            )
        )
        rounded_up_dfs.append(
            nodes.selectExpr("source", "explode(end.raised) AS doc_id")
        )
        undecided = nodes.selectExpr(
            "source", f"node DIV {fan_in} AS node", "end.undecided.*"
        )
        if max_leaves <= fan_in**level:
            return union_all(
                *rounded_up_dfs,
                undecided.filter("2 * mass >= size").select(*_DOCUMENT_KEY),
            )


def _pivotal_sample(candidates: Column) -> Column:
    """Reduce a node's candidates to rounded-up ids (``raised``) and one ``undecided`` document."""
    empty_ids = F.slice(candidates["doc_id"], 1, 0)
    initial_state = struct(candidates[0].alias("undecided"), empty_ids.alias("raised"))
    return aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, _pivotal_step
    )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    pivot = state["undecided"]
    total_mass = pivot["mass"] + challenger["mass"]
    max_gain = least(pivot["size"] - pivot["mass"], challenger["mass"])
    max_loss = least(challenger["size"] - challenger["mass"], pivot["mass"])

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        """Transfer mass until the recipient is rounded up or the donor is rounded down."""
        recipient_rounded_up = struct(
            donor.withField("mass", total_mass - recipient["size"]).alias("undecided"),
            concat(state["raised"], array(recipient["doc_id"])).alias("raised"),
        )
        donor_rounded_down = struct(
            recipient.withField("mass", total_mass).alias("undecided"),
            state["raised"].alias("raised"),
        )
        return when(total_mass >= recipient["size"], recipient_rounded_up).otherwise(
            donor_rounded_down
        )

    pivot_gains_mass = challenger["draw"] * (max_gain + max_loss) < max_loss
    return when(pivot_gains_mass, transfer_mass(pivot, challenger)).otherwise(
        transfer_mass(challenger, pivot)
    )
