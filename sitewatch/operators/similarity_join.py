"""An exact similarity join on names that avoids materializing each block's cross product.

Each block, such as a country, is split into tiles of bounded size to prevent task skew. Only
names are shuffled, never pairs. Within a tile, an index prunes most pairs before scoring, the
remaining candidates are scored best first, and only the top matches are returned.

Any finer blocking key would lose matches: two names can reach typical thresholds while sharing
nothing rarer than "Pharma". ``name_index`` filters out probes with a strong match before tiling.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, md5

from sitewatch.functions.packed_texts import PackedTexts
from sitewatch.functions.similarity import weighted_ratio
from sitewatch.functions.similarity_bounds import NameBounds
from sitewatch.operators.joins import lookup, union_all
from sitewatch.schemas import to_ddl
from sitewatch.session import materialize, task_count

# A name is shuffled and preprocessed once per tile it is in. Tiles never hold a full pair matrix.
NAMES_PER_TILE = 16384

# Blocks of up to SMALL_BLOCK_SIZE names share tiles of about PACKED_NAMES to reduce UDF calls.
SMALL_BLOCK_SIZE = 128
PACKED_NAMES = 512

_SCORING_BATCH_SIZE = 4096
_ADDRESS_SLOTS = 128

# Self-join sort key. To avoid duplicate pairs, a row is compared only to rows with a greater key.
_TURN = "_turn"


def similar_names(
    probes: DataFrame,
    entries: DataFrame,
    block: Sequence[str],
    threshold: float,
    best: int | None = None,
    tile_names: int = NAMES_PER_TILE,
) -> DataFrame:
    """Join probes to entries scoring at least ``threshold``, adding ``entry_id`` and ``score``.

    Both sides need ``name`` and the blocking key columns in ``block``, which must match exactly.
    Rows with a null or empty value in any of these never match. If ``best`` is set, each tile
    returns at most that many entries per probe, ranked by score and then ``entry_id``; the caller
    must rank across tiles. If both sides have an ``address``, its edit ``distance`` is also
    returned and breaks ties before the id.
    """
    return Tiling(probes, entries, block, tile_names).search(threshold, best)


def find_similar_pairs(
    df: DataFrame,
    id_column: str,
    block: Sequence[str],
    threshold: float,
    tile_names: int,
) -> DataFrame:
    """Self-join variant of ``similar_names``. Each unordered pair is scored once."""
    probes = df.withColumn(_TURN, md5(id_column))
    entries = probes.selectExpr(*block, "name", _TURN, f"{id_column} AS entry_id")
    return Tiling(probes, entries, block, tile_names).search(threshold).drop(_TURN)


class Tiling:
    """Holds the valid ``names`` from both sides of the join and each block's tile grid."""

    def __init__(
        self,
        probes: DataFrame,
        entries: DataFrame,
        block: Sequence[str],
        tile_names: int,
    ):
        is_valid = " AND ".join(f"length({name}) > 0" for name in (*block, "name"))
        self.block = list(block)
        self.probe_schema = dict(probes.dtypes)
        self.names = materialize(union_all(probes, entries).where(is_valid))
        self.grid = (
            self.names.groupBy(*block)
            .agg(
                expr(f"ceil(count_if(entry_id IS NULL) / {tile_names}) AS _rows"),
                expr(f"ceil(count(entry_id) / {tile_names}) AS _columns"),
                expr("count(*) AS _names"),
                expr("double(count_if(entry_id IS NULL)) * count(entry_id) AS _pairs"),
                expr(f"count(*) <= {min(SMALL_BLOCK_SIZE, tile_names)} AS _small"),
            )
            .where("_rows > 0 AND _columns > 0")
        )
        sizes = self.grid.selectExpr(
            "max(_rows * _columns)",
            "sum(_names * least(_rows, _columns))",
            "sum(_pairs)",
        ).first()
        self.widest_grid, self.placed_names, num_pairs = (size or 0 for size in sizes)
        self.full_tiles = num_pairs / tile_names**2

    def search(self, threshold: float, best: int | None = None) -> DataFrame:
        """Run the similarity join. See ``similar_names`` for the output."""
        block, columns = self.block, self.names.columns
        # Hash each probe to one grid row and each entry to one grid column.
        record_hash = f"xxhash64({', '.join(columns)})"
        bucket_hash = (
            f"conv(left({_TURN}, 8), 16, 10)" if _TURN in columns else record_hash
        )
        bucket_sql = f"pmod(bigint({bucket_hash}), {2**32}) * {{}} DIV {2**32}".format
        cells = f"""if(entry_id IS NULL,
            transform(sequence(0, _columns - 1), c -> array({bucket_sql('_rows')}, c)),
            transform(sequence(0, _rows - 1), r -> array(r, {bucket_sql('_columns')})))"""
        block_hash = f"xxhash64({', '.join(block)})"
        num_shared_tiles = self.placed_names // PACKED_NAMES + 1
        tile_id = f"if(_small, pmod({block_hash}, {num_shared_tiles}), xxhash64({block_hash}, _cell))"
        tiles = (
            lookup(self.names, self.grid, block, "inner")
            .selectExpr("*", f"explode({cells}) AS _cell")
            .where("_cell[0] <= _cell[1]" if _TURN in columns else "true")
            .selectExpr(*columns, f"{tile_id} AS _tile")
        )

        schema = self.probe_schema | {"entry_id": "string", "score": "double"}
        if "address" in schema:
            schema["distance"] = "int"

        def search_group(pdf: pd.DataFrame) -> pd.DataFrame:
            return _search_tile(pdf, block, threshold, best).reindex(
                columns=list(schema)
            )

        num_partitions = task_count(
            self.names.sparkSession, self.placed_names, PACKED_NAMES
        )
        return (
            tiles.repartition(num_partitions, "_tile")
            .groupBy("_tile")
            .applyInPandas(search_group, to_ddl(schema))
        )


def _search_tile(
    tile: pd.DataFrame, block: list[str], threshold: float, best: int | None
) -> pd.DataFrame:
    tile = tile.assign(_block=tile.groupby(block, sort=False).ngroup())
    probes = tile[tile["entry_id"].isna()]
    entries = tile[tile["entry_id"].notna()].sort_values("entry_id")
    if probes.empty or entries.empty:
        return probes.iloc[:0]

    use_address = "address" in tile
    if use_address:
        raw_addresses = pd.concat([probes["address"], entries["address"]])
        has_address = raw_addresses.notna().to_numpy()
        addresses = PackedTexts(
            np.where(has_address, raw_addresses, ""), _ADDRESS_SLOTS
        )

    bounds = NameBounds(probes["name"].to_numpy(), entries["name"].to_numpy())
    matches = []
    for pairs in bounds.candidates(
        threshold, best, use_address, _build_pair_filter(tile, probes, entries)
    ):
        row, column, score = _select_top_pairs(probes, entries, pairs, threshold, best)
        distance = np.full(len(row), np.inf)
        if use_address:
            pair_indices = np.array([row, column + len(probes)])
            both_present = has_address[pair_indices].all(axis=0)
            distance[both_present] = addresses.distances(pair_indices[:, both_present])
        top_n = _top_n_mask(row, column, score, distance, best) if best else slice(None)
        matches.append((row[top_n], column[top_n], score[top_n], distance[top_n]))
    if not matches or best == 0:
        return probes.iloc[:0]

    row, column, score, distance = map(np.concatenate, zip(*matches))
    return probes.iloc[row].assign(
        entry_id=entries["entry_id"].to_numpy()[column],
        score=score,
        distance=pd.array(
            np.where(np.isinf(distance), np.nan, distance), dtype="Int32"
        ),
    )


def _build_pair_filter(
    tile: pd.DataFrame, probes: pd.DataFrame, entries: pd.DataFrame
) -> Callable[[np.ndarray], np.ndarray] | None:
    """Return a function that maps a column vector of probe indices to a mask of eligible entries.

    Return None if all pairs are eligible.
    """
    probe_blocks = probes["_block"].to_numpy()
    entry_blocks = entries["_block"].to_numpy()
    if _TURN not in tile:
        return (
            (lambda row: entry_blocks == probe_blocks[row])
            if tile["_block"].any()
            else None
        )
    ranks = tile[_TURN].rank(method="dense")
    probe_ranks = ranks[probes.index].to_numpy()
    entry_ranks = ranks[entries.index].to_numpy()
    return lambda row: (entry_blocks == probe_blocks[row]) & (
        entry_ranks > probe_ranks[row]
    )


def _select_top_pairs(
    probes: pd.DataFrame,
    entries: pd.DataFrame,
    pairs: tuple[np.ndarray, ...],
    threshold: float,
    best: int | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, column, score) of each probe's top pairs meeting the threshold, with ties."""
    row, column, scores, upper_bounds = pairs
    probe_names = probes["name"].to_numpy()
    entry_names = entries["name"].to_numpy()
    unscored = upper_bounds > scores

    def get_cutoff(values: np.ndarray) -> np.ndarray | float:
        return (
            np.maximum(_nth_largest_per_row(row, values, best), threshold)
            if best
            else threshold
        )

    # Score the pairs with the highest upper bounds first, as they raise the cutoff for the rest.
    for estimates in (upper_bounds, scores):
        indices = np.flatnonzero(unscored & (upper_bounds >= get_cutoff(estimates)))
        for batch in np.split(
            indices, range(_SCORING_BATCH_SIZE, len(indices), _SCORING_BATCH_SIZE)
        ):
            scores[batch] = weighted_ratio(
                probe_names[row[batch]], entry_names[column[batch]]
            )
        unscored[indices] = False
    selected = scores >= get_cutoff(scores)
    return row[selected], column[selected], scores[selected]


def _top_n_mask(
    row: np.ndarray, column: np.ndarray, score: np.ndarray, distance: np.ndarray, n: int
) -> np.ndarray:
    """Return a mask of the top ``n`` pairs per row, ranked by score, then distance, then column."""
    selected = np.zeros(len(row), dtype=bool)
    tied = np.ones(len(row), dtype=bool)
    for sort_key in (score, -distance, -column):
        sort_key = np.where(selected, np.inf, np.where(tied, sort_key, -np.inf))
        cutoff = _nth_largest_per_row(row, sort_key, n)
        selected = selected | (sort_key > cutoff)
        tied = tied & (sort_key == cutoff)
    return selected | tied


def _nth_largest_per_row(row: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Return the n-th largest value in each pair's row, or -inf if the row has fewer values.

    Pairs in the same row must be contiguous.
    """
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    sizes = np.diff(starts, append=len(row))
    cutoffs = np.maximum.reduceat(values, starts)
    for _ in range(min(n, sizes.max(initial=0) + 1) - 1):
        meets_cutoff = values >= np.repeat(cutoffs, sizes)
        next_largest = np.maximum.reduceat(
            np.where(meets_cutoff, -np.inf, values), starts
        )
        cutoffs = np.where(
            np.add.reduceat(meets_cutoff, starts) >= n, cutoffs, next_largest
        )
    return np.repeat(cutoffs, sizes)
