"""Joins that tolerate heavily skewed keys."""

import zlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from sitewatch.session import materialize, scanned_bytes, task_count

Keys = str | Sequence[str]

FAN_OUT_TILE_ROWS = 256

# Maximum stored table size for an explicit broadcast.
MAX_BROADCAST_BYTES = 8 << 20

# Stored size above which facts are Bloom filtered before a shuffle; filter size in 64-bit words.
SIFTED_FROM_BYTES = 16 << 20
SIEVE_WORDS = 1 << 18


def key_list(keys: Keys) -> list[str]:
    """Return one or more column names as a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def union_all(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Keys,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join facts with possibly skewed keys to a dimension with a bounded number of rows per key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise
    splits the skewed fact partitions. AQE will not split a join that shares its partitioning with
    an adjacent aggregate, window or join. The condition therefore also compares a hash with a
    join-specific salt, which forces separate shuffles for this join.
    """
    aliases = {key: f"_sought_{key}" for key in key_list(on)}
    salt = f"'{zlib.crc32(repr((facts.columns, dimension.columns)).encode()):x}'"
    hashes = (
        f"xxhash64({', '.join(keys)}, {salt})" for keys in (aliases, aliases.values())
    )
    equals = " <=> " if match_nulls else " = "
    condition = expr(
        " AND ".join([" = ".join(hashes), *map(equals.join, aliases.items())])
    )
    return facts.join(dimension.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_by_keys(facts: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi join facts to a selective set of distinct keys. Key types must match on both sides.

    The key set may be too large to broadcast, but its Bloom filter has a fixed size. The filter
    keeps most non-matching facts out of the shuffle, and the join removes the false positives.
    """
    if scanned_bytes(facts) > SIFTED_FROM_BYTES:
        facts = bloom_prefilter(facts, keys_df, key)
    return lookup(facts, keys_df, key, "left_semi")


def bloom_prefilter(facts: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep facts whose ``key`` is in ``keys_df``, plus false positives, without shuffling them.

    ``key`` is one or more SQL expressions, which must have the same types on both sides.
    """
    word_index = f"pmod(shiftright(xxhash64({key}), 6), {SIEVE_WORDS})"
    mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitset = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = expr(f"{word_index} = _word AND (_bits & {mask}) <> 0")
    return facts.join(broadcast(materialize(bitset)), might_contain, "left_semi")


def fan_out(
    left: DataFrame, right: DataFrame, on: Keys, tile_rows: int = FAN_OUT_TILE_ROWS
) -> DataFrame:
    """Run a salted many-to-many inner join, such as a site's events with its clients.

    The inputs of such a join can be too small for AQE to detect the skew. Each hot key is salted
    on both sides into a grid of tiles that are distributed across tasks. Both inputs are read
    twice, so they should be stored or materialized.
    """
    keys = key_list(on)
    left = left.filter(all_present(keys))
    right = right.filter(all_present(keys))
    tagged_keys = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    sizes = materialize(
        tagged_keys.groupBy(*keys).agg(
            expr(f"count_if(_is_left) / {tile_rows} AS _height"),
            expr(f"count_if(NOT _is_left) / {tile_rows} AS _width"),
        )
    )
    cost_expr = f"coalesce(sum(_height * _width + (_height + _width) / {tile_rows}), 0)"
    num_tasks = task_count(
        left.sparkSession, sizes.selectExpr(cost_expr).first()[0], per_task=1
    )
    shapes = sizes.selectExpr(
        *keys, "ceil(_height) AS _rows", "ceil(_width) AS _columns"
    )
    grid = broadcast_if_small(shapes.filter("_rows > 1 OR _columns > 1"), bound=sizes)
    salted_keys = [*keys, "_row", "_column"]

    def add_salt(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        """Hash each row along one axis of its key's grid and replicate it along the other."""
        return (
            lookup(df, grid, keys)
            .filter(f"{explode_col}s IS DISTINCT FROM 0")
            .selectExpr(
                *df.columns,
                f"pmod(xxhash64({', '.join(df.columns)}), coalesce({hash_col}s, 1)) AS {hash_col}",
                f"explode(sequence(0, coalesce({explode_col}s, 1) - 1)) AS {explode_col}",
            )
            .repartition(num_tasks, *salted_keys)
        )

    left = add_salt(left, "_row", "_column")
    right = add_salt(right, "_column", "_row")
    return left.join(right.hint("merge"), salted_keys).drop("_row", "_column")


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each fact to its key's latest version on or before ``date_col``.

    With ``forward``, use the first version strictly after that date instead. ``versions`` must have
    one row per key and date. Only distinct dates enter the window, so its partitions are bounded by
    the number of dates, regardless of how many facts a key has.
    """
    value_columns = ", ".join(
        name for name in versions.columns if name not in (key, date_col)
    )
    timeline = union_all(
        versions.selectExpr(key, date_col, f"struct({value_columns}) AS _version"),
        facts.select(key, date_col).distinct(),
    )
    order = (
        f"{date_col} DESC, _version IS NOT NULL"
        if forward
        else f"{date_col}, _version IS NULL"
    )
    effective_version = (
        f"last(_version, true) OVER (PARTITION BY {key} ORDER BY {order})"
    )
    matches = timeline.withColumn("_found", expr(effective_version)).filter(
        "_version IS NULL"
    )
    return lookup(facts, matches.selectExpr(key, date_col, "_found.*"), [key, date_col])


def touched_by(stored: DataFrame, batch: DataFrame, on: Keys) -> DataFrame:
    """Return the stored rows whose key is in ``batch``, which should be stored or materialized.

    The keys of a small batch are broadcast, so the table is scanned without a shuffle.
    """
    keys = batch.select(*key_list(on)).distinct()
    return stored.join(broadcast_if_small(keys, bound=batch), key_list(on), "left_semi")


def broadcast_if_small(df: DataFrame, bound: DataFrame) -> DataFrame:
    """Broadcast ``df`` only if ``bound``, a stored table with at least as many rows, is small."""
    return broadcast(df) if scanned_bytes(bound) <= MAX_BROADCAST_BYTES else df


def all_present(keys: Keys) -> str:
    """Return a SQL condition requiring all the given columns to be non-null."""
    return " AND ".join(f"{key} IS NOT NULL" for key in key_list(keys))
