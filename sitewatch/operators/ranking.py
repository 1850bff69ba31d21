"""Skew-tolerant ranking and row numbering within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from sitewatch.operators.joins import Keys, key_list
from sitewatch.session import materialize


def top_per_key(
    rows: DataFrame, keys: Keys, order: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key by SQL ``order``, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key sends only ``limit`` rows per task.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key_list(keys))} ORDER BY {order})"
    )
    return rows.withColumn(rank_col, expr(row_number_expr)).filter(
        f"{rank_col} <= {limit}"
    )


def first_per_key(rows: DataFrame, keys: Keys, order: str) -> DataFrame:
    """Return the first row per key by SQL ``order``, with all its columns."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def number_in_order(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add ``position``, the 1-based row number per key, and ``previous``, the lag of ``order[0]``.

    A window over the key would put a hot key in one task. Instead, rows are range-partitioned and
    numbered per partition, with an offset added for keys that span partitions.
    """
    partitioned = rows.repartitionByRange(key, *order)
    with_partition_id = materialize(
        partitioned.withColumn("_slice", spark_partition_id())
    )

    preceding_window = f"""(PARTITION BY {key} ORDER BY _slice
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    offsets = (
        with_partition_id.groupBy(key, "_slice")
        .agg(expr("count(*) AS _size"), expr(f"max({order[0]}) AS _last"))
        .selectExpr(
            key,
            "_slice",
            f"sum(_size) OVER {preceding_window} AS _before",
            f"max(_last) OVER {preceding_window} AS _last_before",
        )
        .filter("_before IS NOT NULL")
    )
    local_window = f"(PARTITION BY {key}, _slice ORDER BY {', '.join(order)})"
    # Only a partition's first key can start in an earlier partition, so the broadcast holds at
    # most one row per partition.
    return with_partition_id.join(
        broadcast(offsets), [key, "_slice"], "left"
    ).selectExpr(
        *rows.columns,
        f"coalesce(_before, 0) + row_number() OVER {local_window} AS position",
        f"coalesce(lag({order[0]}) OVER {local_window}, _last_before) AS previous",
    )
