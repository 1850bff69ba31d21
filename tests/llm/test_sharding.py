import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from sitewatch.llm import sharding
from sitewatch.llm.queries import document_shards
from tests.llm.support import documents, edge_case_rows, read_table_rows
from tests.support.tables import assert_rows, row_multiset


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 2**31 - 1))
@settings(deadline=None, database=None)
def test_vectorized_jump_hash_matches_reference(keys, num_shards):
    actual = sharding.jump_hash(np.array(keys, np.int64), num_shards)
    assert actual.tolist() == [reference_jump_hash(key, num_shards) for key in keys]


def test_sample_is_sharded_by_doc_id(spark, sample_dir):
    sharded = document_shards(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (
            n,
            len(text) + 8,
            zlib.crc32(text),
            "key",
            reference_jump_hash(n, 24),
            reference_jump_hash(n, 25),
        )
        for n, text in texts.items()
    ]
    assert_rows(sharded.drop("slot"), expected)
    assert_contiguous_slots(sharded.collect())


def test_adding_shard_moves_rows_evenly_and_only_to_new_shard(spark):
    df = spark.range(50_000).selectExpr("concat('key', id) AS name")
    moves = Counter(
        map(
            tuple,
            sharding.find_reassigned_rows(df, 9, 10, "name").drop("name").collect(),
        )
    )
    assert moves.keys() == {(shard, 9) for shard in range(9)}
    assert all(450 < count < 660 for count in moves.values())


def test_preserves_edge_case_rows_and_assigns_slots_independently_of_partitioning(
    spark,
):
    docs = documents(spark, [*edge_case_rows(), *((n, "same") for n in range(200))])
    sharded = sharding.assign_shards(docs.selectExpr("*", "'stale' AS shard"), 3)
    assert row_multiset(sharded.drop("shard", "slot")) == row_multiset(docs)
    assert_contiguous_slots(sharded.collect())
    repartitioned = sharding.assign_shards(docs.repartition(5), 3, slice_bits=2)
    assert row_multiset(
        repartitioned.select("doc_id", "shard", "slot")
    ) == row_multiset(sharded["doc_id", "shard", "slot"])
    assert sharding.assign_shards(documents(spark, []), 3).count() == 0


def test_spread_by_distributes_hot_key_rows_within_shard(spark):
    df = spark.range(900).selectExpr("id", "if(id % 3 = 0, 0, id) AS site")
    sharded = sharding.assign_shards(df, 2, "site", spread_by=["id"]).collect()
    shards, slots = zip(*((row.shard, row.slot) for row in sharded if row.site == 0))
    assert len(set(shards)) == 1 and max(slots) - min(slots) > 1.5 * len(slots)
    assert_contiguous_slots(sharded)


def test_writes_shards_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(spark.range(500), 2, "id"), f"{tmp_path}/out"
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(sum(reference_jump_hash(key, 2) for key in range(500))))
