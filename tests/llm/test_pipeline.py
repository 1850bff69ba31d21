"""End-to-end corpus pipeline tests. The corpus and the benchmark item are synthetic."""

from collections import Counter

import corpus_pipeline
from sitewatch.session import materialize
from tests.llm.support import documents, replace_words, random_text
from tests.support.tables import row_multiset

BENCHMARK_ITEM = random_text(999, 20, "abcdef")


def write_tables(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, random_text(n, 100, "abcdef"), "xx", ("a", "b", None)[n % 3])
        for n in range(90)
    ]
    unreadable = [
        (100, None),
        (101, ""),
        (102, "12 34"),
        (103, random_text(1, 50, "жзкл")),
        (None, None),
    ]
    duplicates = [(110, clean[0][1]), (111, replace_words(clean[1][1], 1, 1))]
    contaminated = [(120, f"{random_text(120, 30_000, 'abcdef')} {BENCHMARK_ITEM}")] * 2
    docs = write_tables(
        spark, tmp_path, [*clean, *unreadable, *duplicates, *contaminated]
    )

    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs)
    *filtered, mixed, sharded = results
    assert all(result.dtypes == input_dtypes for result in (*filtered, mixed))
    for result, rows in zip(
        filtered, (clean + duplicates + contaminated, clean + contaminated, clean)
    ):
        assert sorted(row.doc_id for row in result.collect()) == [
            row[0] for row in rows
        ]
    assert Counter(row.source for row in mixed.collect()) == {
        "a": 60,
        "b": 25,
        None: 50,
    }
    assert row_multiset(sharded.drop("shard", "slot")) == row_multiset(mixed)
    assert max(row_multiset(sharded.select("shard", "slot")).values()) == 1


def test_handles_empty_corpus(spark, tmp_path):
    docs = write_tables(spark, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == ([*docs.columns, "shard", "slot"], 0)
