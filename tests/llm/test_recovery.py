"""Test that task failures during a write do not change results. The documents are synthetic."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from sitewatch.llm import mixing, near_duplicates, sharding, token_store
from sitewatch.session import new_shared_path
from tests.llm.support import documents, replace_words, random_text
from tests.llm.test_token_store import tokenizer_file
from tests.support.tables import row_multiset


@contextmanager
def dying_writers(deaths):
    """Fail each write task once after it emits its rows, leaving a marker file in `deaths`."""

    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0:
            (deaths / str(task.taskAttemptId())).touch()
            raise OSError("the executor is gone")

    def failing_writer(df):
        return DataFrameWriter(df.mapInArrow(fail_first_attempt, df.schema))

    with mock.patch.object(DataFrame, "write", property(failing_writer)):
        yield
    assert any(deaths.iterdir())


def mixed(docs):
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, (3, 1)), total_share=1.3
    )


def sharded(docs):
    return sharding.assign_shards(docs, 3)


def stored(docs):
    store_path = new_shared_path(docs.sparkSession, "tokens")
    token_store.write_tokens(
        docs, store_path, tokenizer_file(), end_id=1, shard_tokens=500
    )
    return token_store.read_documents(docs.sparkSession, store_path)


@pytest.mark.parametrize(
    "job", [near_duplicates.near_duplicates, mixed, sharded, stored]
)
def test_task_retries_do_not_change_results(spark, tmp_path, job):
    rows = [
        (n, replace_words(random_text(n // 3, 150), n, n % 2), "xx", "ab"[n % 2])
        for n in range(45)
    ]
    docs = documents(spark, rows)
    with dying_writers(tmp_path):
        retried_result = row_multiset(job(docs))
    assert retried_result == row_multiset(job(docs)) and retried_result.total() == len(
        rows
    )
