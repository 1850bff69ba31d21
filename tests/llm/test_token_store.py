import os
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitewatch.llm import encoding, grammar, token_store
from sitewatch.llm.encoding import Encoder
from sitewatch.llm.queries import TOKENIZER_FILE, stored_token_digests
from tests.llm.support import documents, edge_case_rows, random_text, read_table_rows
from tests.support.tables import assert_rows

EDGE_CASE_FRAGMENTS = [
    *"aJZ.,'s1= \n\x0b\x1c\0 ̸̌Σİ𠀋<@[",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
edge_case_texts = st.lists(
    st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
)


def tokenizer_file(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def tokenizers(name):
    path = tokenizer_file(name)
    return Tokenizer.from_file(path), Encoder(Path(path).read_text("utf-8"))


def reference_token_ids(text, name=TOKENIZER_FILE):
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@given(edge_case_texts)
@hypothesis_settings(deadline=None, max_examples=400, database=None)
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder = tokenizers(name)[1]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.word_level == (name == TOKENIZER_FILE)
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        reference_token_ids(t, name) for t in texts
    ]


def test_word_cache_resets_when_full(monkeypatch):
    for name, value in {
        "_SLOT_BITS": 7,
        "_POOL_IDS": 200,
        "_WORDS_AT_A_TIME": 16,
    }.items():
        monkeypatch.setattr(encoding, name, value)
    text = f"{random_text(1, 300)} {random_text(2, 300, 'ab')} {'z' * 900} {random_text(1, 300)}"
    ids, _ = Encoder(Path(tokenizer_file()).read_text("utf-8")).encode(pa.array([text]))
    assert ids.tolist() == reference_token_ids(text)


@given(
    st.lists(st.sampled_from([0, 0, 0, 7, 70_000]), max_size=300),
    st.integers(2, 4),
    st.data(),
)
@hypothesis_settings(deadline=None, max_examples=300, database=None)
def test_deserialized_grammar_expands_any_range(ids, min_uses, data):
    serialized = grammar.compress(np.array(ids, np.uint32), min_uses).to_bytes()
    restored = grammar.Grammar.from_bytes(serialized)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert restored.expand(0, len(ids)).tolist() == ids
    assert restored.expand(start, stop).tolist() == ids[start:stop]
    pair_counts = Counter(
        pair for pair in pairwise(restored.sequence.tolist()) if pair[0] != pair[1]
    )
    assert max(pair_counts.values(), default=0) < min_uses


@pytest.mark.parametrize("passage", [[5], range(1000)])
def test_repetitive_input_compresses_to_few_symbols(passage):
    ids = np.resize(np.array(passage, np.uint32), 64_000)
    compressed = grammar.compress(ids)
    assert len(compressed.sequence) < 20
    assert (compressed.expand(31_999, 32_003) == ids[31_999:32_003]).all()


def test_stored_sample_tokens_match_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*reference_token_ids(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(stored_token_digests(spark, sample_dir), expected)


def test_edge_case_rows_form_contiguous_stream_across_files_and_shards(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [
        *((n, random_text(n, n)) for n in reversed(range(60))),
        *edge_case_rows()[:-1],
    ]
    store_path = f"{tmp_path}/store [1]"
    token_store.write_tokens(
        documents(spark, rows), store_path, tokenizer_file(), 9, shard_tokens=300
    )
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    encoded = [(*reference_token_ids(row[1]), 9) for row in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), ids) for row, start, ids in zip(rows, starts, encoded)
    ]
    assert_rows(token_store.read_documents(spark, store_path), expected)

    chunks = sorted(token_store.read_range(spark, store_path, 777, 5_555).collect())
    stream = [token for ids in encoded for token in ids]
    assert len(chunks) > 5 and chunks[0].start == 777
    assert [token for chunk in chunks for token in chunk.ids] == stream[777:5_555]


def test_read_range_pushes_down_filters_and_is_empty_out_of_bounds(
    spark, settings, tmp_path
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    store_path = f"{tmp_path}/store"
    docs = documents(spark, [(n, "a b c") for n in range(50)])
    token_store.write_tokens(
        docs, store_path, tokenizer_file(), end_id=1, shard_tokens=8
    )
    chunks = token_store.read_range(spark, store_path, 42, 50)
    filters = (
        chunks._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("PushedFilters")[2]
    )
    assert (
        "GreaterThanOrEqual(offset,40)" in filters
        and "LessThanOrEqual(offset,48)" in filters
    )
    ids = (*reference_token_ids("a b c"), 1)
    assert_rows(chunks, [(42, ids[2:] + ids), (48, ids[:2])])
    assert token_store.read_range(spark, store_path, 200, 300).count() == 0


def test_document_can_exceed_grammar_token_limit(spark, tmp_path):
    store_path = f"{tmp_path}/store"
    boundary = grammar.MAX_TOKENS
    docs = documents(spark, [(1, "a b c " * (boundary // 3 + 5))])
    token_store.write_tokens(docs, store_path, tokenizer_file(), end_id=1)
    (chunk,) = token_store.read_range(
        spark, store_path, boundary - 2, boundary + 4
    ).collect()
    assert chunk.ids == reference_token_ids("a b c a b c")


def test_empty_input_writes_empty_store(spark, tmp_path):
    token_store.write_tokens(
        documents(spark, []), f"{tmp_path}/store", tokenizer_file(), end_id=1
    )
    assert token_store.read_documents(spark, f"{tmp_path}/store").count() == 0
