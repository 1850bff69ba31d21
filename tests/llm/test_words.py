import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sitewatch.llm.corpus import iter_chunks, keep_ids, select_texts, exclude_ids
from sitewatch.llm.shingles import shingle_sets
from sitewatch.llm.words import WHITE_SPACE, split_words, word_rule
from sitewatch.operators import joins
from tests.llm.support import documents, shingles, split_on_whitespace

texts = st.lists(
    st.none() | st.text("aaaaAb \n\x0b\0éÉ ", max_size=60), min_size=1, max_size=6
)


@given(texts)
@settings(deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()), word_rule(WHITE_SPACE))
    expected = [split_on_whitespace(text) for text in texts]
    assert (words.bounds[1:] - words.bounds[:-1]).tolist() == [
        len(tokens) for tokens in expected
    ]
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@given(texts)
@settings(deadline=None, database=None)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    values, offsets = shingle_sets(pa.array(texts, pa.string()), 3)
    hashed = [
        set(values[start:stop].tolist()) for start, stop in zip(offsets, offsets[1:])
    ]
    unhashed = [shingles(text, 3) for text in texts]
    assert len(values) == sum(map(len, unhashed))
    overlaps = [[len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)]
    assert overlaps[0] == overlaps[1]


def test_chunking_preserves_rows_and_isolates_oversized_text():
    batch = pa.record_batch(
        {"text": ["aa", None, "b" * 50, "cc", "dd", "", "", "", ""]}
    )
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([batch], max_bytes=4, max_rows=4)
    ]
    assert chunks == [["aa", None], ["b" * 50], ["cc", "dd", "", ""], ["", ""]]


def test_select_texts_replaces_invalid_utf8(spark):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert select_texts(docs).toArrow().to_pylist() == [
        {"doc_id": 1, "text": "a\ufffdb"}
    ]


def test_id_filters_match_with_and_without_broadcast(spark, monkeypatch):
    docs = documents(spark, [(1, "a"), (2, "b"), (2, "c"), (None, "d")])
    ids = spark.createDataFrame([(2,), (2,), (None,)], "doc_id long")
    for broadcast_threshold in (0, 1 << 20):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_threshold)
        assert sorted(row.text for row in keep_ids(docs, ids).collect()) == [
            "b",
            "c",
            "d",
        ]
        assert [row.text for row in exclude_ids(docs, ids).collect()] == ["a"]
