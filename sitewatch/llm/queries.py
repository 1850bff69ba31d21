"""Queries that run the corpus operators on a directory of tables with production settings."""

import os
import zlib

from pyspark.sql import DataFrame, SparkSession

from sitewatch.llm import chat, language, mixing, neighbours, sharding, token_store
from sitewatch.llm.decontamination import find_contamination
from sitewatch.llm.licenses import scan_licenses
from sitewatch.llm.near_duplicates import near_duplicates
from sitewatch.llm.toxicity import DEFAULT_THRESHOLD, detect_toxicity
from sitewatch.session import new_shared_path

# Hold out 20% of the documents from training, for model evaluation.
HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"

NUM_SHARDS = 24
WEIGHT_CYCLE = (3, 1, 2)
MIX_SETTINGS = {"total_share": 1.5, "max_copies": 2}
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a Jaccard threshold of 0.85 and flag the documents to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"), threshold=0.85)


def formatted_chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain ``text`` turns and compute each conversation's digests from the result."""
    segments = chat.format_conversations(
        turns.withColumn("parts", chat.text_parts("text"))
    )
    return chat.digest_conversations(segments)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at the default and per-language thresholds."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    return detect_toxicity(read_table(spark, data_dir, "documents"), labels).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {DEFAULT_THRESHOLD}) AS predicted",
        "threshold",
        "flagged",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'key' AS law",
    )
    assigned = sharding.assign_shards(docs, NUM_SHARDS)
    return assigned.withColumn(
        "grown_shard", sharding.compute_shard_id(assigned, "doc_id", NUM_SHARDS + 1)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses per document. The score is 1 for an exact phrase, else the max containment."""
    join_distinct_sql = "array_join(sort_array(array_distinct({})), ',')".format
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        f"{join_distinct_sql('phrases.label')} AS base_labels",
        f"{join_distinct_sql('concat(phrases.label, blocks.label)')} AS labels",
        "if(size(phrases) > 0, 1D, coalesce(array_max(blocks.containment), 0D)) AS score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes learned from the training split."""
    docs = read_table(spark, data_dir, "documents")
    prototypes = language.learn_prototypes(docs.filter(f"NOT {HELD_OUT}"))
    predictions = language.identify_languages(docs, prototypes)
    return predictions.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "lang_pred", "score"
    )


def stored_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store and read back each one's location and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store_path = new_shared_path(spark, "tokens")
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"),
        store_path,
        tokenizer_path,
        EOS_TOKEN_ID,
    )
    return token_store.read_documents(
        spark, store_path, lambda ids: zlib.crc32(ids.astype("<u4")), "ids_crc32 long"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE), **MIX_SETTINGS
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of every hundredth ``vec_id``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.nearest_neighbours(index, embeddings.filter("vec_id % 100 = 0"))
