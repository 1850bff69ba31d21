"""Five-stage pipeline that builds a sharded training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its result is materialized as Parquet in the shared directory before the next stage starts.
"""

from pyspark.sql import DataFrame, SparkSession

from sitewatch.llm import decontamination, language, mixing, near_duplicates, sharding
from sitewatch.llm.queries import MIX_SETTINGS, NUM_SHARDS, WEIGHT_CYCLE, read_table
from sitewatch.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return language.filter_known_languages(docs, language.learn_prototypes(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle similarity >= 0.8), keeping the first of each group."""
    return near_duplicates.drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different parameters."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original id."""
    return mixing.mix(
        docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE), **MIX_SETTINGS
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position within that shard."""
    return sharding.assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
