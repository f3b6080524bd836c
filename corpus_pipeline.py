"""Build a training mix from raw documents: quality filtering, exact and near deduplication, decontamination, mixing.

Each stage consumes the full output of the previous one. All but the last return a subset of the rows
in ``documents``, with their columns unchanged. The operators in ``tillstar.llm`` document how nulls,
duplicate rows and other edge cases are handled; empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import queries
from tillstar.llm.corpus import read_benchmark, read_documents
from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.exact_copies import drop_exact_duplicates
from tillstar.llm.mixing import round_robin_weights, mix_sources
from tillstar.llm.near_copies import JaccardJoin, drop_near_duplicates
from tillstar.llm.quality import drop_low_quality, train_quality
from tillstar.session import repartition_if_small
from tillstar.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents in ``sf_dir`` and drop low-quality documents."""
    model = train_quality(
        read_documents(spark, sf_dir), queries.training_labels(spark, sf_dir)
    )
    return drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, JaccardJoin(shingle_words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that contain a benchmark passage, since the surrounding text often leaks the answer."""
    return drop_contaminated(
        docs, read_benchmark(spark, sf_dir), queries.CONTAMINATION_THRESHOLDS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to meet each source's word budget; emit one row per document and ``epoch``."""
    mixed_df = mix_sources(
        docs,
        round_robin_weights(queries.SOURCE_WEIGHTS),
        queries.MIX_SHARE,
        queries.MIX_EPOCHS,
    )
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, materializing each stage's output as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_if_small(docs), sf_dir))
    return docs
