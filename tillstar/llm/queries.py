"""Queries that run each operator with production settings on the full corpus in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.corpus import in_fold, read_benchmark, read_documents, read_labels
from tillstar.llm.decontamination import ContaminationThresholds, find_contamination
from tillstar.llm.exact_copies import mark_exact_duplicates
from tillstar.llm.language import identify_language, train_language_id
from tillstar.llm.mixing import round_robin_weights, plan_mix
from tillstar.llm.near_copies import JaccardJoin, find_near_duplicates
from tillstar.llm.quality import score_quality, train_quality
from tillstar.llm.repeated_passages import find_repeated_passages
from tillstar.llm.secret_scan import BASE_RULES, find_secrets
from tillstar.llm.text_blocks import to_utf8_bytes
from tillstar.llm.token_counts import Tokenizer, length_histogram

# Holdout splits, as (fold excluded from training, number of folds).
LABEL_HOLDOUT = (1, 3)
LANGUAGE_HOLDOUT = (2, 4)
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
MIN_PASSAGE_BYTES = 200
NEAR_DUPLICATE_JOIN = JaccardJoin(shingle_words=4, threshold=0.85)
CONTAMINATION_THRESHOLDS = ContaminationThresholds(words=10, coverage=1.0)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2


def token_length_histogram(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return a histogram of document token lengths, with derived totals, quantiles and truncated totals."""
    return length_histogram(read_documents(spark, data_dir), Tokenizer(vocabulary))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained on the labels outside the holdout fold."""
    documents = read_documents(spark, data_dir)
    model = train_quality(documents, training_labels(spark, data_dir))
    return score_quality(documents, model).select(*_verdict(QUALITY_THRESHOLD))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all occurrences of repeated passages, including the first."""
    with_spans = find_repeated_passages(
        read_documents(spark, data_dir), MIN_PASSAGE_BYTES, keep_first=False
    )
    n_bytes = F.length(to_utf8_bytes("text")).cast("bigint")
    return with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a mix 1.5 times the size of the corpus."""
    return plan_mix(
        read_documents(spark, data_dir),
        round_robin_weights(SOURCE_WEIGHTS),
        MIX_SHARE,
        MIX_EPOCHS,
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document id and the size of the exact-duplicate group for each document."""
    # Compute the digest before grouping so that it is shuffled instead of the full text.
    documents = read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(to_utf8_bytes("text"), 256)
    )
    return mark_exact_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule and the spans of all its secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark, with a count and digest of the matched items."""
    contamination = find_contamination(
        read_documents(spark, data_dir),
        read_benchmark(spark, data_dir),
        CONTAMINATION_THRESHOLDS,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on the documents outside the holdout fold."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = identify_language(
        documents, train_language_id(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate component id."""
    return find_near_duplicates(read_documents(spark, data_dir), NEAR_DUPLICATE_JOIN)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labels(spark, data_dir).where(~in_fold(*LABEL_HOLDOUT))


def _verdict(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        in_fold(*LABEL_HOLDOUT).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
