import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.made_up import (
    assert_columns_preserved,
    corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tests.support.made_up import make_df
from tillstar.llm.corpus import read_documents

LOW_QUALITY_IDS = set(range(0, 200, 4))
EXACT_COPY, NEAR_COPY, LEAKED = 1, 201, 202


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a corpus of clean documents and edge-case rows, with a case for each filtering stage to drop."""
    rng = random.Random(10)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        random_text(rng, 100).replace(" ", "### " if i in LOW_QUALITY_IDS else " ")
        for i in range(200)
    ]
    benchmark_text = random_text(rng, 15)
    texts += [
        texts[EXACT_COPY],
        texts[2] + " more",
        f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 35)}",
    ]
    documents = corpus(
        spark,
        [*((i, text, "abc"[i % 3]) for i, text in enumerate(texts)), *edge_case_rows()],
    )
    extra_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("bigint"),
    }
    with_conflicting_columns(documents.withColumns(extra_columns)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [
        (i, int(i not in LOW_QUALITY_IDS)) for i in [*range(200), *range(9001, 9007)]
    ]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", [(1, benchmark_text)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_rows(spark, planted_dir, monkeypatch):
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == read_documents(spark, sf_dir).columns
            stage_inputs.append(collect_rows(docs))
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mixed_rows = collect_rows(corpus_pipeline.run(spark, planted_dir))

    id_counts = [Counter(row["doc_id"] for row in rows) for rows in stage_inputs]
    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids == [
        LOW_QUALITY_IDS,
        {EXACT_COPY, 9001, 9005},
        {NEAR_COPY},
        {LEAKED},
    ]
    words_in, words_out = (
        sum(len(row["text"].split()) for row in rows)
        for rows in (stage_inputs[-1], mixed_rows)
    )
    assert words_out == pytest.approx(1.5 * words_in, abs=3)
    assert all(
        row["n_chars"] == len(row["text"]) and row["doc_id"] in id_counts[-1]
        for row in mixed_rows
    )
    assert_columns_preserved(mixed_rows, replaced=["n_words"])


def test_empty_input_returns_no_rows(spark, planted_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{planted_dir}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
