"""Test the corpus pipeline stages on injected cases, and the exact queries against their reference SQL."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hustings.llm import queries, queries_sql
from hustings.llm.corpus import stored
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, collect_rows
from tests.support import assert_same_rows


def write_inputs(spark, input_dir, docs, benchmark_text):
    docs.write.parquet(str(input_dir / "documents.parquet"))
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


def test_each_stage_removes_targeted_cases_and_keeps_clean_documents(spark, tmp_path):
    generator = TextGenerator()
    benchmark_text = generator.text(20)
    boilerplate = "\nAll rights are reserved by the publisher."
    clean_texts = {
        doc_id: generator.prose(3000 if doc_id == 5 else 8)
        for doc_id in [*range(40), None]
    }
    rows = [
        (
            doc_id,
            text + boilerplate * (doc_id in range(12)),
            doc_id and "ab"[doc_id % 2] or None,
        )
        for doc_id, text in clean_texts.items()
    ]
    # A deliberately corrupted synthetic text, plus the edge cases.
    low_quality = [
        *enumerate(["### ".join(generator.words(80)), *EDGE_CASE_TEXTS], 100)
    ]
    duplicates = [
        (200, clean_texts[20]),
        (201, generator.edited(clean_texts[21], 1)),
        rows[22],
    ]
    docs = documents(
        spark,
        [
            *rows,
            *low_quality,
            *duplicates,
            (300, f"{generator.prose()}\n{benchmark_text}."),
        ],
    )
    docs = corpora.with_clashing_columns(
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
    )
    input_dir = write_inputs(spark, tmp_path, docs, benchmark_text)
    schema = docs.dtypes
    extra_row_counts = []

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, input_dir))
        extra_row_counts.append(docs.count() - len(clean_texts))
        assert docs.dtypes == schema
    assert extra_row_counts == [4, 4, 1, 0]
    assert {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in collect_rows(docs)
    } == {doc_id: (text, len(text)) for doc_id, text in clean_texts.items()}
    mixed = collect_rows(corpus_pipeline.mix_to_target_weights(spark, docs, input_dir))
    assert {row["epoch"] for row in mixed} == {1, 2, 3}
    corpora.assert_clashing_columns_kept(mixed)


def test_handles_empty_input(spark, tmp_path):
    mixed = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, documents(spark, []), "an item")
    )
    assert (
        mixed.columns == ["doc_id", "text", "source", "epoch"] and mixed.collect() == []
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP_SQL),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.shared_line_counts, queries_sql.SHARED_LINE_COUNTS_SQL),
    ],
    ids=["benchmark_overlap", "near_duplicate_groups", "shared_line_counts"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(sample_dir) / f"{name}.parquet")
            ).create_view(name)
        assert_same_rows(
            query(spark, sample_dir), connection.sql(statement).to_arrow_table()
        )
