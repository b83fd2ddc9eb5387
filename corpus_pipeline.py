"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the output of the previous stage, and the input directory, which also contains the
``benchmark`` and optional ``labels`` tables. All stages but the last preserve the input columns, regardless of their
names. Empty input produces empty output. See ``hustings.llm`` for how nulls, long texts, ties and duplicate rows are
handled.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.corpus import InputTable, read_table, stored
from hustings.llm.decontamination import Contamination
from hustings.llm.jaccard_join import SimilarDocuments
from hustings.llm.line_dedup import drop_repeated_lines
from hustings.llm.mixing import mix_sources
from hustings.llm.quality import assess_quality, keep_good_documents
from hustings.llm.queries import load_abusive_words
from hustings.session import build_session


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null, empty or abusive text."""
    return keep_good_documents(
        docs,
        assess_quality(docs, abusive_words=load_abusive_words(spark, docs, sf_dir)),
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least ten documents, keeping all rows and updating ``n_chars`` for modified ones."""
    input_table = InputTable(docs, "doc_id", "text", "n_chars")
    df = drop_repeated_lines(input_table.rows)
    if "n_chars" in docs.columns:
        df = df.withColumn(
            "n_chars",
            F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
                F.col("n_chars")
            ),
        )
    return input_table.restore(df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Texts without words are not clustered."""
    return SimilarDocuments(docs).one_of_each()


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return Contamination(docs, read_table(spark, sf_dir, "benchmark")).clean_documents()


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, with up to three copies per document, each tagged with its ``epoch``."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "input",
        help="the folder of documents.parquet, benchmark.parquet and any labels.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.input).write.parquet(
        arguments.output
    )
