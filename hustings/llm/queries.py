"""Queries that run each corpus operator with its production settings on the full Parquet tables in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.text import null_to_empty
from hustings.llm.corpus import KEY_COLUMNS, read_table
from hustings.llm.decontamination import Contamination
from hustings.llm.fuzzy_passages import FuzzyPassages
from hustings.llm.jaccard_join import SimilarDocuments
from hustings.llm.line_dedup import drop_repeated_lines
from hustings.llm.main_text import train_block_labeller
from hustings.llm.mixing import plan_mix
from hustings.llm.pseudo_likelihood import train_masked_model
from hustings.llm.quality import INSULTS, assess_quality, find_abusive_words
from hustings.llm.sparse_suffixes import drop_repeated_passages
from hustings.llm.url_rules import SITE_PRIORITY, apply_url_rules, create_rules_df
from hustings.sources.tables import Tables


def score_pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Train a masked language model on all documents, and score each of them with it."""
    docs_df = read_table(spark, folder, "documents")
    return train_masked_model(docs_df).score(docs_df)


def classify_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its longest matching site ``rule``, falling back to a URL blocklist ``pattern``."""
    classified_df = apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"),
        create_rules_df(spark),
    )
    rule = F.when(F.col("priority") == SITE_PRIORITY, F.ltrim("pattern", F.lit("|")))
    return classified_df.select(
        "page_id", "host", "path", rule.alias("rule"), "verdict", "pattern"
    )


def remove_fuzzy_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near duplicates of passages in earlier documents, returning each document and its removed spans."""
    return FuzzyPassages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).cut()


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's verbatim benchmark overlap: matched word count, matched items and longest match."""
    report_df = Contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).report()
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.col("longest_match").cast("bigint"),
    )


def extract_page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = read_table(spark, folder, "pages")
    articles_df = train_block_labeller(pages_df).extract(pages_df)
    return articles_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def assess_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, rule votes, probability of being good and keep/drop decision."""
    docs_df = read_table(spark, folder, "documents")
    assessed_df = assess_quality(
        docs_df, abusive_words=load_abusive_words(spark, docs_df, folder)
    ).rows
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return assessed_df.select(
        *leading_columns,
        *[
            name
            for name in assessed_df.columns
            if name not in (*leading_columns, *KEY_COLUMNS)
        ]
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages of at least 50 words, returning each document and its removed spans."""
    return drop_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents directly similar to it."""
    return SimilarDocuments(read_table(spark, folder, "documents")).components()


def plan_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words to sample per document for a corpus-sized mix with source weights 1, 2, 3, 1..."""
    return plan_mix(read_table(spark, folder, "documents"))


def shared_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines dropped for appearing in at least 10 documents, and hash the remaining text."""
    cleaned_df = drop_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def load_abusive_words(
    spark: SparkSession, docs_df: DataFrame, folder: str
) -> frozenset[str]:
    """Return the built-in insults, plus words associated with toxic documents if the folder has a ``labels`` table."""
    if not Tables(spark, folder).has("labels"):
        return INSULTS
    return INSULTS | find_abusive_words(docs_df, read_table(spark, folder, "labels"))
