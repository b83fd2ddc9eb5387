"""Assess document quality with weak supervision, combining rule votes instead of requiring every rule to pass.

A single pass computes per-row text metrics, and the rules vote on them. A label model estimates each rule's accuracy
from rule agreement across the corpus, and a document is kept if it is more likely good than bad.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.evaluation import evaluate_once
from hustings.functions.text import null_to_empty
from hustings.llm.corpus import (
    KEY_COLUMNS,
    WORD,
    InputTable,
    count_matches,
    doc_id,
    select_keyed_texts,
    stored,
    with_key,
)
from hustings.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from hustings.scale.joins import Lookup

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
MIN_PROBABILITY = 0.5
MAX_LABELLED = 6_000

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to a in is that it for was on with as be by this are at from have "
    "der die und den von zu das mit sich des auf ist im nicht dem ein eine als "
    "de la le et les en un du une que pour est par qui dans avec sur pas au "
    "el y los se del las por con no su una para es al lo".split()
)
# Common English insults.
INSULTS = frozenset(
    "asshole bastard bitch dumbass idiot imbecile loser moron scum scumbag slut whore".split()
)

_PLAIN_WORD_PATTERN = (
    r"""(?<!\S)["'(“‘«¿¡]?+\p{L}[\p{L}\p{M}'’-]*+[.,;:!?]?+["')”»]?+[.,]?+(?!\S)"""
)
_SENTENCE_END_PATTERN = r"""(?<![!?])[.!?…。]["')”»]?\s*\z"""


class QualityRule(NamedTuple):
    """A labelling function defined by two SQL predicates on document metrics.

    ``bad`` takes precedence over ``good``. If neither matches, the rule abstains.
    """

    name: str
    bad: str
    good: str = "false"
    accuracy: float | None = None
    """Set only for policy rules, whose accuracy cannot be estimated from agreement with the other rules."""


RULES = (
    QualityRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols <= 0.02 * n_words"
    ),
    QualityRule(
        "plain_words",
        bad="n_plain_words < 0.7 * n_words",
        good="n_plain_words >= 0.85 * n_words",
    ),
    QualityRule(
        "stop_words",
        bad="n_stop_words < 0.05 * n_words",
        good="n_stop_words >= 0.15 * n_words",
    ),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule(
        "shouting",
        bad="n_shouted_words > 0.3 * n_words",
        good="n_shouted_words <= 0.05 * n_words",
    ),
    QualityRule(
        "ended_lines",
        bad="n_ended_lines + 1 < 0.3 * n_lines",
        good="n_ended_lines > 0.9 * n_lines",
    ),
    QualityRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_words", bad="n_repeat_words > 0.3 * n_words"),
    QualityRule(
        "abuse",
        bad="n_abusive_words >= greatest(2, 0.005 * n_words)",
        accuracy=1 - 1e-15,
    ),
)


class QualityAssessment(NamedTuple):
    """The fitted model and each row's ``KEY_COLUMNS``, ``doc_id``, metrics, ``votes``, ``probability`` and flags."""

    model: LabelModel
    rows: DataFrame


def assess_quality(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    abusive_words: Collection[str] = INSULTS,
    min_probability: float = MIN_PROBABILITY,
) -> QualityAssessment:
    """Compute quality metrics and classify every row of ``docs_df``.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or with over half their words
    in repeated trigrams. These are never ``kept``; other texts are kept if their ``probability`` of being good is at
    least ``min_probability``. Duplicate rows each count towards the fit and receive the same result.
    Null ids, long texts, empty tables and extra columns follow the package conventions.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    vote_columns = [
        F.when(F.expr(rule.bad), BAD).when(F.expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules
    ]
    assessed_df = stored(_compute_metrics(docs_df, abusive_words)).withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
            "votes": F.struct(
                *[vote.alias(rule.name) for vote, rule in zip(vote_columns, rules)]
            ),
        }
    )
    # Safe to collect: there are at most 3 ** len(rules) distinct vote combinations, regardless of corpus size.
    vote_counts = (
        assessed_df.filter(F.col("n_words") >= MIN_WORDS)
        .groupBy("votes")
        .count()
        .collect()
    )
    model = fit_label_model(
        {tuple(votes): count for votes, count in vote_counts},
        [rule.accuracy for rule in rules],
    )
    assessed_df = assessed_df.withColumn(
        "probability", model.posterior([F.col("votes")[rule.name] for rule in rules])
    )
    is_kept = ~F.col("base_failed") & (F.col("probability") >= min_probability)
    return QualityAssessment(model, assessed_df.withColumn("kept", is_kept))


def keep_good_documents(docs_df: DataFrame, assessment: QualityAssessment) -> DataFrame:
    """Filter out the rows of ``docs_df`` rejected by ``assessment``, leaving the rest unchanged."""
    input_table = InputTable(docs_df, "doc_id", "text")
    rejected_keys = Lookup(
        assessment.rows.filter(~F.col("kept")).select(*KEY_COLUMNS).distinct(),
        KEY_COLUMNS,
    )
    return input_table.restore(
        rejected_keys.attach(with_key(input_table.rows), "left_anti")
    )


def find_abusive_words(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labelled: int = MAX_LABELLED,
    min_documents: int = 5,
    min_precision: float = 0.8,
) -> frozenset[str]:
    """Build a word list for the ``abuse`` rule in the corpus's languages from ``labels_df`` (``doc_id``, ``toxic``).

    Samples at most ``max_labelled`` labelled rows by hash. A word is listed if it occurs in at least ``min_documents``
    toxic documents and the toxic fraction of sampled documents containing it is at least ``min_precision``.
    Label rows with nulls are ignored. Without any valid labels, the result is empty.
    """
    valid_labels_df = labels_df.select("doc_id", F.col("toxic").cast("int")).dropna()
    ordered_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(ordered_labels_df.limit(max_labelled)), "doc_id"
    )
    toxic_terms_df = (
        labelled_df.select(
            "toxic", F.explode(F.array_distinct(_extract_terms("text"))).alias("term")
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
        .filter(
            (F.col("toxic") >= min_documents)
            & (F.col("toxic") >= min_precision * F.col("all"))
        )
    )
    return frozenset(row.term for row in toxic_terms_df.collect())


def _extract_terms(text_column: str) -> Column:
    return F.regexp_extract_all(
        F.lower(null_to_empty(text_column)), F.lit(r"\p{L}+"), 0
    )


def _compute_metrics(docs_df: DataFrame, abusive_words: Collection[str]) -> DataFrame:
    array_columns = {
        "words": F.regexp_extract_all("text", F.lit(WORD), 0),
        "terms": _extract_terms("text"),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
    }
    words, terms, lines = map(F.col, array_columns)
    # Spark evaluates higher-order function arguments in interpreted mode. A separate column lets the sort use codegen.
    texts_df = (
        select_keyed_texts(docs_df)
        .withColumns(array_columns)
        .withColumn("windows", _sorted_window_hashes(words))
    )

    def count_occurrences(word_list: Collection[str]) -> Column:
        return F.size(F.filter(terms, lambda term: term.isin(sorted(word_list))))

    has_abuse = F.arrays_overlap(
        terms, F.lit(sorted(abusive_words)).cast("array<string>")
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches("text", "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(words, F.col("windows")),
        "n_lines": F.size(lines),
        "n_ended_lines": F.size(
            F.filter(
                lines, lambda line: F.right(line, F.lit(8)).rlike(_SENTENCE_END_PATTERN)
            )
        ),
        "n_plain_words": count_matches("text", _PLAIN_WORD_PATTERN),
        "n_shouted_words": count_matches("text", r"\p{Lu}{2,}+"),
        "n_stop_words": count_occurrences(STOP_WORDS),
        "n_abusive_words": F.when(
            has_abuse, count_occurrences(abusive_words)
        ).otherwise(0),
    }
    return texts_df.select(
        *KEY_COLUMNS,
        doc_id(),
        *[metric.cast("bigint").alias(name) for name, metric in metrics.items()],
    )


def _window(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(REPEAT_WINDOW)]


def _sorted_window_hashes(words: Column) -> Column:
    """Return a sorted array with one bigint per n-gram: its hash in the high 32 bits, its start index in the low 32."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    packed = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*_window(words, start)).cast("bigint"), 32)
        + start,
    )
    return F.when(F.size(words) > REPEAT_WINDOW, F.sort_array(packed))


def _count_words_in_repeats(words: Column, sorted_hashes: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text, in O(n log n) time.

    The sorted hashes give a small set of candidates, which are then sorted by text to rule out hash collisions.
    """

    def find_adjacent_duplicates(
        items: Column, key: Callable[[Column], Column]
    ) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            return (key(item) == key(F.get(items, idx - 1))) | (
                key(item) == key(F.get(items, idx + 1))
            )

        return F.filter(items, is_duplicate)

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *_window(words, start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, idx: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(starts, idx - 1)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    candidates = find_adjacent_duplicates(
        sorted_hashes, lambda packed: F.shiftright(packed, 32)
    )
    ngrams = F.transform(
        candidates,
        lambda packed: build_ngram_struct(packed.bitwiseAND(2**31 - 1).cast("int")),
    )
    duplicate_starts = evaluate_once(
        F.sort_array(ngrams),
        lambda items: find_adjacent_duplicates(items, lambda ngram: ngram["text"]),
    )["start"]
    return F.zeroifnull(
        evaluate_once(F.sort_array(duplicate_starts), count_covered_words)
    )
