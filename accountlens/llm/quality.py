"""Filter documents with threshold-based quality rules compiled into a single Spark expression.

Evaluation needs no shuffle and no Python UDFs. Rules are declarative: edit the rule list to change
the filter.
"""

from collections.abc import Collection, Sequence
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.corpus import (
    WHITESPACE_TOKEN_PATTERN,
    read_table,
    text_or_empty,
    words,
)
from accountlens.llm.expressions import let
from accountlens.sources.tables import Folder

REPEAT_WINDOW = 8


class QualityRule(NamedTuple):
    """Inclusive bounds on the metric ``count``, or on its ratio to the metric ``per``."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_letters", "n_non_letters", per="word_chars", at_most=0.35),
    QualityRule("shouting", "n_capitals", per="word_chars", at_most=0.3),
    QualityRule("few_stop_words", "n_stop_words", per="n_listed_words", at_least=0.03),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.4),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_cut_off_lines", per="n_lines", at_most=0.3),
)

# The most common stop words in English, French, German and Spanish, one language per line.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not or an
    de la le et les des en un du une que pour est dans qui par au sur pas avec
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la que el en y los se las del un por con no una su para al es lo
    """.split())


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    languages: Collection[str] = STOP_WORD_LANGUAGES,
) -> DataFrame:
    """Return doc_id, the text metrics, failed_rules and kept for each (doc_id, text) row.

    Words are delimited by ASCII whitespace, and blank lines are ignored. Rules can reference these
    metrics:

    - ``n_words``, ``word_chars`` (code points in words), ``n_stop_words``
    - ``n_listed_words``: ``n_words``, or 0 if a string column ``lang`` holds a language outside the
      stop word ``languages``. All words count if the language is unknown (null, empty, ``und``).
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_non_letters`` (within words), ``n_capitals``
    - ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines``,
      ``n_cut_off_lines`` (ending in an ellipsis)
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text

    Null text is treated as empty: its metrics are 0, and a 0/0 ratio passes. Bounds are inclusive.
    Rows are evaluated independently, so duplicates are preserved. Text is never truncated, empty
    input returns no rows, and other columns are ignored.
    """
    assessment = _build_assessment(rules, stop_words, _has_stop_list(docs, languages))
    return docs.select("doc_id", F.inline(F.array(assessment)))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    languages: Collection[str] = STOP_WORD_LANGUAGES,
) -> DataFrame:
    """Return the rows whose text passes every rule, preserving all columns."""
    return docs.where(
        _build_assessment(rules, stop_words, _has_stop_list(docs, languages)).kept
    )


def quality_verdicts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return per-document metrics and results; ``base_failed`` flags short or repetitive text."""
    base_rule_names = F.lit([rule.name for rule in BASE_RULES])
    return assess_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def _has_stop_list(docs: DataFrame, languages: Collection[str]) -> Column:
    """Check that a row's language is unknown or in ``languages``, ignoring regions as in en-GB."""
    if ("lang", "string") not in docs.dtypes:
        return F.lit(True)
    lang_code = F.lower(F.regexp_extract(text_or_empty("lang"), "[A-Za-z]+", 0))
    return lang_code.isin("", "und", *languages)


def _build_assessment(
    rules: Sequence[QualityRule], stop_words: Collection[str], has_stop_list: Column
) -> Column:
    """Build a struct of the text metrics, the names of the failed rules and the ``kept`` flag."""
    text = text_or_empty()

    def apply_rules(counts: Column) -> Column:
        rule_results = F.array(
            *[F.when(_fails_rule(rule, counts), rule.name) for rule in rules]
        )
        failed = F.array_compact(rule_results.cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    def compute_counts(tokenized: Column) -> Column:
        return _compute_text_counts(
            text, tokenized.words, tokenized.lines, stop_words, has_stop_list
        )

    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
    )
    tokenized = F.struct(words(text).alias("words"), lines.alias("lines"))
    return let(let(tokenized, compute_counts), apply_rules)


def _fails_rule(rule: QualityRule, counts: Column) -> Column:
    """Check whether a rule is violated, comparing ratios as integers to avoid rounding errors."""
    numerator = counts[rule.count]
    denominator = counts[rule.per] if rule.per else F.lit(1)

    def compare_to(limit: float) -> Column:
        ratio = Fraction(limit).limit_denominator()
        return numerator * ratio.denominator - denominator * ratio.numerator

    too_low = F.lit(False) if rule.at_least is None else compare_to(rule.at_least) < 0
    too_high = F.lit(False) if rule.at_most is None else compare_to(rule.at_most) > 0
    return too_low | too_high


def _compute_text_counts(
    text: Column,
    all_words: Column,
    lines: Column,
    stop_words: Collection[str],
    has_stop_list: Column,
) -> Column:
    def is_bullet(line: Column) -> Column:
        return F.left(F.ltrim(line, F.lit(" \t")), F.lit(2)).rlike(r"[-*•]\s")

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    counts = {
        "n_words": F.size(all_words),
        "word_chars": F.length(F.array_join(all_words, "")),
        "n_stop_words": F.size(
            F.filter(all_words, lambda w: F.lower(w).isin(sorted(stop_words)))
        ),
        "n_listed_words": F.when(has_stop_list, F.size(all_words)).otherwise(0),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(F.filter(lines, is_bullet)),
        "n_cut_off_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        "n_repeat_words": _count_words_in_repeated_windows(all_words),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_words_in_repeated_windows(all_words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent. The sort is skipped when all n-gram hashes are distinct.
    """
    starts = F.sequence(F.lit(0), F.size(all_words) - REPEAT_WINDOW)

    def ngram_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *[F.get(all_words, start + offset) for offset in range(REPEAT_WINDOW)]
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_equal_neighbour(entry: Column, index: Column) -> Column:
            return entry.text.isin(
                F.get(sorted_ngrams, index - 1).text,
                F.get(sorted_ngrams, index + 1).text,
            )

        return F.sort_array(F.filter(sorted_ngrams, has_equal_neighbour).start)

    def build_entry(start: Column) -> Column:
        return F.struct(ngram_at(start).alias("text"), start.alias("start"))

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(sorted_starts, index - 1), F.lit(REPEAT_WINDOW)
            )

        return F.aggregate(
            F.transform(sorted_starts, count_new_words),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    return (
        F.when(F.size(all_words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(_window_hashes(all_words))) == F.size(starts), 0)
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_entry)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def _window_hashes(all_words: Column) -> Column:
    """Hash every 8-gram by combining word hashes into 2-gram, 4-gram and then 8-gram hashes."""

    def double_window(hashes: Column, width: int) -> Column:
        def combine(half_hashes: Column) -> Column:
            count = F.size(half_hashes) - width
            left = F.slice(half_hashes, 1, count)
            right = F.slice(half_hashes, 1 + width, count)
            return F.zip_with(
                left, right, lambda a, b: a.bitwiseXOR(F.shiftleft(b, width))
            )

        return let(hashes, combine)

    return reduce(
        double_window, (1, 2, 4), F.transform(all_words, lambda word: F.xxhash64(word))
    )
