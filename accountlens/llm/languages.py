"""Identify languages by combining evidence from the text, the HTML declaration and the URL.

    P(language | row)  ∝  P(text | language) · P(declared | language) · P(language | host)

The text likelihood dominates for long texts; the other two terms resolve short and empty ones. Both
are estimated from the corpus by grouped sums of the text-only posteriors ("votes"). Declarations
are therefore weighted by their observed accuracy. The host prior is smoothed hierarchically: a host
with few rows backs off to its domain, the domain to its suffix, and the suffix to the whole corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.corpus import read_table
from accountlens.llm.expressions import let
from accountlens.llm.extraction import extract_main_text
from accountlens.llm.trigrams import TrigramModel, fit_trigram_model, log_likelihoods
from accountlens.operators.joins import lookup_join
from accountlens.sources.scratch import Materializer, intermediates, materialize
from accountlens.sources.tables import Folder

UNDETERMINED_LANGUAGE = "und"

# Weight of each level's prior, in rows, relative to that level's observed rows.
PRIOR_PSEUDO_COUNT = 5.0

# Prior confidence in declared languages and country-code TLDs, before observing the corpus.
DECLARATION_CONFIDENCE = 0.8
TLD_CONFIDENCE = 0.7

# Country-code TLDs, grouped by their predominant language.
TLDS_BY_LANGUAGE = {
    "en": "uk us au nz ie",
    "de": "de at li",
    "fr": "fr mc sn ci",
    "es": "es mx ar cl pe uy ve ec bo",
    "it": "it sm",
    "pt": "pt br ao mz",
    "nl": "nl",
    "pl": "pl",
    "sv": "se",
    "ru": "ru",
    "ja": "jp",
    "ko": "kr",
    "zh": "cn tw",
}

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:co|com|org|net|gov|edu|ac)\.[a-z]{2}|[^.]+))$"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_LEVELS = ("suffix", "domain", "host")
_PREDICTION_COLUMNS = ("lang", "confidence", "text_lang", "declared")


def extract_declared_language(html_column: str = "html") -> Column:
    """Extract the language code from a page's ``html`` or ``meta`` tag, without region, or null."""
    matches = [
        F.nullif(F.regexp_extract(html_column, pattern, 1), F.lit(""))
        for pattern in _DECLARATION_PATTERNS
    ]
    return F.lower(F.coalesce(*matches))


def identify_languages(
    df: DataFrame, model: TrigramModel, id_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ids, lang, confidence, text_lang and declared for each (text, url, declared) row.

    ``text_lang`` is the text-only prediction, or null if the text is uninformative. Null inputs are
    ignored, as are declared languages that the model does not support. With no evidence at all, or
    a model with no languages, ``lang`` is "und" and the confidence is null. Ties resolve to the
    first language code. Duplicate rows each count towards their host's prior. An id column whose
    name collides with an output column is prefixed with ``input_``. Texts are never truncated, and
    an empty table gives no rows.
    """
    id_aliases = {
        name: f"input_{name}" if name.lower() in _PREDICTION_COLUMNS else name
        for name in id_columns
    }
    ids = F.struct(
        *(F.col(name).alias(alias) for name, alias in id_aliases.items())
    ).alias("ids")
    if not model.languages:
        null_columns = {
            "confidence": F.lit(None).cast("double"),
            "text_lang": F.lit(None).cast("string"),
        }
        return _select_output_columns(
            df.select(ids, "declared").withColumns(null_columns),
            F.lit(UNDETERMINED_LANGUAGE),
        )

    languages = model.languages
    host = F.coalesce(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    with intermediates(df.sparkSession) as checkpoint:
        scored = checkpoint(
            df.select(
                ids,
                "declared",
                host.alias("host"),
                F.regexp_extract(host, _DOMAIN_PATTERN, 1).alias("domain"),
                F.substring_index(host, ".", -1).alias("suffix"),
                log_likelihoods(df.sparkSession, model, F.col("text")).alias(
                    "log_likelihoods"
                ),
            )
        )
        is_informative = (F.array_min("log_likelihoods") < 0) | F.lit(
            len(languages) == 1
        )
        text_posterior = _normalize(F.transform("log_likelihoods", F.exp))
        zero_votes = F.array_repeat(F.lit(0.0), len(languages))
        scored = scored.withColumn(
            "votes", F.when(is_informative, text_posterior).otherwise(zero_votes)
        )

        known_declaration = F.when(F.col("declared").isin(languages), F.col("declared"))
        votes_by_declaration = dict(
            scored.groupBy(known_declaration).agg(_sum_votes(languages)).collect()
        )
        likelihood = _multiply_elementwise(
            text_posterior, _declaration_likelihoods(votes_by_declaration, languages)
        )
        posterior = _normalize(
            _multiply_elementwise(
                likelihood, _host_prior(votes_by_declaration, languages)
            )
        )
        has_evidence = (
            is_informative | known_declaration.isNotNull() | (F.col("host") != "")
        )

        predictions = lookup_join(
            scored, _aggregate_votes_by_host(scored, languages, checkpoint), "host"
        ).select(
            "ids",
            "declared",
            F.when(has_evidence, posterior).alias("posterior"),
            F.when(
                is_informative, _most_likely_language("log_likelihoods", languages)
            ).alias("text_lang"),
        )
        lang = F.coalesce(
            _most_likely_language("posterior", languages), F.lit(UNDETERMINED_LANGUAGE)
        )
        return materialize(
            _select_output_columns(
                predictions.withColumn("confidence", F.array_max("posterior")), lang
            )
        )


def corpus_languages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Identify the language of every page and document, using a model fitted on document labels.

    Each row has either a page_id or a doc_id. Documents have no markup or URL.
    """
    documents = read_table(spark, folder, "documents")
    pages = read_table(spark, folder, "pages").select(
        "page_id",
        "url",
        extract_main_text().alias("text"),
        extract_declared_language().alias("declared"),
    )
    combined = pages.unionByName(
        documents.select("doc_id", "text"), allowMissingColumns=True
    )
    return identify_languages(
        combined, fit_trigram_model(documents), ["doc_id", "page_id"]
    )


def _select_output_columns(df: DataFrame, lang: Column) -> DataFrame:
    return df.select("ids.*", lang.alias("lang"), "confidence", "text_lang", "declared")


def _aggregate_votes_by_host(
    scored: DataFrame, languages: list[str], checkpoint: Materializer
) -> DataFrame:
    """Return one row per host with the vote totals at host, domain and suffix level."""
    with_host = scored.where(F.col("host") != "")
    hosts = checkpoint(
        with_host.groupBy(*_HOST_LEVELS).agg(_sum_votes(languages).alias("votes"))
    )
    joined = hosts.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        totals = checkpoint(
            hosts.groupBy(level).agg(_sum_votes(languages).alias(f"{level}_votes"))
        )
        joined = lookup_join(joined, totals, level)
    return checkpoint(joined.drop("domain", "suffix"))


def _host_prior(votes_by_declaration: dict, languages: list[str]) -> Column:
    """Estimate P(language | host) by hierarchical smoothing from the corpus down to the host.

    The row's own vote is left out at the suffix, domain and host levels.
    """
    totals = [
        sum(votes)
        for votes in zip([1.0] * len(languages), *votes_by_declaration.values())
    ]
    corpus_prior = [total / sum(totals) for total in totals]

    prior = F.lit(corpus_prior)
    for language in TLDS_BY_LANGUAGE.keys() & set(languages):
        tld_prior = [
            (1 - TLD_CONFIDENCE) * prob + TLD_CONFIDENCE * (candidate == language)
            for candidate, prob in zip(languages, corpus_prior)
        ]
        matches_tld = F.col("suffix").isin(TLDS_BY_LANGUAGE[language].split())
        prior = F.when(matches_tld, F.lit(tld_prior)).otherwise(prior)

    for level in _HOST_LEVELS:
        level_votes = F.coalesce(f"{level}_votes", "votes")
        other_votes = F.zip_with(
            level_votes, "votes", lambda total, own: F.greatest(total - own, F.lit(0.0))
        )
        prior = _normalize(
            F.zip_with(
                other_votes, prior, lambda count, p: count + PRIOR_PSEUDO_COUNT * p
            )
        )
    return prior


def _declaration_likelihoods(
    votes_by_declaration: dict, languages: list[str]
) -> Column:
    """Estimate P(declared | language) for each language, from the rows that declare a language."""

    def smoothed_count(declared: str, index: int) -> float:
        prior = DECLARATION_CONFIDENCE * (declared == languages[index])
        prior += (1 - DECLARATION_CONFIDENCE) / len(languages)
        observed = (
            votes_by_declaration[declared][index]
            if declared in votes_by_declaration
            else 0
        )
        return observed + PRIOR_PSEUDO_COUNT * prior

    indices = range(len(languages))
    totals = [
        sum(smoothed_count(declared, index) for declared in languages)
        for index in indices
    ]
    matrix = [
        [smoothed_count(declared, i) / totals[i] for i in indices]
        for declared in languages
    ]
    likelihoods = F.map_from_arrays(F.lit(languages), F.lit(matrix))[F.col("declared")]
    return F.coalesce(likelihoods, F.array_repeat(F.lit(1.0), len(languages)))


def _sum_votes(languages: list[str]) -> Column:
    return F.array(*[F.sum(F.col("votes")[index]) for index in range(len(languages))])


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    return let(weights, divide_by_sum)


def _most_likely_language(scores_column: str, languages: list[str]) -> Column:
    return F.get(
        F.lit(languages),
        F.array_position(scores_column, F.array_max(scores_column)).cast("int") - 1,
    )
