"""Mine collocations: strongly associated word sequences such as names and fixed expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.corpus import read_table
from accountlens.llm.parcels import releasing_shuffles
from accountlens.llm.phrase_counts import rank_pairs, rank_words
from accountlens.llm.word_blocks import BLOCK_BYTES
from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import number_rows_per_group
from accountlens.operators.unions import union_all
from accountlens.sources.scratch import intermediates, materialize
from accountlens.sources.tables import Folder

MIN_COUNT = 30
MAX_WORDS = 4
SUBSUMED_PCT = 80
PHRASES_PER_LANGUAGE = 2000

# Score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    subsumed_pct: int = SUBSUMED_PCT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find frequent phrases in (text, lang) rows and return their counts and scores by language.

    A phrase is an n-gram of 2 to ``max_words`` words, with ASCII letters lowercased, that does not
    span a line break or any of ``.,;:!?``. Its score is the minimum Dice coefficient over all split
    points, in integer millionths; ties go to the earliest split. ``left_count`` and ``right_count``
    are the counts of that split's two parts, and ``total_words`` is the language's word count. A
    phrase is dropped if a longer frequent phrase accounts for at least ``subsumed_pct`` percent of
    its occurrences.

    Counts are exact and cover the full text, including overlapping occurrences and duplicate rows.
    Null text is treated as empty, a null language becomes "und", and empty input returns no rows.
    ``block_bytes`` controls per-task memory use and does not affect the result.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("a phrase needs at least two words and one occurrence")
    spark = docs.sparkSession
    with releasing_shuffles(spark), intermediates(spark) as materializer:
        words, blocks = rank_words(docs, min_count, block_bytes, materializer)
        levels = [_words_to_phrases(words)]
        for length in range(2, max_words + 1):
            pairs, blocks = rank_pairs(
                blocks, min_count, materializer, is_last=length == max_words
            )
            levels.append(materializer(_extend_phrases(levels[-1], pairs)))

        with_extension_counts = [
            lookup_join(phrases, _max_extension_counts(extensions), "id")
            for phrases, extensions in zip(levels[1:], levels[2:])
        ]
        candidates = union_all(
            [*with_extension_counts, levels[-1].withColumn("in_longer", F.lit(None))]
        )
        is_subsumed = (
            _widen_count("in_longer") * 100 >= _widen_count("count") * subsumed_pct
        )
        return materialize(
            candidates.where(F.col("in_longer").isNull() | ~is_subsumed)
            .withColumn("cut", _min_score_split())
            .select(
                "lang",
                F.array_join("words", " ").alias("phrase"),
                "count",
                "cut.left_count",
                "cut.right_count",
                "total_words",
                "cut.score",
            )
        )


def top_collocations(
    spark: SparkSession, folder: Folder, limit: int = PHRASES_PER_LANGUAGE
) -> DataFrame:
    """Return the top collocations per language, ranked by score, count, then phrase byte order."""
    phrases = mine_collocations(read_table(spark, folder, "documents"))
    ranked = number_rows_per_group(
        phrases, "lang", F.desc("score"), F.desc("count"), "phrase", name="rank"
    )
    return ranked.where(F.col("rank") <= limit).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "total_words AS n",
        "score",
    )


def _words_to_phrases(words: DataFrame) -> DataFrame:
    """Convert words to one-word phrases.

    ``heads`` holds prefix counts, shortest first; ``tails`` holds suffix counts, longest first.
    """
    return words.withColumns(
        {
            "words": F.array(F.col("word").cast("string")),
            "heads": F.array("count"),
            "tails": F.array("count"),
        }
    )


def _extend_phrases(phrases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build (n+1)-grams by joining each pair to its overlapping prefix and suffix n-grams."""
    prefixes = phrases.select(
        F.col("id").alias("prefix"), "lang", "total_words", "words", "heads"
    )
    last_word = F.element_at("words", -1).alias("last_word")
    suffixes = phrases.select(F.col("id").alias("suffix"), last_word, "tails")
    extended_columns = {
        "words": F.array_append("words", F.col("last_word")),
        "heads": F.array_append("heads", F.col("count")),
        "tails": F.array_prepend("tails", F.col("count")),
    }
    joined = lookup_join(
        lookup_join(pairs, prefixes, "prefix", "inner"), suffixes, "suffix", "inner"
    )
    return joined.withColumns(extended_columns).drop("last_word")


def _max_extension_counts(extensions: DataFrame) -> DataFrame:
    """Return the count of each phrase's most frequent one-word extension.

    Longer extensions cannot be more frequent, so they do not need to be checked.
    """
    subphrases = extensions.select(
        F.explode(F.array("prefix", "suffix")).alias("id"), "count"
    )
    return subphrases.groupBy("id").agg(F.max("count").alias("in_longer"))


def _min_score_split() -> Column:
    def score_split(position: Column) -> Column:
        left_count = F.col("heads")[position - 1]
        right_count = F.col("tails")[position]
        score = F.call_function(
            "div", _widen_count("count") * (2 * MAX_SCORE), left_count + right_count
        )
        return F.struct(
            score.alias("score"),
            position.alias("after"),
            left_count.alias("left_count"),
            right_count.alias("right_count"),
        )

    return F.array_min(
        F.transform(F.sequence(F.lit(1), F.size("words") - 1), score_split)
    )


def _widen_count(column: str) -> Column:
    """Cast a count to decimal, since multiplying it can overflow a 64-bit integer."""
    return F.col(column).cast("decimal(20,0)")
