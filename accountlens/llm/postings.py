"""A positional inverted index over documents, with phrase and proximity search.

The index is sharded by document, as in search engines: each file holds the postings of one input
split, sorted by term. Building it requires no shuffle, and the posting list of a very common word
is spread across all files. Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.llm.corpus import (
    ALNUM_TOKEN_PATTERN,
    document_key,
    lower_ascii,
    text_or_empty,
    words,
)
from accountlens.operators.bloom import might_match
from accountlens.operators.joins import lookup_join
from accountlens.sources.scratch import intermediates, materialize

# Posting lists are intersected in blocks of this many positions to bound the postings per join key.
BLOCK_POSITIONS = 64

# Sentinel token appended to each text. Its position gives the document length.
_END_OF_TEXT = ""

_BLOCK_KEYS = ["doc", "block"]
_PAIR_KEYS = ["term", "second", "distance"]


def tokenize_for_index() -> Column:
    """Tokenize the ``text`` column as the index does: lowercased and without punctuation."""
    return F.transform(words(text_or_empty(), ALNUM_TOKEN_PATTERN), lower_ascii)


def build_postings(docs: DataFrame, by_term: bool = True) -> DataFrame:
    """Return one row per word of (doc_id, text): term (64-bit hash), doc_id, revision and position.

    Write the result once and reuse it across searches. Null texts have no words. Sorting each shard
    ``by_term`` lets one term's posting list be read on its own, but uses all of a task's memory.
    """
    tokens = F.array_append(words(text_or_empty(), ALNUM_TOKEN_PATTERN), _END_OF_TEXT)
    postings = (
        docs.select("doc_id", document_key().revision.alias("revision"), "text")
        .select("doc_id", "revision", F.posexplode(tokens).alias("position", "word"))
        .withColumn("term", F.xxhash64(lower_ascii(F.col("word"))))
        .drop("word")
    )
    return postings.sortWithinPartitions("term") if by_term else postings


def document_lengths(postings: DataFrame) -> DataFrame:
    """Return doc and n_words for every indexed row."""
    sentinels = postings.where(F.col("term") == F.xxhash64(F.lit(_END_OF_TEXT)))
    n_words = F.col("position").cast("long").alias("n_words")
    return sentinels.select(document_key("revision").alias("doc"), n_words)


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find in-order matches of each phrase with at most ``slop`` intervening words in total.

    ``phrases`` has one row per phrase_id with an array of ``words``; empty phrases match nothing.
    The result has one row per doc, phrase_id and start, with the ``end`` (exclusive) and the number
    of ``gaps`` of the shortest match starting there. Exact matches have no gaps.

    The posting lists of the two rarest terms are intersected once for all phrases, which prunes
    nearly all positions. The other lists are fetched only around the remaining candidates and
    intersected rarest first. Shuffled rows are not replicated per phrase: their number depends only
    on the longest phrase.
    """
    postings = postings.withColumn("doc", document_key("revision")).drop("doc_id")
    postings = postings.withColumn("block", _block(F.col("position")))
    with intermediates(postings.sparkSession) as persist:
        plans = _order_terms_by_frequency(
            persist(phrases.select("phrase_id", "words")), postings
        )
        plans = persist(_with_rarest_pair(plans, slop))
        max_distance = (plans.agg(F.max("length")).first()[0] or 1) - 1 + slop
        anchors = persist(_find_anchors(postings, plans, max_distance))
        candidates = lookup_join(
            _with_context_terms(anchors, postings, max_distance),
            plans,
            _PAIR_KEYS,
            "inner",
        )
        return materialize(
            _match_in_order(candidates.where(_has_every_term(slop)), slop)
        )


def _order_terms_by_frequency(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """Sort each phrase's terms rarest first, dropping phrases with a term missing from the index."""
    terms = phrases.select("phrase_id", F.posexplode("words").alias("offset", "word"))
    terms = terms.withColumn("term", F.xxhash64("word"))
    frequencies = might_match(postings, terms, ["term"]).groupBy("term").count()
    entry = F.struct(F.coalesce("count", F.lit(0)).alias("frequency"), "offset", "term")
    return (
        lookup_join(terms, frequencies, "term")
        .groupBy("phrase_id")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("terms"),
            F.count("*").alias("length"),
        )
        .where(F.col("terms")[0].frequency > 0)
    )


def _with_rarest_pair(plans: DataFrame, slop: int) -> DataFrame:
    """Return one row per allowed ``distance`` from the rarest ``term`` to the ``second`` rarest."""
    rarest = F.col("terms")[0]
    second = F.coalesce(F.get("terms", 1), rarest)
    by_offset = F.transform(
        "terms", lambda entry: F.struct(entry.offset, entry.term.alias("term"))
    )
    return plans.select(
        "*",
        F.sort_array(by_offset).term.alias("in_order"),
        rarest.offset.alias("anchor"),
        rarest.term.alias("term"),
        second.term.alias("second"),
        F.explode(F.array_distinct(F.array(*_distances(second, slop)))).alias(
            "distance"
        ),
    )


def _distances(entry: Column, slop: int) -> list[Column]:
    """Return a term's allowed signed distances from the rarest term. Gaps move it further away."""
    distance = entry.offset - F.col("terms")[0].offset
    return [
        distance + F.signum(distance).cast("int") * gaps for gaps in range(slop + 1)
    ]


def _find_anchors(
    postings: DataFrame, plans: DataFrame, max_distance: int
) -> DataFrame:
    """Return the postings of rarest terms that have a second term at a distance a phrase allows."""
    rarest_postings = might_match(postings, plans, ["term"]).withColumn(
        "block", _explode_nearby_blocks(max_distance)
    )
    second_postings = postings.select(
        *_BLOCK_KEYS, F.col("term").alias("second"), F.col("position").alias("at")
    )
    pairs = (
        rarest_postings.join(
            might_match(second_postings, plans, ["second"]), _BLOCK_KEYS
        )
        .withColumn("distance", F.col("at") - F.col("position"))
        .where(F.abs("distance") <= max_distance)
    )
    return might_match(pairs, plans, _PAIR_KEYS).select("doc", "position", *_PAIR_KEYS)


def _with_context_terms(
    anchors: DataFrame, postings: DataFrame, max_distance: int
) -> DataFrame:
    """Add each anchor's ordered context terms (``around``) and its index in them (``centre``)."""
    position = F.col("position")
    required_blocks = anchors.select(
        "doc.revision", _explode_nearby_blocks(max_distance).alias("block")
    )
    blocks = (
        might_match(postings, required_blocks, ["revision", "block"])
        .withColumn("block", _explode_nearby_blocks(max_distance))
        .transform(
            might_match, anchors.withColumn("block", _block(position)), _BLOCK_KEYS
        )
        .groupBy(_BLOCK_KEYS)
        .agg(F.sort_array(F.collect_set(F.struct("position", "term"))).alias("nearby"))
    )
    anchor_index = F.least(position, F.lit(max_distance))
    slice_start = F.array_position("nearby.position", position - anchor_index).cast(
        "int"
    )
    context = F.slice("nearby.term", slice_start, anchor_index + max_distance + 1)
    joined = anchors.withColumn("block", _block(position)).join(blocks, _BLOCK_KEYS)
    return joined.select(
        "doc",
        "position",
        *_PAIR_KEYS,
        context.alias("around"),
        anchor_index.alias("centre")
    )


def _block(position: Column) -> Column:
    return F.floor(position / BLOCK_POSITIONS).cast("int")


def _explode_nearby_blocks(max_distance: int) -> Column:
    """Explode to one row per block within ``max_distance`` of ``position``."""
    position = F.col("position")
    return F.explode(
        F.sequence(_block(position - max_distance), _block(position + max_distance))
    )


def _has_every_term(slop: int) -> Column:
    """Check that each term is at an allowed distance from the anchor.

    Short-circuits at the rarest missing term.
    """

    def is_at_allowed_distance(entry: Column) -> Column:
        actual_terms = [
            F.get("around", F.col("centre") + distance)
            for distance in _distances(entry, slop)
        ]
        return entry.term.isin(actual_terms).eqNullSafe(True)

    return F.forall("terms", is_at_allowed_distance)


def _match_in_order(candidates: DataFrame, slop: int) -> DataFrame:
    """Greedily match a phrase's words in order from each occurrence of its first word."""
    length, head = F.col("length"), F.col("head")

    def make_state(matched: Column, gaps: Column) -> Column:
        return F.struct(matched.alias("matched"), gaps.alias("gaps"))

    def advance(state: Column, term: Column) -> Column:
        is_next = term == F.get("in_order", state.matched)
        return (
            F.when(state.matched == length, state)
            .when(is_next, make_state(state.matched + 1, state.gaps))
            .otherwise(make_state(state.matched, state.gaps + 1))
        )

    max_head = F.col("centre") - F.col("anchor")
    window_terms = F.slice("around", head + 1, (length + slop).cast("int"))
    final_state = F.aggregate(window_terms, make_state(F.lit(0), F.lit(0)), advance)
    start = F.col("position") - F.col("centre") + head
    return (
        candidates.withColumn("head", F.explode(F.sequence(max_head - slop, max_head)))
        .where(F.get("around", head) == F.col("in_order")[0])
        .select(
            "doc",
            "phrase_id",
            "length",
            start.alias("start"),
            F.inline(F.array(final_state)),
        )
        .where(F.col("matched") == length)
        .withColumn("end", F.col("start") + length + F.col("gaps"))
        .select("doc", "phrase_id", "start", "end", F.col("gaps").cast("long"))
        .distinct()
    )
