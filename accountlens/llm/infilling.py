"""Build fill-in-the-middle (FIM) training examples (Bavarian et al., 2022).

Each text is split into a prefix, a middle and a suffix, and the middle is moved to the end. Python
only computes the split points, per batch and without decoding the text (see ``exception_index``).
Spark then slices the bytes. No shuffle is needed, and sampling is deterministic per document id.
"""

from itertools import permutations, product
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.batches import limit_arrow_batch_size
from accountlens.llm.corpus import read_table, text_or_empty
from accountlens.llm.exception_index import Utf8OffsetIndex
from accountlens.llm.word_blocks import Texts
from accountlens.sources.tables import Folder

SplitUnit = Literal["line", "character"]

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
SEED = 7

_SPLIT_FIELDS = ("n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")


class Sentinels(NamedTuple):
    """The sentinel tokens that precede the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def are_unambiguous(self) -> bool:
        """Return whether no sentinel contains another or can partially overlap any sentinel."""
        has_substring = any(left in right for left, right in permutations(self, 2))
        return not has_substring and not any(
            right.startswith(left[start:])
            for left, right in product(self, self)
            for start in range(1, len(left))
        )


DEFAULT_SENTINELS = Sentinels()


def fill_in_middle(
    docs: DataFrame,
    unit: SplitUnit = "line",
    rate_pct: int = 100,
    suffix_first_pct: int = 50,
    seed: int = SEED,
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> DataFrame:
    """Convert each (doc_id, text) row to (doc_id, n, form, prefix_chars, middle_chars, output).

    Both split points are sampled uniformly from 0 to ``n`` units; equal points give an empty middle.
    ``rate_pct`` percent of texts are transformed, ``suffix_first_pct`` percent of those in "spm"
    format and the rest in "psm". Other texts stay "plain" with null segment lengths, as do empty
    texts and texts that contain a sentinel.

    Null text and null ids are treated as empty strings. Invalid UTF-8 bytes are replaced with
    U+FFFD. Texts are never truncated, duplicate rows produce identical output, and empty input
    returns no rows.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unit must be 'line' or 'character', not {unit!r}")
    if not sentinels.are_unambiguous():
        raise ValueError("sentinels must not overlap, or texts could not be restored")
    limit_arrow_batch_size(docs.sparkSession)

    def compute_batch_splits(
        texts: pa.Array, rand_a: pa.Array, rand_b: pa.Array
    ) -> pa.Array:
        splits = _compute_splits(
            Texts.of(texts), np.stack([rand_a.to_numpy(), rand_b.to_numpy()]), unit
        )
        return pa.StructArray.from_arrays(splits, _SPLIT_FIELDS)

    text, form = F.col("text"), F.col("form")
    rand_ints = [
        F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(4)
    ]
    is_plain = (text == "") | (rand_ints[2] % 100 >= rate_pct)
    for sentinel in sentinels:
        is_plain |= text.contains(sentinel)
    sampled_form = F.when(
        rand_ints[3] % 100 < suffix_first_pct, SUFFIX_FIRST
    ).otherwise(PREFIX_FIRST)
    splits_udf = F.arrow_udf(
        compute_batch_splits, ", ".join(f"{name} long" for name in _SPLIT_FIELDS)
    )

    seeded_id = F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    return (
        docs.select(
            "doc_id",
            F.make_valid_utf8(text_or_empty()).alias("text"),
            F.sha2(seeded_id, 256).alias("digest"),
        )
        .withColumn("cuts", splits_udf(text, *rand_ints[:2]))
        .withColumn("form", F.when(is_plain, PLAIN).otherwise(sampled_form))
        .select(
            "doc_id",
            "cuts.n",
            "form",
            F.when(form != PLAIN, F.col("cuts.prefix_chars")).alias("prefix_chars"),
            F.when(form != PLAIN, F.col("cuts.middle_chars")).alias("middle_chars"),
            _format_fim_output(sentinels).alias("output"),
        )
    )


def restore_text(sentinels: Sentinels = DEFAULT_SENTINELS) -> Column:
    """Reconstruct the original text using only the ``output`` and ``form`` columns."""
    before_middle = F.substring_index("output", sentinels.middle, 1)

    def extract_segment(start_sentinel: str, end_sentinel: str) -> Column:
        return F.substring_index(
            F.substring_index(before_middle, start_sentinel, -1), end_sentinel, 1
        )

    restored = F.concat(
        extract_segment(sentinels.prefix, sentinels.suffix),
        F.substring_index("output", sentinels.middle, -1),
        extract_segment(sentinels.suffix, sentinels.prefix),
    )
    return F.when(F.col("form") == PLAIN, F.col("output")).otherwise(restored)


def infilling_examples(spark: SparkSession, folder: Folder) -> DataFrame:
    """Apply line-level FIM to every document, with digests of the output and the restored text."""
    examples = fill_in_middle(read_table(spark, folder, "documents"))
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restore_text(), 256),
    }
    return examples.withColumns(digests).drop("output")


def _compute_splits(
    texts: Texts, rand_ints: np.ndarray, unit: SplitUnit
) -> list[np.ndarray]:
    """Compute the ``_SPLIT_FIELDS`` arrays from two random integers per text."""
    index = Utf8OffsetIndex(texts.data)
    char_offsets = index.to_chars(texts.offsets)
    if unit == "character":
        n_units = np.diff(char_offsets)
        char_splits = char_offsets[:-1] + np.sort(rand_ints % (n_units + 1), axis=0)
        byte_splits = index.to_bytes(char_splits)
    else:
        line_offsets = np.union1d(np.flatnonzero(texts.mask(b"\n")) + 1, texts.offsets)
        first_lines = line_offsets.searchsorted(texts.offsets)
        n_units = np.diff(first_lines)
        byte_splits = line_offsets[
            first_lines[:-1] + np.sort(rand_ints % (n_units + 1), axis=0)
        ]
        char_splits = index.to_chars(byte_splits)
    return [
        n_units,
        *np.diff([char_offsets[:-1], *char_splits], axis=0),
        *np.diff([texts.offsets[:-1], *byte_splits], axis=0),
    ]


def _format_fim_output(sentinels: Sentinels) -> Column:
    text_bytes = F.col("text").cast("binary")
    prefix_bytes, middle_bytes = (
        F.col("cuts")[name].cast("int") for name in _SPLIT_FIELDS[3:]
    )

    def format_segment(
        sentinel: str, start: Column, length: Column | None = None
    ) -> Column:
        return F.concat(
            F.lit(sentinel), F.substr(text_bytes, start + 1, length).cast("string")
        )

    prefix = format_segment(sentinels.prefix, F.lit(0), prefix_bytes)
    middle = format_segment(sentinels.middle, prefix_bytes, middle_bytes)
    suffix = format_segment(sentinels.suffix, prefix_bytes + middle_bytes)
    return (
        F.when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
    )
