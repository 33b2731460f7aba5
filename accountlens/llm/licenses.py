"""Detect licence statements in text using an ordered table of regex signatures.

A keyword prefilter runs a signature's regex only on texts that contain its keyword, so most texts
skip regex matching entirely. Overlapping matches, such as "cc by" and "cc by nc 4 0", are resolved
by priority and containment.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.batches import make_scalar_udf
from accountlens.llm.corpus import read_table, text_or_empty
from accountlens.llm.license_rules import BASE_SIGNATURES, SIGNATURES, Signature
from accountlens.sources.tables import Folder

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

# Matches UTF-8 encoded special spaces, dashes, curly quotes, bullets, ellipses and guillemets.
_TYPOGRAPHY_PATTERN = re.compile(rb"\xe2\x80[\x80-\xaf\xb9\xba]|\xc2[\xa0\xab\xbb]")

_DETECTION_SCHEMA = """
    signature int, label string, priority int, start long, end long, suppressed boolean,
    typeset boolean
"""


class Detection(NamedTuple):
    """A match of the signature at index ``signature``, spanning word offsets ``[start, end)``.

    ``typeset`` marks matches found only after replacing typographic characters (curly quotes,
    dashes, etc.) with spaces.
    """

    signature: int
    label: str
    priority: int
    start: int
    end: int
    suppressed: bool = False
    typeset: bool = False


class LicenseScanner:
    """Matches licence signatures against individual texts."""

    def __init__(self, signatures: Sequence[Signature] = SIGNATURES):
        self._gated: dict[bytes, list[tuple[int, Signature]]] = defaultdict(list)
        for index, signature in enumerate(signatures):
            self._gated[signature.keyword.encode()].append((index, signature))
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and all detections, sorted by position."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = self._matches_in(words)
        cleaned, n_replacements = _TYPOGRAPHY_PATTERN.subn(b" ", normalized)
        if n_replacements and not self._keywords.isdisjoint(cleaned.split()):
            typeset_matches = set(self._matches_across_typography(words)).difference(
                matches
            )
            matches += [match._replace(typeset=True) for match in typeset_matches]
        return len(words), sorted(
            _resolve(matches), key=lambda match: (match.start, match)
        )

    def _matches_in(self, words: list[bytes]) -> list[Detection]:
        candidates = [
            rule
            for key in self._keywords.intersection(words)
            for rule in self._gated[key]
        ]
        if not candidates:
            return []
        padded_text = b" ".join([b"", *words, b""]).decode(errors="replace")
        return [
            match for rule in candidates for match in _find_matches(*rule, padded_text)
        ]

    def _matches_across_typography(self, words: list[bytes]) -> Iterator[Detection]:
        """Match after splitting on typographic characters, mapping spans back to word offsets."""
        split_words = [_TYPOGRAPHY_PATTERN.sub(b" ", word).split() for word in words]
        word_offsets = [
            index for index, tokens in enumerate(split_words) for _ in tokens
        ]
        for match in self._matches_in(
            [token for tokens in split_words for token in tokens]
        ):
            yield match._replace(
                start=word_offsets[match.start], end=word_offsets[match.end - 1] + 1
            )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return doc_id, n_words and a ``detections`` array for each (doc_id, text) input row.

    A detection is ``suppressed`` if it overlaps an unsuppressed detection of higher priority, or is
    fully covered by unsuppressed detections of equal priority. Ties on length go to the earlier
    signature. Word offsets are zero-based.

    Null texts have no words or detections, and duplicate rows are preserved. Texts are never
    truncated, empty input returns an empty DataFrame, and other columns are ignored.
    """
    result_type = f"n_words long, detections array<struct<{_DETECTION_SCHEMA}>>"
    scan_udf = make_scalar_udf(LicenseScanner(signatures).scan, result_type)
    return docs.select(
        "doc_id", F.inline(F.array(scan_udf(text_or_empty().cast("binary"))))
    )


def license_findings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's licence labels and the confidence of its highest-priority detection.

    The base columns cover every occurrence of the four base phrases, including suppressed ones.
    ``resolved_labels`` holds the labels of unsuppressed detections, and ``labels`` is the union of
    the base and resolved labels.
    """
    base_indices = [SIGNATURES.index(signature) for signature in BASE_SIGNATURES]
    base_matches = F.filter(
        "detections", lambda d: d.signature.isin(base_indices) & ~d.typeset
    )
    resolved_matches = F.filter("detections", lambda d: ~d.suppressed)
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.start).alias("first_word"),
        F.array_max(base_matches.start).alias("last_word"),
        _format_labels(base_matches.label).alias("base_labels"),
        _format_labels(F.concat(base_matches.label, resolved_matches.label)).alias(
            "labels"
        ),
        F.coalesce(F.array_max(resolved_matches.priority) / 100, F.lit(0.0)).alias(
            "score"
        ),
        _format_labels(resolved_matches.label).alias("resolved_labels"),
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _find_matches(
    signature_index: int, signature: Signature, padded_text: str
) -> Iterator[Detection]:
    """Yield whole-word matches. Every word in ``padded_text`` must have a space on both sides."""
    start = char_offset = 0
    for match in re.finditer(f" (?:{signature.pattern})(?= )", padded_text):
        start += padded_text.count(" ", char_offset, match.start())
        char_offset = match.start()
        end = start + match[0].count(" ")
        yield Detection(
            signature_index, signature.label, signature.priority, start, end
        )


def _resolve(matches: list[Detection]) -> Iterator[Detection]:
    """Resolve overlaps greedily by descending priority, then length, flagging suppressed matches."""
    priority_by_offset: dict[int, int] = {}
    sorted_matches = sorted(matches, key=lambda m: (-m.priority, m.start - m.end, m))
    for match in sorted_matches:
        span = range(match.start, match.end)
        overlaps = [
            priority_by_offset[offset]
            for offset in span
            if offset in priority_by_offset
        ]
        suppressed = len(overlaps) == len(span) or any(
            priority > match.priority for priority in overlaps
        )
        if not suppressed:
            priority_by_offset.update(dict.fromkeys(span, match.priority))
        yield match._replace(suppressed=suppressed)
