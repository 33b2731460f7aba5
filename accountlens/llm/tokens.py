"""Count byte-level BPE tokens, using a fast path that avoids encoding most of the text.

BPE never merges across pre-token boundaries, and most pre-tokens in ordinary text encode to a
single token. Vocabulary membership does not guarantee this, because the merge order may never
produce a given string. Each vocabulary string is therefore encoded once before the job runs.
Pre-tokens that match a verified single-token string count as one, and only the rest are encoded.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import filterfalse
from pathlib import Path

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accountlens.llm.batches import make_scalar_udf
from accountlens.llm.corpus import read_table, text_or_empty
from accountlens.sources.tables import Folder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

SEGMENT_CHARS = 1 << 20
CACHED_PIECES = 500_000
CACHED_PIECE_CHARS = 40

# The standard pre-tokenization pattern for byte-level BPE.
_PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SAFE_BOUNDARY = regex.compile(r"(?<=\S)[ \n]")
_NON_LATIN_CHAR = re.compile(r"[^\x00-\u024f]")

# Byte-level vocabularies map the n-th non-printable or space byte to code point 256 + n.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = {byte: 256 + index for index, byte in enumerate(_INVISIBLE_BYTES)}


@dataclass
class TokenCounter:
    """Byte-level BPE token counter that matches ``tokenizers`` with no special tokens added."""

    tokenizer: Tokenizer
    added_token: re.Pattern
    whole_tokens: frozenset[str]
    merged: dict[str, int] = field(default_factory=dict)
    classed_alike: dict[str, bool] = field(default_factory=dict)

    @classmethod
    def from_file(cls, tokenizer_file: Folder) -> "TokenCounter":
        """Load a tokenizer and precompute which vocabulary strings encode to a single token."""
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        _require_byte_level_bpe(json.loads(config_json))
        tokenizer = Tokenizer.from_str(config_json)

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        added_patterns = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        strings = (tokenizer.decoder.decode([token]) for token in vocabulary)
        whole_tokens = frozenset(
            string for string in strings if _count_bpe_tokens(tokenizer, string) == 1
        )
        return cls(
            tokenizer, re.compile("|".join(added_patterns) or "(?!)"), whole_tokens
        )

    def count(self, text: str) -> tuple[int, int]:
        """Return the total token count and the number of tokens counted by the fast path."""
        parts = self.added_token.split(text)
        n_whole, n_merged = len(parts) - 1, 0
        for part in parts:
            for pieces in map(self._pre_tokens, _segments(part)):
                to_encode = list(filterfalse(self.whole_tokens.__contains__, pieces))
                n_whole += len(pieces) - len(to_encode)
                get_cached = self.merged.get
                n_merged += sum(
                    [
                        get_cached(piece) or self._merge_and_keep(piece)
                        for piece in to_encode
                    ]
                )
        return n_whole + n_merged, n_whole

    def _pre_tokens(self, text: str) -> list[str]:
        if all(map(self._is_classed_alike, set(_NON_LATIN_CHAR.findall(text)))):
            return _PRE_TOKEN.findall(text)
        return self._library_pre_tokens(text)

    def _library_pre_tokens(self, text: str) -> list[str]:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pieces]

    def _is_classed_alike(self, character: str) -> bool:
        """Check that both regex engines agree on a character; their Unicode versions may differ."""
        if character not in self.classed_alike:
            probe = f"a{character}1{character}!{character}"
            engines_agree = _PRE_TOKEN.findall(probe) == self._library_pre_tokens(probe)
            self.classed_alike[character] = engines_agree
        return self.classed_alike[character]

    def _merge_and_keep(self, piece: str) -> int:
        n_tokens = _count_bpe_tokens(self.tokenizer, piece)
        if len(self.merged) >= CACHED_PIECES:
            self.merged.clear()
        if len(piece) <= CACHED_PIECE_CHARS:
            self.merged[piece] = n_tokens
        return n_tokens


def count_tokens(docs: DataFrame, tokenizer_file: Folder) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and n_whole_tokens for each (doc_id, text) row.

    ``n_whole_tokens`` is the number of tokens counted by the fast path. Null text is treated as
    empty, a special token within the text counts as one token, and nothing is truncated. Duplicate
    rows are preserved, and empty input returns no rows.
    """
    # Workers reuse broadcast values across tasks, so the counter's caches are reused too.
    counter_state = docs.sparkSession.sparkContext.broadcast(
        vars(TokenCounter.from_file(tokenizer_file))
    )
    count_udf = make_scalar_udf(
        lambda text: TokenCounter(**counter_state.value).count(text),
        "n_tokens long, n_whole_tokens long",
    )
    return docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        count_udf(F.make_valid_utf8(text_or_empty())).alias("counts"),
    ).select("doc_id", "n_bytes", "counts.*")


def token_counts(
    spark: SparkSession,
    folder: Folder,
    tokenizer_file: Folder | None = None,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context ``limit``.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    tokenizer_file = tokenizer_file or Path(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_file)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def _segments(text: str) -> Iterator[str]:
    """Split long text at safe pre-token boundaries to limit the pre-tokens held in memory."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + SEGMENT_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _count_bpe_tokens(tokenizer: Tokenizer, piece: str) -> int:
    symbols = piece.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
    return len(tokenizer.model.tokenize(symbols))


def _require_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers can be counted by whole tokens"
        )
