"""Secret detection using known patterns and token efficiency.

A vocabulary trained on real text averages at least three characters per token on words, paths and names, but fewer than
two on random strings. Digests and generated ids also look random without being secret, so they are allowlisted before
the test. Identifiers and paths are scored on their letters only, because digits and separators never compress well.

Each row is scanned in full and independently, with no shuffle. Null or empty text yields no spans, and null ids,
duplicate rows and empty tables pass through unchanged.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame

from hearthmark.llm.tables import with_text
from hearthmark.llm.vocabularies import SPLIT_PATTERN, read_ranks
from hearthmark.llm.workers import cache_per_worker, apply_per_batch


class Span(NamedTuple):
    """The location of a secret in a text and the kind of rule that detected it."""

    kind: str
    start: int
    end: int


class SecretPattern(NamedTuple):
    """A known secret format: preceding context (``lead``), ``prefix``, ``alphabet`` and minimum length (``least``)."""

    lead: str
    prefix: str
    alphabet: str
    least: int

    def spans(self, text: str, with_lead: bool = False) -> Iterator[tuple[int, int]]:
        """Return the spans of the leftmost non-overlapping secrets, including their context if ``with_lead`` is set."""
        # After a lead, even a too-short value must consume its characters, so match it first and filter it out later.
        min_repeats = 1 if self.lead else self.least - len(self.prefix)
        matches = re.finditer(
            f"{self.lead}({self.prefix}{self.alphabet}{{{min_repeats},}})",
            text,
            re.ASCII,
        )
        return (
            match.span(0 if with_lead else 1)
            for match in matches
            if len(match[1]) >= self.least
        )

    def hint(self) -> str:
        """Return a prefilter regex that matches every text containing this kind of secret."""
        return f"{self.lead}{self.prefix}{self.alphabet}{{{self.least - len(self.prefix)}}}"


# Values assigned to credential keywords, cloud access keys, and long hexadecimal strings.
SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "",
        "[A-Za-z0-9+/_.=-]",
        12,
    ),
    "access": SecretPattern("", "AKIA", "[A-Z0-9]", 18),
    "hex": SecretPattern("", "", "[0-9a-f]", 16),
}
RANDOM_KIND = "random"

# The standard and URL-safe Base64 alphabets.
KEY_ALPHABET = "[A-Za-z0-9+/_-]"

ALLOWLIST_PATTERN = re.compile(
    r"""
      (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128} )  # digests
    | (?i: md5 | sha[0-9]+ ) - .+                                                  # integrity values of web pages
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                                  # ULIDs
    """,
    re.VERBOSE,
)

# Identifiers and paths consist of UUIDs, numbers, and runs of same-case letters.
UUID_PATTERN = re.compile("(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})")
IDENTIFIER_PATTERN = re.compile(
    f"[-_/]*+(?:(?:{UUID_PATTERN.pattern}|(?:[A-Z]?[a-z]++|[A-Z]++)[0-9]*+|[0-9]++)(?:[-_/+]++|$))*+"
)

# Shorter runs are abbreviations, which compress no better than a key. Word-length runs are too short to score alone.
LETTER_RUN_PATTERN = re.compile("[A-Za-z]{4,}")
MAX_WORD_LENGTH = 12

DIGEST_LABEL_PATTERN = re.compile(
    r"""(?i:md5|sha-?[0-9]+|blake[23][bs]?|checksum|digest|etag)["']? ?[:=] ?["']?\Z"""
)
MAX_LABEL_LENGTH = 16

# Tokenization can be quadratic in word length, so long strings are tokenized in chunks.
TOKEN_COUNT_CHUNK_SIZE = 512


@dataclass(frozen=True)
class TokenEfficiencyTest:
    """Flags strings of at least ``least_length`` characters that average under ``least_ratio`` characters per token."""

    ranks_path: str
    least_length: int = 20
    least_ratio: float = 1.9

    @property
    def candidate(self) -> SecretPattern:
        """The pattern that selects candidate strings for this test."""
        return SecretPattern("", "", KEY_ALPHABET, self.least_length)

    def is_random(
        self, text: str, start: int, end: int, encoding: tiktoken.Encoding
    ) -> bool:
        """Return whether the candidate ``text[start:end]`` looks like a random secret."""
        value = text[start:end]
        if ALLOWLIST_PATTERN.fullmatch(value) or DIGEST_LABEL_PATTERN.search(
            text, max(0, start - MAX_LABEL_LENGTH), start
        ):
            return False
        if not IDENTIFIER_PATTERN.fullmatch(value):
            return self._compress_badly([value], encoding)
        runs = LETTER_RUN_PATTERN.findall(UUID_PATTERN.sub("", value))
        if any(
            len(run) > MAX_WORD_LENGTH and self._compress_badly([run], encoding)
            for run in runs
        ):
            return True
        return sum(map(len, runs)) >= self.least_length and self._compress_badly(
            runs, encoding
        )

    def _compress_badly(self, parts: list[str], encoding: tiktoken.Encoding) -> bool:
        chunks = (
            part[i : i + TOKEN_COUNT_CHUNK_SIZE]
            for part in parts
            for i in range(0, len(part), TOKEN_COUNT_CHUNK_SIZE)
        )
        return sum(map(len, parts)) < self.least_ratio * sum(
            len(encoding.encode_ordinary(chunk)) for chunk in chunks
        )


def _build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "secret-scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _find_pattern_spans(text: str, with_lead: bool = False) -> list[Span]:
    return [
        Span(kind, *span)
        for kind, pattern in SECRET_PATTERNS.items()
        for span in pattern.spans(text, with_lead)
    ]


def _find_secret_spans(
    text: str,
    detector: TokenEfficiencyTest,
    encoding: tiktoken.Encoding,
    with_lead: bool,
) -> list[Span]:
    spans = _find_pattern_spans(text)
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\x01" * (end - start)
    if with_lead and any(SECRET_PATTERNS[span.kind].lead for span in spans):
        spans = _find_pattern_spans(text, with_lead)
    for start, end in detector.candidate.spans(text):
        if 0 in covered[start:end] and detector.is_random(text, start, end, encoding):
            spans.append(Span(RANDOM_KIND, start, end))
    return sorted(spans, key=lambda span: span.start)


def _map_secret_spans(
    docs: DataFrame,
    detector: TokenEfficiencyTest,
    func: Callable,
    return_type: str,
    with_lead: bool = False,
) -> Column:
    """Return a column of ``return_type`` computed by applying ``func`` to each text and its secret spans."""
    get_encoding = cache_per_worker(
        docs.sparkSession, _build_encoding, read_ranks(detector.ranks_path)
    )
    prefilter = "|".join(
        pattern.hint() for pattern in (*SECRET_PATTERNS.values(), detector.candidate)
    )

    def scan_batch(texts: pa.Array) -> list:
        # One automaton pass rules out most texts, far faster than the backtracking searches needed to get offsets.
        flagged_texts = zip(
            texts.to_pylist(), pc.match_substring_regex(texts, prefilter).to_pylist()
        )
        return [
            func(
                text,
                (
                    _find_secret_spans(text, detector, get_encoding(), with_lead)
                    if has_match
                    else []
                ),
            )
            for text, has_match in flagged_texts
        ]

    return apply_per_batch(scan_batch, return_type, docs["text"].cast("string"))


def find_secrets(
    docs: DataFrame, detector: TokenEfficiencyTest, with_lead: bool = False
) -> DataFrame:
    """Add or replace ``secrets``, an array of ``(kind, start, end)`` spans sorted by start, then ``SECRET_PATTERNS`` order.

    Spans from different patterns may overlap. The detector adds a 'random' span only if the pattern spans do not fully
    cover it. An assignment's span covers its value, or runs from the keyword to the end of the value if ``with_lead``
    is set.
    """
    return_type = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        "secrets",
        _map_secret_spans(
            docs, detector, lambda _, spans: spans, return_type, with_lead
        ),
    )


def redact_secrets(
    docs: DataFrame, detector: TokenEfficiencyTest, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with a single ``mask``, keeping all rows and columns."""

    def redact(text: str | None, spans: list[Span]) -> str | None:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*parts, text[cursor:]]) if spans else text

    return with_text(docs, _map_secret_spans(docs, detector, redact, "string"))
