"""Secret detection and redaction.

Regexes detect secrets with a known format or key name. The rest are detected by token efficiency: a vocabulary trained
on natural text encodes words and names in few tokens, but needs a token for every 1-2 characters of a random string.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from glovework.llm.texts import BYTE_LEVEL_WORD_PATTERN, sanitized_text, with_fields

# Tie-break order for spans with the same start.
KINDS = ("assign", "access", "hex", "random")

# Maps each kind to (regex, capture group of the secret, minimum length of that group).
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

# Strings that look random but are public by design.
_ALLOWLIST_PATTERN = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})    # UUID
      | (?i:(?:0x)?(?:[0-9a-f]{8}){4,16})                   # MD5, SHA-1 and SHA-2 in hex
      | (?:md5|sha1|sha256|sha384|sha512)[-=][\w+/-]+=*     # digest that names its algorithm
      | Qm[1-9A-HJ-NP-Za-km-z]{44}                          # content identifier
      | [0-7][0-9A-HJKMNP-TV-Z]{25}                         # ULID
      | [A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,28}              # IBAN
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
# Character-class transitions that are rare in words and names: between letters and digits, and lower to upper case.
_CHAR_TRANSITION_PATTERN = re.compile(
    r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z](?![a-z]{2}))"
)
_MIN_TRANSITIONS = 3
# Alphabet sequences and repeated patterns have fewer distinct deltas between adjacent code points than this.
_MIN_STEPS = 6
# BPE merging is quadratic in the length of an unbroken run, so longer strings are tokenized in chunks.
_COUNT_BATCH_SIZE = 512


class Span(NamedTuple):
    """A finding's offsets in code points, end exclusive. The key name, if any, comes before `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Scanner that flags strings of at least `min_length` characters as random if below `max_chars_per_token`.

    Words and names have few case or digit transitions, so strings with few transitions use a stricter threshold:
    `max_word_chars_per_token`, or `max_name_chars_per_token` if separators split them into short parts.
    """

    encoding: tiktoken.Encoding
    min_length: int = 20
    max_chars_per_token: float = 2.0
    max_word_chars_per_token: float = 1.9
    max_name_chars_per_token: float = 1.7

    @classmethod
    def from_file(cls, vocabulary_path: str, **thresholds: float) -> SecretScanner:
        """Load a tiktoken rank file. The vocabulary is serialized with tasks, so executors do not need the file."""
        entries = map(bytes.split, Path(vocabulary_path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding = tiktoken.Encoding(
            "secret_scan",
            pat_str=BYTE_LEVEL_WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return cls(encoding, **thresholds)

    def spans(self, text: str) -> list[Span]:
        """Return the spans of all secrets in `text`, sorted by start and then by kind."""
        pattern_spans = [
            Span(kind, *match.span(), match.start(group))
            for kind, (pattern, group, min_length) in _PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        ]
        all_spans = [*pattern_spans, *self._random_spans(text, pattern_spans)]
        return sorted(all_spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def is_random(self, candidate: str) -> bool:
        """Apply the token-efficiency test after stripping allowlisted digests and identifiers."""
        stripped = _ALLOWLIST_PATTERN.sub("", candidate)
        if len(stripped) < self.min_length:
            return False
        if len(_CHAR_TRANSITION_PATTERN.findall(stripped)) >= _MIN_TRANSITIONS:
            return len(stripped) < self.max_chars_per_token * self._tokens(stripped)
        # Drop separators: each costs a token, which would make paths and names made of short words look random.
        parts = re.split("[^A-Za-z0-9]+", stripped)
        joined = "".join(parts)
        is_number = 2 * sum(map(str.isalpha, joined)) <= len(joined)
        deltas = {ord(second) - ord(first) for first, second in pairwise(joined)}
        if len(joined) < self.min_length or is_number or len(deltas) < _MIN_STEPS:
            return False
        has_long_part = max(map(len, parts)) >= self.min_length
        threshold = (
            self.max_word_chars_per_token
            if has_long_part
            else self.max_name_chars_per_token
        )
        # Prepend a space because the vocabulary's word tokens include a leading space.
        return len(joined) < min(threshold, self.max_chars_per_token) * self._tokens(
            f" {joined}"
        )

    def _tokens(self, text: str) -> int:
        chunks = (
            text[start : start + _COUNT_BATCH_SIZE]
            for start in range(0, len(text), _COUNT_BATCH_SIZE)
        )
        return sum(len(self.encoding.encode_ordinary(chunk)) for chunk in chunks)

    def _random_spans(self, text: str, pattern_spans: list[Span]) -> Iterator[Span]:
        matched_mask = bytearray(len(text))
        for span in pattern_spans:
            matched_mask[span.value_start : span.end] = b"\1" * (
                span.end - span.value_start
            )
        for match in re.finditer(
            rf"(?<![\w+/-])[\w+/-]{{{self.min_length},}}={{0,2}}", text, re.ASCII
        ):
            if 0 in matched_mask[match.start() : match.end()] and self.is_random(
                match[0]
            ):
                yield Span("random", *match.span(), match.start())


def scan_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Scan each full text and add a `secrets` array of spans (`kind`, `start`, `end`, `value_start`) without a shuffle.

    Spans of the same kind never overlap; spans of different kinds may, and ties on `start` follow `KINDS`. An
    assignment's span runs from its key name to the end of its value. Null and empty texts have no spans. Rows are scanned
    independently, so duplicate rows and nulls in other columns pass through. An existing `secrets` column is
    overwritten, and empty input gives empty output.
    """
    schema = (
        "secrets array<struct<kind: string, start: long, end: long, value_start: long>>"
    )
    return with_fields(
        docs, sanitized_text(), lambda text: (scanner.spans(text),), schema
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace the values `scan_secrets` finds in `text` with `placeholder`, merging adjacent or overlapping ones.

    Key names in assignments are not redacted. All rows are retained, and null texts stay null.
    """

    def redact(text: str | None) -> tuple[str | None]:
        if text is None:
            return (None,)
        parts, cursor = [], 0
        for start, end in sorted(
            (span.value_start, span.end) for span in scanner.spans(text)
        ):
            if start > cursor or not parts:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return ("".join(parts) + text[cursor:],)

    return with_fields(docs, make_valid_utf8("text"), redact, "text string")
