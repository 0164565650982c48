"""Detect and redact credentials in three stages, cheapest first.

1. A single Aho-Corasick pass finds the keywords of all rules. Rules without keywords use a byte
   search for long runs of specific characters.
2. Each rule's regex is evaluated only at those candidate positions, as an anchored match.
3. For formats that include a checksum, matches with an invalid checksum are dropped.
"""

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.corpus import text
from reviewmart.llm.tasks import ship_package_to_executors

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def _passes_crc32(match: re.Match) -> bool:
    """Check that the last six characters are the base62-encoded CRC-32 of the token body."""
    checksum = 0
    for digit in match["checksum"]:
        checksum = 62 * checksum + _BASE62.index(digit)
    return checksum == zlib.crc32(match["body"].encode())


def _passes_luhn(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _passes_mod_97(match: re.Match) -> bool:
    iban = match["secret"].replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Matches are non-overlapping, leftmost first.

    Attributes:
        pattern: An ASCII-mode regex. The reported span is its ``secret`` group if it has one,
            otherwise the full match.
        keywords: Case-insensitive prefixes that mark where a match may start.
        run: Alternative trigger, as (characters, minimum length). A match may start at the
            beginning of any such run.
        is_valid: Validation predicate. Matches that fail it are dropped, but still suppress
            matches of the same rule that start inside them.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    run: tuple[str, int] | None = None
    is_valid: Callable[[re.Match], bool] = bool


# Publicly documented credential and account number formats.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        keywords=("password", "passwd", "secret", "token", "api_key", "apikey"),
        is_valid=lambda match: len(match[2]) >= 6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", keywords=("akia",)),
    SecretRule("hex", r"[0-9a-f]{24,}", run=("0123456789abcdef", 24)),
    SecretRule(
        "checksummed_token",
        r"(?:gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})(?![A-Za-z0-9])",
        keywords=("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        is_valid=_passes_crc32,
    ),
    SecretRule(
        "card",
        r"\b(?:(?:4\d{3}|5[1-5]\d\d|6011)([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d{13})\b",
        run=(string.digits, 4),
        is_valid=_passes_luhn,
    ),
    SecretRule(
        "iban",
        r"(?i:iban)\W{1,4}(?P<secret>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        keywords=("iban",),
        is_valid=_passes_mod_97,
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]+-----END \1-----",
        keywords=("-----begin ",),
    ),
)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add a ``secrets`` column, replacing any existing column with that name.

    The column lists (kind, start, end) spans as code point offsets, end exclusive, sorted by start
    and then by rule order. Spans of different kinds may overlap.

    Rows are processed independently, including duplicates and rows with null ids. Empty input
    produces empty output. Null and empty texts have no secrets; long texts are scanned in full.
    """
    ship_package_to_executors(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        scanner = _SecretScanner(rules)
        return pa.array([scanner.spans(value.as_py()) for value in texts], _SPANS_TYPE)

    return docs.withColumn("secrets", find_secrets_udf(text()))


def redact_secrets(
    docs: DataFrame,
    rules: tuple[SecretRule, ...] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with a placeholder, merging overlapping secrets.

    Rows are processed independently. All rows and other columns are preserved, and null texts
    remain null.
    """
    ship_package_to_executors(docs.sparkSession)

    @F.arrow_udf("string")
    def redact_secrets_udf(texts: pa.Array) -> pa.Array:
        scanner = _SecretScanner(rules)
        return pa.array(
            [scanner.redacted(value.as_py(), placeholder) for value in texts],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(redact_secrets_udf(text()), F.col("text").cast("string"))
    )


class _SecretScanner:
    def __init__(self, rules: tuple[SecretRule, ...]) -> None:
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rules_by_keyword = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[keyword.lower()].append(rule_idx)
        self.automaton = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), rule_indices))
        self.automaton.make_automaton()

    def spans(self, value: str) -> list[tuple[str, int, int]]:
        matches, resume_at = [], [0] * len(self.rules)
        for pos, rule_idx in sorted(self._triggers(value)):
            if pos >= resume_at[rule_idx] and (
                match := self.patterns[rule_idx].match(value, pos)
            ):
                resume_at[rule_idx] = match.end()
                if self.rules[rule_idx].is_valid(match):
                    start, end = match.span(match.re.groupindex.get("secret", 0))
                    matches.append((start, rule_idx, end))
        return [
            (self.rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(matches)
        ]

    def redacted(self, value: str, placeholder: str) -> str | None:
        """Return the redacted text, or None if it has no secrets, to avoid serializing it again."""
        parts, cursor = [], 0
        for _, start, end in self.spans(value):
            if start >= cursor:
                parts += [value[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, value[cursor:]]) if parts else None

    def _triggers(self, value: str) -> Iterator[tuple[int, int]]:
        """Yield (start position, rule index) for each candidate match."""
        # Encode one byte per code point to preserve character offsets.
        ascii_bytes = value.encode("ascii", "replace")
        if len(self.automaton):
            for last_idx, (length, rule_indices) in self.automaton.iter(
                ascii_bytes.lower().decode()
            ):
                yield from (
                    (last_idx + 1 - length, rule_idx) for rule_idx in rule_indices
                )
        for rule_idx, rule in enumerate(self.rules):
            if rule.run:
                yield from (
                    (start, rule_idx)
                    for start in _find_long_runs(ascii_bytes, *rule.run)
                )


def _find_long_runs(data: bytes, characters: str, min_length: int) -> Iterator[int]:
    mask = data.translate(_build_translation_table(characters)) + b"."
    pattern = b"x" * min_length
    start = mask.find(pattern)
    while start >= 0:
        yield start
        start = mask.find(pattern, mask.index(b".", start))


@cache
def _build_translation_table(characters: str) -> bytes:
    return bytes(ord("x" if chr(byte) in characters else ".") for byte in range(256))
