"""Test secret scanning against reference regexes applied to the full text.

All credentials and account numbers here are synthetic or published test values.
"""

import random
import re
import string
import zlib

from reviewmart.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, documents, numbered, generate_text

BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = (
    *"password PASSWD Secret token toKen api_key APIKEY AKIA akia".split(),
    *("ABCDEFGH01234567", "abc", "0a1b2c3d4e5f"),
    *("=", ":", " = ", '"', "'", " ", "\n", "é", "😀", "İ", "ſecret", "-"),
)


def checksummed_token(body):
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    checksum = zlib.crc32(body.encode())
    return f"ghp_{body}" + "".join(
        alphabet[checksum // 62**power % 62] for power in range(5, -1, -1)
    )


def test_base_rules_match_full_text_regexes(spark):
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(1500)
    ]
    texts = numbered(
        [*EDGE_CASE_TEXTS, *fuzz_texts, f"{generate_text(1, 50_000)} token=madeup"]
    )
    result = by_id(find_secrets(documents(spark, texts)))
    seen_kinds = set()
    for doc_id, text in texts.items():
        expected = sorted(
            (match.start(), rank, match.end(), kind)
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                BASE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        spans = [span for span in result[doc_id].secrets if span.kind in BASE_RULES]
        assert spans == [(kind, start, end) for start, _, end, kind in expected]
        seen_kinds.update(span.kind for span in spans)
    assert seen_kinds == BASE_RULES.keys()


def test_checksum_validation_rejects_false_positives(spark):
    token = checksummed_token("MadeUp" * 5)
    cases = {
        f"use {token}.": ["checksummed_token"],
        f"use {token.replace('Up', 'up', 1)}.": [],
        "pay 4111 1111 1111 1111 now": ["card"],
        "pay 4111 1111 1111 1112 now": [],
        "serial 94111111111111111": [],
        "IBAN: GB82 WEST 1234 5698 7654 32": ["iban"],
        "IBAN: GB83 WEST 1234 5698 7654 32": [],
        "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----": [
            "private_key"
        ],
    }
    rows = find_secrets(documents(spark, numbered(cases))).collect()
    assert {row.text: [span.kind for span in row.secrets] for row in rows} == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f"é😀 token = {'ab12' * 8}, then": "é😀 [REDACTED], then",
        "iban GB82WEST12345698765432 or secret=madeup!": "iban [REDACTED] or [REDACTED]!",
        "token = short": "token = short",
        "": "",
        None: None,
    }
    texts = numbered(cases)
    redacted = by_id(redact_secrets(documents(spark, texts)))
    assert {text: redacted[doc_id].text for doc_id, text in texts.items()} == cases
