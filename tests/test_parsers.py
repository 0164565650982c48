"""Fuzz tests that compare the parsers with their Python standard library equivalents."""

import csv
import io
import json
import random
from datetime import datetime

from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.dates import parse_time
from reviewmart.sources import exports
from tests.builders import make_df, review
from tests.compare import assert_rows_equal


def _generate_mutations(text: str, alphabet: str, count: int) -> list[str]:
    rng, mutations = random.Random(1), set()
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(mutated))
            replacement = rng.choice(["", *alphabet])
            mutated = (
                mutated[:position]
                + replacement
                + mutated[position + rng.randint(0, 1) :]
            )
        mutations.add(mutated)
    return sorted(mutations)


def _as_number(value: object) -> float | None:
    return float(value) if type(value) in (int, float) else None


def _as_review(line: str) -> tuple:
    try:
        document = json.loads(line)
    except ValueError:
        return line, None, None, None
    stars, useful = (_as_number(document.get(field)) for field in ("stars", "useful"))
    is_bigint = useful is not None and useful.is_integer() and abs(useful) < 2**63
    return None, document.get("text"), stars, int(useful) if is_bigint else None


def test_json_parsing_matches_stdlib(spark):
    document = review(
        "r1", text='a "b"\né', stars=4.5, useful=120, extra={"list": [1, None]}
    )
    lines = _generate_mutations(json.dumps(document), '{}[]",:\\ \t01.e-', 4000)
    parsed_df = exports.parse_documents(
        make_df(spark, "line string", zip(lines)), schemas.REVIEW
    )
    assert_rows_equal(
        parsed_df.select("malformed_line", "text", "stars", "useful"),
        map(_as_review, lines),
    )


def test_csv_parsing_matches_stdlib(spark):
    rng, buffer = random.Random(1), io.StringIO()
    for _ in range(2000):
        field_lengths = [rng.randint(0, 3) for _ in range(rng.randint(1, 5))]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        fields = [
            "".join(rng.choices('aé ,"#\\\t', k=length)) for length in field_lengths
        ]
        csv.writer(buffer, quoting=quoting).writerow(fields)
    lines = buffer.getvalue().splitlines()
    expected = [(*fields, None, None)[:3] for fields in csv.reader(lines)]
    assert_rows_equal(
        exports.parse_states(make_df(spark, "line string", zip(lines))), expected
    )


def _as_time(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if len(text) == 19 and str(timestamp) == text else None


def test_timestamp_parsing_matches_stdlib(spark):
    texts = _generate_mutations("2024-02-29 23:59:59", "0123456789-: TZ.+", 4000)
    parsed_df = make_df(spark, "text string", zip(texts)).withColumn(
        "at", parse_time(F.col("text"))
    )
    assert_rows_equal(parsed_df, [(text, _as_time(text)) for text in texts])
