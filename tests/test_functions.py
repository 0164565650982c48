"""Table-driven tests for column expressions. The malformed JSON and CSV inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from reviewmart.functions import dates, profiles, records, text
from tests.builders import make_df


def _make_json_field_parser(data_type):
    return lambda line: records.json_value(
        records.parse_json_object(line)["a"], data_type
    )


CASES = {
    "parse_time": (
        dates.parse_time,
        {
            "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
            "2021-02-29 10:00:00": None,
            "2021-03-04 24:00:00": None,
            "2021-03-04 10:00:60": None,
            "2021-03-04T10:00:00": None,
            "2021-03-04 10:00:00\n": None,
            "2021-3-4 10:00:00": None,
            "2021-03-04": None,
            None: None,
        },
    ),
    "parse_day": (
        dates.parse_day,
        {
            "2020-05-01": date(2020, 5, 1),
            "2020-5-1": date(2020, 5, 1),
            "2020-05-01 12:00:00": None,
            " 2020-05-01": None,
            "2021-02-30": None,
            "2020-05": None,
            "unknown": None,
        },
    ),
    "state_code": (
        text.state_code,
        {" az ": "AZ", "\taz": "\tAZ", "ß": "SS", "": "", None: None},
    ),
    "split_categories": (
        text.split_categories,
        {
            "A, B ,C": ["A", "B ", "C"],
            "A,": ["A", ""],
            "A,\tB": ["A", "B"],
            "": [""],
            None: None,
        },
    ),
    "clean_category": (
        text.clean_category,
        {"\t Café\u00a0": "café", "\u2003A  B\u3000": "a  b", "İ": "i\u0307", " ": ""},
    ),
    "words": (
        text.words,
        {
            "Don't STOP—naïve x2y 🙂": ["don", "t", "stop", "naïve", "x", "y"],
            "İyi  Привет\n好": ["i\u0307yi", "привет", "好"],
            "!?": [],
            None: [],
        },
    ),
    "list_length": (
        profiles.list_length,
        {"": 1, "None": 1, "é, b": 2, ",,": 3, None: None},
    ),
    "list_items": (
        profiles.list_items,
        {"a, b ,": ["a", "b", ""], "\ta": ["\ta"], None: None},
    ),
    "is_filled": (
        profiles.is_filled,
        {"2019": True, "None": True, " ": True, "": False, None: False},
    ),
    "one_json_object": (
        lambda line: records.parse_json_object(line, {"a": "string"}).isNotNull(),
        {
            "{}": True,
            ' {"a": {"b": 1}, "other": [1]} ': True,
            '{"a": 1': False,
            '{"a": "caf\\u00e"}': False,
            '{"a": 1} x': False,
            '{"a": 1}{"a": 2}': False,
            '{"a": 1},{"a": 2}': False,
            '{"a": 1}]': False,
            "{'a': 1}": False,
            '{"a": NaN}': False,
            '[{"a": 1}]': False,
            "[]": False,
            "null": False,
            "3": False,
            "": False,
        },
    ),
    "json_bigint": (
        _make_json_field_parser("bigint"),
        {
            '{"a": 5}': 5,
            '{"a": 5.0}': 5,
            '{"a": 5e1}': 50,
            '{"a": 9007199254740993}': 9007199254740993,
            '{"a": 5.5}': None,
            '{"a": "5"}': None,
            '{"a": true}': None,
            '{"a": [5]}': None,
            '{"a": null}': None,
            "{}": None,
        },
    ),
    "json_double": (
        _make_json_field_parser("double"),
        {
            '{"a": 4}': 4.0,
            '{"a": -0.1}': -0.1,
            '{"a": "4"}': None,
            '{"a": "NaN"}': None,
        },
    ),
    "json_string": (
        _make_json_field_parser("string"),
        {'{"a": "caf\\u00e9\\n"}': "café\n", '{"a": ""}': "", '{"a": 2021}': None},
    ),
    "json_type": (
        lambda line: records.json_type(records.parse_json_object(line)["a"]),
        {
            '{"a": "x"}': "string",
            '{"a": 1}': "number",
            '{"a": 1.5}': "number",
            '{"a": 1e99}': "number",
            '{"a": false}': "boolean",
            '{"a": {}}': "object",
            '{"a": [1, "x"]}': "array",
            '{"a": null}': "null",
        },
    ),
    "csv_record": (
        lambda line: F.array(*records.parse_csv_record(line, ["x", "y", "z"])),
        {
            "a, b ,c,d": ["a", " b ", "c"],
            '"a,b","say ""hi""",': ["a,b", 'say "hi"', ""],
            'a,"",c': ["a", "", "c"],
            '"a,b",c': ["a,b", "c", None],
            ",": ["", "", None],
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    expression, expected = CASES[case]
    input_df = make_df(spark, "text string", [(value,) for value in expected])
    assert (
        dict(input_df.select("text", expression(F.col("text"))).collect()) == expected
    )


def test_sum_counters_treats_nulls_as_zero(spark):
    counters_df = make_df(
        spark, "a bigint, b bigint", [(1, 2), (None, 2), (None, None)]
    )
    totals = counters_df.select(profiles.sum_counters(["a", "b"])).collect()
    assert [total for (total,) in totals] == [3, 2, 0]
