"""Build a small edge-case dataset with random nulls, duplicates, skewed keys and boundary values.

All added rows, including the malformed lines, are synthetic test data.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from reviewmart import schemas
from tests.builders import (
    INPUT_TABLES,
    business,
    change,
    review,
    state,
    user,
    write_tables,
)

_DATES = (
    "2020-01-01",
    "2020-01-01 00:00:00",
    "2019-12-31 23:59:59",
    "2020-02-29 23:59:59",
    "2021-02-29 10:00:00",
    "2021-03-14 02:30:00",
    "2021-03-14 24:00:00",
    "2021-3-4",
    "2021-03-04T12:00:00Z",
    "2021-03-04 12:00:00 ",
    "2021-03-04 12:00:00\n",
    "2021/03/04",
    "soon",
    "",
    None,
)
_CATEGORIES = (
    "A, B ,C",
    "A,",
    "SMALL, small",
    "\tA,\u00a0B\u2003",
    "Café, CAFÉ",
    ",",
    "",
    None,
)
_HOURS = (
    '{"Sunday":"22:30-2:0","Monday":"0:0-0:0"}',
    '{"Monday":"9:5-9:55","Friday":"24:0-3:0","monday":"1:0-5:0","Tuesday":5}',
    '{"Monday":"8:0-9:0"',
    "[]",
)
_ATTRIBUTES = (
    '{"Cards":true,"Level":"2","Seats":4,"Parking":{"yard":false,"deep":{"x":"y"}},"None":null}',
    '{"Cards":"true","Parking":{}}',
    '{"Cards":true} and more',
    "{}",
)
_LISTS = ("", " ", "None", "2019, 2020,2020,21", "2021,", None)
_BAD_LINES = (
    "",
    "   ",
    "[]",
    "null",
    "7",
    "{}",
    '{"a":1}{"b":2}',
    "{'a':1}",
    '{"review_id":"r',
)


def _edge_case_rows() -> dict[str, list[dict]]:
    times = ("00:00:00", "00:30:00", "01:00:01", "01:00:01")
    updated_reviews = [
        review("edit", stars=1.0),
        review("edit", date="2022-05-05 05:05:05"),
    ]
    return {
        "raw_businesses": [
            *(business(f"c{n}", categories=text) for n, text in enumerate(_CATEGORIES)),
            *(business(f"h{n % 2}", hours=text) for n, text in enumerate(_HOURS)),
            *(business(f"a{n}", attributes=text) for n, text in enumerate(_ATTRIBUTES)),
            business("b1", state=" aa ", review_count=999),
            business(
                "b1", name="Other", city=None, state="\tAA", stars=None, review_count=1
            ),
            business("east", latitude=0.0, longitude=179.999),
            business("west", latitude=0.0, longitude=-179.999),
            business("pole", latitude=90.0, longitude=0.0),
            business("near pole", latitude=89.999, longitude=180.0),
            business(None, categories="Only here"),
        ],
        "raw_reviews": [
            *(review(f"d{n}", date=text) for n, text in enumerate(_DATES)),
            *(
                review(f"s{n}", date=f"2022-01-01 {time}")
                for n, time in enumerate(times)
            ),
            review("eve", date="2021-12-31 23:45:00"),
            review("", user_id="", business_id="", text=""),
            review("edit", stars=None, useful=None, text="Ünïcode, naïve 🙂 don't x1y"),
        ],
        "raw_users": [
            *(user(f"d{n}", member_since=text) for n, text in enumerate(_DATES)),
            *(user(f"l{n}", elite=text, friends=text) for n, text in enumerate(_LISTS)),
            user("u1", friends="u1, l0 ,l0,L1"),
            user("u1", elite="2020"),
            user(""),
        ],
        "raw_states": [state("aa ", " North"), state("AA", "East"), state("AA", None)],
        "review_feed": [
            change(-1, "2024-02-01", updated_reviews[0], "2024-02-02"),
            change(-2, "2024-02-01", updated_reviews[1], "2024-02-02 00:00:01"),
            change(-3, "2024-01-05", review("eve", user_id=None)),
        ],
        "business_feed": [
            change(-1, "2024-02-01", business("b1", is_open=0)),
            change(-2, "2024-02-01", business("b1", name="Lost")),
            change(-3, "2024-03-01", business("b1", categories="Brand new")),
        ],
    }


def _edge_case_lines() -> list[dict]:
    mistyped = {
        "stars": "4",
        "useful": True,
        "review_count": 3.0,
        "fans": [1],
        "extra": {},
    }
    document = {**business("b1"), **user("u1"), **review("r1")}
    lines = [*_BAD_LINES, json.dumps(document), json.dumps({**document, **mistyped})]
    return [
        {"line_id": -n, "file_name": "odd.json", "line": line}
        for n, line in enumerate(lines)
    ]


def _inject_nulls_and_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    """Randomly null out values and duplicate rows. Rows sharing a change_id stay identical."""
    unique_rows = {row.get("change_id", index): row for index, row in enumerate(rows)}
    rows_with_nulls = [
        {
            name: (
                None
                if name not in schemas.CHANGE_COLUMNS and rng.random() < 0.03
                else value
            )
            for name, value in row.items()
        }
        for row in unique_rows.values()
    ]
    return rows_with_nulls + rng.choices(rows_with_nulls, k=len(rows_with_nulls) // 10)


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    """Write the sample tables with injected nulls, duplicates, key skew and edge-case rows."""
    rng = random.Random(11)
    edge_cases = _edge_case_rows()
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }
    for name, rows in tables.items():
        if not name.endswith("_lines"):
            tables[name] = _inject_nulls_and_duplicates(rows, rng)
        elif name != "state_lines":
            rows.extend(_edge_case_lines())
    for column, hot_key in (("business_id", "b1"), ("user_id", "u1")):
        for row in rng.sample(tables["raw_reviews"], len(tables["raw_reviews"]) // 3):
            row[column] = hot_key
    for name, rows in edge_cases.items():
        tables[name].extend(rows)
        rng.shuffle(tables[name])
    return write_tables(output_dir, **tables)
