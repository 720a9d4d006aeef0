"""Text folders read as streams: restarts, odd lines, and flights that pass through files unchanged."""

import os

from feedlens import schemas
from feedlens.functions import records
from feedlens.plans import flights

FILES = {
    "one.txt": "a b  a\r\nB\n\n",
    "two.txt": " a\tb é",
    "three.txt": "the " * 20_000 + "\n",
    "empty.txt": "",
}


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as f:
        f.write(text)


def test_numbers_in_quotes_are_no_numbers(spark):
    values = ['"NaN"', "NaN", '"1.5"', "1.5", "7", "-Infinity", '"Infinity"', "true", "null", "[1]", "1e3", "12345678901234567890123"]
    lines = spark.createDataFrame([(f'{{"vertical_rate": {v}}}',) for v in values], "value string")
    found = [r[0] for r in lines.select(records.parse_json("value", schemas.FLIGHT)["vertical_rate"]).collect()]
    assert str(found) == str([None, float("nan"), None, 1.5, 7.0, -float("inf"), None, None, None, None, 1000.0, 12345678901234567890123.0])
