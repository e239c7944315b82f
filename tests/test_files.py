"""Tests for reading JSON configs and outlier files. Malformed inputs are synthetic and deliberate."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, explode, lit

from epitide.functions.csv_text import parse_csv_records
from epitide.functions.labels import safe_folder_name
from tests import builders as make
from tests.builders import REPORT_DATE, days_before
from tests.results import Rows

CONFIG_CASES = {
    "plain": (make.config(), True),
    "optional left out": (
        make.config(without=["exclusions", "output_container"]),
        True,
    ),
    "unknown names": (
        make.config(note="hello", data={"path": "p", "format": "csv"}),
        True,
    ),
    "nested mistyped": (make.config(priors={"rt": {"sd": "0.2"}}), True),
    "required left out": (make.config(without=["model"]), False),
    "required null": (make.config(model=None), False),
    "number as text": (make.config(seed="17"), False),
    "text as number": (make.config(job_id=17), False),
    "fraction": (make.config(horizon=7.5), False),
    "too large": (make.config(seed=2**31), False),
    "cut off": (make.config()[:-5], False),
    "trailing text": (make.config() + ", 1]", False),
    "in an array": (f"[{make.config()}]", False),
    "single quotes": (make.config().replace('"', "'"), False),
    "empty": ("", False),
}

HEADER = "reference_date,report_date,state,disease"
LINE = f"{days_before(2)},{REPORT_DATE},AA,RSV"
OUTLIER_FILE_CASES = {
    "plain": (f"{HEADER}\n{LINE}\n", "ok"),
    "untidy": (f'\r\nnote,{HEADER}\r\n\r\n"a, ""b""\nc",{LINE}', "ok"),
    "header only": (f"{HEADER}\n\n", "empty_return"),
    "empty": ("", "wrapped_invalid_query"),
    "column missing": (
        f"{HEADER.replace('state', 'place')}\n{LINE}",
        "wrapped_invalid_query",
    ),
    "short record": (f"{HEADER}\n{LINE}\n{REPORT_DATE},AA", "wrapped_invalid_query"),
    "impossible date": (
        f"{HEADER}\n{LINE}\n2026-02-30,,AA,RSV",
        "wrapped_invalid_query",
    ),
}


def test_csv_round_trip(spark):
    rng = random.Random(3)

    def generate_field() -> str | None:
        return "".join(rng.choices('a é,"\r\n\\', k=rng.randint(0, 5))) or None

    tables = [
        [[generate_field() for _ in range(3)] for _ in range(4)] for _ in range(200)
    ]
    tables.append([['long "note", ' * 50_000, "x"]])
    rows = []
    for table in tables:
        csv.writer(buffer := io.StringIO()).writerows(table)
        rows.append((len(rows), buffer.getvalue()))
    files_df = spark.createDataFrame(rows, "number int, text string")
    parsed = Rows(
        files_df.select("number", parse_csv_records(col("text")).alias("records"))
    )
    assert parsed.curve("records", by="number") == tables


def test_folder_names_are_safe_and_distinct(spark):
    ids = [
        "weekly-1",
        "",
        ".",
        "..",
        "a/b",
        "a_b",
        "a=b",
        "_hidden",
        "é" * 400,
        "é" * 401,
    ]
    ids_df = spark.range(1).select(explode(lit(ids)).alias("id"))
    names = Rows(ids_df.select(safe_folder_name(col("id")).alias("name"))).pick("name")
    assert "weekly-1" in names and len(set(names)) == len(ids)
    assert all(
        0 < len(name.encode()) < 200 and not set(name) & set("/=") for name in names
    )
