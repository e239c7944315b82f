"""Row builders for tests. All jurisdictions, counts and review decisions are synthetic."""

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from epitide.sources import schemas

REPORT_DATE = date(2026, 1, 7)
TABLES = [
    "facility_counts",
    "jurisdictions",
    "job_requests",
    "task_configs",
    "stored_files",
    "site_files",
    "input_files",
    "point_exclusions",
    "review_sheets",
    "parameter_pmfs",
    "pmf_updates",
    "fit_draws",
    "fit_dates",
    "sampler_steps",
]


def arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the table's declared schema; omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(getattr(schemas, table_name.upper()))
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the tables to `data_dir` as Parquet; tables not provided are written empty."""
    for name in {*TABLES, *tables}:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def days_before(days: int, report_date: date = REPORT_DATE) -> date:
    """Return the date `days` days before the report date."""
    return report_date - timedelta(days)


def count(days_ago: int, value: int | None, **overrides) -> dict:
    """Build a facility count row, defaulting to RSV visits in jurisdiction AA."""
    report_date = overrides.get("report_date", REPORT_DATE)
    return {
        "facility_id": 1,
        "report_date": report_date,
        "reference_date": days_before(days_ago, report_date),
        "geo_value": "AA",
        "disease": "RSV",
        "metric": "count_ed_visits",
        "value": value,
    } | overrides


def counts(values: Sequence[int | None], **overrides) -> list[dict]:
    """Build daily count rows ending the day before the report date."""
    return [
        count(len(values) - day, value, **overrides) for day, value in enumerate(values)
    ]


def file_ref(path: str | None) -> dict:
    return {"path": path, "blob_storage_container": None}


def parameters(**overrides) -> dict:
    """Build a parameter config with a file path for the generation interval only."""
    return {
        "as_of_date": str(REPORT_DATE),
        "generation_interval": file_ref("pmfs.parquet"),
        "delay_interval": file_ref(None),
        "right_truncation": file_ref(None),
    } | overrides


def all_parameters(**overrides) -> dict:
    """Build a parameter config with file paths for all three distributions."""
    pmf_ref = file_ref("pmfs.parquet")
    return parameters(delay_interval=pmf_ref, right_truncation=pmf_ref) | overrides


def sampler_options(**overrides) -> dict:
    return {
        "cores": 1,
        "chains": 2,
        "iter_warmup": 20,
        "iter_sampling": 10,
        "max_treedepth": 10,
        "adapt_delta": 0.95,
    } | overrides


def task(task_id: str = "t", days: int = 14, **overrides) -> dict:
    """Build an RSV task for jurisdiction AA whose window ends the day before its report date."""
    report_date = overrides.get("report_date", REPORT_DATE)
    return {
        "task_id": task_id,
        "job_id": "job",
        "disease": "RSV",
        "geo_value": "AA",
        "geo_type": "state",
        "report_date": report_date,
        "production_date": report_date,
        "min_reference_date": days_before(days, report_date),
        "max_reference_date": days_before(1, report_date),
        "random_state": 7,
        "horizon": 3,
        "model": "renewal",
        "config_version": "1.0",
        "quantile_width": [0.5, 0.95],
        "low_case_count_thresholds": {"RSV": 10},
        "data": file_ref("counts.parquet"),
        "exclusions": None,
        "parameters": parameters(),
        "priors": {"rt": {"mean": 1.0, "sd": 0.2}, "gp": {"alpha_sd": 0.01}},
        "sampler_opts": sampler_options(),
        "output_container": None,
    } | overrides


def config(
    task_row: dict | None = None, without: Sequence[str] = (), **overrides
) -> str:
    """Serialize a task as a JSON config, omitting the keys in `without`."""
    properties = dict(task_row or task())
    properties["seed"] = properties.pop("random_state")
    payload = {
        key: value
        for key, value in (properties | overrides).items()
        if key not in without
    }
    return json.dumps(payload, default=str)


def stored_file(path: str, content: str, hour: int = 0) -> dict:
    return {"path": path, "modified_at": datetime(2026, 1, 7, hour), "content": content}


def pmf(parameter: str, value: Sequence[float] | None, **overrides) -> dict:
    """Build an open-ended PMF version for RSV; right truncation is scoped to jurisdiction AA."""
    return {
        "parameter": parameter,
        "geo_value": "AA" if parameter == "right_truncation" else None,
        "disease": "RSV",
        "start_date": date(2025, 1, 1),
        "value": value,
    } | overrides


def point_exclusion(days_ago: int, **overrides) -> dict:
    """Build a point exclusion row for the outlier file 'out.csv'."""
    report_date = overrides.get("report_date") or REPORT_DATE
    return {
        "path": "out.csv",
        "reference_date": days_before(days_ago, report_date),
        "report_date": report_date,
        "state": "AA",
        "disease": "RSV",
    } | overrides


def request(request_id: int = 1, **overrides) -> dict:
    return {
        "request_id": request_id,
        "job_id": "weekly",
        "kind": "production",
        "state": "all",
        "disease": "RSV",
        "report_date": str(REPORT_DATE),
        "requested_at": datetime(2026, 1, 7, 23, 30),
    } | overrides


def places(*codes: str) -> list[dict]:
    return [
        {"geo_value": c, "geo_type": "nation" if c == "US" else "state"} for c in codes
    ]


def review_row(
    state: str | None, decision: str | None, dates: str | None = None
) -> list[str | None]:
    """Build the eleven cells of a review row."""
    return [
        "Somewhere",
        None,
        None,
        None,
        None,
        state,
        None,
        None,
        decision,
        dates,
        None,
    ]


def review_sheet(
    rows: Sequence[list], sheet_name: str = "Rt_Review_RSV", **overrides
) -> list[dict]:
    """Build a review sheet with three header rows followed by `rows`."""
    metadata = {
        "workbook": "book",
        "report_date": REPORT_DATE,
        "sheet": sheet_name,
    } | overrides
    sheet_rows = [["heading"]] * 3 + list(rows)
    return [
        metadata | {"row_num": row_num, "cells": cells}
        for row_num, cells in enumerate(sheet_rows, 1)
    ]


def draw(chain: int, iteration: int, task_id: str = "t", **vectors) -> dict:
    return {"task_id": task_id, "chain": chain, "iteration": iteration} | vectors


def calendar(start_date: date, num_days: int, task_id: str = "t") -> list[dict]:
    """Build fit_dates rows that map time index 1 to `start_date` for every parameter."""
    return [
        {
            "task_id": task_id,
            "parameter": name,
            "time": day + 1,
            "date": start_date + timedelta(day),
        }
        for name in ("imputed_reports", "R", "r")
        for day in range(num_days)
    ]
