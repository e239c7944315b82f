"""Test helpers for running queries and inspecting their results and output files."""

import json
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from epitide import catalog

# Single-threaded query planning dominates runtime on small inputs, so run queries concurrently.
MAX_WORKERS = 6


class Rows(list):
    """A query result collected into a list of dicts."""

    def __init__(self, rows: DataFrame | Iterable[dict]):
        super().__init__(
            rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows
        )

    def where(self, **filters) -> "Rows":
        """Return the rows that match all the given column values."""
        return Rows(
            row for row in self if all(row[name] == filters[name] for name in filters)
        )

    def one(self, **filters) -> dict:
        """Return the row with the given column values, raising unless exactly one matches."""
        (row,) = self.where(**filters)
        return row

    def pick(self, *columns: str) -> list:
        """Return the given columns as tuples (scalars for one column), sorted with nulls first."""
        tuples = (tuple(row[name] for name in columns) for row in self)
        sorted_rows = sorted(
            tuples, key=lambda row: [(value is not None, value) for value in row]
        )
        return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]

    def curve(self, column: str, by: str = "reference_date") -> list:
        """Return the values of `column`, sorted by the `by` column."""
        return [value for _, value in self.pick(by, column)]


def collect_concurrently(**queries: Callable[[], DataFrame]) -> dict[str, Rows]:
    """Build and collect DataFrames concurrently, returning their rows keyed by name."""
    with ThreadPoolExecutor(MAX_WORKERS) as pool:
        return dict(
            zip(queries, pool.map(lambda query: Rows(query()), queries.values()))
        )


def run_queries(spark: SparkSession, data_dir: str, *names: str) -> dict[str, Rows]:
    """Run the named queries and jobs on `data_dir`, returning their rows keyed by name."""

    def bind_query(name: str) -> Callable[[], DataFrame]:
        return lambda: catalog.ENTRY_POINTS[name](spark, data_dir)

    return collect_concurrently(**{name: bind_query(name) for name in names})


def get_file_mtimes(root: Path) -> dict[str, int]:
    """Map the relative path of each non-hidden file under `root` to its modification time."""
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(root).parts)
    }


def read_parquet_rows(root: Path) -> Rows:
    """Read the rows of all Parquet files under `root`, in file path order."""
    files = sorted(root.rglob("*.parquet"))
    return Rows(
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    )


def read_json_records(root: Path) -> Rows:
    """Read the records of all JSON Lines files under `root`."""
    texts = (path.read_text() for path in root.rglob("*.json"))
    return Rows(json.loads(line) for text in texts for line in text.splitlines())
