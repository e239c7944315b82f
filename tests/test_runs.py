"""End-to-end tests for run outputs, logging and side effects."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from epitide.errors import NoTasksFound
from epitide.jobs.stored_configs import run_stored_configs
from epitide.operators.draws import OBSERVATIONS, QUANTITIES
from epitide.sources import schemas
from tests import builders as make
from tests.builders import REPORT_DATE, days_before
from tests.results import Rows

SPIKE_DAYS_AGO = 3
# Config name -> (config overrides, expected outcome, expected status).
STORED_CONFIG_CASES = {
    "good": ({"exclusions": make.file_ref("out.csv")}, "success", "ready"),
    "pattern": ({"data": make.file_ref("count*.parquet")}, "success", "ready"),
    "doubles": ({"data": make.file_ref("doubles.parquet")}, "success", "ready"),
    "absent": (
        {"data": make.file_ref("absent.parquet")},
        "Run_failed",
        "file_not_found",
    ),
    "corrupt": (
        {"data": make.file_ref("corrupt.parquet")},
        "Run_failed",
        "wrapped_invalid_query",
    ),
    "mistyped": ({"horizon": "3"}, "Bad_config", None),
}


@pytest.fixture(scope="module")
def data_dir(make_data):
    """Create data where AA is constant except for one spike excluded in review, and BB has no counts."""
    return make_data(
        facility_counts=[*make.counts([100] * 56), make.count(SPIKE_DAYS_AGO, 700)],
        jurisdictions=make.places("AA", "BB"),
        job_requests=[
            make.request(1),
            make.request(2, job_id="typo", report_date="2026-02-30"),
            make.request(3, job_id="rerun", kind="rerun"),
        ],
        parameter_pmfs=[
            make.pmf("generation_interval", [0.0] * 7 + [1.0]),
            make.pmf("delay", [1.0]),
            make.pmf("right_truncation", [1.0]),
        ],
        review_sheets=make.review_sheet(
            [make.review_row("AA", "Drop Point(s)", str(days_before(SPIKE_DAYS_AGO)))]
        ),
    )


@pytest.fixture(scope="module")
def input_dir(data_dir, tmp_path_factory):
    """Create a directory of configs and the files they reference, one deliberately corrupt."""
    directory = tmp_path_factory.mktemp("input")
    shutil.copy(Path(data_dir, "facility_counts.parquet"), directory / "counts.parquet")
    shutil.copy(Path(data_dir, "parameter_pmfs.parquet"), directory / "pmfs.parquet")
    counts = pq.read_table(directory / "counts.parquet")
    base_table = counts.drop(["facility_id", "value"])
    double_values = counts["value"].cast("double")
    pq.write_table(
        base_table.append_column("value", double_values), directory / "doubles.parquet"
    )
    (directory / "corrupt.parquet").write_text("this is not a Parquet file")
    header = "reference_date,report_date,state,disease"
    (directory / "out.csv").write_text(
        f"{header}\n{days_before(SPIKE_DAYS_AGO)},{REPORT_DATE},AA,RSV\n"
    )
    for name, (overrides, *_) in STORED_CONFIG_CASES.items():
        (directory / f"{name}.json").write_text(
            make.config(make.task(name), **overrides)
        )
    return str(directory)


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("out")


def read_output_dataset(output_dir: Path, dataset: str) -> Rows:
    (path,) = (output_dir / dataset).glob("run=*/job=weekly/*.parquet")
    parquet_file = pq.ParquetFile(path)
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert parquet_file.schema_arrow.names == getattr(schemas, dataset.upper()).names
    return Rows(parquet_file.read().to_pylist())


def test_job_without_configs_raises_no_tasks_found(spark, data_dir):
    with pytest.raises(NoTasksFound):
        run_stored_configs(spark, data_dir, job_id="unheard-of")
