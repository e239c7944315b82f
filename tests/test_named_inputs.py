"""Tests for running configs on the input files they reference. The corrupt files are synthetic."""

import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from epitide.jobs.stored_configs import run_named_input_configs
from epitide.sources.named_files import ReferencedFiles
from epitide.sources.tables import Tables
from tests import builders as make
from tests.results import Rows, read_json_records

FLAT_COUNTS = make.arrow_table("facility_counts", make.counts([100] * 14))
DOUBLING_COUNTS = make.arrow_table(
    "facility_counts", make.counts([100] * 7 + [200] * 7)
)
WEEKLY_PMF_TABLE = make.arrow_table(
    "parameter_pmfs", [make.pmf("generation_interval", [0.0] * 7 + [1.0])]
)


def parquet(table: pa.Table) -> bytes:
    pq.write_table(table, buffer := io.BytesIO())
    return buffer.getvalue()


def replace_value_column(table: pa.Table, values) -> pa.Table:
    return table.drop(["value"]).add_column(0, "value", pa.array(values))


def file_ref(path: str | None, container: str | None = None) -> dict:
    return {"path": path, "blob_storage_container": container}


FILES = {
    ("counts.parquet", ""): parquet(FLAT_COUNTS),
    ("counts.parquet", "site"): b"shadowed by the local file",
    ("twice", "east"): parquet(FLAT_COUNTS),
    ("twice", "west"): parquet(
        replace_value_column(
            DOUBLING_COUNTS.drop(["facility_id"]), [1e2] * 7 + [2e2] * 7
        )
    ),
    ("pmfs.parquet", ""): parquet(WEEKLY_PMF_TABLE),
    ("text_pmfs", ""): parquet(replace_value_column(WEEKLY_PMF_TABLE, ["0,1"])),
    ("no_rows", ""): parquet(FLAT_COUNTS[:0]),
    ("no_bytes", ""): b"",
    ("no_metric", ""): parquet(FLAT_COUNTS.drop(["metric"])),
    ("hollow", ""): b"PAR1" + bytes(200) + parquet(FLAT_COUNTS)[204:],
}
PARAMETERS_WITH_TWO_ERRORS = make.parameters(
    delay_interval=file_ref("absent"), right_truncation=file_ref("hollow")
)
# Config name -> (overrides, then the expected status, failed_input, file_error and latest Rt).
CASES = {
    "local_first": (
        {"data": file_ref("counts.parquet", "site")},
        "ready",
        None,
        None,
        1.0,
    ),
    "east": (
        {"data": file_ref("twice", "east"), "output_container": "x"},
        "ready",
        None,
        None,
        1.0,
    ),
    "west": ({"data": file_ref("twice", "west")}, "ready", None, None, 1425 / 725),
    "no_container": (
        {"data": file_ref("twice")},
        "file_not_found",
        "data",
        "missing",
        None,
    ),
    "no_path": ({"data": file_ref(None)}, "file_not_found", "data", "missing", None),
    "no_rows": ({"data": file_ref("no_rows")}, "empty_return", None, None, None),
    **{
        name: (
            {"data": file_ref(name)},
            "wrapped_invalid_query",
            "data",
            "unreadable",
            None,
        )
        for name in ("no_bytes", "no_metric", "hollow", "pmfs.parquet")
    },
    "text_pmfs": (
        {"parameters": make.parameters(generation_interval=file_ref("text_pmfs"))},
        *("not_a_pmf", None, None, None),
    ),
    "two_faults": (
        {"parameters": PARAMETERS_WITH_TWO_ERRORS},
        *("file_not_found", "delay_interval", "missing", None),
    ),
}


@pytest.fixture(scope="module")
def run(spark, make_data, tmp_path_factory):
    configs = {
        name: make.config(make.task(name), **case[0]) for name, case in CASES.items()
    }
    data_dir = make_data(
        site_files=[
            make.stored_file(f"{name}.json", text) for name, text in configs.items()
        ],
        input_files=[dict(path=p, container=c, content=FILES[p, c]) for p, c in FILES],
    )
    output_dir = tmp_path_factory.mktemp("named")
    return Rows(run_named_input_configs(spark, data_dir, str(output_dir))), output_dir


@pytest.mark.parametrize("name", CASES)
def test_config_outcome_depends_on_its_referenced_files(run, name):
    outcomes, output_dir = run
    _, status, failed_input, file_error, rt_mean = CASES[name]
    row = outcomes.one(task_id=name, failed_input=failed_input, file_error=file_error)
    assert row["outcome"] == ("success" if status == "ready" else "Run_failed")
    assert row["rt_mean"] == pytest.approx(rt_mean)
    assert (
        read_json_records(output_dir / "default/logs/tasks").one(task_id=name)["status"]
        == status
    )


def test_file_errors_are_logged_per_task_and_output_containers_are_isolated(run):
    file_errors = read_json_records(run[1] / "default/logs/input_files")
    assert file_errors.where(name="hollow").pick("task_id") == ["hollow", "two_faults"]
    assert read_json_records(run[1] / "x/metadata").pick("task_id") == ["east"]
    assert read_json_records(run[1] / "default/metadata").pick("task_id") == [
        "local_first",
        "west",
    ]


def test_files_are_decoded_across_partitions_with_integer_keys(
    spark, make_data, monkeypatch
):
    names = [f"site {i}" for i in range(8)]
    content = parquet(FLAT_COUNTS)
    data_dir = make_data(
        task_configs=[make.task(name, data=file_ref(name)) for name in names],
        input_files=[dict(path=name, container="", content=content) for name in names],
    )
    monkeypatch.setattr("epitide.sources.named_files._BYTES_PER_TASK", len(content))
    tables = Tables(spark, data_dir)
    files = ReferencedFiles(
        tables.task_configs.withColumn("path", col("task_id")), tables.input_files
    )
    rows = Rows(files.counts().select("data_file", spark_partition_id().alias("at")))
    keys = Rows(files.tasks.select("data_file").distinct()).pick("data_file")
    assert len(keys) == len(names) and all(isinstance(key, int) for key in keys)
    assert (
        rows.pick("data_file") == sorted(keys * len(FLAT_COUNTS))
        and len(set(rows.pick("at"))) > 1
    )
