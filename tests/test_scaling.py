"""Scalability tests: efficient query plans and consistent results when groups are split."""

import re

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import explode, lit, sequence

from epitide import catalog
from epitide.jobs.counts import upsert_latest_counts
from epitide.operators.draws import compute_approx_summaries
from epitide.operators.order_statistics import SLICE_LIMIT_SETTING, sort_into_slices
from epitide.operators.partitioning import repartition_by_workload
from epitide.operators.series import filter_to_task_reports
from epitide.sources.scratch import materialize
from epitide.sources.tables import Tables
from tests import builders as make
from tests.results import Rows


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_counts_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, capsys
):
    plan = get_query_plan(
        catalog.QUERIES["rt_window_estimate"](spark, awkward_dir), capsys
    )
    (scan,) = (
        section
        for section in plan.split("\n\n")
        if "facility_counts.parquet" in section
    )
    assert "EqualTo(metric,count_ed_visits)" in scan and "In(disease" in scan
    assert "facility_id" not in scan and "Python" not in plan
    tables = Tables(spark, awkward_dir)
    filtered_df = filter_to_task_reports(tables.task_configs, tables.facility_counts)
    assert re.search(
        r"PushedFilters: .*In\(report_date", get_query_plan(filtered_df, capsys)
    )


@pytest.mark.parametrize(
    "name",
    ["posterior_samples", "posterior_summaries", "fit_diagnostics", "exclusion_audit"],
)
def test_task_subset_queries_push_down_report_date_filter(
    spark, awkward_dir, capsys, name
):
    sections = get_query_plan(catalog.QUERIES[name](spark, awkward_dir), capsys).split(
        "\n\n"
    )
    scans = [section for section in sections if "facility_counts.parquet" in section]
    assert scans and all(
        re.search(r"(In|EqualTo)\(report_date", scan) for scan in scans
    )
    assert sum("fit_draws.parquet" in section for section in sections) <= 1


@pytest.mark.parametrize("name", ["task_status", "job_config_listing", "forecast_crps"])
def test_joins_require_no_broadcast_or_cartesian_product(
    spark, awkward_dir, setting, capsys, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_query_plan(catalog.QUERIES[name](spark, awkward_dir), capsys)
    assert not re.search("Broadcast|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["sample_posterior_trajectories", "revision_driving_facilities"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, capsys, name):
    plan = get_query_plan(catalog.QUERIES[name](spark, awkward_dir), capsys)
    assert re.search(r"row_number\(\), \d+, Partial", plan)


def test_approx_summaries_use_percentile_approx_without_join_or_union(
    spark, awkward_dir, capsys
):
    plan = get_query_plan(
        catalog.QUERIES["approx_posterior_summaries"](spark, awkward_dir), capsys
    )
    assert "percentile_approx" in plan and not re.search("Join|Union", plan)


def test_partition_count_scales_with_workload(spark, capsys):
    assert ", 5000)" in get_query_plan(
        repartition_by_workload(spark.range(1), "id", pieces=5000), capsys
    )


def test_skewed_group_is_split_into_bounded_slices_despite_duplicate_values(
    spark, setting
):
    limit, rng = 500, np.random.default_rng(2)
    setting(SLICE_LIMIT_SETTING, str(limit))
    values = np.where(rng.random((100, 100)) < 0.6, 0.0, rng.normal(size=(100, 100)))
    values[:30] = 0.0
    rows = [("hot", block_id, block) for block_id, block in enumerate(values.tolist())]
    rows.append(("cold", 0, [2.0, 1.0]))
    blocks_df = spark.createDataFrame(
        rows, "key string, block int, values array<double>"
    )
    slices = Rows(sort_into_slices(blocks_df, ["key"], values.size))
    assert slices.where(key="cold").pick("n", "offset", "values") == [
        (2, 0, [1.0, 2.0])
    ]
    sorted_values = []
    for offset, slice_values in slices.where(key="hot", n=values.size).pick(
        "offset", "values"
    ):
        assert offset == len(sorted_values) and len(slice_values) <= limit
        sorted_values += slice_values
    assert sorted_values == sorted(values.ravel())


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1).select(lit(1)).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_merge_shuffles_each_side_once(spark, make_data, monkeypatch, capsys):
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_shuffles_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        shuffle_counts.append(
            len(re.findall(r"\(\d+\) Exchange", get_query_plan(writer._df, capsys)))
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
    counts = [
        make.count(1, 4, report_date=make.days_before(7)),
        make.count(8, 5),
        make.count(8, 1),
    ]
    rows = Rows(upsert_latest_counts(spark, make_data(facility_counts=counts)))
    assert rows.pick("value", "first_report") == [
        (6, make.days_before(7))
    ] and shuffle_counts == [1, 2]


def test_approx_summaries_scale_partitions_with_draws_and_sort_input(
    spark, make_data, capsys
):
    single_draw_df = Tables(
        spark, make_data(fit_draws=[make.draw(1, 1, "t", rt=[1.0])])
    ).fit_draws
    draws_df = single_draw_df.withColumn(
        "iteration", explode(sequence(lit(1), lit(900_000)))
    )
    plan = get_query_plan(compute_approx_summaries(draws_df), capsys)
    assert re.search(r"hashpartitioning\(task_id.*, 300\)", plan)
    assert re.search(
        r"task_id#\d+ ASC NULLS FIRST, _variable#\d+ ASC NULLS FIRST, time", plan
    )
