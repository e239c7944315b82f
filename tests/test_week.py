"""Tests for the weekly pipeline from request to release, including reruns and failed fits."""

import numpy as np
import pytest
from epitide.jobs.stored_configs import run_stored_configs
from epitide.sources.outputs import read_outputs
from tests import builders as make
from tests.builders import REPORT_DATE, days_before
from tests.results import Rows

OUTLIER_FILE = f"outliers-v2/{REPORT_DATE}.csv"
WEEKLY_PMFS = [
    make.pmf("generation_interval", [0.0] * 7 + [1.0]),
    make.pmf("delay", [1.0]),
    *(
        make.pmf("right_truncation", [1.0], geo_value=location)
        for location in ("AA", "BB", "CC", "DD")
    ),
]
# Posterior mean Rt for 1400 visits this week and 700 the week before, with a prior equivalent to 25 visits.
RT_WITH_SPIKE = 1425 / 725


@pytest.fixture(scope="module")
def week_dir(make_data):
    """Create input data for a weekly run.

    AA and BB are constant except for one spike. The review excludes AA's spike and all of CC.
    DD has zero counts.
    """
    baselines = {"AA": 100, "BB": 100, "CC": 100, "DD": 0}
    drop_spike_row = make.review_row("AA", "Drop Point(s)", str(days_before(3)))
    return make_data(
        facility_counts=[
            *(
                row
                for location in baselines
                for row in make.counts([baselines[location]] * 56, geo_value=location)
            ),
            *(
                make.count(3, 700, geo_value=location, facility_id=2)
                for location in ("AA", "BB")
            ),
        ],
        jurisdictions=make.places(*baselines),
        job_requests=[
            make.request(
                1, output_container="rt-release", facility_active_proportion=0.01
            ),
            make.request(
                2, output_container="rt-release", job_id="rerun", kind="rerun"
            ),
            make.request(3, output_container="rt-trial", job_id="trial", state="AA"),
        ],
        parameter_pmfs=WEEKLY_PMFS,
        point_exclusions=[
            make.point_exclusion(3, path=OUTLIER_FILE),
            make.point_exclusion(3, path="../other.csv"),
        ],
        review_sheets=make.review_sheet(
            [drop_spike_row, make.review_row("CC", "Exclude State")]
        ),
    )


def test_task_that_fails_on_rerun_is_excluded_from_outputs(spark, make_data, tmp_path):
    config_files = [
        make.stored_file(f"{name}.json", make.config(make.task(name)))
        for name in ("one", "two")
    ]
    counts = make.counts([100] * 14)
    initial_data_dir = make_data(
        stored_files=config_files, facility_counts=counts, parameter_pmfs=WEEKLY_PMFS
    )
    run_stored_configs(spark, initial_data_dir, str(tmp_path))
    run_stored_configs(
        spark,
        make_data(stored_files=config_files[:1], facility_counts=counts),
        tmp_path,
    )
    assert set(
        Rows(read_outputs(spark, str(tmp_path), "summaries")).pick("task_id")
    ) == {"two"}
