"""Generate small, seeded input tables with a high rate of every known data quality issue.

All data is synthetic, and the malformed JSON and CSV content is intentional.
"""

import itertools
import math
import random
from datetime import date

from tests import builders as make
from tests.builders import REPORT_DATE, days_before

REPORTS = [days_before(days) for days in (35, 28, 14, 10, 7, 0)]
PLACES = ["AA", "BB", "US"]
DISEASES = ["COVID-19", "Influenza", "RSV", "test"]
JOB_IDS = ["weekly", "weekly-2", "trial.1", "prüfung/3", "", "..", "100%", "x" * 300]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]


class RandomSource(random.Random):
    """Random number generator with helpers for injecting edge cases and duplicates."""

    def mostly(self, default, *alternatives, odds: float = 0.1):
        return self.choice(alternatives) if self.random() < odds else default

    def with_copies(self, rows: list[dict], odds: float = 0.05) -> list[dict]:
        rows = rows + [row for row in rows if self.random() < odds]
        return self.sample(rows, len(rows))

    def distribution(self) -> list[float | None] | None:
        weights = [
            self.mostly(self.random(), 0.0, odds=0.3)
            for _ in range(self.randint(0, 12))
        ]
        weights.append(0.1)
        valid_pmf = [weight / sum(weights) for weight in weights]
        invalid_pmfs = None, [], [0.8, -0.1, 0.3], [0.5, 0.4], [None, 1.0], [math.nan]
        return self.mostly(valid_pmf, *invalid_pmfs, odds=0.06)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return the generated rows, keyed by table name."""
    rng = RandomSource(seed)
    tasks = [_generate_task(rng, f"task {index}/é") for index in range(90)]
    fitted_tasks = [*tasks[:30], make.task("stranger")]
    return {
        "facility_counts": rng.with_copies(_generate_counts(rng)),
        "jurisdictions": make.places(*PLACES, "all"),
        "job_requests": [_generate_request(rng, index) for index in range(24)],
        "task_configs": tasks,
        "stored_files": _generate_stored_files(rng),
        "point_exclusions": rng.with_copies(
            [_generate_point_exclusion(rng) for _ in range(200)]
        ),
        "review_sheets": [
            row for index in range(10) for row in _generate_workbook(rng, index)
        ],
        "parameter_pmfs": rng.with_copies(_generate_versions(rng), odds=0.03),
        "pmf_updates": rng.with_copies(
            [_generate_pmf_update(rng, index) for index in range(60)], odds=0.2
        ),
        "fit_draws": [
            row for task in fitted_tasks for row in _generate_draws(rng, task)
        ],
        "fit_dates": rng.with_copies(
            [row for task in fitted_tasks for row in _generate_dates(rng, task)], 0.5
        ),
        "sampler_steps": [
            row for task in fitted_tasks for row in _generate_sampler_steps(rng, task)
        ],
    }


def _generate_counts(rng: RandomSource) -> list[dict]:
    geo_by_facility = {1: "AA", 2: "AA", 3: "BB", -4: None, 2**62: "US"}
    diseases = ["COVID-19/Omicron", "Influenza", "RSV", "test"]
    rows = []
    for report_date, (facility_id, geo_value) in itertools.product(
        REPORTS, geo_by_facility.items()
    ):
        missing_days = set(rng.sample(range(-1, 60), rng.choice([0, 0, 3, 4, 30, 61])))
        for days_ago, disease in itertools.product(
            sorted(set(range(-1, 60)) - missing_days), diseases
        ):
            rows.append(
                make.count(
                    rng.mostly(days_ago, days_ago + 365, days_ago - 365, odds=0.02),
                    rng.mostly(rng.randint(0, 5), None, -3, 0, 90),
                    facility_id=facility_id,
                    report_date=report_date,
                    geo_value=rng.mostly(
                        geo_value, None, "US", "aa", "AA ", "", "BB", odds=0.03
                    ),
                    disease=rng.mostly(disease, "COVID-19", "Total", odds=0.03),
                    metric=rng.mostly("count_ed_visits", "count_admissions", odds=0.03),
                )
            )
    return rows


def _generate_task(rng: RandomSource, task_id: str) -> dict:
    report_date = rng.mostly(rng.choice(REPORTS), days_before(3), odds=0.03)

    def generate_pmf_ref() -> dict | None:
        return rng.mostly(make.file_ref("pmfs"), None, make.file_ref(None), odds=0.2)

    def maybe_corrupt(
        valid_value: float, *invalid_values: float | None
    ) -> float | None:
        return rng.mostly(valid_value, *invalid_values, odds=0.02)

    return make.task(
        task_id,
        days=rng.mostly(rng.choice([8, 14, 30]), 1, 7, 70, -2, odds=0.2),
        report_date=report_date,
        production_date=days_before(rng.randint(0, 1)),
        job_id=rng.choice(JOB_IDS),
        geo_value=rng.mostly(rng.choice(PLACES), "aa", "ZZ", ""),
        disease=rng.mostly(rng.choice(DISEASES[1:3]), *DISEASES, "Total", odds=0.3),
        horizon=maybe_corrupt(rng.choice([0, 3, 8]), -1),
        random_state=rng.choice([-5, 0, 2**31 - 1]),
        quantile_width=rng.mostly(
            [0.5, 0.9], [], [0.9, 0.9], [None, 0.0, 1.0, 0.2], odds=0.3
        ),
        low_case_count_thresholds=rng.mostly(
            {"RSV": 30, "Influenza": 5}, {}, {"RSV": None}
        ),
        data=rng.mostly(
            make.file_ref("gold"), make.file_ref(None), make.file_ref("pmfs")
        ),
        exclusions=rng.mostly(
            make.file_ref(f"outliers-v2/{report_date}.csv"),
            None,
            None,
            make.file_ref("absent"),
            odds=0.3,
        ),
        parameters={
            "as_of_date": rng.mostly(
                f"{report_date}T23:00:00-08:00", None, "2026-1-7", "2024-01-01"
            ),
            "generation_interval": rng.mostly(make.file_ref("pmfs"), None, odds=0.05),
            "delay_interval": generate_pmf_ref(),
            "right_truncation": generate_pmf_ref(),
        },
        priors={
            "rt": maybe_corrupt(
                {
                    "mean": maybe_corrupt(1.2, None, 0.0),
                    "sd": rng.choice([0.1, 1.0, 9.0]),
                },
                None,
            ),
            "gp": rng.mostly(
                {"alpha_sd": 0.01}, None, {"alpha_sd": 0.0}, {"alpha_sd": 50.0}
            ),
        },
        sampler_opts=make.sampler_options(
            chains=maybe_corrupt(rng.randint(1, 4), None, 0),
            iter_warmup=maybe_corrupt(rng.choice([0, 5]), None, -1),
            iter_sampling=maybe_corrupt(rng.choice([1, 7]), None, 0),
            max_treedepth=rng.mostly(5, None, 0, odds=0.05),
        ),
        output_container=rng.mostly("rt-release", None, "rt-trial"),
    )


def _generate_request(rng: RandomSource, request_id: int) -> dict:
    return make.request(
        request_id,
        job_id=rng.mostly(rng.choice(JOB_IDS), None),
        kind=["production", "rerun", "submit"][request_id % 3],
        state=rng.choice(["all", "all", " AA ,US,AA,zz", "all,BB", "\tAA", None]),
        disease=rng.choice(["all", "RSV, Influenza,rsv,test", "RSV", None]),
        task_exclusions=rng.choice([None, "", "AA:RSV, US:Influenza,AA", "AA : RSV"]),
        report_date=rng.mostly(
            str(rng.choice(REPORTS)), None, "2026-02-30", f"{REPORT_DATE}\n"
        ),
        production_date=rng.mostly(None, "2026-01-08", "2026-01-08", "soon", odds=0.3),
        facility_active_proportion=rng.mostly(None, 0.0, 1.0, 1.01, math.nan, odds=0.4),
    )


def _generate_point_exclusion(rng: RandomSource) -> dict:
    report_date = rng.choice(REPORTS)
    return make.point_exclusion(
        0,
        path=rng.mostly(f"outliers-v2/{report_date}.csv", "other.csv"),
        reference_date=rng.mostly(
            days_before(rng.randint(1, 12), report_date), None, days_before(200)
        ),
        report_date=rng.mostly(report_date, None, days_before(7, report_date)),
        state=rng.mostly(rng.choice(PLACES), None, "aa"),
        disease=rng.mostly(rng.choice(DISEASES), None, "COVID-19/Omicron"),
    )


def _generate_stored_files(rng: RandomSource) -> list[dict]:
    files = [make.stored_file("notes.txt", "weekly"), make.stored_file("empty.csv", "")]
    for report_date in REPORTS:
        lines = ["state,note,disease,report_date,reference_date"]
        for geo_value, disease in itertools.product(PLACES, DISEASES):
            note = rng.choice(["", '"a, ""b""\nc"', '""'])
            reference_date = rng.mostly(
                days_before(rng.randint(1, 8), report_date),
                "",
                "soon",
                "a,b",
                odds=0.03,
            )
            lines += [
                f'"{geo_value}",{note},{disease},{report_date},{reference_date}',
                *rng.mostly([], [""]),
            ]
        text = rng.choice(["\n", "\r\n"]).join(lines)
        files.append(make.stored_file(f"outliers-v2/{report_date}.csv", text))
    for index in range(40):
        task = _generate_task(rng, f"task-{index % 8}")
        overrides = (
            {"seed": "17"},
            {"horizon": 7.5},
            {"model": None},
            {"Model": 1},
            {"data": {"x": 1}},
        )
        missing_keys = rng.mostly([], ["model"], ["exclusions", "output_container"])
        text = make.config(task, missing_keys, **rng.mostly({}, *overrides, odds=0.2))
        content = rng.mostly(text, text[:-9], f"[{text}]", text + text, "")
        files.append(
            make.stored_file(
                f"{task['job_id']}/{index}.json", content, rng.randint(0, 1)
            )
        )
    return files


def _generate_workbook(rng: RandomSource, workbook_id: int) -> list[dict]:
    report_date, rows = rng.choice(REPORTS), []
    decisions = ["Keep", "Drop Point(s)", "Exclude State", "Exclude State (Data)", None]
    decisions += [
        "Exclude State (Model)",
        "Exclude State ",
        "drop point",
        "Drop Point, Exclude State",
    ]

    def generate_date_string() -> str:
        day = days_before(rng.randint(1, 9), report_date)
        edge_cases = (
            f" {day:%Y%m%d}\t",
            str(day),
            f"{day:%Y/%m/%d}",
            f"{day:%Y-%m/%d}",
            "20260230",
            "",
        )
        return rng.mostly(f"{day:%Y%m%d}", *edge_cases, odds=0.5)

    for sheet_name in (
        "Rt_Review_COVID",
        "Rt_Review_Influenza",
        "Rt_Review_RSV",
        "Notes",
    ):
        num_columns = rng.mostly(11, 9, odds=0.05)
        sheet_rows = [
            make.review_row(
                rng.mostly(
                    rng.choice(PLACES), None, "", " AA", 'A,"A"\r\n', "#\\", odds=0.25
                ),
                rng.choice(decisions),
                rng.mostly(
                    "|".join(generate_date_string() for _ in range(rng.randint(1, 3))),
                    None,
                    odds=0.3,
                ),
            )[: rng.mostly(num_columns, 0, 6)]
            for _ in range(rng.randint(0, 6))
        ]
        rows += rng.mostly(
            make.review_sheet(
                sheet_rows,
                sheet_name,
                workbook=f"w{workbook_id}",
                report_date=report_date,
            ),
            [],
        )
    return rows


def _generate_versions(rng: RandomSource) -> list[dict]:
    rows = []
    scopes = [("generation_interval", None), ("delay", None), ("delay", "AA")]
    scopes += [
        ("right_truncation", geo_value) for geo_value in (*PLACES, *PLACES, None)
    ]
    for disease, (parameter, geo_value) in itertools.product(DISEASES, scopes):
        reference_date = (
            rng.choice([None, days_before(20), days_before(60)])
            if parameter == "right_truncation"
            else None
        )
        start_dates = [date(2025, 1, 1), days_before(28), days_before(7)]
        for start, end in itertools.zip_longest(start_dates, start_dates[1:]):
            validity_period = {
                "start_date": start,
                "end_date": rng.mostly(end, None, start, days_before(12)),
            }
            scope = {
                "disease": disease,
                "geo_value": geo_value,
                "reference_date": reference_date,
            }
            rows.append(
                make.pmf(parameter, rng.distribution(), **validity_period, **scope)
            )
    return rows


def _generate_pmf_update(rng: RandomSource, update_id: int) -> dict:
    return make.pmf(
        rng.choice(["generation_interval", "right_truncation"]),
        rng.distribution(),
        update_id=update_id,
        disease=rng.choice([*DISEASES, "new"]),
        reference_date=rng.mostly(None, days_before(20), odds=0.3),
        start_date=days_before(rng.choice([30, 7, 3, 0])),
    )


def _generate_draws(rng: RandomSource, task: dict) -> list[dict]:
    def generate_vector(length: int, scale: float) -> list[float | None] | None:
        values = [
            rng.mostly(scale * rng.randint(0, 9), *INVALID_NUMBERS, odds=0.02)
            for _ in range(length)
        ]
        return rng.mostly([0.1, *values], None, [], values[:3], odds=0.05)

    return [
        make.draw(
            chain,
            iteration,
            task["task_id"],
            reports=generate_vector(15, 1.1),
            imputed_reports=generate_vector(22, 1.0),
            obs_reports=generate_vector(9, 0.7),
            rt=generate_vector(22, 0.25),
            growth=rng.mostly(None, [math.nan, 1e-14]),
        )
        for chain in rng.sample(range(1, 5), rng.randint(1, 3))
        for iteration in rng.sample(range(1, 700), rng.choice([1, 4, 9, 10]))
    ]


def _generate_dates(rng: RandomSource, task: dict) -> list[dict]:
    rows = []
    for parameter in ("imputed_reports", "R", "r", "infections"):
        lookback_days = rng.mostly(14, 15, odds=0.2)
        for time_index in rng.mostly([None, *range(30)], []):
            expected_date = days_before(
                lookback_days + 1 - (time_index or 0), task["report_date"]
            )
            recorded_date = rng.mostly(
                expected_date, None, days_before(1, expected_date), odds=0.04
            )
            rows.append(
                {"parameter": parameter, "time": time_index, "date": recorded_date}
            )
    return [row | {"task_id": task["task_id"]} for row in rows]


def _generate_sampler_steps(rng: RandomSource, task: dict) -> list[dict]:
    return [
        {
            "task_id": task["task_id"],
            "chain": chain + 1,
            "warmup": warmup,
            "iteration": iteration + 1,
            "accept_stat": rng.mostly(rng.random(), None, math.nan, odds=0.3),
            "treedepth": rng.mostly(3, None, 5, 6),
            "divergent": rng.mostly(False, None, None, True),
        }
        for chain, warmup in itertools.product(range(rng.randint(0, 3)), (True, False))
        for iteration in range(rng.randint(0, 4))
    ]
