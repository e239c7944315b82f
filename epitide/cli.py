"""Command-line interface for running a job, query or stream by name."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from epitide import catalog
from epitide.errors import JobError
from epitide.jobs.methods import METHODS
from epitide.operators.requests import TaskSettings
from epitide.session import LONG_RUNNING_DEFAULTS, build_session, set_defaults
from epitide.sources import schemas
from epitide.sources.outputs import writing
from epitide.sources.tables import Tables, reading
from epitide.streaming import monitors, series
from epitide.streaming.job import read_landing

_COUNTS = schemas.FACILITY_COUNTS

# Stream name -> (job factory, schemas of its landing directories in argument order).
STREAMS = {
    "case_series": (series.case_series_job, [_COUNTS]),
    "cleaned_series": (series.cleaned_series_job, [_COUNTS, schemas.POINT_EXCLUSIONS]),
    "latest_series": (series.latest_series_job, [_COUNTS]),
    "low_count_flags": (series.low_count_job, [_COUNTS]),
    "rt_updates": (series.rt_updates_job, [_COUNTS]),
    "facility_activity": (monitors.facility_activity_job, [_COUNTS]),
    "config_intake": (monitors.config_intake_job, [schemas.STORED_FILES]),
    "sampler_health": (monitors.sampler_health_job, [schemas.SAMPLER_STEPS]),
}


def _load_settings(path: str) -> TaskSettings:
    return TaskSettings(**json.loads(Path(path).read_text()))


# A job exposes only the options that match parameters in its signature.
_JOB_OPTIONS = {
    "settings": {
        "type": _load_settings,
        "help": "JSON file with fields of TaskSettings",
    },
    "method": {"choices": list(METHODS), "help": "the model whose draws are published"},
    "active_only": {
        "action": "store_true",
        "help": "count only steadily reporting facilities",
    },
    "overwrite": {
        "action": argparse.BooleanOptionalAction,
        "help": "replace existing files",
    },
    "config_dir": {
        "help": "folder of JSON configs and outlier files, instead of stored_files"
    },
    "named_inputs": {
        "action": "store_true",
        "help": "read the files that each config names",
    },
    "input_dir": {
        "help": "folder of the files that configs name, instead of input_files"
    },
    "keep_outlier_files": {
        "action": "store_true",
        "help": "use the outlier files as they stand",
    },
    "fit_dir": {"help": "folder of the sampler's tables, if not the data folder"},
    "job_id": {"help": "run only the configs whose path contains this"},
    "task_ids": {"nargs": "+", "help": "only these tasks"},
    "report_dates": {"nargs": "+", "help": "only these reports, as yyyy-MM-dd"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point, plus the 'stream' subcommand."""
    parser = argparse.ArgumentParser("epitide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in catalog.ENTRY_POINTS.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--data", dest="data_dir", required=True, help="input folder"
        )
        if name in catalog.JOBS:
            _add_job_options(command, function)
            command.set_defaults(run=partial(_run_job, function))
        else:
            command.add_argument(
                "--output", help="new Parquet dataset; without it, show a preview"
            )
            command.set_defaults(run=partial(_run_query, function))
    stream = subparsers.add_parser(
        "stream", help="Keep a standing table current as files land."
    )
    stream.add_argument("name", choices=list(STREAMS))
    stream.add_argument(
        "--landing", nargs="+", required=True, help="one folder per input stream"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the checkpoint and the tables"
    )
    stream.add_argument(
        "--data", dest="data_dir", help="folder of the static tables, if needed"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    stream.set_defaults(run=_run_stream)
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    command.add_argument(
        "--output", dest="output_dir", required=True, help="output folder"
    )
    for name in inspect.signature(job).parameters:
        if name in _JOB_OPTIONS:
            flag = "--" + name.replace("_", "-")
            command.add_argument(flag, default=argparse.SUPPRESS, **_JOB_OPTIONS[name])


def _run_job(job: Callable, spark: SparkSession, **arguments) -> None:
    job(spark, **arguments).show()


def _run_query(
    query: Callable, spark: SparkSession, data_dir: str, output: str | None
) -> None:
    result_df = query(spark, data_dir)
    if output is None:
        result_df.show()
        return
    with writing(output):
        result_df.write.parquet(output, compression="zstd")


def _run_stream(
    spark: SparkSession,
    name: str,
    landing: Sequence[str],
    output: str,
    data_dir: str | None,
    every: str | None,
) -> None:
    job_factory, input_schemas = STREAMS[name]
    if len(landing) != len(input_schemas):
        raise JobError(f"{name} needs {len(input_schemas)} landing folder(s)")
    if "static" in inspect.signature(job_factory).parameters:
        if data_dir is None:
            raise JobError(f"{name} needs --data")
        job_factory = partial(job_factory, static=Tables(spark, data_dir))
    set_defaults(spark, LONG_RUNNING_DEFAULTS)
    job = job_factory(
        *map(partial(read_landing, spark), landing, input_schemas), output
    )
    if every is None:
        job.catch_up()
    else:
        job.start(processingTime=every).awaitTermination()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. On `JobError`, print it to stderr and return 1."""
    arguments = vars(build_parser().parse_args(argv))
    handler = arguments.pop("run")
    try:
        with reading(arguments["data_dir"] or "the input"):
            handler(build_session(), **arguments)
    except JobError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
