"""Export review sheets as exclusion files and read them back, including any manual edits."""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat, lit, regexp_extract, when

from epitide.errors import UnreadableInput
from epitide.functions.dates import parse_iso_date
from epitide.jobs.concurrency import together
from epitide.operators import review
from epitide.operators.exclusions import parse_outlier_files, select_valid_points
from epitide.sources.exclusion_files import (
    LEGACY_FILE,
    POINT_FILE,
    STATE_FILE,
    ExclusionFileSpec,
    check_outputs_absent,
)
from epitide.sources.outputs import OutputFolder
from epitide.sources.schemas import POINT_EXCLUSIONS
from epitide.sources.scratch import materialize
from epitide.sources.storage import Storage
from epitide.sources.tables import Tables, no_rows, read_text_files


def review_exclusions_by_decision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write a point file and a state file for each reviewed report, based on final decisions.

    Existing files are replaced only if `overwrite` is set. Returns the contents of the files.
    """
    out = OutputFolder(spark, output_dir)
    sheets = Tables(spark, data_dir).review_sheets
    decisions = materialize(review.parse_decisions(sheets))
    report_dates, _ = _collect_report_dates(decisions)
    outputs = [(POINT_FILE, report_dates), (STATE_FILE, report_dates)]
    exclusions = review.derive_exclusions_by_decision(decisions)
    return _export_exclusions(out, sheets, exclusions, outputs, overwrite).drop("path")


def review_exclusions_by_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = True,
) -> DataFrame:
    """Write point, legacy and state files for each reviewed report, based on the listed dates.

    No point file is created for a report without points, because that file triggers a rerun. A
    point file from an earlier export is truncated to its header. Returns the contents of the files.
    """
    out = OutputFolder(spark, output_dir)
    sheets = Tables(spark, data_dir).review_sheets
    return export_by_dates(out, sheets, [LEGACY_FILE, STATE_FILE], overwrite).drop(
        "path"
    )


def export_by_dates(
    out: OutputFolder,
    sheets: DataFrame,
    extra_specs: Sequence[ExclusionFileSpec],
    overwrite: bool,
) -> DataFrame:
    """Write point files and `extra_specs` files from the listed dates, then read them back."""
    decisions = materialize(review.parse_decisions(sheets, review.ALL_DATE_SEPARATORS))
    report_dates, dates_with_points = _collect_report_dates(decisions)
    exists = Storage(out.spark).exists
    point_file_dates = [
        day
        for day in report_dates
        if day in dates_with_points or exists(POINT_FILE.path(out, day))
    ]
    outputs = [
        (POINT_FILE, point_file_dates),
        *((spec, report_dates) for spec in extra_specs),
    ]
    return _export_exclusions(
        out, sheets, review.derive_exclusions_by_dates(decisions), outputs, overwrite
    )


def store_new_outlier_files(out: OutputFolder, points: DataFrame) -> None:
    """Write each row of `points` to the outlier file in its `path`, skipping existing files."""
    file_date = parse_iso_date(
        regexp_extract("path", rf"\A{POINT_FILE.folder}/(.*)\.csv\z", 1)
    )
    exclusions = points.withColumns({"file": file_date, "kind": lit(POINT_FILE.kind)})
    report_dates = exclusions.agg(collect_set("file")).first()[0]
    exists = Storage(out.spark).exists
    missing_dates = [
        day for day in report_dates if not exists(POINT_FILE.path(out, day))
    ]
    POINT_FILE.write(
        out, exclusions, missing_dates, overwrite=False, filed_under="file"
    )


def read_point_exclusions(out: OutputFolder) -> DataFrame:
    """Read the folder's current outlier files into the `point_exclusions` schema.

    Raises `UnreadableInput` if an edit has corrupted a file, as its points would otherwise be lost.
    """
    folder = out.path(POINT_FILE.folder)
    if not Storage(out.spark).exists(folder):
        return no_rows(out.spark, POINT_EXCLUSIONS)
    path = concat(lit(f"{POINT_FILE.folder}/"), "path")
    files = read_text_files(out.spark, folder).withColumn("path", path)
    parsed = materialize(parse_outlier_files(files))
    unreadable_file = parsed.where(col("status") == UnreadableInput.code).first()
    if unreadable_file:
        raise UnreadableInput(
            f"{out.path(unreadable_file.path)} is not a valid outlier file"
        )
    return select_valid_points(parsed)


def _collect_report_dates(decisions: DataFrame) -> tuple[list, list]:
    """Return all reviewed report dates and the subset that list a valid reference date."""
    date_with_points = when(col("reference_date").isNotNull(), col("report_date"))
    return tuple(
        decisions.agg(collect_set("report_date"), collect_set(date_with_points)).first()
    )


def _export_exclusions(
    out: OutputFolder,
    sheets: DataFrame,
    exclusions: DataFrame,
    outputs: Sequence[tuple[ExclusionFileSpec, Collection]],
    overwrite: bool,
) -> DataFrame:
    if not overwrite:
        check_outputs_absent(
            out, [spec.path(out, day) for spec, dates in outputs for day in dates]
        )
    issues = review.validate_sheets(sheets).where(col("status") != "ok")
    severity = when(col("status") == "too_few_columns", "error").otherwise("warning")
    together(
        out.spark,
        lambda: out.log("review_sheets", issues.withColumn("severity", severity)),
        *(
            partial(spec.write, out, exclusions, dates, overwrite)
            for spec, dates in outputs
        ),
    )
    return reduce(DataFrame.union, (spec.read(out, dates) for spec, dates in outputs))
