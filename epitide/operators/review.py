"""Derive point and state exclusions from the weekly anomaly review spreadsheets.

Two rules are in use: one based on a row's final decision, the other on the dates it lists.
Both produce rows of (kind, report_date, state, disease, reference_date, type).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    get,
    inline_outer,
    lit,
    lower,
    posexplode,
    size,
    split,
    struct,
    when,
)

from epitide.functions.dates import parse_lenient_date
from epitide.functions.labels import recode

# Maps each workbook sheet to the disease it covers.
DISEASE_BY_SHEET = {
    "Rt_Review_COVID": "COVID-19",
    "Rt_Review_Influenza": "Influenza",
    "Rt_Review_RSV": "RSV",
}
HEADER_ROWS = 3
# The columns of a sheet, from left to right.
SHEET_COLUMNS = [
    "state",
    "dates_affected",
    "observed_volume",
    "expected_volume",
    "initial_thoughts",
    "state_abb",
    "review_1_decision",
    "reviewer_2_decision",
    "final_decision",
    "drop_dates",
    "additional_reasoning",
]
# Values of `final_decision`, two of which map to a state exclusion type.
DROP_POINT = "Drop Point"
EXCLUDE_STATE = "Exclude State"
STATE_EXCLUSION_TYPES = {
    "Exclude State (Data)": "Data",
    "Exclude State (Model)": "Model",
}
# Disease labels in legacy outlier files.
LEGACY_LABELS = {"COVID-19": "covid", "Influenza": "flu", "RSV": "rsv"}

# Accepted separators between the year, month and day of a listed date.
COMPACT_DATE_SEPARATORS = ("",)
ALL_DATE_SEPARATORS = ("", "-", "/")


def _get_cell(name: str) -> Column:
    return get("cells", SHEET_COLUMNS.index(name))


def _is_data_row() -> Column:
    return col("row_num") > HEADER_ROWS


def _validate_workbooks(sheets: DataFrame) -> DataFrame:
    """Return each workbook's status and `checks`, an array of (sheet, status, n_states)."""

    def validate_sheet(sheet: str) -> Column:
        is_sheet_row = col("sheet") == sheet
        is_sheet_data = is_sheet_row & _is_data_row()
        n_columns = F.max(when(is_sheet_data, size("cells")))
        status = (
            when(~bool_or(is_sheet_row), "missing")
            .when(n_columns.isNull(), "empty")
            .when(n_columns < len(SHEET_COLUMNS), "too_few_columns")
            .otherwise("ok")
        )
        n_states = count_if(is_sheet_data & _get_cell("state").isNotNull())
        return struct(
            lit(sheet).alias("sheet"),
            status.alias("status"),
            n_states.alias("n_states"),
        )

    workbook_status = (
        when(array_contains("checks.status", "too_few_columns"), "rejected")
        .when(array_max("checks.n_states") == 0, "nothing_left")
        .otherwise("ok")
    )
    checks = sheets.groupBy("workbook").agg(
        array(*map(validate_sheet, DISEASE_BY_SHEET)).alias("checks")
    )
    return checks.withColumn("workbook_status", workbook_status)


def validate_sheets(sheets: DataFrame) -> DataFrame:
    """Return the validation status of every workbook and each of its three sheets."""
    return _validate_workbooks(sheets).select(
        "workbook", inline_outer("checks"), "workbook_status"
    )


def parse_decisions(
    sheets: DataFrame, date_separators: Sequence[str] = COMPACT_DATE_SEPARATORS
) -> DataFrame:
    """Parse the populated rows of valid workbooks into one row per entry in `drop_dates`.

    If a sheet has too few columns, its entire workbook is skipped, as the layout is unreliable.
    """
    rejected = _validate_workbooks(sheets).where(col("workbook_status") == "rejected")
    is_populated = (
        col("sheet").isin(*DISEASE_BY_SHEET)
        & _is_data_row()
        & _get_cell("state").isNotNull()
    )
    date_tokens = split(coalesce(_get_cell("drop_dates"), lit("")), r"\|")
    passthrough_cols = [
        "state",
        "state_abb",
        "review_1_decision",
        "reviewer_2_decision",
        "final_decision",
    ]
    return (
        sheets.where(is_populated)
        .join(rejected, "workbook", "left_anti")
        .select("*", posexplode(date_tokens).alias("position", "listed"))
        .select(
            "workbook",
            recode(col("sheet"), DISEASE_BY_SHEET).alias("pathogen"),
            "row_num",
            (col("position") + 1).alias("piece"),
            "report_date",
            *(_get_cell(name).alias(name) for name in passthrough_cols),
            parse_lenient_date(col("listed"), date_separators).alias("reference_date"),
            _get_cell("state_abb").alias("geo_value"),
        )
    )


def is_drop_point_decision() -> Column:
    """Return whether the final decision of a `parse_decisions` row is to drop points."""
    return coalesce(col("final_decision").contains(DROP_POINT), lit(False))


def derive_exclusions_by_decision(decisions: DataFrame) -> DataFrame:
    """Derive exclusions from each parsed row's final decision, even if its date is unparseable."""
    excludes_state = col("final_decision").contains(EXCLUDE_STATE)
    return _explode_exclusions(
        decisions, point=is_drop_point_decision(), state=excludes_state
    )


def derive_exclusions_by_dates(decisions: DataFrame) -> DataFrame:
    """Derive exclusions by treating every listed date as a point exclusion.

    Expects the output of `parse_decisions` with `ALL_DATE_SEPARATORS`. Each point is also emitted
    with legacy labels. State exclusions require an exact match on the final decision.
    """
    has_date = col("reference_date").isNotNull()
    excludes_state = col("final_decision").isin(EXCLUDE_STATE, *STATE_EXCLUSION_TYPES)
    return _explode_exclusions(
        decisions, point=has_date, legacy=has_date, state=excludes_state
    )


def _explode_exclusions(decisions: DataFrame, **conditions: Column) -> DataFrame:
    """Explode each row into one exclusion for every kind whose condition is true."""
    kinds = array_compact(
        array(*(when(condition, kind) for kind, condition in conditions.items()))
    )
    is_legacy = col("kind") == "legacy"
    is_state_exclusion = col("kind") == "state"
    state = col("state_abb")
    disease = col("pathogen")
    return decisions.withColumn("kind", explode(kinds)).select(
        "kind",
        "report_date",
        when(is_legacy, lower(state)).otherwise(state).alias("state"),
        when(is_legacy, recode(disease, LEGACY_LABELS))
        .otherwise(disease)
        .alias("disease"),
        when(~is_state_exclusion, col("reference_date")).alias("reference_date"),
        when(
            is_state_exclusion, recode(col("final_decision"), STATE_EXCLUSION_TYPES)
        ).alias("type"),
    )


def find_rule_disagreements(sheets: DataFrame) -> DataFrame:
    """Find the point and state exclusions produced by only one of the two rules."""
    by_decision = derive_exclusions_by_decision(parse_decisions(sheets)).withColumn(
        "by_dates", lit(False)
    )
    by_dates = derive_exclusions_by_dates(
        parse_decisions(sheets, ALL_DATE_SEPARATORS)
    ).withColumn("by_dates", lit(True))
    only_in = when(bool_and("by_dates"), "by_dates").when(
        ~bool_or("by_dates"), "by_decision"
    )
    return (
        by_decision.unionByName(by_dates)
        .where(col("kind") != "legacy")
        .groupBy("kind", "report_date", "state", "disease", "reference_date")
        .agg(only_in.alias("only_in"))
        .where(col("only_in").isNotNull())
    )
