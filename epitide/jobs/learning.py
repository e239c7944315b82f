"""Jobs that train on earlier reports, predict on holdout reports and log evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, date_sub

from epitide.domain import SERIES_KEY
from epitide.models import backfill, triage
from epitide.operators import review
from epitide.operators.series import build_place_series
from epitide.sources.outputs import OutputFolder
from epitide.sources.scratch import materialize
from epitide.sources.tables import Tables


def learn_count_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict backfilled values for the initial counts in the report two weeks before the latest.

    Predictions use no data from after that holdout report. The model's error and that of an
    unadjusted-count baseline are written to the `count_backfill` log.
    """
    counts = Tables(spark, data_dir).facility_counts
    test_date = counts.agg(
        date_sub(F.max("report_date"), backfill.LABEL_DELAY_DAYS)
    ).first()[0]
    predictions = backfill.predict(
        materialize(backfill.build_examples(counts)), test_date
    ).select(
        "facility_id",
        "disease",
        "reference_date",
        "report_date",
        "first_count",
        "later_count",
        "predicted",
    )
    OutputFolder(spark, output_dir).log(
        "count_backfill", backfill.evaluate_predictions(predictions)
    )
    return predictions


def learn_review_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_reports: int = 2,
) -> DataFrame:
    """Score series in the latest reviewed reports by their probability of having points dropped.

    The model is trained only on earlier reports. Ranking metrics are logged to `review_triage`.
    """
    tables = Tables(spark, data_dir)
    series = build_place_series(tables.facility_counts)
    examples = materialize(
        triage.examples(review.parse_decisions(tables.review_sheets), series)
    )
    report_dates = sorted(examples.agg(collect_set("report_date")).first()[0])
    is_holdout = col("report_date").isin(report_dates[-test_reports:])
    scored_df = triage.score_examples(
        examples.where(~is_holdout), examples.where(is_holdout)
    )
    scored_df = scored_df.select(*SERIES_KEY, "dropped", "score")
    OutputFolder(spark, output_dir).log(
        "review_triage", triage.evaluate_ranking(scored_df)
    )
    return scored_df
