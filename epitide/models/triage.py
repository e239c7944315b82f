"""Learn from past review decisions which series will need points dropped."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    tanh,
    when,
    zip_with,
)

from epitide.domain import SERIES_KEY
from epitide.functions.arrays import bind, median, total
from epitide.functions.dates import report_lag
from epitide.functions.numbers import fraction_true
from epitide.operators.review import is_drop_point_decision

# The review covers roughly the last two weeks of a series.
RECENT_DAYS = 14
# The last two days are always low because most of their visits are not reported yet.
_INCOMPLETE_DAYS = 2


def examples(decisions: DataFrame, series: DataFrame) -> DataFrame:
    """Build the `dropped` label and same-report `features` for each reviewed series with counts."""
    labels = (
        decisions.withColumnRenamed("pathogen", "disease")
        .groupBy(SERIES_KEY)
        .agg(bool_or(is_drop_point_decision()).alias("dropped"))
    )

    def recent_count(min_lag: int) -> Column:
        count = when(col("confirm") < 0, 0).otherwise(col("confirm"))
        return when(report_lag().between(min_lag, RECENT_DAYS - 1), count)

    recent = series.groupBy(SERIES_KEY).agg(
        collect_list(recent_count(0)).alias("recent"),
        F.min(recent_count(_INCOMPLETE_DAYS)).alias("lowest"),
    )
    features = bind(median(col("recent")), _build_features).alias("features")
    return labels.join(recent, SERIES_KEY).select(*SERIES_KEY, "dropped", features)


def _build_features(usual: Column) -> Column:
    """Compare recent extremes with the baseline `usual`, as log ratios and as excess over noise."""
    max_count = array_max("recent")
    min_count = col("lowest")

    def excess_over_noise(larger: Column, smaller: Column) -> Column:
        return tanh(greatest(sqrt(larger) - sqrt(smaller) - 0.5, lit(0.0)))

    features = [
        log1p(usual),
        log((max_count + 5) / (usual + 5)),
        log((usual + 5) / (min_count + 5)),
        excess_over_noise(max_count, 1.75 * usual),
        excess_over_noise(0.45 * usual, min_count),
    ]
    return array(*(coalesce(feature, lit(0.0)) for feature in features))


def score_examples(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add `score`, the drop probability from a logistic regression, to `test_df`.

    If the training data lacks either class, no model can be fitted and all scores are equal.
    """
    base_rate = train_df.agg(fraction_true(col("dropped"))).first()[0]
    if base_rate in (None, 0.0, 1.0):
        return test_df.withColumn("score", lit(0.5 if base_rate is None else base_rate))
    vector_columns = {"features": array_to_vector("features")}
    labelled = train_df.withColumns(
        {**vector_columns, "label": col("dropped").cast("double")}
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled)
    # Score manually: `model.transform` serialises the training summary and its SparkSession, which
    # is no longer serialisable once any query has observed metrics.
    weights = lit(model.coefficients.toArray().tolist())
    log_odds = (
        total(zip_with("features", weights, lambda x, w: x * w)) + model.intercept
    )
    return test_df.withColumn("score", 1 / (1 + exp(-log_odds)))


def evaluate_ranking(scored: DataFrame) -> DataFrame:
    """Return one row with class counts and the ROC AUC, which is null if a class is missing."""
    n_dropped = count_if("dropped")
    n_kept = count_if(~col("dropped"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(scored.withColumn("label", col("dropped").cast("double")))
    auc_or_null = when((n_dropped > 0) & (n_kept > 0), auc)
    return scored.agg(
        n_dropped.alias("n_dropped"),
        n_kept.alias("n_kept"),
        auc_or_null.alias("roc_auc"),
    )
