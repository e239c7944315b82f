"""Rule-based quality filtering with thresholds calibrated to bound the false rejection rate.

Two fixed base rules reject texts that are too short or too repetitive. The other rules tighten
together in steps, from lenient thresholds to strict ones. For each stratum and step, an exact
binomial test on a labelled holdout set checks whether the false rejection rate could exceed the
limit. Only steps that pass may be used ("Learn then Test", Angelopoulos et al. 2021).
The implementation uses only built-in Spark functions.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from epitide.functions.arrays import bind, evaluate_once, index_range, total
from epitide.llm.corpus import (
    WORD,
    quality_labels,
    row_key,
    text_or_empty,
    exclude_by_row_key,
    split_words,
)
from epitide.llm.tails import binomial_lower_tail
from epitide.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
STEPS = 100
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """Rejects a text whose `count` / `per` ratio exceeds a threshold in [`strict`, `lenient`]."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, step: Column) -> Column:
        """Return the threshold for a step from 0 (lenient) to `STEPS` (strict)."""
        return self.lenient - (self.lenient - self.strict) * step / STEPS

    def first_rejecting_step(self) -> Column:
        """Return the first step whose threshold the text exceeds, or `STEPS + 1` if none."""
        ratio = col(self.count) / greatest(col(self.per), lit(1))
        step = floor((self.lenient - ratio) / (self.lenient - self.strict) * STEPS) + 1
        return least(greatest(step, lit(0)), lit(STEPS + 1)).cast("int")


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.5, 0.05),
    Rule("capitals", "n_capitals", "word_chars", 0.8, 0.1),
    Rule("non_letters", "n_non_letters", "word_chars", 0.8, 0.2),
    Rule("stutter", "n_stutters", "n_words", 0.5, 0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 1.0, 0.3),
    Rule("word_length", "word_chars", "n_words", 30.0, 10.0),
)


@dataclass(frozen=True)
class RiskLimit:
    """Maximum `false_rejection` rate for good texts, holding in all strata at this `confidence`."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")


def evaluate_quality(
    docs: DataFrame,
    holdout: DataFrame,
    stratum: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return metrics and the filter result for each row of `docs` (doc_id, text, `stratum` column).

    `holdout` labels some documents as good (quality 1) or bad (0); null and conflicting labels
    are ignored. `kept` is false if a text fails a base rule or exceeds a threshold for its stratum,
    and `rejected_by` names the rule. A text exactly at a threshold is kept. Null and empty texts
    have no words and fail the base rules. Null is treated as a separate stratum. If no step passes
    calibration, `step` is null and only the base rules apply.
    """
    metrics = materialize(compute_quality_metrics(docs, stratum))
    thresholds = materialize(calibrate_thresholds(metrics, holdout, limit))
    stratum_steps = thresholds.filter(col("stratum").isNotNull())
    stratum_steps = stratum_steps.select("stratum", struct("step").alias("own"))
    pooled_step = (
        thresholds.filter(col("stratum").isNull()).agg(F.max("step")).first()[0]
    )
    step = when(col("own").isNull(), lit(pooled_step).cast("int")).otherwise(
        col("own.step")
    )
    reason = when(col("base_failed"), "base").when(col("fails_at") <= step, col("rule"))
    return metrics.join(stratum_steps, "stratum", "left").select(
        "row_key.doc_id",
        *BASE_COUNTS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("rejected_by"),
        step.alias("step"),
        "row_key",
    )


def drop_low_quality(
    docs: DataFrame,
    holdout: DataFrame,
    stratum: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, preserving all columns.

    Rows with the same id and text in different strata are evaluated independently.
    """
    rejected = evaluate_quality(docs, holdout, stratum, limit).filter(~col("kept"))
    return exclude_by_row_key(docs, materialize(rejected.select("row_key")), stratum)


def compute_quality_metrics(docs: DataFrame, stratum: str) -> DataFrame:
    """Compute each row's base counts and the first step (`fails_at`) and `rule` to reject it.

    The stratum is wrapped in a struct to make it a null-safe join key.
    """
    text = text_or_empty()
    tokenized = docs.select(
        row_key(docs, stratum).alias("row_key"),
        struct(col(stratum).alias("name")).alias("stratum"),
        text.alias("text"),
        evaluate_once(split_words(text)).alias("words"),
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    tokenized = tokenized.withColumn("lines", evaluate_once(lines))
    counts = [
        count.cast("long").alias(name) for name, count in _count_expressions().items()
    ]
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    failures = (
        struct(
            rule.first_rejecting_step().alias("fails_at"), lit(rule.name).alias("rule")
        )
        for rule in RULES
    )
    return tokenized.select("row_key", "stratum", *counts).select(
        "row_key",
        "stratum",
        *BASE_COUNTS,
        ((col("n_words") < MIN_WORDS) | too_repetitive).alias("base_failed"),
        inline(array(least(*failures))),
    )


def calibrate_thresholds(
    metrics: DataFrame, holdout: DataFrame, limit: RiskLimit
) -> DataFrame:
    """Return the selected step and thresholds for each stratum, with their holdout statistics.

    The significance level is split evenly across strata (Bonferroni). Within a stratum the steps
    are nested, so fixed-sequence testing needs no further correction. Among the passing steps, the
    one with the fewest holdout errors is selected, with ties going to the most lenient.

    Strata with too few good texts to pass any test are pooled into the row with a null `stratum`,
    and the guarantee then applies to the pool as a whole. Texts are deduplicated because copies are
    not independent samples. The guarantee does not cover texts that fail the base rules.
    """
    eligible = metrics.filter(~col("base_failed")).select(
        "row_key.*", "stratum", "fails_at"
    )
    examples = (
        eligible.join(quality_labels(holdout), "doc_id").drop("doc_id").distinct()
    )
    label_counts = materialize(
        examples.groupBy("stratum", "fails_at").agg(
            count_if(col("quality") == 1).alias("good"),
            count_if(col("quality") == 0).alias("bad"),
        )
    )
    alpha = (1 - limit.confidence) / max(
        label_counts.select("stratum").distinct().count(), 1
    )
    n_good = F.sum("good").over(Window.partitionBy("stratum"))
    has_enough_samples = F.pow(1 - limit.false_rejection, n_good) <= alpha
    label_counts = label_counts.withColumn(
        "stratum", when(has_enough_samples, col("stratum"))
    )

    is_rejected = (col("fails_at") <= col("step")).cast("int")
    step_stats = (
        label_counts.withColumn("step", explode(sequence(lit(0), lit(STEPS))))
        .groupBy("stratum", "step")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(col("good") * is_rejected).alias("good_rejected"),
            F.sum(col("bad") * (1 - is_rejected)).alias("bad_kept"),
        )
    )
    p_value = binomial_lower_tail(
        col("good_rejected"), col("n_good"), limit.false_rejection
    )
    n_errors = (col("good_rejected") + col("bad_kept")).alias("mistakes")
    candidate = struct(n_errors, "step", "good_rejected", "bad_kept", "p_value")
    best_steps = (
        step_stats.withColumn("p_value", p_value)
        .groupBy("stratum", "n_good")
        .agg(F.min(when(col("p_value") <= alpha, candidate)).alias("best"))
    )
    thresholds = struct(
        *(rule.cutoff(col("best.step")).alias(rule.name) for rule in RULES)
    )
    return best_steps.select("stratum", "n_good", "best.*", thresholds.alias("cutoffs"))


def _count_expressions() -> dict[str, Column]:
    """Build the rules' count expressions from the `text`, `words` and `lines` columns."""
    text = col("text")
    tokens = col("words")
    lines = col("lines")

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{char_class}+", ""))

    return {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(tokens),
        "n_lines": size(lines),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_non_letters": count_chars(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
        "n_stutters": size(
            F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
        ),
    }


def _count_words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by repeated windows (n-grams), compared by 64-bit hash."""

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            neighbours = (get(windows, i + offset)["hash"] for offset in (-1, 1))
            return window["hash"].isin(*neighbours)

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return total(transform(starts, count_new_words), "int")

    def count_repeated_words(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        n_repeated = bind(
            bind(sort_array(windows), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_repeated).otherwise(
            0
        )

    def hash_window(start: Column) -> Column:
        return xxhash64(F.slice(tokens, start + 1, REPEAT_WINDOW))

    return bind(
        transform(index_range(size(tokens) - REPEAT_WINDOW + 1), hash_window),
        count_repeated_words,
    )
