"""Detect credentials with regex patterns and randomness tests, using only built-in functions.

Every long token goes through a suite of randomness tests. It is treated as ordinary text only if
the null hypothesis of randomness is rejected, and is reported otherwise. The Benjamini-Hochberg
procedure sets the p-value threshold over the whole corpus, bounding the expected fraction of
dismissed tokens that are truly random. Test power and the proportion of ordinary tokens both depend
on length, so each power-of-two length bucket is a separate hypothesis family.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    length,
    lit,
    log10,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from epitide.functions.arrays import bind, evaluate_once
from epitide.llm.corpus import text_or_empty
from epitide.llm.randomness import run_randomness_tests
from epitide.llm.spans import find_regex_spans, redact, prefix_scan

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
BASE_PATTERNS = {
    "assign": ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}
RANDOM = "random"
KINDS = (*BASE_PATTERNS, RANDOM)

# Bucket p-values on a logarithmic grid to avoid sorting all tokens when computing thresholds.
_GRID_PER_DECADE = 50
_MIN_P_VALUE = 1e-20


@dataclass(frozen=True)
class ScanSettings:
    """Minimum token length and false discovery rate for the randomness tests."""

    min_length: int = 20
    false_discovery_rate: float = 0.01

    def __post_init__(self) -> None:
        if self.min_length < 8 or not 0 < self.false_discovery_rate < 1:
            raise ValueError(
                "min_length must be at least 8, and the rate between 0 and 1"
            )

    @property
    def token_pattern(self) -> str:
        """Regex matching runs of at least `min_length` characters from the encoding alphabets."""
        return f"[A-Za-z0-9+/_-]{{{self.min_length},}}"


def find_secrets(docs: DataFrame, settings: ScanSettings = ScanSettings()) -> DataFrame:
    """Return `doc_id` and the secret `spans` for each row of `docs` (doc_id, text).

    Spans are sorted by start, then in `KINDS` order. Spans of different kinds may overlap, but a
    random token inside a pattern match is not reported twice. Null and empty texts have no spans.
    """
    spans = _find_secret_spans(
        text_or_empty(), _thresholds_by_family(docs, settings), settings
    )
    return docs.select("doc_id", evaluate_once(spans).alias("spans"))


def redact_secrets(
    docs: DataFrame, marker: str = "<secret>", settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Replace each secret in `text` with `marker`, preserving all rows and columns of `docs`."""
    spans = _find_secret_spans(
        text_or_empty(), _thresholds_by_family(docs, settings), settings
    )
    return docs.withColumn("text", redact(col("text"), spans, marker))


def compute_fdr_thresholds(
    docs: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Compute the p-value threshold (`bar`) per length `family`, up to which tokens are dismissed.

    Each distinct token counts as one hypothesis. P-values are rounded up to the grid, which errs
    on the side of reporting. Families with no dismissed tokens are omitted.
    """
    tokens = regexp_extract_all(text_or_empty(), lit(settings.token_pattern), 0)
    token = col("token")
    p_values = docs.select(
        explode(F.filter(tokens, _is_key_candidate)).alias("token")
    ).select(
        xxhash64(token).alias("hash"),
        _length_family(token).alias("family"),
        _p_value(token).alias("p"),
    )
    histogram = p_values.distinct().groupBy("family", "p").count()
    window = Window.partitionBy("family")
    cumulative_fraction = F.sum("count").over(window.orderBy("p")) / F.sum(
        "count"
    ).over(window)
    ranked = histogram.withColumn(
        "allowed", settings.false_discovery_rate * cumulative_fraction
    )
    significant = ranked.filter(col("p") <= col("allowed"))
    return significant.groupBy("family").agg(F.max("p").alias("bar"))


def _thresholds_by_family(docs: DataFrame, settings: ScanSettings) -> Column:
    """Return the thresholds as an array literal. Text length is below 2^31, giving 31 families."""
    thresholds = dict(compute_fdr_thresholds(docs, settings).collect())
    return lit([thresholds.get(family, 0.0) for family in range(31)])


def _is_key_candidate(token: Column) -> Column:
    """Check for a digit or a camelCase boundary. Tokens with neither are treated as words."""
    return token.rlike("[0-9]|[a-z][A-Z]")


def _length_family(token: Column) -> Column:
    return (length(F.bin(length(token))) - 1).cast("int")


def _p_value(token: Column) -> Column:
    """Return the combined p-value rounded up to the grid, or the minimum if no encoding matches."""
    p = greatest(run_randomness_tests(token)["p"], lit(_MIN_P_VALUE))
    return F.pow(lit(10.0), ceil(log10(p) * _GRID_PER_DECADE) / _GRID_PER_DECADE)


def _find_secret_spans(
    text: Column, thresholds: Column, settings: ScanSettings
) -> Column:
    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["text"], ASSIGNMENT, 2)) >= MIN_ASSIGNED_LENGTH
        )

    def is_random(match: Column) -> Column:
        token = match["text"]
        return when(
            _is_key_candidate(token),
            _p_value(token) > get(thresholds, _length_family(token)),
        )

    def to_ranked_spans(kind: str) -> Column:
        rank = lit(KINDS.index(kind)).alias("rank")
        return transform(
            matches[kind],
            lambda m: struct(m["start"].alias("start"), rank, m["end"].alias("end")),
        )

    def deduplicate_spans(sorted_spans: Column) -> Column:
        def should_keep(max_ends: Column, span: Column, i: Column) -> Column:
            prev_max_end = coalesce(get(max_ends, i - 1), lit(0))
            return (span["rank"] != KINDS.index(RANDOM)) | (span["end"] > prev_max_end)

        return bind(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: should_keep(max_ends, span, i)
            ),
        )

    def resolve_kind(span: Column) -> Column:
        kind = get(lit(list(KINDS)), span["rank"])
        return struct(
            span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind")
        )

    matches = {
        kind: find_regex_spans(text, pattern) for kind, pattern in BASE_PATTERNS.items()
    }
    matches["assign"] = F.filter(matches["assign"], has_min_value_length)
    matches[RANDOM] = F.filter(
        find_regex_spans(text, settings.token_pattern), is_random
    )
    return transform(
        bind(sort_array(concat(*map(to_ranked_spans, KINDS))), deduplicate_spans),
        resolve_kind,
    )
