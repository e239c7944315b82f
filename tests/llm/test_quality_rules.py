"""Tests for quality metrics against a reference implementation and for threshold risk bounds."""

import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col

from epitide.llm.quality_rules import (
    BASE_COUNTS,
    RiskLimit,
    calibrate_thresholds,
    drop_low_quality,
    evaluate_quality,
    compute_quality_metrics,
)
from epitide.llm.tails import binomial_lower_tail
from tests.llm.corpora import (
    create_documents_df,
    sort_nulls_first,
    create_labels_df,
    build_edge_case_rows,
    prose,
)
from tests.results import Rows


def reference_quality_counts(text: str | None) -> tuple:
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeats = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def build_text_with_symbols(seed: int, count: int) -> str:
    """Return a 100-word text with a symbol appended to the first `count` words."""
    words = prose(seed, 100).split()
    return " ".join(word + "#" * (i < count) for i, word in enumerate(words))


def test_quality_counts_match_reference_implementation(spark):
    rng, repeated_span = Random(1), prose(1, 12)
    rows = build_edge_case_rows(
        *(" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(30)),
        prose(2, 19),
        prose(2, 20),
        f"{repeated_span} {prose(3, 56)} {repeated_span}",
        f"{repeated_span} {prose(3, 55)} {repeated_span}",
        "a " * 9,
        "<a> #1 | 5% & $*",
    )
    actual = Rows(
        evaluate_quality(create_documents_df(spark, rows), create_labels_df(spark, []))
    )
    expected = sort_nulls_first(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )
    assert actual.pick("doc_id", *BASE_COUNTS, "base_failed") == expected
    assert [actual.one(doc_id=i)["kept"] for i in range(30, 34)] == [
        False,
        True,
        True,
        False,
    ]
    assert all(
        row["kept"] != row["base_failed"] and row["step"] is None for row in actual
    )


def test_binomial_lower_tail_matches_exact_cdf(spark):
    cases = [(0, 0), (0, 59), (3, 200), (10, 200), (21, 500), (180, 4000), (11, 200)]
    tail = binomial_lower_tail(col("hits"), col("trials"), 0.05).alias("tail")
    actual = Rows(
        spark.createDataFrame(cases, "hits long, trials long").select("*", tail)
    )
    for hits, trials in cases[:-1]:
        numerator = sum(
            math.comb(trials, k) * 19 ** (trials - k) for k in range(hits + 1)
        )
        expected = float(Fraction(numerator, 20**trials))
        assert actual.one(hits=hits, trials=trials)["tail"] == pytest.approx(
            expected, rel=1e-9
        )
    assert actual.one(hits=11)["tail"] == 1


def test_thresholds_are_calibrated_per_stratum(spark):
    """Bad texts have 21 symbols, but good code has up to 24, so the code threshold must pass them."""
    specs = [("prose", 1, i % 5) for i in range(150)] + [("prose", 0, 21)] * 40
    specs += [("code", 1, i % 25) for i in range(150)] + [("code", 0, 21)] * 90
    specs += [(lang, 1, 0) for lang in ("rare", None) for _ in range(50)] + [
        (None, 0, 21)
    ] * 5
    rows = [
        (i, build_text_with_symbols(i, count), lang)
        for i, (lang, _, count) in enumerate(specs)
    ]
    docs_df = create_documents_df(
        spark, [*rows, (-1, build_text_with_symbols(-1, 30), "unlabelled")]
    )
    labels = [(i, quality) for i, (_, quality, _) in enumerate(specs)]
    holdout_df = create_labels_df(
        spark, [*labels, *labels[:9], (None, 1), (-1, None), (777_777, 0)]
    )

    thresholds = Rows(
        calibrate_thresholds(
            compute_quality_metrics(docs_df, "lang"), holdout_df, RiskLimit()
        )
    )
    assert thresholds.one(stratum={"name": "prose"})["cutoffs"][
        "symbols"
    ] == pytest.approx(0.2075)
    assert thresholds.one(stratum={"name": "code"})["bad_kept"] == 90
    assert thresholds.one(stratum=None)["n_good"] == 100
    assert all(row["p_value"] <= 0.05 / 4 for row in thresholds)
    rejected = Rows(evaluate_quality(docs_df, holdout_df)).where(kept=False)
    expected_ids = [
        i
        for i, (lang, quality, _) in enumerate(specs)
        if lang != "code" and not quality
    ]
    assert rejected.pick("doc_id", "rejected_by") == [
        (i, "symbols") for i in [-1, *expected_ids]
    ]


@pytest.mark.parametrize(("distinct", "certified"), [(58, False), (59, True)])
def test_threshold_requires_enough_distinct_good_texts(spark, distinct, certified):
    rows = [(i, prose(i % distinct)) for i in range(200)] + [
        (200, build_text_with_symbols(0, 90))
    ]
    holdout_df = create_labels_df(spark, [(i, int(i < 200)) for i in range(201)])
    actual = Rows(evaluate_quality(create_documents_df(spark, rows), holdout_df))
    assert actual.one(doc_id=200)["kept"] != certified


def test_same_text_is_evaluated_independently_per_stratum(spark):
    """Only prose has enough labels for a threshold, so the same bad text passes as code."""
    bad_text = build_text_with_symbols(0, 90)
    duplicates = [
        (doc_id, bad_text, lang) for doc_id in (None, 101) for lang in ("prose", "code")
    ]
    rows = [
        *((i, prose(i), "prose") for i in range(100)),
        (100, bad_text, "prose"),
        *duplicates,
    ]
    holdout_df = create_labels_df(spark, [(i, int(i < 100)) for i in range(101)])
    actual = Rows(drop_low_quality(create_documents_df(spark, rows), holdout_df))
    assert actual.where(text=bad_text).pick("doc_id", "lang") == [
        (None, "code"),
        (101, "code"),
    ]


def test_filter_preserves_all_columns_and_uses_no_python_udfs(spark, capsys):
    rows = [
        (1, prose(1)),
        (1, "short"),
        (None, prose(2)),
        (None, None),
        *[(2, prose(3))] * 2,
    ]
    docs_df = create_documents_df(spark, rows)
    filtered_df = drop_low_quality(docs_df, create_labels_df(spark, []))
    assert filtered_df.schema == docs_df.schema
    assert Rows(filtered_df).pick("doc_id", "kept") == [
        (i, "extra") for i in (None, 1, 2, 2)
    ]
    assert drop_low_quality(
        create_documents_df(spark, []), create_labels_df(spark, [(1, 1)])
    ).isEmpty()
    compute_quality_metrics(docs_df, "lang").explain()
    assert "Python" not in capsys.readouterr().out
