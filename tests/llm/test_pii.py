"""Test PII pattern matching and the CRF tagger. All names, numbers and addresses are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from epitide.llm import crf
from epitide.llm.pii import (
    BASE_KINDS,
    find_personal_data,
    pattern_spans,
    redact_personal_data,
    predict_spans,
    train_tagger,
)
from epitide.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import (
    create_documents_df,
    sort_nulls_first,
    build_edge_case_rows,
    prose,
)
from tests.results import Rows


def plain_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def is_valid_card(match: str) -> bool:
        luhn_digits = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(extract_digits(match)[::-1])
        )
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) < 256,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


@pytest.fixture
def small_field():
    rng = np.random.default_rng(1)
    weights = crf.Weights(rng.normal(size=(5, 6, 3)), rng.normal(size=(3, 3)))
    tokens = rng.integers(4, size=9)
    features = rng.integers(6, size=(4, 2))
    return weights, crf.Sequences(tokens, np.array([0, 1, 1, 6, 9]), features)


def compute_path_scores(weights: crf.Weights, sequences: crf.Sequences) -> list[dict]:
    emissions_by_sequence = np.split(
        crf.emissions(weights, sequences), sequences.offsets[1:-1]
    )
    return [
        {
            path: sum(
                e[b] + weights.transition[a, b]
                for e, a, b in zip(emissions, (0, *path), path)
            )
            for path in product(range(3), repeat=len(emissions))
        }
        for emissions in emissions_by_sequence
    ]


def test_viterbi_matches_brute_force_search(small_field):
    expected = [
        label
        for scores in compute_path_scores(*small_field)
        for label in max(scores, key=scores.get)
    ]
    assert crf.viterbi(*small_field).tolist() == expected


def test_crf_gradient_matches_finite_differences_of_brute_force_loss(small_field):
    weights, sequences = small_field
    labels = np.arange(9) % 3

    def compute_loss() -> float:
        true_paths = np.split(labels, sequences.offsets[1:-1])
        scores_and_paths = zip(compute_path_scores(weights, sequences), true_paths)
        return sum(
            np.logaddexp.reduce(list(s.values())) - s[tuple(path)]
            for s, path in scores_and_paths
        )

    for param, grad in zip(weights, crf.gradient(weights, sequences, labels)):
        delta = np.random.default_rng(2).normal(size=param.shape) * 1e-7
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )


def test_pattern_spans_match_reference():
    rng = Random(1)
    fragments = [
        *"@.. -+()_aé0",
        "255",
        "256",
        "007",
        "1.2",
        "b.c",
        "4111111111111111",
        "+1 555 0100",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(5000)]
    expected = list(map(plain_spans, texts))
    assert {kind for spans in expected for *_, kind in spans} == set(BASE_KINDS)
    assert list(map(pattern_spans, texts)) == expected
    assert (
        pattern_spans("@ " + "9" * 500_000 + ".1.1.1 " + "0" * 5000 + ".1.1.1")[0][2]
        == "ip"
    )


def test_tagger_has_high_precision_and_recall_on_held_out_data(spark, tagger):
    held_out = generate_synthetic_examples(spark, 1000, seed=1).toArrow()
    true_spans = held_out["spans"].to_pylist()
    expected = {
        (i, *span.values()) for i, spans in enumerate(true_spans) for span in spans
    }
    predicted_spans = predict_spans(tagger, held_out["text"].combine_chunks())
    actual = {(i, *span) for i, spans in enumerate(predicted_spans) for span in spans}
    assert len(expected & actual) > 0.9 * max(len(expected), len(actual))
    assert not any(
        predict_spans(tagger, pa.array([prose(seed, 500) for seed in range(100)]))
    )


def test_combines_tagger_and_pattern_spans(spark, tagger):
    text = "😀 ask Dr. Zoé Quillon, who lives at 12 Marlow Street.\nor call +1 (202) 555-0143 today"
    rows = build_edge_case_rows(
        text, prose(1, 30_000).replace("\n", " ") + " or nobody@mail.example"
    )
    result = Rows(find_personal_data(create_documents_df(spark, rows), tagger))
    assert [
        (s["kind"], text[s["start"] : s["end"]]) for s in result.one(doc_id=0)["spans"]
    ] == [
        ("person", "Zoé Quillon"),
        ("address", "12 Marlow Street"),
        ("phone", "+1 (202) 555-0143"),
    ]
    assert [span["end"] for span in result.one(doc_id=1)["spans"]] == [len(rows[1][1])]
    assert len(result.where(spans=[])) == len(rows) - 2
    assert find_personal_data(create_documents_df(spark, []), tagger).isEmpty()


def test_redaction_replaces_only_pii_spans(spark, tagger):
    long_line = prose(1, 30_000).replace("\n", " ")
    expected_by_input = {
        "😀 ask Dr. Zoé Quillon, who lives at 12 Marlow Street.": "😀 ask Dr. #, who lives at #.",
        f"{long_line} or nobody@10.0.0.1 today": f"{long_line} or # today",
    }
    docs_df = create_documents_df(spark, build_edge_case_rows(*expected_by_input))
    redacted_df = redact_personal_data(docs_df, tagger, "#")
    assert redacted_df.schema == docs_df.schema
    assert Rows(redacted_df).pick("doc_id", "text") == sort_nulls_first(
        build_edge_case_rows(*expected_by_input.values())
    )
    assert redact_personal_data(create_documents_df(spark, []), tagger).isEmpty()


def test_returns_only_pattern_spans_without_training_examples(spark):
    untrained_tagger = train_tagger(generate_synthetic_examples(spark, 1).limit(0))
    docs_df = create_documents_df(spark, [(1, "Dr. Ann Lee at 10.0.0.1"), (2, None)])
    result = Rows(find_personal_data(docs_df, untrained_tagger))
    assert result.one(doc_id=1)["spans"] == [{"start": 15, "end": 23, "kind": "ip"}]
