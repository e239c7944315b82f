"""Test benchmark search against a reference dynamic programming edit distance."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from epitide.llm.benchmark_index import BenchmarkIndex, MatchSettings
from epitide.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from epitide.llm.edit_embedding import infix_distance
from tests.llm.corpora import (
    create_documents_df,
    sort_nulls_first,
    build_edge_case_rows,
    prose,
    table,
)
from tests.results import Rows


def normal(text: str) -> str:
    return " ".join(re.findall(r"\w+", text.lower()))


def reference_edit_distance(pattern: str, text: str) -> int:
    code_points = np.array([*map(ord, text)], int)
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.r_[
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        ]
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


def create_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_bit_parallel_edit_distance_matches_reference():
    rng = Random(1)
    for _ in range(500):
        pattern, text = (
            "".join(rng.choices("abc", k=rng.randint(0, n))) for n in (70, 90)
        )
        assert infix_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("rate", [0.05, 0.1])
def test_search_meets_target_recall_at_edit_limit_without_false_positives(rate):
    rng = Random(2)
    settings = MatchSettings(max_edit_rate=rate)
    items = [normal(prose(seed, rng.randint(8, 60))) for seed in range(40)]
    cases = [(doc_id % 40, 1 if doc_id < 400 else 3) for doc_id in range(480)]
    texts = []
    for doc_id, (item_id, edit_multiplier) in enumerate(cases):
        edited_item = apply_random_edits(
            items[item_id], edit_multiplier * settings.edits(len(items[item_id])), rng
        )
        texts.append(
            f"{prose(1000 + doc_id, 20)} {edited_item} {prose(2000 + doc_id, 20)}"
        )
    expected = set()
    for doc_id, (item_id, _) in enumerate(cases):
        distance = reference_edit_distance(items[item_id], normal(texts[doc_id]))
        if distance <= settings.edits(len(items[item_id])):
            expected.add((doc_id, item_id, distance))
    results = BenchmarkIndex(items, settings).search(texts)
    actual = {
        (doc_id, *match)
        for doc_id, matches in enumerate(results)
        for match in matches.items()
    }
    assert actual <= expected and len(actual) >= settings.recall * max(
        len(expected), 400
    )


def test_search_finds_exact_matches_at_any_position():
    cjk_text = "".join(chr(0x4E00 + Random(seed).randrange(3000)) for seed in range(60))
    items = [prose(1, 30), prose(2, 400), cjk_text, "ten chars!!x", "yes", ""]
    index = BenchmarkIndex(items, MatchSettings())
    for item_id, item in enumerate(items[:4]):
        reformatted_item = item.upper().replace(" ", "!!\n")
        texts = [
            item,
            f"glued{item}glued",
            reformatted_item,
            f"{prose(3, 20_000)} {item}",
        ]
        assert index.search(texts) == [{item_id: 0}] * 4
        assert (
            index.search([item[: len(item) // 2], item[len(item) // 2 :], "yes"])
            == [{}] * 3
        )
    assert index.search([f"字{cjk_text[0]}字{cjk_text[2:]}"]) == [{2: 1}]
    assert list(index.search([apply_random_edits(items[1], 60, Random(1))])[0]) == [1]


def test_flags_and_drops_same_rows_with_single_or_multiple_blocks(spark):
    item_a, item_b = prose(50, 30), prose(51, 30)
    items = [
        (1, item_a),
        (1, item_a),
        (2, item_a),
        (None, item_b),
        (4, None),
        (5, ""),
        (6, prose(52)),
    ]
    contaminated_rows = [
        (-1, f"{prose(1)} {item_a} {item_b}"),
        (None, item_b),
        (9000, item_a),
    ]
    docs_df = create_documents_df(spark, build_edge_case_rows() + contaminated_rows)
    items = create_benchmark_df(spark, items)
    expected = [(None, None), (-1, None), (-1, 1), (-1, 2), (9000, 1), (9000, 2)]
    multi_block_df = find_contamination(docs_df, items, block_chars=250).select(
        "row_key.doc_id", "item_id"
    )
    assert Rows(multi_block_df).pick("doc_id", "item_id") == expected
    flagged = Rows(flag_contaminated(docs_df, items))
    assert len(flagged.where(contaminated=False, matches=[])) == len(
        build_edge_case_rows()
    )
    assert (
        sort_nulls_first(
            (r["doc_id"], m["item_id"]) for r in flagged for m in r["matches"]
        )
        == expected
    )
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.schema == docs_df.schema
    assert Rows(clean_df).pick("doc_id", "text") == sort_nulls_first(
        build_edge_case_rows()
    )


def test_handles_empty_inputs(spark):
    docs_df = create_documents_df(spark, [(1, prose(1))])
    benchmark_df = create_benchmark_df(spark, [(1, prose(1))])
    assert flag_contaminated(create_documents_df(spark, []), benchmark_df).isEmpty()
    assert drop_contaminated(docs_df, create_benchmark_df(spark, [])).count() == 1
