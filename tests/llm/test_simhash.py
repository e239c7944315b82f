"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
from functools import reduce
from itertools import combinations
from operator import xor
from random import Random

import pytest
from xxhash import xxh64_intdigest

from epitide.llm.components import connected_components
from epitide.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpora import (
    create_documents_df,
    sort_nulls_first,
    build_edge_case_rows,
    prose,
)
from tests.results import Rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(b"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in bits))


def reference_component_roots(
    fingerprints: list[int], radius: int = 3
) -> dict[int, int]:
    roots = {value: value for value in fingerprints}
    for left, right in combinations(roots, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and roots[left] != roots[
            right
        ]:
            low, high = sorted((roots[left], roots[right]))
            roots.update({value: low for value in roots if roots[value] == high})
    return roots


def generate_text_variants(seed: int, count: int) -> list[str]:
    """Return variants of a base text with progressively more words replaced."""
    words = prose(seed, 600).split()
    return [
        " ".join([*(f"new{n}" for n in range(3 * k)), *words[3 * k :]])
        for k in range(count)
    ]


@pytest.mark.parametrize("radius", range(4))
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = covering_masks(radius)
    assert min(mask.bit_count() for mask in masks) >= 32
    for bits in combinations(range(64), radius):
        diff_bits = sum(1 << bit for bit in bits)
        assert any(mask & diff_bits == 0 for mask in masks)


def test_groups_match_brute_force_comparison(spark):
    rows = build_edge_case_rows(
        *generate_text_variants(1, 25),
        *generate_text_variants(2, 5),
        "ONE",
        "one two three four",
        "É",
        "é",
    )
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_component_roots(fingerprints)
    min_doc_ids = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        min_doc_ids.setdefault(roots[value], doc_id)
    assert len(min_doc_ids) < len(roots) - 5
    expected = (
        (row[0], value, min_doc_ids[roots[value]])
        for row, value in zip(rows, fingerprints)
    )
    actual = Rows(near_duplicate_groups(create_documents_df(spark, rows)))
    assert actual.pick("doc_id", "fingerprint", "component_id") == sort_nulls_first(
        expected
    )


@pytest.mark.parametrize("block_size", [4, 1024])
def test_skewed_buckets_preserve_connectivity(spark, block_size):
    rng = Random(4)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [1 << bit for bit in range(0, 64, 3)]
    bit_flips = (rng.sample(variable_bits, rng.randint(2, 8)) for _ in range(600))
    fingerprints = [
        to_signed_int64(reduce(xor, bits, base_fingerprint)) for bits in bit_flips
    ]
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    actual = Rows(connected_components(find_spanning_edges(df, 3, block_size))).pick(
        "node", "root"
    )
    assert actual == sorted(
        pair
        for pair in reference_component_roots(fingerprints).items()
        if pair[0] != pair[1]
    )


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7, 7),
    ]
    actual = Rows(
        connected_components(spark.createDataFrame(edges, "node long, other long"))
    )
    assert actual.where(root=0).pick("node") == list(range(1, 200))
    assert actual.where(root=1000).pick("node") == [*range(1001, 3000), 5000]


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(spark, capsys):
    rows = [
        (3, prose(1)),
        (2, prose(1)),
        (None, prose(1)),
        (None, prose(2)),
        (None, prose(2)),
    ]
    rows += [(4, prose(3)), (4, prose(3)), (4, prose(4)), (6, ""), (5, None)]
    docs_df = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Rows(deduped_df).pick("doc_id", "text") == sort_nulls_first(
        rows[i] for i in (1, 3, 5, 7, 9)
    )
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
    drop_near_duplicates(docs_df).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*\b(?:row|valueSet)#", plan)) == 1
