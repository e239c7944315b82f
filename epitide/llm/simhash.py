"""Near-duplicate detection using SimHash and locality-sensitive hashing with no false negatives.

Two fingerprints are connected when their Hamming distance is at most `radius`. Candidate pairs come
from a covering family of bit masks (Pagh 2016): for any `radius` bit positions, one of the masks
clears them all, so every connected pair shares a bucket under some mask.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from epitide.functions.arrays import evaluate_once, index_range
from epitide.llm.components import connected_components
from epitide.llm.corpus import row_key, text_or_empty, split_words
from epitide.sources.scratch import materialize

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
BLOCK_SIZE = 1024


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed long) and `component_id` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and is null only if all its ids
    are null. Null texts and texts without words have fingerprint zero and are grouped as usual.
    """
    members_df = _assign_groups(docs, shingle_words, radius)
    component_ids_df = members_df.groupBy("group").agg(
        F.min("row_key.doc_id").alias("component_id")
    )
    labeled_df = members_df.join(materialize(component_ids_df), "group")
    return labeled_df.select("row_key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    sort_key = struct(col("row_key.doc_id").isNull(), "row_key")
    first_df = (
        _assign_groups(docs, shingle_words, radius)
        .groupBy("group")
        .agg(F.min(sort_key).alias("first"))
    )
    # Precompute a plain join key so that dropDuplicates can reuse the join's partitioning.
    join_key = evaluate_once(row_key(docs).cast("string")).alias("key")
    keys_df = first_df.select(col("first.row_key").cast("string").alias("key")).hint(
        "shuffle_hash"
    )
    matched_df = docs.select(join_key, struct("*").alias("row")).join(
        keys_df, "key", "left_semi"
    )
    return matched_df.dropDuplicates(["key"]).select("row.*")


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `row_key` and `fingerprint`, the strict bitwise majority of its shingle hashes.

    Only ASCII letters are lowercased. Shingles are space-joined words, duplicates included, hashed
    by XXH64 with seed 42. A text with fewer than `shingle_words` words forms a single shingle.
    """
    tokens = col("words")
    num_shingles = greatest(
        size(tokens) - shingle_words + 1, least(size(tokens), lit(1))
    )

    def hash_shingle(start: Column) -> Column:
        shingle = (get(tokens, start + offset) for offset in range(shingle_words))
        return xxhash64(concat_ws(" ", *shingle))

    lowercase_words = split_words(
        translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    )
    words_df = docs.select(
        row_key(docs).alias("row_key"), evaluate_once(lowercase_words).alias("words")
    )
    hashes = evaluate_once(transform(index_range(num_shingles), hash_shingle))
    majority_udf = arrow_udf(_majority_bits, "long")
    hashes_df = words_df.select("row_key", hashes.alias("hashes"))
    return hashes_df.select("row_key", majority_udf("hashes").alias("fingerprint"))


def covering_masks(radius: int) -> list[int]:
    """Return 2^(radius + 1) - 1 masks such that any `radius` positions are all zero in some mask.

    Each position is labelled with a non-zero vector of radius + 1 bits, and the mask of a vector
    keeps the positions whose label has an odd inner product with it. Any `radius` labels span a
    proper subspace, so some vector is orthogonal to them all.
    """
    if not 0 <= radius <= 5:
        raise ValueError("a covering family over 64 bits takes a radius from 0 to 5")
    vectors = range(1, 2 ** (radius + 1))
    labels = [vectors[position % len(vectors)] for position in range(BITS)]
    return [
        sum(
            (label & vector).bit_count() % 2 << position
            for position, label in enumerate(labels)
        )
        for vector in vectors
    ]


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int = RADIUS, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (node, other) spanning the graph of fingerprints at most `radius` bits apart.

    Fingerprints are deduplicated first. Buckets larger than `block_size` are split into blocks, and
    each pair of blocks forms a separate tile, so no task holds an entire skewed bucket. Tiles emit
    spanning trees rather than all matching pairs.
    """
    masks = np.array(covering_masks(radius), np.uint64).view(np.int64).tolist()
    bucket_keys = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    distinct_df = fingerprints_df.select("fingerprint").distinct()
    bucketed_df = distinct_df.select(
        "fingerprint", posexplode(bucket_keys).alias("mask", "bucket")
    )
    collisions_df = (
        bucketed_df.groupBy("mask", "bucket").count().filter(col("count") > 1)
    )

    num_blocks = ceil(col("count") / block_size)
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    tiles_df = (
        bucketed_df.join(materialize(collisions_df), ["mask", "bucket"])
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .groupBy(
            "mask", "bucket", least(block_id, "partner"), greatest(block_id, "partner")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                yield _link_tiles(batch["members"].slice(start, 500), radius)

    return tiles_df.select("members").mapInArrow(
        generate_edges, "node long, other long"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Fingerprint each row and add `group`, the smallest fingerprint in its connected component."""
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    roots_df = connected_components(find_spanning_edges(fingerprints_df, radius)).toDF(
        "fingerprint", "root"
    )
    group = coalesce("root", "fingerprint").alias("group")
    joined_df = fingerprints_df.join(roots_df, "fingerprint", "left")
    return materialize(joined_df.select("row_key", "fingerprint", group))


def _majority_bits(hashes: pa.Array) -> pa.Array:
    hash_bytes = hashes.values.to_numpy().view(np.uint8).reshape(-1, 8)
    offsets = hashes.offsets.to_numpy()
    bit_counts = np.zeros((len(hashes), BITS), np.int64)
    for row, (start, end) in enumerate(
        zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ):
        for pos in range(start, end, 2**15):
            bits = np.unpackbits(
                hash_bytes[pos : min(pos + 2**15, end)].ravel()
            ).reshape(-1, BITS)
            bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )


def _link_tiles(tiles: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Compare all pairs within each tile and link each node to the minimum of its component."""
    values = tiles.flatten().to_numpy()
    sizes = tiles.value_lengths().to_numpy()
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_indices = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(values))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < tile_ends[left]]
        distances = np.bitwise_count(
            (values[left] ^ values[left + offset]).view(np.uint64)
        )
        matches = left[distances <= radius]
        _union_sets(roots, node_indices[matches], node_indices[matches + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, pointing every node at the minimum of its set."""
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
