"""Tests for the BPE automaton and token store against the tokenizers library and naive BPE."""

import json
import math
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epitide.errors import InputNotFound, OutputExists
from epitide.llm import bpe
from epitide.llm.batches import flatten
from epitide.llm.elias_fano import EliasFanoSequence, encode_sorted
from epitide.llm.encoders import LibraryEncoder, tokenizer_file
from epitide.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from epitide.llm.token_automaton import NO_TOKEN, Merge, compile_merges
from epitide.llm.token_store import ShardReader, read_token_store, write_token_store
from tests.llm.corpora import (
    create_documents_df,
    sort_nulls_first,
    build_edge_case_rows,
    prose,
)
from tests.results import Rows

TEXT_FRAGMENTS = [*" \n\t\r.,'aZé😀7٣  \u0085\x1ć՘Σ", "'s", "'ll", "  ", "the", " of"]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "\n\n",
    "漢字",
    "!!!",
    "09",
    "ß",
    "Ÿ",
    "ÿ",
    "É",
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def generate_edge_case_texts() -> list[str]:
    rng = Random(1)
    code_points = [*range(0xD800), *range(0xE000, 0x32000)]
    unicode_texts = [
        "a".join(map(chr, rng.sample(code_points, 40))) for _ in range(300)
    ]
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(4000)
    ] + unicode_texts


@pytest.fixture(scope="module")
def codec():
    return bpe.AutomatonCodec(tokenizer_file(BYTE_TOKENIZER))


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_naive_bpe_on_random_merges(seed):
    rng = Random(seed)
    vocab = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(
            range(len(vocab)), [1 / len(x) ** 2 for x in vocab], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append(Merge(left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])

    def apply_merges(word: bytes) -> list[int]:
        text = "".join(chr(byte - ord("a")) for byte in word)
        for left, right, token in merges:
            text = text.replace(chr(left) + chr(right), chr(token))
        return list(map(ord, text))

    automaton = compile_merges(vocab, merges)
    words = [
        bytes(word) for length in range(1, 10) for word in product(b"ab", repeat=length)
    ]
    data, offsets = flatten(pa.array(words))
    tokens = automaton.encode(data, offsets[:-1], offsets[1:])
    assert tokens[tokens != NO_TOKEN].tolist() == [
        t for word in words for t in apply_merges(word)
    ]
    reachable_tokens = [
        token for token, piece in enumerate(vocab) if apply_merges(piece) == [token]
    ]
    for pair in product(reachable_tokens, repeat=2):
        assert automaton.has_arc(*pair) == (
            apply_merges(vocab[pair[0]] + vocab[pair[1]]) == [*pair]
        )


def test_rejects_out_of_order_merges_and_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="out of order"):
        compile_merges([b"a", b"aa", b"aaa"], [Merge(1, 0, 2), Merge(0, 0, 1)])
    with pytest.raises(ValueError, match="byte-level"):
        bpe.AutomatonCodec(tokenizer_file(WORD_TOKENIZER))


def test_encoders_match_reference_tokenizer_on_edge_cases(codec, tmp_path):
    config = json.loads(tokenizer_file(BYTE_TOKENIZER).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "uncuttable.json").write_text(json.dumps(config))
    files = tokenizer_file(WORD_TOKENIZER), tmp_path / "uncuttable.json"
    texts = generate_edge_case_texts()
    for encoder in (codec, *map(LibraryEncoder, files)):
        tokenizer = Tokenizer.from_str(encoder.definition)
        actual = [
            *encoder.encode(pa.array(texts[:99])),
            *encoder.encode(pa.array(texts)[99:]),
        ]
        assert [ids.as_py() for ids in actual] == [
            packed(encode_text(tokenizer, t)) for t in texts
        ]


def test_decode_matches_reference_tokenizer_on_random_ids(codec):
    rng = Random(2)
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    candidate_ids = [*range(300), 50_256, 60_000, *rng.sample(range(50_000), 100)]
    sequences = [rng.choices(candidate_ids, k=rng.randint(0, 9)) for _ in range(2000)]
    actual = codec.decode(pa.array(map(packed, sequences), pa.binary())).to_pylist()
    assert actual == tokenizer.decode_batch(sequences, skip_special_tokens=False)


def test_document_encode_decode_round_trip(spark, codec):
    rows = build_edge_case_rows("a\n\n<|endoftext|> b")
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    docs_df = create_documents_df(spark, rows)
    actual = Rows(
        bpe.round_trip(docs_df, codec).withColumn("ids", bpe.unpack_ids("ids"))
    )
    expected = sort_nulls_first(
        (doc_id, text or "", encode_text(tokenizer, text)) for doc_id, text in rows
    )
    assert actual.pick("doc_id", "text", "ids") == expected
    decoded = Rows(bpe.decode_documents(bpe.encode_documents(docs_df, codec), codec))
    assert decoded.pick("doc_id", "text") == actual.pick("doc_id", "text")
    assert bpe.round_trip(create_documents_df(spark, []), codec).isEmpty()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)))
def test_elias_fano_round_trip(values):
    assert list(EliasFanoSequence(encode_sorted(sorted(values)))) == sorted(values)


def test_elias_fano_size_is_near_entropy_bound():
    values = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 20_000))
    encoded = encode_sorted(values)
    assert 8 * len(encoded) / len(values) < math.log2(values[-1] / len(values)) + 2.2
    for start, end in ((0, 1), (255, 257), (256, 512), (777, 20_000), (20_000, 20_000)):
        assert (
            EliasFanoSequence(encoded).between(start, end).tolist()
            == values[start:end].tolist()
        )
    with pytest.raises(ValueError, match="decrease"):
        encode_sorted([2, 1])


def test_token_store_is_contiguous_and_sorted_by_doc_id(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        *build_edge_case_rows(*map(prose, range(60))),
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]
    store_dir = str(tmp_path / "a store")
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    encoder = LibraryEncoder(tokenizer_file(WORD_TOKENIZER))
    write_token_store(
        create_documents_df(spark, rows),
        store_dir,
        encoder,
        end_id=2,
        shard_tokens=1000,
    )
    assert len(list((tmp_path / "a store/shards").iterdir())) > 8

    actual = Rows(read_token_store(spark, store_dir))
    expected = (
        (doc_id, packed([*encode_text(tokenizer, text), 2])) for doc_id, text in rows
    )
    assert actual.pick("doc_id", "ids") == sort_nulls_first(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert actual.curve("doc_id", by="start") == [*non_null_ids, None, None]
    lengths = [len(ids) // 4 for ids in actual.curve("ids", by="start")]
    assert actual.pick("start") == [0, *np.cumsum(lengths[:-1])]
    subset = Rows(read_token_store(spark, store_dir, id_range=(17, 29)))
    assert subset.pick("doc_id") == list(range(17, 30)) and all(
        row in actual for row in subset
    )
    with pytest.raises(OutputExists):
        write_token_store(
            create_documents_df(spark, rows), store_dir, encoder, end_id=2
        )


def test_token_store_handles_large_ids_empty_input_and_invalid_stores(spark, tmp_path):
    encoder = LibraryEncoder(tokenizer_file(WORD_TOKENIZER))
    boundary_rows = [(-(2**63), ""), (2**63 - 1, None)]
    for name, rows in {"wide": boundary_rows, "empty": []}.items():
        write_token_store(
            create_documents_df(spark, rows),
            str(tmp_path / name),
            encoder,
            end_id=70_000,
        )
        actual = Rows(read_token_store(spark, str(tmp_path / name))).pick(
            "doc_id", "ids"
        )
        assert actual == [(doc_id, packed([70_000])) for doc_id, _ in rows]
    with pytest.raises(InputNotFound):
        read_token_store(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(b"cut short"))
