"""Tests for tiktoken parity and round trips of SentencePiece models built from rank files."""

from functools import cache
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import recipe
from reelmart.llm.byte_bpe import BpeCodec, BpeModel, with_decoded_bytes, with_token_ids
from reelmart.llm.corpus import resolve_vocabulary_path
from reelmart.llm.piece_cache import PieceCache
from reelmart.llm.queries import bpe_round_trip
from tests.llm.conftest import tiktoken_encoding
from tests.llm.samples import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@cache
def both_encoders(name):
    return BpeCodec(
        BpeModel.from_rank_file(resolve_vocabulary_path(name))
    ), tiktoken_encoding(name)


@pytest.mark.parametrize("name", [recipe.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(database=None, deadline=None, max_examples=300)
@given(st.text() | st.text(" \n\t'sa0=é▁\x1c\x85　"))
def test_token_ids_match_tiktoken(name, text):
    codec, encoding = both_encoders(name)
    assert codec.encode(text).tolist() == encoding.encode_ordinary(text)
    assert codec.decode(codec.encode(text)) == text.encode()


def test_lower_ranks_merge_first_and_in_vocabulary_pre_tokens_are_not_split():
    codec = BpeCodec(
        BpeModel.from_ranks(SINGLE_BYTES | {b"bc": 300, b"ab": 400, b"xyz": 500})
    )
    assert codec.encode("abc").tolist() == [97, 300]
    assert codec.encode("xyz").tolist() == [500]
    assert codec.encode("xyzab").tolist() == [120, 121, 122, 400]
    with pytest.raises(ValueError, match="every byte"):
        BpeModel.from_ranks({b"a": 0})


def test_cache_does_not_exceed_capacity():
    piece_cache = PieceCache(str.encode, capacity=8)
    pieces = [*map(str, range(100)), "long" * 100] * 2
    assert piece_cache.encode_all(pieces) == "".join(pieces).encode()
    assert len(piece_cache) <= 8 and "0" in piece_cache


@pytest.mark.parametrize("packed", [False, True])
def test_encodes_and_decodes_dataframes(spark, bpe_model, expected_ids, packed):
    texts = [*EDGE_CASE_TEXTS, "a" * 70_000, " " * 5000 + "=" * 5000]
    encoded_df = with_token_ids(make_documents(spark, texts), bpe_model, packed)
    for row in collect_sorted_by_id(with_decoded_bytes(encoded_df, bpe_model)):
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert ids == expected_ids(row.text or "") and row.n_tokens == len(ids)
        assert row.decoded == (row.text or "").encode()


def test_invalid_token_ids_decode_to_null(spark, bpe_model):
    ids = [[64, 65], None, [64, None], [-1], [10**6]]
    df = spark.createDataFrame(enumerate(ids), "n int, token_ids array<int>")
    decoded = [
        row.decoded for row in collect_sorted_by_id(with_decoded_bytes(df, bpe_model))
    ]
    assert decoded == [b"ab", None, None, None, None]


def test_corpus_round_trip(spark, corpus, corpus_texts, expected_ids):
    def build_expected_row(doc_id, text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert collect_sorted_by_id(bpe_round_trip(spark, corpus)) == [
        build_expected_row(*doc) for doc in corpus_texts.items()
    ]
