"""Shared model, vocabulary and corpus fixtures."""

from base64 import b64decode

import pyarrow.parquet as pq
import pytest
import tiktoken

from reelmart.llm import recipe
from reelmart.llm.byte_bpe import SPLIT_PATTERN
from reelmart.llm.corpus import resolve_vocabulary_path


def tiktoken_encoding(name):
    lines = map(bytes.split, resolve_vocabulary_path(name).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def forest(spark):
    return recipe.train_default_secret_forest(spark)


@pytest.fixture(scope="session")
def bpe_model():
    return recipe.load_bpe_model()


@pytest.fixture(scope="session")
def expected_ids():
    return tiktoken_encoding(recipe.RANK_FILE).encode_ordinary


@pytest.fixture(scope="session")
def corpus(data):
    return data / "sf0.01"


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    """Return a mapping of document ID to text for the sample corpus, sorted by ID."""
    table = pq.read_table(corpus / "documents.parquet").to_pydict()
    return dict(sorted(zip(table["doc_id"], table["text"])))
