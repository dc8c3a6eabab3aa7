"""Tests that token files round-trip the tokenizer's IDs exactly."""

from collections import Counter
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmart.llm import recipe, stream_vbyte
from reelmart.llm.corpus import resolve_vocabulary_path
from reelmart.llm.queries import token_file_index
from reelmart.llm.shard_files import (
    list_files,
    new_file,
    new_folder,
    open_file,
    shard_name,
)
from reelmart.llm.token_files import read_token_files, write_token_files
from reelmart.llm.workers import map_batches
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_prose,
)
from tests.tables import collect_tuples


def tokenized(texts, tokenizer_file=recipe.TOKENIZER_FILE, end_id=recipe.END_ID):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(tokenizer_file)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def test_stream_vbyte_control_and_data_layout():
    control, data = stream_vbyte.encode(np.array([1, 256, 65536, 2**24, 255]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0])


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(values):
    streams = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(*streams, len(values)).tolist() == values


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "end_id"), [(recipe.TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_documents_round_trip_in_id_order(spark, tmp_path, name, end_id):
    rng = Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "\x1f",
        "a",
        "é",
        "'s",
        "7",
        "!",
        "北",
    ]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_prose(50_000, 2),
        "same",
        "same",
        "no id",
    ]
    ids = [*range(-9, len(texts) - 12), 2**62, 2**62, None]
    conflicting_columns = dict.fromkeys(("ids", "place"), F.lit(1))
    docs_df = make_documents(spark, texts[::-1], ids[::-1]).withColumns(
        conflicting_columns
    )
    folder = tmp_path / "my tokens 100%"
    manifest = write_token_files(docs_df, folder, resolve_vocabulary_path(name), end_id)

    expected = tokenized(texts, name, end_id)
    offsets = accumulate(map(len, expected), initial=0)
    rows = collect_tuples(read_token_files(spark, folder).orderBy("start"))
    assert rows == list(zip(ids, offsets, map(len, expected), expected))
    counts = Counter(token for tokens in expected for token in tokens)
    assert manifest["ids_by_rank"] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    shards = list(folder.glob("*.svb"))
    assert (
        len(shards) > 1
        and sum(shard.stat().st_size for shard in shards) < 1.5 * counts.total()
    )


def test_writes_empty_dataset_and_rejects_overwrite(spark, target):
    args = (
        make_documents(spark, []),
        target,
        resolve_vocabulary_path(recipe.TOKENIZER_FILE),
        2,
    )
    assert write_token_files(*args)["tokens"] == 0
    assert read_token_files(spark, target).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_failed_write_task_leaves_no_partial_file(spark, target):
    with new_folder(spark, target) as folder:

        def write_shard(batches):
            with new_file(folder, shard_name(".bin")) as stream:
                stream.write(b"first half")
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("a failure made up for the test")
                stream.write(b", second half")
            yield {"rows": [sum(map(len, batches))]}

        map_batches(spark.range(0, 4, 1, 2), write_shard, "rows bigint").collect()
        assert not target.exists()
    contents = [
        open_file(row.uri).read() for row in list_files(spark, target, "*").collect()
    ]
    assert contents == [b"first half, second half"] * 2


def test_corpus_index_matches_tokenizer_output(spark, corpus, corpus_texts):
    expected = tokenized(corpus_texts.values())
    offsets = accumulate(map(len, expected), initial=0)
    checksums = (crc32(np.array(ids, "<u4").tobytes()) for ids in expected)
    index = zip(corpus_texts, offsets, map(len, expected), checksums)
    assert collect_sorted_by_id(token_file_index(spark, corpus)) == list(index)
