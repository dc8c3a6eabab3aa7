"""Write and read token ids as compact binary files for training.

Token ids are replaced by their frequency rank in the corpus, so that the most frequent take one
byte, and the ranks are encoded with Stream VByte. A folder holds shards in ascending ``doc_id`` order
and a ``manifest.json`` with the rank-to-id mapping and each shard's starting token offset.

A shard is a sequence of blocks, with all numbers little-endian. Each block contains: the document,
token and data byte counts (uint64 each); for each document, its id (int64), an id validity flag
(one byte) and its token count (uint32); the control bytes; the data bytes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain
from pathlib import Path
from struct import Struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from zstandard import ZstdCompressor, ZstdDecompressor

from reelmart.llm import stream_vbyte
from reelmart.llm.shard_files import (
    list_files,
    new_file,
    new_folder,
    open_file,
    shard_name,
)
from reelmart.llm.word_tokenizer import WordTokenizer
from reelmart.llm.workers import (
    byte_slices,
    map_batches,
    text_bytes,
    with_computed_columns,
)
from reelmart.sources.paths import Folder, child_path, full_uri
from reelmart.sources.scratch import materialize, scratch_scope

MANIFEST = "manifest.json"
SUFFIX = ".svb"

_BLOCK_HEADER = Struct("<QQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


@scratch_scope()
def write_token_files(
    docs: DataFrame, target: Folder, tokenizer_file: Folder, end_id: int
) -> dict:
    """Tokenize each text once, append ``end_id`` and write the shards to the new folder ``target``.

    ``tokenizer_file`` is a local file in the ``tokenizers`` library's format. No special tokens are
    added, and special token strings in the input are treated as ordinary text. A null or empty text
    produces only ``end_id``. Every row is written: duplicate document ids in a deterministic order,
    and null ids last. Ties in token frequency are broken by token id. Returns the manifest.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    id_count = 1 + max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = np.dtype("<u2" if id_count <= 1 << 16 else "<u4")
    encoder_factory = partial(_make_document_encoder, definition, end_id, id_type)
    encoded = with_computed_columns(docs, "ids binary", encoder_factory, text_bytes())
    encoded = materialize(
        encoded.select(F.col("doc_id").cast("long"), "ids"), "token-ids"
    )

    partial_counts = map_batches(
        encoded, partial(_count_ids, id_count, id_type), "id bigint, n bigint"
    )
    token_counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids_by_rank = token_counts.sort_by([("n", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()
    ranks = np.zeros(id_count, "<u4")
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))

    # Salt with the row's position in the scratch table so identical rows can be split across shards.
    salted = encoded.withColumn(
        "place", F.hash("_metadata.file_path", "_metadata.row_index")
    )
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("ids"), F.col("place"))
    sorted_docs = salted.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with new_folder(docs.sparkSession, target) as folder:
        writer = partial(_write_shard, folder, ranks, id_type)
        shards = sorted(
            map_batches(sorted_docs, writer, "name string, tokens bigint").collect()
        )
        *starts, total_tokens = accumulate(
            (shard.tokens for shard in shards), initial=0
        )
        manifest = {
            "end_id": end_id,
            "tokens": total_tokens,
            "shard_starts": {shard.name: start for shard, start in zip(shards, starts)},
            "ids_by_rank": ids_by_rank.tolist(),
        }
        with new_file(folder, MANIFEST) as stream:
            stream.write(json.dumps(manifest).encode())
    return manifest


def read_token_files(
    spark: SparkSession, folder: Folder, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus. ``token_ids`` is an array, or
    little-endian uint32 bytes if ``packed`` is true.
    """
    with open_file(full_uri(spark, child_path(folder, MANIFEST))) as stream:
        manifest = json.load(stream)
    return map_batches(
        list_files(spark, folder, f"*{SUFFIX}"),
        partial(_read_shards, manifest, packed),
        "doc_id bigint, start bigint, n_tokens bigint, "
        f"token_ids {'binary' if packed else 'array<int>'}",
    )


@lru_cache(maxsize=1)
def _make_document_encoder(
    definition: str, end_id: int, id_type: np.dtype
) -> Callable[[bytes], tuple]:
    """Build an encoder from text to token ids, compressed for the scratch table and the shuffle."""
    tokenizer = WordTokenizer(definition, id_type)
    end_id_bytes = np.array([end_id], id_type).tobytes()
    compressor = ZstdCompressor(level=1)

    def encode(text: bytes) -> tuple[bytes]:
        return (
            compressor.compress(
                tokenizer.encode(text.decode(errors="replace")) + end_id_bytes
            ),
        )

    return encode


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield scratch table rows as size-bounded blocks of (document metadata, concatenated ids)."""
    decompressor = ZstdDecompressor()
    for batch in batches:
        for row_slice in byte_slices(batch["ids"]):
            ids = list(
                map(decompressor.decompress, batch["ids"][row_slice].to_pylist())
            )
            documents = np.empty(len(ids), _DOCUMENT_DTYPE)
            documents["doc_id"] = batch["doc_id"][row_slice].fill_null(0)
            documents["has_id"] = batch["doc_id"][row_slice].is_valid()
            documents["n_tokens"] = [len(packed) // id_type.itemsize for packed in ids]
            yield documents, np.frombuffer(b"".join(ids), id_type)


def _count_ids(
    id_count: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    counts = np.zeros(id_count, np.int64)
    for _, ids in _iter_blocks(batches, id_type):
        counts += np.bincount(ids, minlength=id_count)
    yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}


def _write_shard(
    folder: str, ranks: np.ndarray, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    blocks = _iter_blocks(batches, id_type)
    if (first_block := next(blocks, None)) is None:
        return
    name, n_tokens = shard_name(SUFFIX), 0
    with new_file(folder, name) as stream:
        for documents, ids in chain([first_block], blocks):
            control, data = stream_vbyte.encode(ranks.take(ids))
            header = _BLOCK_HEADER.pack(len(documents), len(ids), len(data))
            stream.write(header + documents.tobytes() + control + data)
            n_tokens += len(ids)
    yield {"name": [name], "tokens": [n_tokens]}


def _read_shards(
    manifest: dict, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    ids_by_rank = np.array(manifest["ids_by_rank"], "<i4")
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
        offset = manifest["shard_starts"][uri.rpartition("/")[2]]
        with open_file(uri) as stream:
            while header := stream.read(_BLOCK_HEADER.size):
                n_documents, n_tokens, data_size = _BLOCK_HEADER.unpack(header)
                documents = np.frombuffer(
                    stream.read(n_documents * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
                )
                control = stream.read(stream_vbyte.control_size(n_tokens))
                ranks = stream_vbyte.decode(control, stream.read(data_size), n_tokens)
                lengths = documents["n_tokens"].astype(np.int64)
                end_offsets = np.cumsum(lengths)
                ids = np.split(ids_by_rank.take(ranks), end_offsets[:-1])
                yield {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": offset + end_offsets - lengths,
                    "n_tokens": lengths,
                    "token_ids": (
                        [doc_tokens.tobytes() for doc_tokens in ids] if packed else ids
                    ),
                }
                offset += n_tokens
