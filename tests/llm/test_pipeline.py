"""End-to-end tests that each pipeline stage's output feeds the next stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from reelmart.llm.secret_scan import MASK
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Fake credential, for testing only.
SECRET = "5d1e0c7b9a3f4e6d8c2b1a0f9e8d7c6b5a493827"


def write_corpus(folder, texts):
    sources = ["a", "b", None]
    rows = [
        dict(
            doc_id=n,
            text=text,
            lang="en",
            source=sources[n % 3],
            n_chars=len(text or ""),
        )
        for n, text in enumerate(texts)
    ]
    folder.mkdir()
    pq.write_table(
        pa.Table.from_pylist(rows + rows[:2], DOCUMENTS), folder / "documents.parquet"
    )
    return folder


def test_pipeline_cleans_mixes_and_tokenizes_documents(
    spark, source, target, expected_ids
):
    clean_texts = [
        generate_prose(3000, 0),
        *(generate_prose(100, n) for n in range(1, 59)),
    ]
    clean_texts.append(f'{generate_prose(100, 59)} token = "{SECRET}"')
    duplicates = [clean_texts[0] + " Fin.", clean_texts[1]]
    write_corpus(
        source, [*clean_texts, *duplicates, clean_texts[2].upper(), *EDGE_CASE_TEXTS]
    )
    tokenized = corpus_pipeline.run(spark, source, target).collect()

    tables = [
        pq.read_table(target / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.schema.types == DOCUMENTS.types for table in tables)
    filtered, deduplicated, redacted, mixed = (
        table.sort_by("doc_id").to_pylist() for table in tables
    )
    assert [row["doc_id"] for row in filtered] == [0, 0, 1, *range(1, 62)]
    assert [row["text"] for row in deduplicated] == clean_texts
    assert [row["text"] for row in redacted] == [
        text.replace(SECRET, MASK) for text in clean_texts
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in redacted)

    word_counts = Counter()
    for row in mixed:
        assert row in redacted
        word_counts[row["source"]] += len(row["text"].split())
    assert abs(word_counts.total() - 1.5 * len(" ".join(clean_texts).split())) < 1600
    assert word_counts["a"] > word_counts[None] > word_counts["b"]
    encoded = sorted((row.doc_id, row.token_ids, row.lossless) for row in tokenized)
    assert encoded == [
        (row["doc_id"], expected_ids(row["text"]), True) for row in mixed
    ]


def test_empty_corpus_returns_no_rows(spark, source):
    assert corpus_pipeline.run(spark, write_corpus(source, [])).collect() == []
