"""Tests for the corpus query CLI."""

import pyarrow.parquet as pq
import pytest

from reelmart.llm.__main__ import main
from reelmart.llm.queries import QUERIES


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(query.__name__.replace("_", "-") in help_words for query in QUERIES)


@pytest.mark.usefixtures("spark")
def test_writes_result_and_refuses_to_overwrite(corpus, corpus_texts, target):
    command = f"document-fingerprints --source {corpus} --parquet {target}".split()
    main(command)
    output = pq.read_table(target / "document_fingerprints.parquet")
    assert sorted(output["doc_id"].to_pylist()) == list(corpus_texts)
    with pytest.raises(SystemExit, match="already exists"):
        main(command)
