"""From raw documents to training tokens: filter, deduplicate, mask secrets, mix and encode.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns. Every stage accepts an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <target>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import get_spark
from reelmart.llm import recipe
from reelmart.llm.byte_bpe import with_token_ids
from reelmart.llm.corpus import read_table
from reelmart.llm.mixing import mix_documents
from reelmart.llm.quality_rules import drop_low_quality
from reelmart.llm.secret_scan import redact_secrets
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.sources.paths import Folder, child_path
from reelmart.sources.scratch import target_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Keep the row with the smallest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, without dropping any rows."""
    redacted_df = redact_secrets(
        docs, recipe.train_default_secret_forest(spark), path="source"
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Downsample or upsample each source to its target share of words, preserving document IDs."""
    return mix_documents(docs, **recipe.MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Tokenize text into ``token_ids``; ``lossless`` flags whether they decode to the original."""
    text_df = docs.select("doc_id", "lang", "source", "text")
    return with_token_ids(text_df, recipe.load_bpe_model(), round_trip=True).selectExpr(
        "* EXCEPT (text, decoded)", "decoded = binary(coalesce(text, '')) AS lossless"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: Folder, target: Folder | None = None) -> DataFrame:
    """Run all stages on the corpus documents, writing each output to ``<stage>.parquet``.

    Existing data in ``target`` is never overwritten. If ``target`` is omitted, the outputs are
    temporary and are removed when the application exits.
    """
    output_dir = target_folder(spark, target)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            child_path(output_dir, f"{name}.parquet")
        )
        docs = read_table(spark, output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="the folder for the result of each stage")
    options = parser.parse_args()
    run(get_spark(), options.corpus, options.target).groupBy("source").sum(
        "n_tokens"
    ).show()
