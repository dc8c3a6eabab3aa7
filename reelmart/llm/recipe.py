"""Settings and models shared by the corpus queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelmart.llm.byte_bpe import BpeModel
from reelmart.llm.corpus import resolve_vocabulary_path
from reelmart.llm.secret_examples import generate_synthetic_findings
from reelmart.llm.secret_scan import SecretForest, train_forest
from reelmart.sources.paths import Folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2

# Source weights cycle through 3, 1 and 2. The total budget is 150% of the corpus word count, and
# no source is used more than twice.
MIX_CONFIG = {"weights": (3, 1, 2), "total": 1.5, "max_copies": 2}


def load_bpe_model(tokenizers: Folder | None = None) -> BpeModel:
    """Load the standard BPE model from the ``tokenizers`` folder, defaulting to TOKENIZER_DIR."""
    return BpeModel.from_rank_file(resolve_vocabulary_path(RANK_FILE, tokenizers))


def train_default_secret_forest(spark: SparkSession) -> SecretForest:
    """Train the secret detection forest on the synthetic findings."""
    return train_forest(generate_synthetic_findings(spark))
