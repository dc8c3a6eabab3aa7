"""Sample corpora and test helpers."""

from random import Random

from pyspark import TaskContext

# Synthetic test data; the control characters and unusual whitespace are intentional.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "İstanbul ẞ Σίσυφος 北京 🎬🍿 é",
    "no break line\x85next\x1cfile\x00nul",
    "a b c a b c a b c\na b c\na b c\n\n \n",
    "it's <|endoftext|> they'll  say \n\n  so:\t12345 ",
]

_COMMON_WORDS = "the of and to a in is that it was for on with as be by".split()
_SYLLABLES = "ba ko ri me sul ten da vor li pa nu ge".split()


def generate_prose(num_words, seed, stopwords=_COMMON_WORDS):
    """Generate synthetic sentences in which about a third of the words are stopwords."""
    rng = Random(seed)

    def sample_word():
        if rng.random() < 0.35:
            return rng.choices(
                stopwords, [1 / rank for rank in range(1, len(stopwords) + 1)]
            )[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    sentences = (
        " ".join(sample_word() for _ in range(min(10, num_words - start))).capitalize()
        + rng.choice(" \n")
        for start in range(0, num_words, 10)
    )
    return "".join(sentence[:-1] + "." + sentence[-1] for sentence in sentences).strip()


def make_documents(spark, texts, ids=None):
    """Create a documents DataFrame from ``texts``, with sequential IDs from 0 by default."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def fail_first_attempt(df):
    """Pass ``df`` through unchanged, but fail each task's first attempt after two batches."""

    def inject_failure(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


def collect_sorted_by_id(df):
    """Collect rows sorted by ID (the first column), with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
