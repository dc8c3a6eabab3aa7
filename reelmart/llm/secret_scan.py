"""Secret detection and redaction using only built-in Spark functions.

A permissive regex extracts candidates: private key bodies, passwords in URLs, long tokens, and
values that follow ``:``, ``=``, ``=>`` or a CLI flag or appear between tags. A random forest trained
on labelled findings then filters out false positives based on a candidate's length, character
transitions, dictionary word ratio, document path and surrounding context. The trained trees are
compiled to a single SQL expression, so a scan is a projection with no Python UDFs or shuffles.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.columns import bind_once, array_indices, unique_column_names
from reelmart.llm.corpus import text_or_empty

MASK = "[SECRET]"
MAX_EXAMPLES = 50_000
CONTEXT_CHARS = 48

_PROVIDER_PREFIX = r"(?:A[KS]IA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[-_]|hf_|npm_|SG\.|eyJ)"
_SECRET_KEYWORD = (
    r"(?:secret|token|passw(?:or)?d|pwd|pass|key|credentials?|auth|bearer|basic)"
)
# A single dash after a secret keyword and an assignment operator starts the value, not a CLI flag.
_CLI_FLAG = (
    rf"""-(?<![\w-]-)(?:-|(?<!(?i:{_SECRET_KEYWORD})["']? ?[:=] ?-))"""
    r"[A-Za-z](?:[a-z0-9_.-]*+|[A-Za-z_.-]*+)[ \t]++"
)
# A value must not consume a nested named secret, URL or provider token, as those are scored separately.
_NESTED_SECRET = (
    rf"""(?:(?i:{_SECRET_KEYWORD})(?:["']?[:=]|[^\w\s]{{1,8}}[\w+/-]{{16}})"""
    rf"|://|[^\s\w+/<-]{_PROVIDER_PREFIX}[\w-]{{12}})"
)
_QUOTED_CHAR = r"""[^\s"']"""
_TAGGED_CHAR = r"[^\s<>]"
_BARE_CHAR = r"""[^\s"'`,;&:<>]"""
_QUOTED_VALUE = rf"""{_QUOTED_CHAR}{{6,}}+(?=["'])"""
_TAGGED_VALUE = rf"{_TAGGED_CHAR}{{6,}}+(?=\s*+</)"
# An ampersand is part of the value unless it starts the next query string parameter.
_AMPERSAND = rf"(?=&)(?!&?{_BARE_CHAR}*?{_NESTED_SECRET})&(?!(?:amp;)?[\w.%\[\]-]++=)"
_BARE_VALUE = rf"(?![/=])(?:{_BARE_CHAR}|{_AMPERSAND}){{6,}}+"
# The prefix of a value: an assignment operator or CLI flag with any whitespace, or an opening tag.
_ASSIGNMENT_PREFIX = (
    rf"""(?:(?<=[:=])[ \t]++|(?<==>)[ \t]*+|{_CLI_FLAG})["']?+"""
    rf"""|(?<=[\w"']>)\s*+(?={_TAGGED_VALUE})"""
)
_ASSIGNED_VALUE_PATTERNS = (
    rf"""(?<=["'])(?!{_QUOTED_CHAR}*?{_NESTED_SECRET}){_QUOTED_VALUE}""",
    rf"""(?<!["'])(?!{_TAGGED_CHAR}*?{_NESTED_SECRET}){_TAGGED_VALUE}""",
    rf"""(?<!["'])(?!{_CLI_FLAG}|{_BARE_CHAR}*?{_NESTED_SECRET}){_BARE_VALUE}""",
)

_CANDIDATE_PATTERNS = (
    r"(?<=PRIVATE KEY-----)[A-Za-z0-9+/=\s]{32,}+",  # a private key body
    r"""(?<=:)[^\s:@/"']{4,}+(?=@[A-Za-z0-9])""",  # a password in a URL
    rf"""(?<=[:=] ?["']){_QUOTED_VALUE}""",  # a quoted value
    # A lookbehind cannot match unbounded whitespace, so the prefix is the only capture group.
    rf"({_ASSIGNMENT_PREFIX})(?:{'|'.join(_ASSIGNED_VALUE_PATTERNS)})",
    rf"(?<=[:=] ?){_BARE_VALUE}",  # an unquoted value
    # A long token that is not a plain word, with up to two more segments as in a JWT.
    r"(?<![\w+/-])(?![A-Z]?[a-z]++(?![\w+/-]))"
    r"[\w+/-]{16,}+(?:\.[\w-]{6,}+){0,2}+(?:=++(?![\w\x22']))?",
)
# Each alternative scans a run of characters at most a few times, so matching takes linear time.
# None can start mid-word, so that is checked first.
CANDIDATE_PATTERN = f"(?<![a-z])(?:{'|'.join(_CANDIDATE_PATTERNS)})"

_DICTIONARY = """
    about access account admin api application array auth base before build cache change class
    client code com config content create data date default demo dev doc dummy enter env error event
    example fake false field file foo form get handler here home host html http image index info ing
    input insert item java json key lib line list load local log main manager ment message method
    model module name new node none null number object option org page param pass path placeholder
    private process project public read redacted replace request response sample secret server
    service session set source src static string system test text the this time tion todo token true
    type update user util value variable version view word your 0000 1234 5678 abcd xxxx
""".split()
_PROVIDER_TOKEN_PATTERN = f"^{_PROVIDER_PREFIX}"
_ASSIGNMENT_PATTERN = rf"""(([:=]|=>) ?|{_CLI_FLAG})["']?$|<\w[^<>]*>\s*$"""
_SECRET_NAME = rf"{_SECRET_KEYWORD}\W{{0,8}}$"
_ID_NAME = r"(id|commit|sha\d*|md5|hash|checksum|digest|etag|version|public.key|mailto)\W{0,8}$"
_SAMPLE_WORD = r"example|sample|dummy|fake|placeholder|e\.g\."
_SAMPLE_PATH = r"(^|[^a-z])(tests?|spec|examples?|samples?|docs?|fixtures?|mocks?|readme)($|[^a-z])"
_SETTINGS_PATH = (
    r"config|settings|secrets?|credentials|\.(env|ini|ya?ml|toml|properties|pem)$"
)

_OFFSET_BLOCK_SIZE = 128
_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class SecretForest:
    """Decision trees as SQL over the feature array ``x``; each returns 1 for a secret, otherwise 0."""

    trees: Sequence[str]

    def scores(self, features_col: str) -> Column:
        """Return the fraction of trees that predict a secret for each feature array in the column."""
        votes = f"aggregate(array({', '.join(self.trees)}), 0, (votes, vote) -> votes + vote)"
        return F.expr(f"transform({features_col}, x -> {votes} / {len(self.trees)})")


def candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build the feature array from a non-empty candidate, its context and its document path."""
    length = F.length(value)

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    dictionary_pattern = "|".join(sorted(_DICTIONARY, key=len, reverse=True))
    features = (
        length,
        # Character transitions: class changes, letter/digit changes, case changes and repeats.
        match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        match_ratio("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_ratio("[a-z](?=[A-Z])"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[g-zG-Z]"),
        match_ratio(r"[./(){}\[\]<>]"),
        1 - F.length(F.regexp_replace(F.lower(value), dictionary_pattern, "")) / length,
        value.rlike(_PROVIDER_TOKEN_PATTERN),
        path.rlike(f"(?i){_SAMPLE_PATH}"),
        path.rlike(f"(?i){_SETTINGS_PATH}"),
        before.rlike(f"(?i){_SECRET_NAME}"),
        before.rlike(f"(?i){_ID_NAME}"),
        before.rlike(_ASSIGNMENT_PATTERN),
        before.rlike(r"://[^\s/]*:$") & after.startswith("@"),
        F.concat(before, after).rlike(f"(?i){_SAMPLE_WORD}"),
    )
    return F.array(*(feature.cast("double") for feature in features))


def train_forest(
    findings: DataFrame,
    num_trees: int = 25,
    max_depth: int = 10,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on a sample of at most ``max_examples`` labelled findings.

    ``findings`` has the columns of ``find_candidates`` and a ``label``: 1 for a real secret and 0
    for a false positive. Rows without a value or a valid label are ignored; other nulls are treated
    as empty strings.
    """
    text_cols = ("value", "before", "after", "path")
    label = F.col("label").try_cast("int").alias("label")
    examples = findings.select(
        *(text_or_empty(name).alias(name) for name in text_cols), label
    )
    valid_examples = examples.filter("value != '' AND label IN (0, 1)")
    sample = valid_examples.orderBy(F.xxhash64(*text_cols), *examples.columns).limit(
        max_examples
    )
    features = array_to_vector(candidate_features(*map(F.col, text_cols)))
    training_df = sample.select(features.alias("features"), "label").persist()
    try:
        if not training_df.count():
            raise ValueError("there are no labelled findings to learn from")
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.4",
            seed=seed,
        )
        tree_dumps = [
            tree.toDebugString.splitlines()[1:]
            for tree in classifier.fit(training_df).trees
        ]
    finally:
        training_df.unpersist()
    return SecretForest(
        tuple(_tree_to_sql(map(str.strip, lines)) for lines in tree_dumps)
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in MLlib's ``toDebugString`` output to a SQL expression."""
    line = next(lines)
    if split := _TREE_SPLIT_PATTERN.fullmatch(line):
        left_sql = _tree_to_sql(lines)
        next(lines)
        return f"if(x[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"
    return str(int(float(line.removeprefix("Predict:"))))


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return one row per candidate for labelling: ``doc_id``, value, before, after and path."""
    return docs.select(
        "doc_id",
        F.inline(_split_on_candidates(text_or_empty())["candidates"]),
        _path_or_empty(path).alias("path"),
    )


def with_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = MASK,
) -> DataFrame:
    """Add the ``n_candidates``, ``secrets`` and ``redacted_text`` columns.

    ``path`` names the column holding a document's path or URL; a null path is treated as empty. A
    secret is a candidate whose ``score`` is at least ``threshold``. Each is reported with its
    zero-based ``start`` and its ``length`` in code points, never its value. The redacted text
    replaces each secret with ``mask`` and is otherwise unchanged. A null text has no candidates and
    stays null.
    """

    def build_columns(
        candidates: Column, gaps: Column, scores: Column
    ) -> dict[str, Column]:
        secret_indices = F.filter(
            array_indices(scores), lambda index: scores[index] >= threshold
        )
        return {
            "n_candidates": F.size(scores).cast("long"),
            "secrets": _candidate_spans(candidates, gaps, scores, secret_indices),
            "redacted_text": _mask_text(candidates, gaps, scores, threshold, mask),
        }

    return _score_candidates(docs, forest, path, build_columns)


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = MASK,
) -> DataFrame:
    """Mask the secrets in ``text``, keeping all rows and columns. A null text stays null."""
    return _score_candidates(
        docs,
        forest,
        path,
        lambda *scan_cols: {"text": _mask_text(*scan_cols, threshold, mask)},
    )


def _score_candidates(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None,
    build_columns: Callable[[Column, Column, Column], dict[str, Column]],
) -> DataFrame:
    """Score the candidates and add the columns from ``build_columns(candidates, gaps, scores)``."""
    segments_col, features_col, scores_col = unique_column_names(
        docs, "pieces", "features", "scores"
    )
    candidates = F.col(segments_col)["candidates"]
    gaps = F.col(segments_col)["gaps"]

    def extract_features(candidate: Column) -> Column:
        return candidate_features(
            candidate["value"],
            candidate["before"],
            candidate["after"],
            _path_or_empty(path),
        )

    return (
        docs.withColumn(segments_col, _split_on_candidates(text_or_empty()))
        .withColumn(features_col, F.transform(candidates, extract_features))
        .withColumn(scores_col, forest.scores(features_col))
        .withColumns(build_columns(candidates, gaps, F.col(scores_col)))
        .drop(segments_col, features_col, scores_col)
    )


def _mask_text(
    candidates: Column, gaps: Column, scores: Column, threshold: float, mask: str
) -> Column:
    def mask_and_append_gap(candidate: Column, index: Column) -> Column:
        replacement = F.when(scores[index] >= threshold, mask).otherwise(
            candidate["value"]
        )
        return F.concat(replacement, gaps[index + 1])

    masked = F.concat(
        gaps[0], F.array_join(F.transform(candidates, mask_and_append_gap), "")
    )
    return F.when(F.isnotnull("text"), masked)


def _path_or_empty(column: str | None) -> Column:
    return F.lit("") if column is None else text_or_empty(column)


def _split_on_candidates(text: Column) -> Column:
    """Split a text into ``candidates``, each with its context, and the ``gaps`` between them."""

    def build_segments(values: Column, gaps: Column) -> Column:
        def build_candidate(value: Column, index: Column) -> Column:
            # A long key name is itself a candidate, so include the previous candidate in the context.
            preceding = F.concat_ws("", F.get(values, index - 1), gaps[index])
            # Collapse alignment whitespace so the key name stays within the context window.
            preceding = F.regexp_replace(preceding, r"[ \t]{2,}+|\t", " ")
            return F.struct(
                value.alias("value"),
                F.right(preceding, F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        return F.struct(
            F.transform(values, build_candidate).alias("candidates"), gaps.alias("gaps")
        )

    def split_on_matches(matches: Column) -> Column:
        def strip_prefix(match: Column, prefix: Column) -> Column:
            return F.substr(match, F.length(prefix) + 1)

        def move_prefixes_to_gaps(prefixes: Column) -> Column:
            raw_gaps = F.when(has_matches, F.split(text, CANDIDATE_PATTERN)).otherwise(
                F.array(text)
            )
            full_gaps = F.zip_with(
                raw_gaps, prefixes, lambda gap, prefix: F.concat_ws("", gap, prefix)
            )
            return bind_once(
                F.zip_with(matches, prefixes, strip_prefix),
                lambda values: bind_once(
                    full_gaps, lambda gaps: build_segments(values, gaps)
                ),
            )

        has_matches = F.size(matches) > 0
        prefixes = F.when(
            has_matches, F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 1)
        ).otherwise(matches)
        return bind_once(prefixes, move_prefixes_to_gaps)

    return bind_once(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), split_on_matches
    )


def _candidate_spans(
    candidates: Column, gaps: Column, scores: Column, indices: Column
) -> Column:
    """Return the start offset, length and score of the candidates at ``indices``.

    A start offset is the sum of all preceding lengths. Prefix sums are precomputed per block to
    avoid quadratic time on texts with many secrets.
    """

    def advance_offset(
        first_index: Column, last_index: Column, base_offset: Column
    ) -> Column:
        def add_lengths(acc: Column, index: Column) -> Column:
            previous_length = F.coalesce(
                F.length(F.get(candidates, index - 1)["value"]), F.lit(0)
            )
            return acc + previous_length + F.length(gaps[index])

        return F.aggregate(
            F.sequence(first_index, last_index), base_offset, add_lengths
        )

    def append_block_offset(offsets: Column, end: Column) -> Column:
        return F.array_append(
            offsets,
            advance_offset(
                end - _OFFSET_BLOCK_SIZE + 1, end, F.element_at(offsets, -1)
            ),
        )

    def build_span(index: Column, offsets: Column) -> Column:
        block = (index / _OFFSET_BLOCK_SIZE).cast("int")
        return F.struct(
            advance_offset(block * _OFFSET_BLOCK_SIZE, index, offsets[block]).alias(
                "start"
            ),
            F.length(candidates[index]["value"]).alias("length"),
            scores[index].alias("score"),
        )

    block_ends = F.filter(
        array_indices(candidates), lambda index: (index + 1) % _OFFSET_BLOCK_SIZE == 0
    )
    return bind_once(
        F.aggregate(block_ends, F.array(F.lit(0)), append_block_offset),
        lambda offsets: F.transform(indices, lambda index: build_span(index, offsets)),
    )
