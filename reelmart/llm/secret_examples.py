"""Synthetic labelled findings to bootstrap the scanner before any real findings are reviewed.

Every value is generated from a hash of its row number. None is or ever was a real credential.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import product
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import string_array_literal

DEFAULT_EXAMPLE_COUNT = 8000


class _ValueTemplate(NamedTuple):
    """Template for values made of a prefix and ``fewest`` to ``most`` randomly sampled units."""

    units: Sequence[str]
    fewest: int
    most: int
    prefixes: Sequence[str] = ("",)
    separator: str = ""


_HEX = list("0123456789abcdef")
_UPPER_HEX = list("0123456789ABCDEF")
_BASE62 = list(ascii_letters + digits)
_BASE64 = [*_BASE62, "+", "/"]
_WORDS = """
    access account builder client config content default factory garden handler harbour index key
    library manager message network number order project request river server service session static
    string summer token update user value window
""".split()

_PROVIDER_TOKENS = (
    _ValueTemplate(list(ascii_uppercase + digits), 16, 16, ("AKIA", "ASIA")),
    _ValueTemplate(list(ascii_uppercase + "234567"), 16, 16, ("AKIA", "ASIA")),
    _ValueTemplate(
        _BASE62, 30, 40, ("ghp_", "gho_", "ghs_", "github_pat_", "npm_", "hf_", "AIza")
    ),
    _ValueTemplate(
        _BASE62, 20, 48, ("sk_live_", "rk_live_", "sk-", "glpat-", "xoxb-1", "xoxp-2")
    ),
    _ValueTemplate([*_BASE62, "_", "-"], 80, 200, ("eyJhbGciOiJIUzI1NiJ9.eyJ",)),
)
_RANDOM_STRINGS = (
    _ValueTemplate(_HEX, 16, 64),
    _ValueTemplate(_UPPER_HEX, 16, 64),
    _ValueTemplate(_BASE62, 16, 48),
    _ValueTemplate(_BASE64, 24, 120),
    _ValueTemplate([*_HEX, "-", "-"], 36, 36),
)
_PASSWORDS = (
    _ValueTemplate([*_BASE62, *"!#$%*_-"], 8, 20),
    _ValueTemplate(list(ascii_lowercase + digits), 8, 20),
)
_WEAK_PASSWORDS = (
    _ValueTemplate(list(digits), 1, 4, [*_WORDS, *map(str.title, _WORDS)]),
)
_KEY_BODIES = (_ValueTemplate([*_BASE64, "\n"], 100, 900, ("\nMII", "\n")),)
_PLACEHOLDERS = (
    _ValueTemplate(
        ["api", "key", "token", "secret", "here"],
        2,
        3,
        ("your_", "insert_", "example-"),
        "_",
    ),
    _ValueTemplate(
        ["API", "KEY", "TOKEN", "SECRET", "HERE"],
        2,
        3,
        ("YOUR_", "${", "$", "<", "{{"),
        "_",
    ),
    _ValueTemplate(["x"], 6, 40, ("", "", "sk-", "ghp_")),
    _ValueTemplate(["X"], 8, 16, ("", "AKIA")),
    _ValueTemplate(["*"], 6, 20),
    _ValueTemplate(
        ["changeme", "password", "required", "REDACTED", "string", "undefined"], 1, 1
    ),
    _ValueTemplate(
        [*_WORDS, "get(", "environ["],
        1,
        3,
        ("os.", "self.", "process.env.", "config."),
        ".",
    ),
)
_PLAIN_VALUES = (
    _ValueTemplate(list(digits), 6, 24),
    _ValueTemplate(_WORDS, 2, 6, separator="_"),
    _ValueTemplate([*_WORDS, "2019", "v2"], 3, 8, separator="-"),
    _ValueTemplate([*_WORDS, "2019", "v2"], 3, 8, ("", "/", "com/"), "/"),
    _ValueTemplate([*map(str.title, _WORDS), "2", "64"], 2, 6, ("", "get")),
    _ValueTemplate(list(map(str.upper, _WORDS)), 2, 5, separator="_"),
)
_LONG_WORDS = (
    _ValueTemplate(list(ascii_lowercase), 6, 30),
    _ValueTemplate(list(ascii_uppercase), 6, 30),
)


def _build_assignment_contexts(*names: str) -> list[tuple[str, str]]:
    """Return the (before, after) text around a value for each name and assignment syntax."""
    templates = (('{} = "', '"'), ("{}=", "\n"), ("{}: ", "\n"), ('"{}": "', '",'))
    return [
        (before.format(name), after)
        for name, (before, after) in product(names, templates)
    ]


_SECRET_CONTEXTS = [
    *_build_assignment_contexts("token", "TOKEN", "api_key", "secret", "access_key"),
    *_build_assignment_contexts("password", "DB_PASSWORD", "pwd"),
    ("Authorization: Bearer ", "\n"),
    ("sign in with the token ", " and"),
]
_BENIGN_CONTEXTS = [
    *_build_assignment_contexts(
        "id", "request_id", "sha256", "checksum", "etag", "version", "public_key"
    ),
    ("fixed in commit ", " last week"),
    ("write to mailto:", "@example.org"),
]
_NEUTRAL_CONTEXTS = [
    *_build_assignment_contexts("name", "value", "Note"),
    *[
        ("and then the ", " was found"),
        ("see ", ".\nThe"),
        ("", ""),
        ("of!! ", "!! the"),
    ]
    * 3,
    ("https://example.org/page?ref=", " and"),
]
_URL_CONTEXTS = [
    ("postgres://app:", "@db.example.org/sales"),
    ("clone https://deploy:", "@git.invalid"),
]
_KEY_FILE_CONTEXTS = [
    ("-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----")
]

_PRODUCTION_PATHS = [
    "",
    "web",
    "src/app/client.py",
    "config/production.yml",
    ".env",
    "deploy/run.sh",
]
_SAMPLE_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "README.md",
]
_ALL_PATHS = _PRODUCTION_PATHS + _SAMPLE_PATHS

# Each entry is (label, value templates, contexts, paths).
_EXAMPLE_SPECS = (
    (1, _PROVIDER_TOKENS, _SECRET_CONTEXTS, _ALL_PATHS),
    (
        1,
        _PROVIDER_TOKENS,
        _NEUTRAL_CONTEXTS + _build_assignment_contexts("access_key_id"),
        _ALL_PATHS,
    ),
    (1, _RANDOM_STRINGS + _PASSWORDS, _SECRET_CONTEXTS, _ALL_PATHS),
    (1, _PASSWORDS, _URL_CONTEXTS, _ALL_PATHS),
    (1, _KEY_BODIES, _KEY_FILE_CONTEXTS, _ALL_PATHS),
    (
        1,
        _WEAK_PASSWORDS,
        _build_assignment_contexts("password", "pwd") + _URL_CONTEXTS,
        _PRODUCTION_PATHS,
    ),
    (
        0,
        _WEAK_PASSWORDS,
        _build_assignment_contexts("password", "pwd") + _URL_CONTEXTS,
        _SAMPLE_PATHS,
    ),
    (0, _PLACEHOLDERS, _SECRET_CONTEXTS + _URL_CONTEXTS * 4, _ALL_PATHS),
    (0, _RANDOM_STRINGS + _PASSWORDS, _BENIGN_CONTEXTS, _ALL_PATHS),
    (
        0,
        _RANDOM_STRINGS + _PASSWORDS + _WEAK_PASSWORDS + _LONG_WORDS,
        _NEUTRAL_CONTEXTS,
        _ALL_PATHS,
    ),
    (
        0,
        _PLAIN_VALUES,
        _NEUTRAL_CONTEXTS
        + _BENIGN_CONTEXTS
        + _build_assignment_contexts("key", "token"),
        _ALL_PATHS,
    ),
)

_FAMILIES_SCHEMA = """array<struct<
    label: int, units: array<string>, fewest: int, most: int, prefixes: array<string>,
    separator: string, surroundings: array<array<string>>, paths: array<string>
>>"""


def generate_synthetic_findings(
    spark: SparkSession, count: int = DEFAULT_EXAMPLE_COUNT
) -> DataFrame:
    """Generate ``count`` findings with ``value``, ``before``, ``after``, ``path`` and ``label``."""
    specs = [
        {"label": label, **template._asdict(), "surroundings": contexts, "paths": paths}
        for label, templates, contexts, paths in _EXAMPLE_SPECS
        for template in templates
    ]
    spec = F.from_json(F.lit(json.dumps(specs)), _FAMILIES_SCHEMA)[
        F.col("id") % len(specs)
    ]

    def sample_index(n_options: Column, salt: str | Column) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), n_options).cast("int")

    def sample_element(options: Column, salt: str | Column) -> Column:
        return options[sample_index(F.size(options), salt)]

    length = F.col("fewest") + sample_index(
        F.col("most") - F.col("fewest") + 1, "length"
    )
    units = F.transform(
        F.sequence(F.lit(1), length), lambda i: sample_element(F.col("units"), i)
    )
    context = sample_element(F.col("surroundings"), "surroundings")
    # Add nearby text that is uncorrelated with the label.
    noise = sample_element(
        string_array_literal(["", "", "", " see mail@example.com"]), "tail"
    )
    return (
        spark.range(0, count, 1, 1)
        .select("id", F.inline(F.array(spec)))
        .select(
            F.concat(
                sample_element(F.col("prefixes"), "prefix"),
                F.call_function("array_join", units, "separator"),
            ).alias("value"),
            context[0].alias("before"),
            F.concat(context[1], noise).alias("after"),
            sample_element(F.col("paths"), "path").alias("path"),
            "label",
        )
    )
