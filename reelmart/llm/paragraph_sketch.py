"""Document fingerprints for paragraph-level diffs, using only built-in Spark functions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
document's paragraph digests. Each digest is inserted into one cell in each of three rows. A cell
stores a count, the XOR of its digests and the XOR of their checksums. Subtracting two tables
cancels the shared paragraphs. The difference is decoded by peeling: a pure cell holds exactly one
digest, and removing that digest can make other cells pure. If decoding fails, both tables are
rebuilt at four times the width.

Tables are sparse, so time and memory scale with the paragraph count rather than the width. All
computation is per row and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.columns import bind_once, array_indices, unique_column_name
from reelmart.llm.corpus import text_or_empty

WIDTH = 16
PARAGRAPH_BREAK = r"\n"

_ROWS = 3
_WIDTH_GROWTH_FACTOR = 4
# By the final retry, the cell count exceeds the maximum possible paragraph count.
_MAX_RETRIES = 16
_PEELING_ROUNDS = 24
_WHITESPACE = " \t\n\x0b\x0c\r"


def paragraph_digests(text: Column, paragraph_break: str = PARAGRAPH_BREAK) -> Column:
    """Return the distinct XXH64 digests of the trimmed, non-blank paragraphs."""
    segments = F.split(text, paragraph_break)
    paragraphs = F.transform(
        segments, lambda segment: F.btrim(segment, F.lit(_WHITESPACE))
    )
    digests = F.transform(
        F.array_remove(paragraphs, ""), lambda paragraph: F.xxhash64(paragraph)
    )
    return F.array_distinct(digests)


def with_fingerprints(
    docs: DataFrame, width: int = WIDTH, paragraph_break: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Add a ``fingerprint`` string of at most ``3 * width`` cells, regardless of document length.

    Paragraph order and duplicates do not affect the fingerprint. Null, empty and blank texts
    produce a fingerprint with no cells.
    """
    sketch = _build_sketch(text_or_empty(), width, paragraph_break)
    return docs.withColumn(
        "fingerprint", _serialise_fingerprint(sketch["cells"], width)
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compute the same changes struct as ``compare_versions`` from two stored fingerprints.

    Returns null if either fingerprint is null, their widths differ, or the diff is too large to
    decode at that width. In those cases, use ``compare_versions`` on the original texts.
    """

    def compare(pair: Column) -> Column:
        old_table, new_table = pair[0], pair[1]
        return bind_once(
            _peel(
                _subtract_cells(old_table["cells"], new_table["cells"]),
                old_table["width"],
            ),
            lambda decoded: F.when(
                (old_table["width"] == new_table["width"])
                & (F.size(decoded["cells"]) == 0),
                _summarise_diff(decoded, old_table["cells"]),
            ),
        )

    parsed = F.array(_parse_fingerprint(old), _parse_fingerprint(new))
    return F.when(old.isNotNull() & new.isNotNull(), bind_once(parsed, compare))


def compare_versions(
    df: DataFrame,
    old_col: str,
    *new_cols: str,
    width: int = WIDTH,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Compare the text column ``old_col`` with each text column in ``new_cols``, row by row.

    Adds ``<column>_fingerprint`` for every compared column and a ``<column>_changes`` struct for
    each of ``new_cols``. The struct holds the sorted digests of the ``removed`` and ``added``
    paragraphs, ``likeness`` (Jaccard similarity; 1 if neither text has paragraphs) and the
    ``width`` at which decoding succeeded. Null text is treated as empty.
    """
    sketch_cols = {
        name: unique_column_name(df, f"sketch_{i}")
        for i, name in enumerate((old_col, *new_cols))
    }
    sketches_df = df.withColumns(
        {
            sketch_cols[name]: _build_sketch(
                text_or_empty(name), width, paragraph_break
            )
            for name in sketch_cols
        }
    )
    fingerprints = {
        f"{name}_fingerprint": _serialise_fingerprint(F.col(sketch_col)["cells"], width)
        for name, sketch_col in sketch_cols.items()
    }
    changes = {
        f"{name}_changes": _diff_sketches(
            F.col(sketch_cols[old_col]), F.col(sketch_cols[name]), width
        )
        for name in new_cols
    }
    return sketches_df.withColumns(fingerprints | changes).drop(*sketch_cols.values())


def _make_cell(
    cell_index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    return F.struct(
        cell_index.alias("place"),
        count.alias("count"),
        digest_xor.alias("digests"),
        checksum_xor.alias("checksums"),
    )


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest)


def _build_cell_updates(digests: Column, width: Column, sign: int) -> Column:
    """Build the three cell updates that insert (``sign=1``) or delete (``sign=-1``) each digest."""

    def build_update(digest: Column, row: int) -> Column:
        cell_index = row * width + F.pmod(F.xxhash64(digest, width + row), width)
        return _make_cell(cell_index, F.lit(sign), digest, _checksum(digest))

    return F.flatten(
        F.transform(
            digests,
            lambda digest: F.array(
                *(build_update(digest, row) for row in range(_ROWS))
            ),
        )
    )


def _merge_cells(left: Column, right: Column) -> Column:
    return _make_cell(
        left["place"],
        left["count"] + right["count"],
        left["digests"].bitwiseXOR(right["digests"]),
        left["checksums"].bitwiseXOR(right["checksums"]),
    )


def _aggregate_cells(updates: Column) -> Column:
    """Sort the updates, merge each run with the same ``place`` and return the non-empty cells."""

    def find_run_starts(sorted_cells: Column) -> Column:
        return F.filter(
            array_indices(sorted_cells),
            lambda i: ~sorted_cells[i]["place"].eqNullSafe(
                F.get(sorted_cells, i - 1)["place"]
            ),
        )

    def merge_runs(sorted_cells: Column, starts: Column) -> Column:
        def merge_run(start: Column, run_index: Column) -> Column:
            end = F.coalesce(F.get(starts, run_index + 1), F.size(sorted_cells)) - 1
            tail_indices = F.sequence(start + 1, end)
            merged = F.aggregate(
                tail_indices,
                sorted_cells[start],
                lambda acc, i: _merge_cells(acc, sorted_cells[i]),
            )
            return F.when(end > start, merged).otherwise(sorted_cells[start])

        return F.transform(starts, merge_run)

    merged_cells = bind_once(
        F.sort_array(updates),
        lambda sorted_cells: bind_once(
            find_run_starts(sorted_cells),
            lambda starts: merge_runs(sorted_cells, starts),
        ),
    )
    return F.filter(
        merged_cells, lambda cell: (cell["count"] != 0) | (cell["checksums"] != 0)
    )


def _build_sketch(text: Column, width: int, paragraph_break: str) -> Column:
    """Build a struct of the IBLT ``cells`` and the ``digests`` needed to rebuild a wider table."""
    if width < 1:
        raise ValueError("width must be positive")
    return bind_once(
        paragraph_digests(text, paragraph_break),
        lambda digests: F.struct(
            digests.alias("digests"),
            _aggregate_cells(
                _build_cell_updates(digests, F.lit(width).cast("long"), 1)
            ).alias("cells"),
        ),
    )


def _serialise_fingerprint(cells: Column, width: int) -> Column:
    """Serialise the width, then each cell as ``place:count:digests:checksums`` (XORs in hex)."""

    def serialise_cell(cell: Column) -> Column:
        hex_fields = (F.hex(cell["digests"]), F.hex(cell["checksums"]))
        return F.concat_ws(":", cell["place"], cell["count"], *hex_fields)

    return F.concat_ws(" ", F.lit(str(width)), F.transform(cells, serialise_cell))


def _parse_fingerprint(fingerprint: Column) -> Column:
    def parse_cell(cell_text: Column) -> Column:
        cell_index, count, *hex_fields = (
            F.split_part(cell_text, F.lit(":"), F.lit(n)) for n in range(1, 5)
        )
        signed_values = (F.conv(digits, 16, -10).cast("long") for digits in hex_fields)
        return _make_cell(cell_index.cast("long"), count.cast("int"), *signed_values)

    return F.struct(
        F.substring_index(fingerprint, " ", 1).cast("long").alias("width"),
        F.transform(
            F.regexp_extract_all(fingerprint, F.lit(r" (\S+)")), parse_cell
        ).alias("cells"),
    )


def _subtract_cells(old_cells: Column, new_cells: Column) -> Column:
    negated = F.transform(
        new_cells,
        lambda cell: _make_cell(
            cell["place"], -cell["count"], cell["digests"], cell["checksums"]
        ),
    )
    return _aggregate_cells(F.concat(old_cells, negated))


def _peel(diff_cells: Column, width: Column) -> Column:
    """Decode an IBLT difference into ``removed`` and ``added`` digests and any undecoded ``cells``."""

    def make_state(
        cells: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        fields = dict(
            cells=cells, removed=removed, added=added, moving=made_progress, width=width
        )
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def get_pure_digests(cells: Column, sign: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == sign) & (
                cell["checksums"] == _checksum(cell["digests"])
            )

        return F.array_distinct(F.filter(cells, is_pure)["digests"])

    def peel_digests(state: Column, removed: Column, added: Column) -> Column:
        unmerged_cells = F.concat(
            state["cells"],
            _build_cell_updates(removed, width, -1),
            _build_cell_updates(added, width, 1),
        )
        made_progress = F.size(removed) + F.size(added) > 0
        return make_state(
            F.when(made_progress, _aggregate_cells(unmerged_cells)).otherwise(
                state["cells"]
            ),
            F.concat(state["removed"], removed),
            F.concat(state["added"], added),
            made_progress,
        )

    def run_peeling_round(state: Column, _: Column) -> Column:
        pure_digests = F.array(
            get_pure_digests(state["cells"], 1), get_pure_digests(state["cells"], -1)
        )
        next_state = bind_once(
            pure_digests, lambda pair: peel_digests(state, pair[0], pair[1])
        )
        return F.when(state["moving"], next_state).otherwise(state)

    empty_digests = F.array().cast("array<bigint>")
    initial_state = make_state(diff_cells, empty_digests, empty_digests, F.lit(True))
    return F.aggregate(
        F.array_repeat(F.lit(0), _PEELING_ROUNDS), initial_state, run_peeling_round
    )


def _summarise_diff(decoded: Column, old_cells: Column) -> Column:
    old_size = (
        F.aggregate(old_cells["count"], F.lit(0.0), lambda acc, count: acc + count)
        / _ROWS
    )
    intersection_size = old_size - F.size(decoded["removed"])
    union_size = old_size + F.size(decoded["added"])
    return F.struct(
        F.sort_array(decoded["removed"]).alias("removed"),
        F.sort_array(decoded["added"]).alias("added"),
        F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0)).alias(
            "likeness"
        ),
        decoded["width"].alias("width"),
    )


def _diff_sketches(old: Column, new: Column, width: int) -> Column:
    """Decode the difference of two sketches, retrying with wider tables until no cells remain."""

    def decode_at_width(retry_width: Column) -> Column:
        # IBLTs are linear, so the difference can be built in a single aggregation.
        updates = F.concat(
            _build_cell_updates(old["digests"], retry_width, 1),
            _build_cell_updates(new["digests"], retry_width, -1),
        )
        return _peel(_aggregate_cells(updates), retry_width)

    def retry(attempt: Column, _: Column) -> Column:
        failed = F.size(attempt["cells"]) > 0
        return F.when(
            failed, bind_once(attempt["width"] * _WIDTH_GROWTH_FACTOR, decode_at_width)
        ).otherwise(attempt)

    def finish(attempt: Column) -> Column:
        return F.when(
            F.size(attempt["cells"]) == 0, _summarise_diff(attempt, old["cells"])
        )

    first_attempt = _peel(
        _subtract_cells(old["cells"], new["cells"]), F.lit(width).cast("long")
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_RETRIES), first_attempt, retry, finish
    )
