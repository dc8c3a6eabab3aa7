"""Seeded random values that are independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import blake2b

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.text import string_array_literal
from reelmart.schema import DateRange

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class DeterministicRandom:
    """Uniform random value generator keyed by the integer column ``row_id``.

    Each value is a hash of the seed, a tag and the row ID. Unlike ``rand(seed)``, it is stable
    across partition counts and task retries, and rows with the same ID get the same values.
    Different tags produce independent values.
    """

    seed: int
    row_id: str

    def _hash(self, tag: str) -> str:
        salt = blake2b(f"{self.seed}:{tag}".encode(), digest_size=7).hexdigest()
        return f"xxhash64({int(salt, 16)}L, bigint({self.row_id}))"

    def real(self, tag: str, low: float = 0, high: float = 1) -> Column:
        """Return a random double in ``[low, high)``."""
        uniform = f"shiftrightunsigned({self._hash(tag)}, {64 - _DOUBLE_BITS}) / {2**_DOUBLE_BITS}D"
        return F.expr(f"{low}D + {high - low}D * ({uniform})")

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Return a random bigint between ``low`` and ``high``, inclusive."""
        return F.expr(f"{low}L + pmod({self._hash(tag)}, {high - low + 1}L)")

    def chance(self, tag: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.real(tag) < probability

    def choice(self, tag: str, values: Sequence[str]) -> Column:
        """Pick one of ``values``. The same tag selects the same index in lists of equal length."""
        return string_array_literal(values)[self.integer(tag, 0, len(values) - 1)]

    def day(self, tag: str, date_range: DateRange) -> Column:
        """Return a random date within ``date_range``."""
        return F.date_add(
            F.lit(date_range.start),
            self.integer(tag, 0, date_range.days - 1).cast("int"),
        )
