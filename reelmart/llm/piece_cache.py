"""Cache token ids per word, since most words in a corpus are repeats."""

from __future__ import annotations

from collections.abc import Callable, Iterable

CAPACITY = 700_000
MAX_CACHED_PIECE_LENGTH = 32


class PieceCache(dict):
    """Bounded cache that maps text pieces to packed token ids.

    When full, it evicts the newest quarter of its entries, because frequent pieces tend to be
    inserted first.
    """

    def __init__(
        self, encode: Callable[[str], bytes], capacity: int = CAPACITY
    ) -> None:
        super().__init__()
        self._encode = encode
        self._capacity = capacity

    def __missing__(self, piece: str) -> bytes:
        token_ids = self._encode(piece)
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 4 + 1):
                self.popitem()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = token_ids
        return token_ids

    def encode_all(self, pieces: Iterable[str]) -> bytes:
        """Return the packed token ids of all pieces, concatenated in order."""
        return b"".join(map(self.__getitem__, pieces))
