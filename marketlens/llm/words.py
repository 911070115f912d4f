"""Values of words that a Python worker remembers."""

from __future__ import annotations

from collections.abc import Callable

# Words in a cache at most, and bytes in a word; longer ones are worked out each time.
REMEMBERED = 200_000
LONGEST = 32


class WordCache(dict):
    """``value`` of each word looked up, of bounded size in bytes.

    A worker serves one operator after another, so a cache that comes into use empties the one
    used before it.
    """

    in_use: WordCache | None = None

    def __init__(self, value: Callable[[bytes], int]):
        super().__init__()
        self.value = value

    def __missing__(self, word: bytes) -> int:
        found = self.value(word)
        if len(word) <= LONGEST:
            if WordCache.in_use is not self or len(self) >= REMEMBERED:
                if WordCache.in_use is not None:
                    WordCache.in_use.clear()
                WordCache.in_use = self
            self[word] = found
        return found
