"""Results kept for words that come again, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``compute(word)`` for the words met lately, each computed when first asked for.

    Once ``most`` are held they become the older half, from which a word comes back when it is asked
    for again; what is not is gone with the next change. So frequent words stay, and no more than twice ``most`` are held.
    """

    def __init__(self, compute: Callable[[str], bytes], most: int):
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        result = self.older.get(word)
        if result is None:
            result = self.compute(word)
        self[word] = result
        return result
