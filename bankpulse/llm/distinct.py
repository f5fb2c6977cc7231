"""A bounded table of the codes of distinct words, shared by the text encoders."""

from __future__ import annotations

from collections.abc import Callable

TABLE_BYTES = 224 << 20
ENTRY_BYTES = 150  # of Python's objects for one short word and its code
LONGEST_WORD = 100


class WordCodes:
    """Encode each distinct word once; look up all later ones.

    ``encode`` maps a list of words to their codes. The table keeps the first
    distinct words, which hold the frequent ones, up to ``limit`` bytes and none
    over ``LONGEST_WORD`` characters; the others are encoded once per text. Results
    never depend on what is kept.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = TABLE_BYTES):
        self.encode, self.room, self.known = encode, limit, {}

    def joined(self, words: list[str]) -> bytes:
        """The codes of all words, one after another."""
        found = list(map(self.known.get, words))
        if None in found:
            fresh = list({word for word, code in zip(words, found) if code is None})
            codes = dict(zip(fresh, self.encode(fresh), strict=True))
            if self.room > 0:
                short = {word: code for word, code in codes.items() if len(word) <= LONGEST_WORD}
                self.known.update(short)
                self.room -= sum(ENTRY_BYTES + len(word) + len(code) for word, code in short.items())
            found = [codes[word] if code is None else code for word, code in zip(words, found)]
        return b"".join(found)
