"""Token ids of whole texts, with the ids of frequent words remembered.

Byte-pair vocabularies split a text into words before they merge anything,
so a text cut at the blanks between words has the ids of its parts in a row.
Natural text repeats its words all the time; looking their ids up is several
times faster than encoding them again.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

ID = np.dtype("<u4")

#: One blank between two characters that are not white space.  Word splitting
#: of the byte-level and word-end vocabularies never joins across it.
_CUT = re.compile(r"(?<=\S) (?=\S)")

_WHITE = [chr(code) for code in range(0x3001) if chr(code).isspace()]


def _cut(text: str) -> list[str]:
    """``text`` cut at the blanks that stand alone between other characters."""
    if len(text.split()) == 1 + sum(map(text.count, _WHITE)):  # all white space stands alone, so plain splitting does
        return text.split(" ")
    return _CUT.split(text)


_MARKS = ".,;:!?"

#: Stands between words that are encoded together.
_BETWEEN = "|"


class _Words(dict):
    """Serialized ids of a word that follows a blank.

    When too many words are known, they step back behind the new ones; those
    that are not met again until the next time are forgotten.
    """

    def __init__(self, encode, longest: int = 40):
        super().__init__()
        self.encode, self.longest = encode, longest
        self.marks = {mark: encode(mark) for mark in _MARKS}
        self.older: dict[str, bytes] = {}

    def step_back(self) -> None:
        self.older = dict(self)
        self.clear()

    def learn(self, words: set[str], together: Callable[[list[str]], list[bytes]]) -> None:
        """Look all new ``words`` up in one go."""
        new = set()
        for word in words:
            if (ids := self.older.get(word)) is not None:
                self[word] = ids
            elif len(word) <= self.longest:
                new.add(word[:-1] if word[-1] in _MARKS and word[-2:-1].isalpha() else word)
        new = [word for word in new if word not in self and word not in self.older]
        self.update(zip(new, together(new), strict=True))

    def __missing__(self, word: str) -> bytes:
        if (ids := self.older.get(word)) is not None:
            self[word] = ids
            return ids
        if word[-1] in _MARKS and word[-2:-1].isalpha():  # words end between a letter and a mark
            ids = self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = self.encode(" " + word)
        if len(word) <= self.longest:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``path`` is a vocabulary file of the tokenizers library.  At most about
    ``remembered`` words are kept in memory.
    """

    def __init__(self, path: str, remembered: int = 600_000):
        self._tokenizer = Tokenizer.from_file(path)
        self.size = self._tokenizer.get_vocab_size()
        self._words = _Words(self._whole)
        self._remembered = remembered
        self._between = self._whole(f" {_BETWEEN}")

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def _apart(self, words: list[str]) -> list[bytes]:
        """The ids of each word after a blank, from a single text that has a mark between the words."""
        if len(words) > 1 and len(self._between) == ID.itemsize and not any(_BETWEEN in word for word in words):
            text = " " + f" {_BETWEEN} ".join(words)
            ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID)
            marks = np.nonzero(ids == np.frombuffer(self._between, ID))[0]
            if len(marks) == len(words) - 1:
                whole, ends = ids.tobytes(), (4 * marks).tolist()
                return [whole[a:b] for a, b in zip([0, *[end + 4 for end in ends]], [*ends, len(whole)])]
        return [self._whole(" " + word) for word in words]

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if 2 * len(self._words) > self._remembered:
            self._words.step_back()
        first, *rest = _cut(text)
        self._words.learn({word for word in rest if word not in self._words}, self._apart)
        return self._whole(first) + b"".join(map(self._words.__getitem__, rest))


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of ``path``, loaded once in each Python process."""
    return TextEncoder(path)
