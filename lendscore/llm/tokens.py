"""Token ids and token counts of whole texts, encoding each distinct word once per Python worker.

Byte-pair tokenizers cut a text into pre-tokens that never reach over a single
space between two other characters, so the stretches between such spaces can be
encoded one by one and kept: most words of a corpus repeat.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: ASCII punctuation but the signs of special tokens.
_MARKS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"
#: Latin letters below this one have a single form and a single lower case.
_SIMPLE = "\u0130"
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class _Memory(dict):
    """Results by stretch of text; beyond ``capacity`` entries new ones are worked out again each time."""

    def __init__(self, encode, capacity: int):
        super().__init__()
        self.encode, self.capacity = encode, capacity

    def __missing__(self, stretch: str):
        value = self.encode(stretch)
        if len(self) < self.capacity and len(stretch) <= 100:
            self[stretch] = value
        return value


def byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if it prints, else the next from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class TextEncoder:
    """Encodes texts exactly as the tokenizer file does, without added begin or end tokens."""

    def __init__(self, path: str, capacity: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = byte_letters()
        self._space = self._letters[32] if self._tokenizer.encode(" a", add_special_tokens=False).tokens[0][0] == self._letters[32] else ""
        self._lower = self._encode("A") == self._encode("a")
        self._marks = _Memory(lambda marks: array("I", self._encode(marks)).tobytes(), capacity // 10)
        self._after_space = _Memory(self._ids_after_space, capacity)

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_after_space(self, stretch: str) -> bytes | None:
        if not stretch or stretch[0].isspace() or stretch[-1].isspace():
            return None  # this space touches other white space: not a place to cut
        word = stretch.rstrip(_MARKS)
        if word.isalpha() and max(word) < _SIMPLE:
            if len(word) < len(stretch):
                return self._word(word) + self._marks[stretch[len(word) :]]
            return self._word(word)
        return array("I", self._encode(" " + stretch)).tobytes()

    def _word(self, word: str) -> bytes:
        """A word of simple letters is one pre-token, so the vocabulary's merges can be applied to it directly."""
        word = word.lower() if self._lower else word
        written = word if word.isascii() else "".join([self._letters[b] for b in word.encode()])
        return array("I", [t.id for t in self._model.tokenize(self._space + written)]).tobytes()

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        try:
            if first[-1:].isspace():
                raise TypeError
            return array("I", self._encode(first)).tobytes() + b"".join(map(self._after_space.__getitem__, rest))
        except TypeError:
            first, *rest = SINGLE_SPACE.split(text)
            return b"".join(array("I", self._encode(x)).tobytes() for x in (first, *(" " + r for r in rest)))

    def count(self, text: str) -> int:
        """How many ids the text has."""
        return len(self.ids(text)) // 4


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; it is kept from task to task."""
    return TextEncoder(path)


def tokenizer_path(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
