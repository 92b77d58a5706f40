"""Byte-level subword ids of texts, each distinct word tokenised once.

A byte-level tokenizer never joins text across a space or line break that stands alone between two
words. Texts are therefore cut there, and the ids of a text are those of its words in order. Texts with
any other white space, or with the tokenizer's special tokens, are tokenised whole.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

#: Words that one Python worker remembers.
MOST_WORDS = 500_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in the entries of byte-level vocabularies.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def word_units(text: str) -> list[str]:
    """``text`` cut before each space and line break; the space itself is left out.

    The first unit has nothing before it, a unit that starts with a line break has only that, and every other
    unit has a space before it.
    """
    return text.replace("\n", " \n").split(" ")


def is_word(unit: str) -> bool:
    """Whether a unit may be tokenised by itself: one word, perhaps after a line break."""
    word = unit[1:] if unit[:1] == "\n" else unit
    return word.split() == [word] and "<|" not in word


class ByteLevelWords:
    """Ids of single words and of whole texts under a byte-level tokenizers file."""

    def __init__(self, path: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.size = self.tokenizer.get_vocab_size()
        self.merge, self.characters = self.tokenizer.model.tokenize, byte_characters()
        self.marks = {c: [self.tokenizer.token_to_id(c)] for c in ".,"}
        self.line_break = [self.tokenizer.token_to_id(self.characters[10])]

    def text_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def unit_ids(self, unit: str) -> list[int]:
        """Ids of a unit for which :func:`is_word` holds, with the space or line break before it."""
        breaks = unit[0] == "\n"
        word = unit[1:] if breaks else unit
        letters, mark = (word[:-1], word[-1]) if word[-1] in self.marks else (word, "")
        if not (letters.isalpha() and max(letters) < "ɐ"):  # not plainly one run of Latin letters
            return self.text_ids(unit if breaks else " " + unit)
        if not letters.isascii():
            letters = "".join(self.characters[b] for b in letters.encode())
        found = [x.id for x in self.merge(letters if breaks else self.characters[32] + letters)]
        return (self.line_break if breaks else []) + found + self.marks.get(mark, [])


class PackedIds(dict):
    """Little-endian token ids of units as bytes, in the narrowest unsigned type that holds the vocabulary."""

    def __init__(self, path: str):
        self.words = ByteLevelWords(path)
        self.dtype = np.dtype("<u2" if self.words.size <= 1 << 16 else "<u4")

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def __missing__(self, unit: str) -> bytes | None:
        found = self[unit] = self.pack(self.words.unit_ids(unit)) if is_word(unit) else None
        return found

    def of(self, text: str) -> bytes:
        """The ids of a whole text, equal to those of the tokenizer itself."""
        if not text:
            return b""
        if len(self) > MOST_WORDS:
            self.clear()
        first, *rest = word_units(text)
        parts = list(map(self.__getitem__, rest))
        if None in parts or first and not is_word(first):
            return self.pack(self.words.text_ids(text))
        return self.pack(self.words.text_ids(first)) + b"".join(parts) if first else b"".join(parts)
