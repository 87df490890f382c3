"""Token ids of whole texts from a byte-level tokenizer file, with a cache of words."""

from __future__ import annotations

import functools
import re
import string
import struct
from collections.abc import Iterable

from tokenizers import Tokenizer

END = bytes(4)
WORDS_KEPT = 500_000
# White space as tokenizers see it; no token has white space behind another character.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


# Signs that no token joins to the letters before them; an apostrophe may be joined.
SIGNS = "".join(c for c in string.punctuation if c != "'")


class Irregular(Exception):
    """White space next to white space: its tokens depend on both sides."""


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Chunks(dict):
    """Ids of chunks of text that begin with ``lead``, little-endian and 32 bits each.

    Once full, the cache keeps what it has: the words seen first are the frequent ones.
    """

    def __init__(self, tokenizer: Tokenizer, lead: str = ""):
        super().__init__()
        self.tokenizer, self.lead, self.letters = tokenizer, lead, byte_letters()
        self.start = "".join(self.letters[b] for b in lead.encode())
        self.signs = functools.lru_cache(maxsize=10_000)(
            lambda signs: self.ids_of(tokenizer.encode(signs, add_special_tokens=False).ids))

    @staticmethod
    def ids_of(ids: Iterable[int]) -> bytes:
        return struct.pack(f"<{len(ids := tuple(ids))}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if self.lead and (not word or word[0].isspace() or word[-1].isspace()):
            raise Irregular
        core = word.rstrip(SIGNS)
        if core.isalpha() and self.lead != "\n":
            if core != word:
                value = self[core] + self.signs(word[len(core):])
            else:  # one run of letters needs no splitting
                letters = word if word.isascii() else "".join(map(self.letters.__getitem__, word.encode()))
                value = self.ids_of(t.id for t in self.tokenizer.model.tokenize(self.start + letters))
        else:
            value = self.ids_of(self.tokenizer.encode(self.lead + word, add_special_tokens=False).ids)
        if len(self) < WORDS_KEPT:
            self[word] = value
        return value


class TextEncoder:
    """Encodes texts as the tokenizer does, without adding special tokens."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.spaced, self.any = Chunks(tokenizer, " "), Chunks(tokenizer)
        self.lined = Chunks(tokenizer, "\n")

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        out = []
        try:
            for i, line in enumerate(text.split("\n")):
                words = line.split(" ")
                out.append((self.lined if i else self.any)[words[0]])
                if not (i or words[0]):
                    raise Irregular
                out += map(self.spaced.__getitem__, words[1:])
        except Irregular:
            return b"".join(map(self.any.__getitem__, CHUNK.findall(text)))
        return b"".join(out)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)
