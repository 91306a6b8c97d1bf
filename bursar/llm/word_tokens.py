"""Token ids of whole texts from a tokenizer file, encoding each distinct word of a task once.

Texts are cut where no tokenizer of this kind joins characters: before white space and after a
run of Latin letters that an ASCII character or white space follows. The words between the cuts
repeat a lot, so their ids are kept and joined.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

KEPT_WORDS = 400_000  # after these a task forgets its words and goes on

# Unicode white space, and letters that a following ASCII character never changes. A capital I
# with a dot is left out: in lower case it is two characters.
_SPACE = r"\t-\r \x85\xa0  -     　"
_LETTERS = r"A-Za-zÀ-ÖØ-öø-įı-ʯ"
_WORDS = re.compile(rf"[{_SPACE}]*+[{_LETTERS}]++(?=[\x00-\x7f]|[{_SPACE}]|\Z)"
                    rf"|[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++")

CHUNKS = re.compile(rf"[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++")  # cut before white space only
_PLAIN = re.compile(rf" ?[{_LETTERS}]+").fullmatch


class WordEncoder(dict):
    """Encodes texts with the ``tokenizers`` file at ``path``, keeping the ids of words it met;
    strings of special tokens in a text become those tokens, as is the library's default."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Where the tokenizer drops white space, words are kept without it.
        self._drops_space = not self._tokenizer.encode(" \n", add_special_tokens=False).ids
        # A run of letters, with or without a blank before it, is one word to the model, which
        # takes it in the tokenizer's own spelling of bytes.
        self._spelling = {ord(c): self._spell(c) for c in map(chr, range(65, 0x2B0))
                          if c.isalpha()} | {32: self._spell(" a")[:1]}

    def _spell(self, text: str) -> str:
        normal = self._tokenizer.normalizer
        text = normal.normalize_str(text) if normal else text
        return "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def __missing__(self, word: str) -> bytes:
        if _PLAIN(word):
            numbers = [t.id for t in self._tokenizer.model.tokenize(word.translate(self._spelling))]
        elif self._drops_space and (found := self._cut(word)) != [word]:
            ids = self[word] = b"".join([self[w] for w in found])
            return ids
        else:
            numbers = self._tokenizer.encode(word, add_special_tokens=False).ids
        ids = self[word] = array("I", numbers).tobytes()
        return ids

    @staticmethod
    def _cut(text: str) -> list[str]:
        return [w.strip(" \n") for w in _WORDS.findall(text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self) > KEPT_WORDS:
            self.clear()
        if self._drops_space:  # blanks are cuts already; the rest is cut when first met
            return [b"".join(map(self.__getitem__, t.split(" "))) for t in texts]
        return [b"".join(map(self.__getitem__, _WORDS.findall(t))) for t in texts]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of ``path``, kept by the worker process from task to task."""
    return WordEncoder(path)
