"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from tokenizers import Tokenizer

MAX_KNOWN_WORDS = 600_000
MAX_KNOWN_LENGTH = 60
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(rf"([{LETTERS}]+)([!-/:-@\[-`{{-~]*)")


class _WordIds(dict[str, bytes]):
    """Ids of words, found when a word is first looked up; cleared when it holds ``MAX_KNOWN_WORDS`` words.

    A plain word has Western letters and at most some ASCII marks after them.  Its ids are those of the
    two parts, and lower-cased letters go straight to the tokenizer's model, in the signs it has for their bytes.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype) -> None:
        self._tokenizer, self._dtype = tokenizer, dtype
        letters = filter(re.compile(f"[{LETTERS}]").fullmatch, map(chr, range(128, 256)))
        self._signs = {ord(x): tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0] for x in letters}

    def __missing__(self, word: str) -> bytes:
        if len(self) > MAX_KNOWN_WORDS:
            self.clear()
        ids = self._find(word)
        if len(word) <= MAX_KNOWN_LENGTH:
            self[word] = ids
        return ids

    def _find(self, word: str) -> bytes:
        parts = PLAIN_WORD.fullmatch(word)
        if not parts:
            return self._pack(self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids)
        letters, marks = parts[1].lower(), parts[2]
        if marks:
            return self[letters] + self[marks]
        if letters != word:
            return self[letters]
        signs = letters if letters.isascii() else letters.translate(self._signs)
        return self._pack([token.id for token in self._tokenizer.model.tokenize(signs)])

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._dtype.char}", *ids)


class TextEncoder:
    """Encodes texts without special tokens, remembering the ids of the words it has met.

    The tokenizer must lower-case, drop white space, and part letters from marks before it looks up
    ids.  Then the ids of a text are those of its words.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._known = _WordIds(tokenizer, self.dtype)

    def encode(self, text: str | None) -> bytes:
        """The ids of the text as little-endian integers of ``dtype``; none for null."""
        return b"".join(map(self._known.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python process, kept between tasks."""
    return TextEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, small enough to travel with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
