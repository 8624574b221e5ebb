"""Token ids of texts, with a memory of words where the tokenizer allows it."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

#: Words that a worker remembers; beyond this, those not met for as long are forgotten.
REMEMBERED = 700_000
#: Marks that end words; tokenizers keep a run of them apart from letters and digits.
_CLOSING = b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def word_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, int]:
    """The letters that byte-level vocabularies write bytes with.

    Visible Latin-1 characters stand for themselves, the others follow U+0100 in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: 256 + place for place, byte in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


class Encoder(dict):
    """Maps a word's bytes to its ids (little-endian unsigned 32-bit).

    Only tokenizers that drop white space and ignore case are asked word by
    word; for others each text is encoded as it is.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.older: dict[bytes, bytes] = {}
        self.tokenize = self.tokenizer.model.tokenize
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        ask = self._ask
        self.by_word = ask("Ab  cd\n3.") == ask("ab") + ask("cd") + ask("3") + ask(".")
        self.closing = all(ask(f"ab{end}") == ask("ab") + ask(end) for end in (".", "!!", ").", "-*/"))
        self.plain_letters = all(ask(word) == self._letters(word) for word in ("ab", "étude", "straße", "ñandú"))
        self.marks = tuple({token.content.encode()[:2] for token in self.tokenizer.get_added_tokens_decoder().values()})

    def _ask(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a lower-case word of Latin-1 letters: normalising leaves it as it is."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        packed = self.packed
        return b"".join([packed[token.id] for token in self.tokenize(word)])

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._parts(word)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _parts(self, word: bytes) -> bytes:
        """Ids of a word not met before; closing marks are looked up apart from what they close."""
        letters = word.isalpha()  # ASCII letters only
        if not letters and self.closing:
            stem = word.rstrip(_CLOSING)
            last = stem.decode()[-1:]  # one that lower case turns into two ends in a mark itself
            if len(stem) < len(word) and (stem[-1:].isalnum() or (last.isalpha() and len(last.lower()) == 1)):
                return self[stem] + self[word[len(stem):]]
        text = word.decode()
        if self.plain_letters and (letters or (text.isalpha() and max(text) < "\u0100")):
            return self._letters(text.lower())
        return self._ask(text)

    def ids(self, text: str | None) -> bytes:
        """Ids of a whole text, without special tokens; a null text has none."""
        if not text:
            return b""
        if not self.by_word:
            return self._ask(text)
        raw = text.encode()
        if not any(mark in raw for mark in self.marks):  # added tokens heed case
            raw = raw.translate(_LOWER)
        return b"".join(map(self.__getitem__, raw.split()))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(path)
