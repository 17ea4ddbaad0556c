"""Token ids of whole texts, encoded word by word with a table of words already seen.

A word-level vocabulary never joins text across white space, so a text's ids are the ids of
its words in order.  That makes the cost of a repeated word one table lookup.  A tokenizer for
which it does not hold (one that keeps white space) encodes whole texts instead.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable

from linkrank.llm.words import WORD_TABLE_SIZE

_PROBE = "One  probe,\n\tit's 42 déjà-vu\r\n... <b>end</b> of it"
# Printable ASCII and the letters of Latin-1: no composition rules, one lower-case form each.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+").fullmatch
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+").findall


class _Table(dict):
    """Key -> ids, worked out on first use; emptied when it is full."""

    def __init__(self, make: Callable[[object], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= WORD_TABLE_SIZE:
            self.clear()
        value = self[key] = self.make(key)
        return value


class TextEncoder:
    """Encodes texts with one tokenizer file, without special tokens around them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.parts = _Table(self._part)
        self.words = _Table(self._word)
        self.by_word = self._whole(_PROBE) == b"".join(self._whole(w) for w in _PROBE.split())
        self.by_part = self.by_word and self._parts_agree()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        if not part.isascii():
            part = self.as_bytes.pre_tokenize_str(part)[0][0]
        return array("I", [t.id for t in self.model.tokenize(part)]).tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if self.by_part and _PLAIN(text) and "<|" not in text:
            return b"".join([self.parts[p] for p in _PARTS(text.lower())])
        return self._whole(text)

    def _parts_agree(self) -> bool:
        """Whether lower-cased words are encoded as separate runs of letters, digits and marks."""
        probes = ["They're", "x86-64", "a''b'd'", "C++11,", "'sS", "I'LL.do", "(#1)", "_a_", "l'd've", "ÉtÉ;ÿß"]
        return all(self._whole(w) == b"".join(map(self._part, _PARTS(w.lower()))) for w in probes)

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._whole(text.decode("utf-8"))
        return b"".join(map(self.words.__getitem__, text.split()))


@functools.cache
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)
