"""Token ids of whole texts, each word encoded once per worker."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from itertools import islice

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core

#: Control characters that str.split takes for white space but the tokenizers do not.
CONTROL = re.compile(r"[\x1c-\x1f]")
SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
MOST_WORDS = 500_000
#: Words that stay when a task ends or the limit is passed: the first ones met, which are the most frequent.
KEPT_WORDS = 60_000


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space and never joins words across it.

    Equal to encoding the whole text: words are encoded apart and kept, up to
    ``MOST_WORDS`` of them.  A word is looked up without its capitals and
    without one closing comma or full stop, which are tokens of their own.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # The same vocabulary and merges, for words that need no normalising and no cutting.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[str, bytes] = {}
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.closing = dict(zip(",.", self._encode([",", "."])))

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word by the whole tokenizer."""
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    @staticmethod
    def _core(word: str) -> tuple[str, str]:
        """The plain word to encode, and its closing mark."""
        mark = word[-1] if len(word) > 1 and word[-1] in ",." and word[:-1].lower()[-1].isalpha() else ""
        bare = word[:-1] if mark else word
        low = bare.lower()
        return (low if low.isascii() or low.isalpha() and "Σ" not in bare else bare), mark

    def _learn(self, words: list[str]) -> None:
        """Encode new words, plain ones together: such a word is one run of letters, closed by an end-of-word token."""
        plain = [w for w in words if w.isalpha() and w == w.lower()]
        for start in range(0, len(plain), 1000):
            some = plain[start:start + 1000]
            joined = unicodedata.normalize("NFC", " ".join(some))
            ids = array("I", self.plain.encode_batch_fast([joined], add_special_tokens=False)[0].ids)
            cuts = np.flatnonzero(self.ends[np.frombuffer(ids, np.uint32)]) + 1
            if len(cuts) == len(some):
                raw, at = ids.tobytes(), 0
                for word, end in zip(some, (cuts * 4).tolist()):
                    self.known[word] = raw[at:end]
                    at = end
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, self._encode(rest)))

    def trim(self) -> None:
        """Forget rare words, so that an idle worker holds little memory."""
        self.known = dict(islice(self.known.items(), KEPT_WORDS))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = [SPACE.split(t) if CONTROL.search(t) else t.split() for t in texts]
        known = self.known
        if len(known) > MOST_WORDS:
            self.trim()
            known = self.known
        new = set().union(*split).difference(known)
        new.discard("")
        known[""] = b""
        parts = [(w, *self._core(w)) for w in new if w[-1] in ",." or w != w.lower()]
        cores = {core for _, core, _ in parts}.difference(known)
        self._learn([*cores.union(new.difference([w for w, _, _ in parts]))])
        for word, core, mark in parts:
            known[word] = known[core] + self.closing[mark] if mark else known[core]
        return [b"".join(map(known.__getitem__, words)) for words in split]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; its known words serve all tasks of the worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
