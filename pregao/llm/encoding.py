"""Token ids of whole texts, by vocabulary files of public tokenizers."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

_MARK = "\x1f"
#: str.split() also splits at these, which the vocabularies treat as characters.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_LONG = 48


def vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, read where the job starts, so that
    executors need no copy of it. ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts with the ``tokenizers`` library, without special tokens;
    strings such as ``<|endoftext|>`` in a text are ordinary text.

    If the vocabulary drops white space, a text's ids are those of its words,
    and a word that returns is encoded once: the first ``remembered`` words
    (some 200 bytes each) are kept between calls.
    """

    def __init__(self, content: str, remembered: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.encode_special_tokens = True
        self._remembered = remembered
        self._known: dict[str, bytes] = {}
        self.dtype = "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        mark = self._ids([_MARK])[0]
        self._mark = mark[0] if len(mark) == 1 else None
        if len(self._ids([" \n "])[0]):
            self._mark = None

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype) for x in found]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """One array of ids per text; a null text has none."""
        texts = [t or "" for t in texts]
        if self._mark is None:
            return self._ids(texts)
        odd = {i: self._ids([t])[0] for i, t in enumerate(texts) if _SEPARATORS.search(t)}
        words = [[] if i in odd else t.split() for i, t in enumerate(texts)]
        new = list(set().union(*words).difference(self._known))
        for i in range(0, len(new), 8192):
            self._learn(new[i : i + 8192])
        get = self._known.__getitem__
        found = [odd[i] if i in odd else np.frombuffer(b"".join(map(get, w)), self.dtype) for i, w in enumerate(words)]
        full = len(self._known) > self._remembered
        for w in new:
            if full or len(w) > _LONG:
                del self._known[w]
        return found

    def _learn(self, words: list[str]) -> None:
        """Encode words as one text, with a mark that no word holds after each."""
        ids = self._ids([f" {_MARK} ".join([*words, ""])])[0]
        size, data, start = ids.itemsize, ids.tobytes(), 0
        for word, end in zip(words, np.flatnonzero(ids == self._mark).tolist(), strict=True):
            self._known[word] = data[start * size : end * size]
            start = end + 1


@lru_cache(1)
def text_encoder(content: str) -> TextEncoder:
    """The encoder of this process, with the words that earlier tasks met."""
    return TextEncoder(content)


@lru_cache(1)
def byte_level_encoding(content: str, pattern: str):
    """A ``tiktoken`` encoding with the ids of a byte-level ``tokenizers``
    file, which it finds several times faster. Such a file writes each byte
    as one printable character, and its ids follow the order of its merges.
    """
    import tiktoken

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    spec = json.loads(content)
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


#: The split pattern of the byte-level vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
