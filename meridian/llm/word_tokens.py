"""Token ids of whole texts by a tokenizer file, looking up each distinct word once.

Both vocabularies this is used with cut a text wherever white space follows other
characters, so the ids of a text are those of its words, each with the blank or line
break before it. Texts with runs of blanks or unusual white space are given to the
tokenizer whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# Words remembered by each Python worker; beyond it the memory is emptied and filled anew.
MAX_WORDS = 1_500_000

_UNUSUAL = re.compile(r"[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_BLANK, _WHOLE = 1, 2


class _Words(dict):
    """Numbers words in the order in which they are first met; ``new`` has those not encoded yet."""

    def __init__(self):
        self.new = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTokens:
    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.max_words = max_words
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self.words, self.known = _Words(), 0
        self.pool, self.used = np.empty(1 << 20, np.uint32), 0
        self.starts, self.counts = np.empty(1 << 18, np.int64), np.empty(1 << 18, np.int64)
        self.whole = np.zeros(1 << 18, np.uint8)  # _BLANK, or _WHOLE where the text must be encoded as a whole

    def _direct(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids(self, number: int) -> list[int]:
        start = self.starts[number]
        return self.pool[start : start + self.counts[number]].tolist()

    def _learn(self) -> None:
        """Encode the words met since the last call."""
        new = self.words.new
        if not new:
            return
        raw = [w.decode() if isinstance(w, bytes) else w if w[:1] == "\n" else f" {w}" for w in new]
        # A full stop or comma after a letter is always a token of its own, so that the word without it is encoded.
        bare = [w[:-1] if w[-1:] in (".", ",") and w[-2:-1].isalpha() else w for w in raw]
        ids = {b: self._ids(n) for b, w in zip(bare, raw) if b is not w and (n := self.words.get(b[1:], self.known)) < self.known and b[0] == " "}
        missing = [b for b in dict.fromkeys(bare) if b not in ids]
        ids.update(zip(missing, self._direct(missing)))
        ends = {c: self._direct([c])[0] for c in (".", ",")}
        found = [ids[b] if b is w else ids[b] + ends[w[-1]] for b, w in zip(bare, raw)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        total, last = int(counts.sum()), self.known + len(new)
        if self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.empty(max(self.used, total) + total, np.uint32)])
        if last > len(self.starts):
            more = max(last, 2 * len(self.starts)) - self.known
            self.starts, self.counts, self.whole = (np.concatenate([x[: self.known], np.empty(more, x.dtype)]) for x in (self.starts, self.counts, self.whole))
        self.pool[self.used : self.used + total] = np.fromiter((i for x in found for i in x), np.uint32, total)
        self.counts[self.known : last] = counts
        self.starts[self.known : last] = self.used + np.cumsum(counts) - counts
        self.whole[self.known : last] = [_WHOLE if _UNUSUAL.search(w) else _BLANK if not w.strip() else 0 for w in raw]
        self.used, self.known, self.words.new = self.used + total, last, []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        if len(self.words) > self.max_words:
            self._forget()
        number, rows = self.words.__getitem__, []
        for text in texts:
            first, *rest = text.replace("\n", " \n").split(" ")
            rows.append(np.fromiter(map(number, [first.encode(), *rest]), np.int64, len(rest) + 1))
        self._learn()
        out = []
        for text, row in zip(texts, rows):
            kinds = self.whole[row]
            if kinds[:-1].any() or kinds[-1] == _WHOLE:
                out.append(np.array(self._direct([text])[0], np.uint32))
                continue
            counts = self.counts[row]
            before = np.cumsum(counts) - counts
            out.append(self.pool[np.repeat(self.starts[row] - before, counts) + np.arange(int(counts.sum()))])
        return out


@lru_cache(maxsize=2)
def word_tokens(path: str, max_words: int = MAX_WORDS) -> WordTokens:
    """One encoder for each file and Python worker, kept between tasks."""
    return WordTokens(path, max_words)
