"""Byte-pair encoding of whole texts with a public tokenizer's vocabulary file.

Reads the JSON file of a lower-casing BPE vocabulary with word endings and gives the ids that
the ``tokenizers`` library gives.  Texts share most of their words, so each distinct word of
a batch is encoded once: words of equal length are merged side by side in numpy, one merge
per step, always the lowest-ranked pair and the leftmost of equals.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from itertools import chain, islice

import numpy as np
import regex
from tokenizers import Tokenizer

_NO_RANK = np.int32(1 << 30)
_LONGEST_ROW = 48           # longer words are merged one by one with a heap
_REMEMBERED = 400_000       # distinct words remembered between batches
# Characters whose case, composition or blank rules could differ between libraries: texts
# that hold one go through the vocabulary's own normaliser.
_UNUSUAL = re.compile("[\x1c-\x1f\x85İŉɐ-\U0010ffff]")


def _is_unusual(text: str) -> bool:
    if any(c in text for c in "\x1c\x1d\x1e\x1f\x85"):
        return True
    try:
        text.encode("latin-1")  # much faster than the search
    except UnicodeEncodeError:
        return _UNUSUAL.search(text) is not None
    return False


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the lower-casing word BPE vocabulary in ``folder`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_vocabulary(path: str | None = None) -> str:
    """Contents of a vocabulary file, to be sent along with tasks (a few MB at most)."""
    with open(path or vocabulary_path(), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself where printable,
    else the next unused code point from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """``encode(texts)`` returns all ids of a batch of texts and where each text's ids end.

    ``lexicon``, when given, is asked first for the ids of whole words (see
    :mod:`dimflow.llm.lexicon`); the rest is merged.  Null counts as empty.
    """

    def __init__(self, vocabulary: str, lexicon=None):
        spec = json.loads(vocabulary)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("a BPE vocabulary with word endings is needed")
        self.library = Tokenizer.from_str(vocabulary)
        self.vocab, self.lexicon = model["vocab"], lexicon
        self._forget()
        end = model["end_of_word_suffix"]
        self.letters = _byte_letters()
        self.plain, self.final = np.zeros(256, np.int32), np.zeros(256, np.int32)
        for letter, byte in self.letters.items():
            self.plain[byte], self.final[byte] = self.vocab[letter], self.vocab[letter + end]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([self.vocab[a] << 20 | self.vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([self.vocab[a + b] for a, b in pairs], np.int32)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.is_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        names = {i: text for text, i in (self.vocab | special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]

    def _forget(self) -> None:
        """Start with no remembered pieces.  Each new piece gets the next number when looked up."""
        self.number = defaultdict()
        self.number.default_factory = self.number.__len__
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts) -> tuple[np.ndarray, np.ndarray]:
        pieces = [self._pieces(t) if t else () for t in texts]
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        known = len(self.number)
        at = np.fromiter(map(self.number.__getitem__, chain.from_iterable(pieces)), np.int64, int(size.sum()))
        if new := len(self.number) - known:
            self._learn(list(islice(reversed(self.number), new))[::-1])
        count = self.count[at]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(self.first[at] - total[:-1], count) + np.arange(total[-1])]
        if len(self.number) > _REMEMBERED:
            self._forget()
        return ids, total[np.cumsum(size)]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts joined by blanks, as the library decodes this kind of vocabulary."""
        names = self.names
        return " ".join([names[i] for i in ids.tolist()])

    def _pieces(self, text: str) -> list:
        """Blank-free pieces of a text that encode independently of each other.

        Ordinary pieces are strings; special tokens and words that the library itself had to
        split are tuples.
        """
        if self.is_special and "<|" in text:
            parts = self.is_special.split(text)
            if len(parts) > 1:
                return [p for part in parts if part
                        for p in ([("special", part)] if part in self.special else self._pieces(part))]
        if _is_unusual(text):
            letters = self.letters
            words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [("word", bytes([letters[c] for c in word])) for word, _ in words]
        return text.lower().split()

    def _learn(self, pieces: list) -> None:
        """Encode pieces met for the first time and remember their ids in the order given."""
        words, special, parts = [], [], np.ones(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            if isinstance(piece, tuple):
                special += [(len(words), self.special[piece[1]])] if piece[0] == "special" else []
                words.append(piece[1] if piece[0] == "word" else b"!")
            elif piece.isalpha():
                words.append(piece.encode())
            else:
                found = self.words.findall(piece)
                parts[i] = len(found)
                words += [w.encode() for w in found]
        ids, count = self.encode_words(words)
        for word, number in special:  # stands in place of a one-token word
            ids[count[:word].sum()] = number
        ends = np.concatenate(([0], np.cumsum(count)))[np.cumsum(parts)]
        starts = np.concatenate(([0], ends[:-1]))
        self.first = np.concatenate((self.first, starts + len(self.ids)))
        self.count = np.concatenate((self.count, ends - starts))
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words, one after another, and how many each word has."""
        count = np.zeros(len(words), np.int64)
        if not words:
            return np.zeros(0, np.int64), count
        size = np.fromiter(map(len, words), np.int64, len(words))
        chunks, places = [], []
        if self.lexicon is not None:
            found, ids, n = self.lexicon.find(words, size)
            count[found] = n
            chunks.append(ids)
            places.append(found)
            rest = np.ones(len(words), bool)
            rest[found] = False
            rest = np.flatnonzero(rest)
        else:
            rest = np.arange(len(words))
        rest = rest[np.argsort(size[rest], kind="stable")]
        cuts = np.flatnonzero(np.diff(size[rest])) + 1
        for rows in np.split(rest, cuts) if len(rest) else []:
            width = int(size[rows[0]])
            if width > _LONGEST_ROW:
                done = [self._merge_long(words[r]) for r in rows]
                ids, n = np.concatenate(done), np.array([len(d) for d in done])
            else:
                raw = np.frombuffer(b"".join([words[r] for r in rows]), np.uint8).reshape(-1, width)
                ids, n = self._merge_rows(raw)
            count[rows] = n
            chunks.append(ids)
            places.append(rows)
        starts = np.cumsum(count) - count
        out = np.empty(int(count.sum()), np.int32)
        rows, ids = np.concatenate(places), np.concatenate(chunks)
        n = count[rows]
        at = np.repeat(starts[rows] - (np.cumsum(n) - n), n) + np.arange(len(ids))
        out[at] = ids
        return out, count

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 20 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_RANK)

    def _merge_rows(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of one length, a row each."""
        n, width = raw.shape
        ids = self.plain[raw]
        ids[:, -1] = self.final[raw[:, -1]]
        left = np.full(n, width)
        ranks = np.full((n, width), _NO_RANK, np.int32)  # of the pair that starts at each column
        ranks[:, :-1] = self._rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(n, width - 1)
        live = np.arange(n)
        columns = np.arange(width)
        out, size = np.zeros((n, width), np.int32), np.zeros(n, np.int64)
        while len(live):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(live)), at]
            done = best == _NO_RANK
            if done.any():
                out[live[done], :ids.shape[1]], size[live[done]] = ids[done], left[done]
                keep = ~done
                live, ids, ranks, left, at, best = live[keep], ids[keep], ranks[keep], left[keep], at[keep], best[keep]
                if not len(live):
                    break
            row = np.arange(len(live))
            after = columns[None, :ids.shape[1] - 1] > at[:, None]
            ids = np.where(after, ids[:, 1:], ids[:, :-1])
            ranks = np.where(after, ranks[:, 1:], ranks[:, :-1])
            ids[row, at] = self.merged[best]
            left = left - 1
            has = at > 0
            ranks[row[has], at[has] - 1] = self._rank(ids[row[has], at[has] - 1], ids[row[has], at[has]])
            last = at == left - 1
            ranks[row[last], at[last]] = _NO_RANK
            has = ~last
            ranks[row[has], at[has]] = self._rank(ids[row[has], at[has]], ids[row[has], at[has] + 1])
        return out[columns[None] < size[:, None]], size

    def _merge_long(self, word: bytes) -> np.ndarray:
        """The same for one long word, with a heap of pairs over a linked list."""
        raw = np.frombuffer(word, np.uint8)
        ids = self.plain[raw]
        ids[-1] = self.final[raw[-1]]
        ranks = self._rank(ids[:-1], ids[1:])
        heap = [(int(r), i) for i, r in enumerate(ranks.tolist()) if r != _NO_RANK]
        heapq.heapify(heap)
        ids, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        after[-1] = -1
        pair = dict(enumerate(ranks.tolist()))
        while heap:
            rank, i = heapq.heappop(heap)
            if pair.get(i) != rank:
                continue
            gone = after[i]
            ids[i], after[i] = int(self.merged[rank]), after[gone]
            pair.pop(gone, None)
            pair.pop(i)
            ids[gone] = -1
            if after[i] >= 0:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] >= 0:
                    new = int(self._rank(np.array([ids[a]]), np.array([ids[after[a]]]))[0])
                    pair[a] = new
                    if new != _NO_RANK:
                        heapq.heappush(heap, (new, a))
        return np.array([i for i in ids if i >= 0], np.int64)
