"""Fast token ids for many texts from a tokenizer whose tokens never cross white space."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MARK = "\x01"
KNOWN_WORDS = 300_000
AT_ONCE = 2 << 20


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of all the given runs, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class WordEncoder:
    """Encodes texts by looking up the ids of their words.

    The tokenizer must drop white space and never join what it separates, so the
    ids of a text are those of its words in turn. Words repeat a lot, and encoding
    each once is several times faster than encoding whole texts. Up to
    ``KNOWN_WORDS`` words are remembered between calls, which bounds the memory;
    other words are encoded once a call.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._encode([MARK])
        self.known: dict[str, int] = {}
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.array(x.ids, np.uint32) for x in found] or [np.zeros(0, np.uint32)])

    def _each(self, words: list[str], step: int = 1000) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and how many each has, by encoding many at once with marks between them."""
        ends_word = f" {MARK} "
        ids = self._encode([ends_word.join(words[i : i + step]) + ends_word for i in range(0, len(words), step)])
        marked = ids == self.mark[0]
        ends = np.flatnonzero(marked)
        if len(self.mark) > 1 or len(ends) != len(words):  # a word holds the mark itself
            each = [self._encode([w]) for w in words]
            return np.concatenate(each), np.array([len(x) for x in each])
        return ids[~marked], np.diff(ends, prepend=-1) - 1

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and where each text's ids begin and end.

        A missing text has no ids but its end. Some texts are encoded at a time, which bounds the memory.
        """
        column = pa.RecordBatch.from_arrays([texts], names=["text"])
        ids, lengths = zip(*[self._encode_some(x["text"], end) for x in slices(iter([column]), "text", size=AT_ONCE)], strict=True)
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])

    def _encode_some(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, each followed by ``end``, and how many each text has."""
        texts = pc.fill_null(texts, "")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens heed case
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,]\s)", r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        bounds = words.offsets.to_numpy().astype(np.int64)
        coded = words.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        bounds -= bounds[0]

        distinct = coded.dictionary.to_pylist()
        row = np.fromiter((self.known.get(w, -1) for w in distinct), np.int64, len(distinct))
        missing = np.flatnonzero(row < 0)
        new = [distinct[i] for i in missing]
        ids, lengths = self._each(new) if new else (self.ids[:0], self.lengths[:0])
        row[missing] = len(self.known) + np.arange(len(new))
        all_ids = np.concatenate([self.ids, ids, np.array([end], np.uint32)])
        all_lengths = np.concatenate([self.lengths, lengths, [1]])
        room = max(0, KNOWN_WORDS - len(self.known))
        if new[:room]:
            self.known.update(zip(new[:room], range(len(self.known), KNOWN_WORDS)))
            self.lengths = all_lengths[: len(self.known)]
            self.ids = all_ids[: self.lengths.sum()]

        rows = np.insert(row[coded.indices.to_numpy()], bounds[1:], len(all_lengths) - 1)
        starts, run = (np.cumsum(all_lengths) - all_lengths)[rows], all_lengths[rows]
        upto = np.concatenate([[0], np.cumsum(run)])
        return all_ids[gather(starts, run)], np.diff(upto[bounds + np.arange(len(bounds))])


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of the file ``path``, kept by each Python worker from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def slices(batches: Iterator[pa.RecordBatch], text: str, rows: int = 2500, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into slices of at most ``rows`` rows and about ``size`` bytes in the column ``text``."""
    for batch in batches:
        at = 0
        while at < len(batch):
            n = min(rows, len(batch) - at)
            while n > 1 and batch[text].slice(at, n).nbytes > size:
                n //= 2
            yield batch.slice(at, n)
            at += n
