"""Rearranges texts so that a model learns to fill in the middle."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staybase.llm.corpus import read_documents, whole_text
from staybase.llm.tokens import slices

SPAN = 1 << 16
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class Markers(NamedTuple):
    """What stands before each part of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Positions:
    """Some of the positions in an array as a set that is compact however dense they are.

    Every span of 65,536 positions is a container of the kind that takes least room: an
    array of its members, a bitmap, or an array of runs. Cumulative cardinalities
    tell which container has the member of a given rank.
    """

    def __init__(self, member: np.ndarray):
        self.containers = [_container(member[at : at + SPAN]) for at in range(0, len(member), SPAN)]
        self.upto = np.cumsum([0] + [c.size for c in self.containers])

    def _each(self, container: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The containers asked for, each with the places in the question that ask for it."""
        order = np.argsort(container, kind="stable")
        number, first = np.unique(container[order], return_index=True)
        yield from zip(number.tolist(), np.split(order, first)[1:], strict=True)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """How many members are below each position."""
        found = np.empty(len(positions), np.int64)
        for k, at in self._each(positions // SPAN):
            here = self.containers[k].rank(positions[at] % SPAN) if k < len(self.containers) else 0
            found[at] = self.upto[k] + here
        return found

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members that have these many others below them."""
        found = np.empty(len(ranks), np.int64)
        for k, at in self._each(np.searchsorted(self.upto, ranks, "right") - 1):
            found[at] = k * SPAN + self.containers[k].select(ranks[at] - self.upto[k])
        return found


class Members:
    """A container that lists its members."""

    def __init__(self, member: np.ndarray):
        self.values = np.flatnonzero(member).astype(np.uint16)
        self.size = len(self.values)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.values, positions)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.values[ranks].astype(np.int64)


class Bitmap:
    """A container with a bit for each position and the number of members before each byte."""

    def __init__(self, member: np.ndarray):
        self.bits = np.packbits(member)
        counts = np.bitwise_count(self.bits)
        self.size = int(counts.sum())
        self.before = np.cumsum(counts, dtype=np.uint16) - counts  # wraps only past the last member

    def rank(self, positions: np.ndarray) -> np.ndarray:
        byte = np.append(self.bits, np.uint8(0))[positions >> 3]
        before = np.append(self.before.astype(np.int64), self.size)[positions >> 3]
        return before + np.bitwise_count(byte >> (8 - (positions & 7)).astype(np.uint16))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, ranks, "right") - 1
        within = np.cumsum(np.unpackbits(self.bits[byte][:, None], axis=1), axis=1)
        return byte * 8 + np.argmax(within > (ranks - self.before[byte])[:, None], axis=1)


class Runs:
    """A container that lists where runs of neighbouring members begin, and the members before each."""

    def __init__(self, member: np.ndarray):
        edges = np.flatnonzero(np.diff(member, prepend=False, append=False)).reshape(-1, 2)
        self.starts, lengths = edges[:, 0].astype(np.uint16), edges[:, 1] - edges[:, 0]
        self.size = int(lengths.sum())
        self.before = np.append(0, np.cumsum(lengths))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, positions, "right")
        last = np.maximum(run - 1, 0)
        return np.where(run > 0, np.minimum(self.before[last] + positions - self.starts[last], self.before[run]), 0)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, "right") - 1
        return self.starts[run] + (ranks - self.before[run])


def _container(member: np.ndarray) -> Members | Bitmap | Runs:
    """The smallest container for these members: 2 bytes each, 1 bit a position or 4 bytes a run."""
    members, runs = np.count_nonzero(member), (np.count_nonzero(member[1:] != member[:-1]) + 2) // 2
    if 4 * runs < min(2 * members, SPAN // 8):
        return Runs(member)
    return Members(member) if 2 * members <= SPAN // 8 else Bitmap(member)


def unit_ends(data: np.ndarray, starts: np.ndarray, unit: str) -> Positions:
    """The last byte of every unit of the texts that begin at ``starts`` in ``data``.

    Lines end with their line break, words with the white space after them, and a text ends its last unit.
    """
    following = np.append(data[1:], np.uint8(32))
    if unit == "line":
        last = data == 10
    elif unit == "word":
        space = lambda x: (x == 32) | (x - np.uint8(9) < 5)
        last = space(data) & ~space(following)
    elif unit == "character":
        last = following & 0xC0 != 0x80
    else:
        raise ValueError(f"unknown unit {unit!r}")
    ends = np.append(starts[1:], len(data))
    last[ends[ends > starts] - 1] = True
    return Positions(last)


def draws(ids: list, seed: int) -> np.ndarray:
    """Four random numbers of 32 bits for each document, the same in every run; a missing id counts as empty text."""
    named = [f"{seed}:{'' if i is None else i}".encode() for i in ids]
    return np.frombuffer(b"".join(hashlib.sha256(x).digest()[:16] for x in named), ">u4").reshape(-1, 4).astype(np.int64)


FILLS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def fill_middle(
    docs: DataFrame, unit: str = "line", seed: int = 7, percent: int = 100, suffix_first: int = 50, markers: Markers = Markers()
) -> DataFrame:
    """Move the middle of each text to its end, with a marker before each part.

    ``docs`` needs doc_id and text; other columns are ignored and a missing text counts as
    empty. Texts are cut in two places between units (``line``, ``word`` or ``character``), drawn by
    ``seed`` and doc_id, so rows that share an id and a text are cut alike. Of ``percent`` of
    the texts, ``suffix_first`` percent begin with the suffix (form spm), others with the prefix
    (psm). The rest, empty texts and those that hold a marker stay as they are (plain).

    Returns one row per row of ``docs``: doc_id, n (units), form, prefix_chars and middle_chars
    (NULL if plain) and output. Both cuts come from one compact set of all unit ends in a
    batch of texts. Nothing is shuffled.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch["text"]
            offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
            units = unit_ends(data, starts, unit)
            before = units.rank(starts)
            n = units.rank(ends) - before
            draw = draws(batch["doc_id"].to_pylist(), seed)
            cuts = np.sort(draw[:, :2] % (n + 1)[:, None], axis=1)
            at = np.repeat(starts[:, None], 2, axis=1)
            at[cuts > 0] = units.select((before[:, None] + cuts - 1)[cuts > 0]) + 1
            marked = np.zeros(len(texts), bool)
            for marker in markers:
                marked |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
            plain = (n == 0) | marked | (draw[:, 2] % 100 >= percent)
            form = np.where(plain, PLAIN, np.where(draw[:, 3] % 100 < suffix_first, SUFFIX_FIRST, PREFIX_FIRST))

            rows, whole = [], data.tobytes()
            for k, (a, (b, c), d) in enumerate(zip(starts.tolist(), at.tolist(), ends.tolist(), strict=True)):
                if plain[k]:
                    rows.append((None, None, whole[a:d].decode()))
                    continue
                prefix, middle, suffix = whole[a:b].decode(), whole[b:c].decode(), whole[c:d].decode()
                parts = [markers.prefix + prefix, markers.suffix + suffix]
                rows.append((len(prefix), len(middle), "".join(parts[:: 1 if form[k] == PREFIX_FIRST else -1]) + markers.middle + middle))
            chars, more, output = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()), pa.array(n), pa.array(form.tolist(), pa.string()),
                    pa.array(chars, pa.int64()), pa.array(more, pa.int64()), pa.array(output, pa.string()),
                ],
                names=[x.split()[0] for x in FILLS.split(", ")],
            )

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(rearrange, FILLS)


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_middle`` turned into ``output``."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers))
    in_order = F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == PLAIN, output).otherwise(in_order)


def document_fills(spark: SparkSession, root: str) -> DataFrame:
    """``fill_middle`` over the lines of the ``documents`` table, with digests of the output and the text restored from it."""
    filled = fill_middle(read_documents(spark, root))
    return filled.select(
        *filled.columns[:-1],
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
