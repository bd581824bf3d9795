"""Vector bin packing of documents and instruction data into training sequences."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybase.llm.corpus import read_documents, whole_text
from staybase.llm.tokens import encoder, gather, slices

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
PIECES = (
    "doc_id long, start long, length long, doc_tokens long, loss_tokens long, "
    "sequence_id long, offset long, ids binary"
)

Piece = tuple[int, int, int]  # item, start in the item, length


class Limits(NamedTuple):
    """What one training sequence may hold, and the padding up to which it counts as full."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096
    padding: int = 16


def place(lengths: np.ndarray, loss: np.ndarray, limits: Limits) -> Iterator[np.ndarray]:
    """Place items into sequences under all three limits; yields the items of one sequence at a time.

    The open sequence takes the item with the largest dot product of what it needs
    and what the sequence has left, both as shares of the limits. It closes when no
    item fits. Each item must fit an empty sequence.
    """
    needs = np.stack([lengths, np.ones(len(lengths)), loss], 1) / np.array(limits[:3], float)
    left = np.arange(len(lengths))
    while len(left):
        room, chosen, open_needs = np.ones(3), [], needs[left]
        fits = np.ones(len(left), bool)
        while True:
            fits &= (open_needs <= room + 1e-9).all(1)
            best = int(np.argmax(np.where(fits, open_needs @ room, -1.0)))
            if not fits[best]:
                break
            chosen.append(best)
            fits[best] = False
            room = room - open_needs[best]
        yield left[chosen]
        left = np.delete(left, chosen)


def refill(pieces: list[Piece], loss: Callable[[Piece], int], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences without padding for pieces that didn't fill theirs, by cutting where one is full.

    A sequence that ends short of its tokens is cut into some of falling powers of two.
    """
    left = pieces[::-1]
    while left:
        taken, tokens, borne = [], 0, 0
        while left and tokens < limits.tokens and len(taken) < limits.segments and borne < limits.loss_tokens:
            item, start, length = left.pop()
            fits = min(length, limits.tokens - tokens)
            while (more := loss((item, start, fits))) > limits.loss_tokens - borne:
                fits -= more - (limits.loss_tokens - borne)
            if not fits:
                left.append((item, start, length))
                break
            if fits < length:
                left.append((item, start + fits, length - fits))
            taken.append((item, start, fits))
            tokens, borne = tokens + fits, borne + more
        while taken:
            size, part = 1 << tokens.bit_length() - 1, []
            tokens -= size
            while size:
                item, start, length = taken.pop(0)
                if length > size:
                    taken.insert(0, (item, start + size, length - size))
                part.append((item, start, min(size, length)))
                size -= part[-1][2]
            yield part


def pack_block(lengths: np.ndarray, context: np.ndarray, limits: Limits) -> Iterator[list[Piece]]:
    """Pack one block of items, given their tokens and how many leading ones bear no loss."""

    def loss(piece: Piece) -> int:
        item, start, length = piece
        return max(0, start + length - max(start, int(context[item])))

    step = min(limits.tokens, limits.loss_tokens)
    cuts = -(-lengths // step)
    item = np.repeat(np.arange(len(lengths)), cuts)
    start = gather(np.zeros(len(lengths), np.int64), cuts) * step
    length = np.minimum(step, lengths[item] - start)
    borne = np.maximum(0, start + length - np.maximum(start, context[item]))
    pieces = list(zip(item.tolist(), start.tolist(), length.tolist(), strict=True))
    whole = length == limits.tokens
    yield from ([pieces[i]] for i in np.flatnonzero(whole))
    rest, short = np.flatnonzero(~whole), []
    for chosen in place(length[rest], borne[rest], limits):
        sequence = [pieces[i] for i in rest[chosen]]
        if sum(x[2] for x in sequence) >= limits.tokens - limits.padding:
            yield sequence
        else:
            short += sequence
    yield from refill(short, loss, limits)


def pack_sequences(
    docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = END_ID, context: str | None = None
) -> DataFrame:
    """Pack whole documents or instruction examples into sequences; one row per piece.

    ``docs`` needs doc_id and text; ``context`` may name a text column that comes before
    the text and bears no loss, as a prompt does. Other columns are ignored. Every text ends
    in ``end_id``; a missing one is empty. Rows that share an id are packed each on its own, and an
    empty table gives no pieces. Items longer than a sequence are cut, others only
    where a sequence would otherwise need padding. A sequence has ``limits.tokens``
    tokens, a power of two, or lacks at most ``limits.padding``.

    Returns doc_id, start (its document's tokens before the piece), length,
    doc_tokens, loss_tokens, sequence_id, offset and ids (32-bit, little-endian). Each
    map task packs its documents in blocks of bounded size; nothing is shuffled.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = encoder(tokenizer).encode, TaskContext.get().partitionId() << 33
        for block in slices(batches, "text"):
            ids, bounds = encode(block["text"], end_id)
            unborne = np.zeros(len(block), np.int64)
            if context is not None:
                before, at = encode(block["context"], end_id)
                unborne = np.diff(at) - 1
                starts = np.stack([at[:-1], bounds[:-1] + len(before)], 1).ravel()
                runs = np.stack([unborne, np.diff(bounds)], 1).ravel()
                ids = np.concatenate([before, ids])[gather(starts, runs)]
                bounds = np.concatenate([[0], np.cumsum(runs)[1::2]])
            lengths, rows = np.diff(bounds), []
            for pieces in pack_block(lengths, unborne, limits):
                offset = 0
                for piece in pieces:
                    rows.append((*piece, sequence, offset))
                    offset += piece[2]
                sequence += 1
            table = np.array(rows, np.int64)
            for part in np.split(table, range(50_000, len(table), 50_000)):
                item, start, length, number, offset = part.T
                packed = ids[gather(bounds[item] + start, length)].astype("<u4")
                ends = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
                borne = np.maximum(0, start + length - np.maximum(start, unborne[item]))
                yield pa.RecordBatch.from_arrays(
                    [
                        block["doc_id"].take(pa.array(item)).cast(pa.int64()),
                        *map(pa.array, (start, length, lengths[item], borne, number, offset)),
                        pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(packed)]),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "loss_tokens", "sequence_id", "offset", "ids"],
                )

    before = [whole_text(context).alias("context")] if context is not None else []
    chosen = docs.select("doc_id", whole_text().alias("text"), *before)
    return chosen.mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences, with a checksum of each piece's ids."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_sequences(read_documents(spark, root), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
