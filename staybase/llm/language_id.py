"""Language identification by averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staybase.llm.corpus import read_documents, whole_text

UNKNOWN = "und"
BUCKET_BITS = 15
NGRAM = 4
STEP = 1 << 20
PREDICTIONS = "doc_id long, lang_pred string, score double, rejected boolean"

# ASCII letters count as themselves, other ASCII characters as a space; bytes of other characters stay.
BYTES = np.arange(256, dtype=np.uint32)
BYTES[:128] = [i if chr(i).isalpha() else 32 for i in range(128)]


class Model(NamedTuple):
    """A trained classifier; ``table`` holds each subword's part of the class scores."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least_score: float


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of all subwords, with the text that each is of, in steps of bounded size.

    A subword is ``NGRAM`` bytes of lower-case text, spaces around words included.
    """
    padded = pc.binary_join_element_wise("  ", pc.utf8_lower(pc.fill_null(texts, "")), "  ", "")
    offsets = np.frombuffer(padded.buffers()[1], np.int32)[padded.offset : padded.offset + len(padded) + 1]
    data = np.frombuffer(padded.buffers()[2], np.uint8)
    last = offsets[1:].astype(np.int64) - NGRAM
    for a in range(int(offsets[0]), int(offsets[-1]), STEP):
        b = min(a + STEP, int(offsets[-1]))
        part = BYTES[data[a : b + NGRAM - 1]]
        n = min(b - a, len(part) - NGRAM + 1)
        gram = part[:n].copy()
        for k in range(1, NGRAM):
            gram |= part[k : k + n] << np.uint32(8 * k)
        gram *= np.uint32(2654435769)
        text = np.searchsorted(offsets, np.arange(a, a + n), "right") - 1
        whole = np.arange(a, a + n) <= last[text]
        yield (gram >> np.uint32(32 - BUCKET_BITS))[whole], text[whole]


def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each text has each subword bucket: a bounded summary of a text of any length."""
    for batch in batches:
        for i in range(len(batch)):
            counts = sum(np.bincount(h, minlength=1 << BUCKET_BITS) for h, _ in subwords(batch["text"].slice(i, 1)))
            buckets = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["lang"].slice(i, 1),
                    pa.array([buckets.astype("<u4").tobytes()]),
                    pa.array([counts[buckets].astype("<f4").tobytes()]),
                ],
                names=["lang", "buckets", "counts"],
            )


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(rows: list, size: int = 16, steps: int = 500, batch: int = 64, rate: float = 0.5, seed: int = 0) -> Model:
    """Train on profiles by stochastic gradient descent, then calibrate on a fifth that was left out.

    The temperature that makes the left-out languages most likely turns scores into
    probabilities. ``least_score`` rejects at most one in a thousand of the left-out
    texts that the model gets right, and never asks for more than even odds.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({r.lang for r in rows})
    truth = np.array([languages.index(r.lang) for r in rows])
    embed = rng.normal(0, 0.1, (1 << BUCKET_BITS, size)).astype(np.float32)
    out, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)

    shares = [(np.frombuffer(r.buckets, "<u4"), np.frombuffer(r.counts, "<f4")) for r in rows]
    shares = [(buckets, counts / max(counts.sum(), 1)) for buckets, counts in shares]

    def dense(chosen: np.ndarray) -> np.ndarray:
        x = np.zeros((len(chosen), 1 << BUCKET_BITS), np.float32)
        for i, k in enumerate(chosen):
            x[i, shares[k][0]] = shares[k][1]
        return x

    order = rng.permutation(len(rows))
    left_out, learned = order[: len(rows) // 5], order[len(rows) // 5 :]
    for done in range(steps):
        chosen = rng.choice(learned, batch)
        x = dense(chosen)
        hidden = x @ embed
        error = _softmax(hidden @ out + bias)
        error[np.arange(batch), truth[chosen]] -= 1
        step = rate * (1 - done / steps)
        back = error @ out.T
        out -= step * hidden.T @ error
        bias -= step * error.mean(0)
        embed -= step * x.T @ back
    table = embed @ out
    scores = np.concatenate([dense(c) @ table + bias for c in np.array_split(left_out, -(-len(left_out) // 256 or 1))])
    right = truth[left_out]

    def loss(heat: float) -> float:
        return -np.log(_softmax(scores / heat)[np.arange(len(right)), right] + 1e-12).sum()

    heat = min(np.geomspace(0.05, 20, 60), key=loss) if len(right) else 1.0
    sure = _softmax(scores / heat)
    correct = np.sort(sure.max(1)[sure.argmax(1) == right])
    least = float(min(0.5, correct[len(correct) // 1000])) if len(correct) else 0.0
    return Model(languages, (table / heat).astype(np.float32), bias / heat, least)


def train(labelled: DataFrame, per_language: int = 1000) -> Model | None:
    """Fit a model on about ``per_language`` texts of each language, chosen by a hash of their text.

    ``labelled`` has text and lang; rows without either are left out. Only the
    profiles of the sample reach the driver. None if there is nothing to learn from.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_language / n)])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    sample = rows.where(draw < share[F.col("lang")]).mapInArrow(
        profiles, "lang string, buckets binary, counts binary"
    )
    found = sorted(sample.collect(), key=lambda r: (r.lang, r.buckets, r.counts))
    return fit(found) if found else None


def classify(texts: pa.Array, model: Model | None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The language of each text, its calibrated probability, and whether the text is rejected."""
    n = len(texts)
    if model is None:
        return [UNKNOWN] * n, np.zeros(n), np.ones(n, bool)
    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    readable = pc.fill_null(has_letter, False).to_numpy(zero_copy_only=False)
    sums, parts = np.zeros((n, len(model.languages))), np.zeros(n)
    for buckets, text in subwords(texts):
        if len(text):
            first = np.flatnonzero(np.diff(text, prepend=-1))
            sums[text[first]] += np.add.reduceat(model.table[buckets], first)
            parts += np.bincount(text, minlength=n)
    sure = _softmax(sums / np.maximum(parts, 1)[:, None] + model.bias)
    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(sure.argmax(1), readable, strict=True)]
    score = np.where(readable, sure.max(1), 0.0)
    return names, score, ~readable | (score < model.least_score)


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score, rejected.

    ``docs`` needs doc_id and text; nothing else is looked at. The score is the
    calibrated probability of the language. A text that is missing or has no letter
    gets the language ``und`` with score 0 and is rejected, as is one whose score is
    under the model's least, and every text if there is no model.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score, rejected = classify(batch["text"], model)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.select("doc_id", "text").mapInArrow(label, PREDICTIONS)


def readable_documents(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, all columns kept.

    The model learns from the column lang of the same documents.
    """
    model = train(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~classify(batch["text"], model)[2]))

    return docs.mapInArrow(keep, docs.schema)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one of ``parts`` by a checksum of its id."""
    digest = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(digest % parts == part, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted languages of the ``documents`` table, by a model that never saw one in four of them."""
    docs = read_documents(spark, root)
    model = train(docs.where(~held_out(4, 2)))
    return predict(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "rejected")
