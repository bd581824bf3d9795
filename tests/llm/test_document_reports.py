"""What the jobs over a stored ``documents`` table return, digests included, against plain Python."""

from __future__ import annotations

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from staybase.llm import exact_dedup, fill_middle, license_scan
from staybase.sources.tables import table_path
from tests.conftest import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


@pytest.fixture(scope="module")
def texts():
    stored = pq.read_table(table_path(data_dir("odd"), "documents"), columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] or "" for r in stored}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_fills_of_documents(spark, texts):
    found = fill_middle.document_fills(spark, data_dir("odd")).collect()
    assert len(found) == len(texts)
    for r in found:
        text, draw = texts[r.doc_id], sha256(f"7:{r.doc_id}")
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        first, second, _, kind = (int(draw[k : k + 8], 16) for k in range(0, 32, 8))
        a, b = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        want = ("plain", None, None, sha256(text))
        if text and not re.search("<[PSM]>", text):
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if kind % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
            want = ("spm" if kind % 100 < 50 else "psm", len(prefix), len(middle), sha256(output))
        assert tuple(r)[1:] == (len(lines), *want, sha256(text))


def test_licenses_of_documents(spark, texts):
    found = license_scan.document_licenses(spark, data_dir("odd")).collect()
    assert len(found) == len(texts)
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].translate(LOWER))
        places = [
            (k, label) for label, phrase in PHRASES.items() for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split()
        ]
        starts, labels = [k for k, _ in places], sorted({label for _, label in places})
        assert tuple(r)[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) and (r.score == 1 if places else 0 <= r.score <= 1)


def test_copies_of_documents(spark, texts):
    last = {}
    for i, text in texts.items():
        last[text] = max(i, last.get(text, i))
    for r in exact_dedup.document_copies(spark, data_dir("odd")).collect():
        text = texts[r.doc_id]
        assert (r.keep_id, r.kept, r.text_sha256) == (last[text], last[text] == r.doc_id, sha256(text))
