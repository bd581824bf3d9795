"""Fill-in-the-middle, the filter audit and license notices against plain Python on small tables."""

from __future__ import annotations

import collections
import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from staybase.llm import fill_middle, filter_audit, license_scan

SCHEMA = "doc_id long, text string, lang string, pos int, id string, key string, label string, first string, form string, n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MIT = license_scan.NOTICES[-2].words

# Invented text for these tests.
TEXTS = [
    None, "", "\n", "\n\n\nx", "one line", "one\ntwo\nthree\n", "é\n東京 🎉\nlast é", "has <P> in it\nand more\n", "a" * 70_000 + "\nb\n" * 9,
    "All rights reserved. ALL  RIGHTS-RESERVED all rights", "cc by cc by cc-by-nc 4.0", "cc", "by cc", "GNU General Public License",
    " ".join(f"Word{i}" for i in range(300)), "the same words " * 100, "the same words " * 100, "SHOUT $ " * 250, "SHOUT $ " * 250, "| x",
    f"Before. {MIT.title()}. After.", MIT.replace("free of charge", "free of any charge").replace(" software ", " work ", 1),
    " ".join(MIT.split()[::-1]), "Kelvin K and İ stay", "tab\there\x0band\x1cthere",
]
ROWS = [(i * 3, t, [None, "en", "", "fr"][i % 4], 7, "clash", "clash", "clash", "clash", "clash", 9) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*ROWS, ROWS[5], (None, *ROWS[5][1:])], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, rows=len(TEXTS)):
    found = df.collect()
    assert len(found) == rows + 2 and collections.Counter(r.doc_id for r in found)[15] == 2
    return {r.doc_id: r for r in found}


@pytest.mark.parametrize("share", [0, 0.001, 0.2, 0.5, 0.999, 1, "runs"])
def test_positions_rank_and_select(share):
    rng, n = np.random.default_rng(1), 200_123
    member = np.repeat(rng.random(n // 500 + 1) < 0.5, 500)[:n] if share == "runs" else rng.random(n) < share
    found, members = fill_middle.Positions(member), np.flatnonzero(member)
    asked = np.append(rng.integers(0, n, 2000), [0, n])
    assert (found.rank(asked) == np.searchsorted(members, asked)).all()
    assert (found.select(np.arange(len(members))[::7]) == members[::7]).all()


UNITS = {"line": r"[^\n]*\n|[^\n]+", "word": r"[ \t-\r]*[^ \t-\r]*[ \t-\r]*", "character": r"(?s)."}


@pytest.mark.parametrize("unit", UNITS)
def test_fills_are_cut_between_units_and_can_be_undone(docs, empty, unit):
    filled = fill_middle.fill_middle(docs, unit, percent=80)
    forms = collections.Counter()
    for i, r in by_id(filled.withColumn("restored", fill_middle.restored(F.col("output"), F.col("form")))).items():
        text = TEXTS[5 if i is None else i // 3] or ""
        units = [x for x in re.findall(UNITS[unit], text) if x]
        if unit == "word" and text[:1].isspace():
            units = [x for x in re.split(r"(?<=[ \t-\r])(?=[^ \t-\r])", text) if x]
        draw = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
        draw = [int(draw[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in draw[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        want = (len(units), "plain", None, None, text)
        if text and "<P>" not in text and draw[2] % 100 < 80:
            psm = f"<P>{prefix}<S>{suffix}<M>{middle}"
            spm = f"<S>{suffix}<P>{prefix}<M>{middle}"
            want = (len(units), *(("spm", len(prefix), len(middle), spm) if draw[3] % 100 < 50 else ("psm", len(prefix), len(middle), psm)))
        assert tuple(r)[1:6] == want and r.restored == text
        forms[r.form] += 1
    assert len(forms) == 3
    assert fill_middle.fill_middle(empty, unit).count() == 0


def test_audit_equals_filtering_in_every_order(spark, docs, empty):
    labels = spark.createDataFrame([(0, 1, 0), (12, 1, 1), (48, 1, 1), (54, 0, 1), (54, None, 0), (999, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = {0, 12, 48}, {12, 48, 54}
    rows = [(-1, TEXTS[5], "fr")] + [(i, t or "", lang or "") for i, t, lang, *_ in [*ROWS, ROWS[5]]]

    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any(t == text and k < i for k, t, _ in rows),
        }
        return {k for k, bad in checks.items() if bad}

    failed = [(i, lang, fails(i, t)) for i, t, lang in rows]
    null_lang = ROWS[5][2]
    failed[0] = (-1, null_lang, failed[0][2])
    want, in_all = {}, collections.Counter()
    for order in itertools.permutations("ABCDE"):
        for part in {"", "en", "fr"}:
            left = [(i, f) for i, p, f in failed if p == part]
            alone = collections.Counter("".join(sorted(f)) for _, f in left)
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                before = sum(1 for _, p, f in failed if p == part and name in f) - len(gone)
                left = [(i, f) for i, f in left if name not in f]
                in_all[part, name] += len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), before, alone[name], len(good & set(gone)), len(toxic & set(gone)))
    found = filter_audit.audit_filters(filter_audit.failed_filters(docs), labels, "ABCDE").collect()
    assert len(found) == len(want) == 3 * 120 * 5
    for r in found:
        assert tuple(r)[3:] == (*want[tuple(r)[:3]], in_all[r.part, r.filter_order[r.step - 1]])
    assert filter_audit.audit_filters(filter_audit.failed_filters(empty), labels, "ABCDE").count() == 0


def test_phrases_are_found_wherever_they_stand(docs, empty):
    for i, r in by_id(license_scan.scan_licenses(docs)).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (TEXTS[5 if i is None else i // 3] or "").translate(LOWER))
        places = []
        for number, notice in enumerate(license_scan.NOTICES):
            phrase = notice.words.split()
            if notice.alike == 1:
                places += [(k, number) for k in range(len(words)) if words[k : k + len(phrase)] == phrase]
        assert r.n_words == len(words)
        assert [(x.start, x.notice) for x in r.finds if license_scan.NOTICES[x.notice].alike == 1] == sorted(places)
    assert license_scan.scan_licenses(empty).count() == 0


def test_reworded_notices_are_found_once_and_shuffled_ones_not(docs):
    finds = {i: [(x.start, x.label, x.alike) for x in r.finds] for i, r in by_id(license_scan.scan_licenses(docs)).items()}
    assert finds[60] == [(1, "mit", 1.0)]
    [(start, label, alike)] = finds[63]
    assert (start, label) == (0, "mit") and 0.7 <= alike < 1
    assert finds[66] == []
    with pytest.raises(ValueError, match="words"):
        license_scan.scan_licenses(docs, [license_scan.Notice("x", "one")])
