"""Finds license notices, whole or slightly reworded, by diagonal voting on runs of words."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staybase.llm.corpus import ascii_lower, id_key, id_of, read_documents, whole_text

RUN = 3
END = -1
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """Words that tell a license. ``alike`` is the share of their runs that a text must hold.

    They are in lower case with single spaces. A notice that must stand word for word has 1.0;
    of others, texts may leave out some words or put some in.
    """

    label: str
    words: str
    alike: float = 1.0


PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
NOTICES = (
    *PHRASES,
    Notice("apache", "licensed under the apache license"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("mit", "under the mit license"),
    Notice(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        0.7,
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
        0.7,
    ),
    Notice(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
        0.7,
    ),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        0.7,
    ),
    Notice(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license",
        0.7,
    ),
)
def word_list(text: Column) -> Column:
    """All words with A-Z in lower case: runs of letters, digits and any characters beyond ASCII."""
    return F.array_remove(F.split(ascii_lower(text), NOT_WORD), "")


def word_runs(words: str) -> Column:
    """Each place in a list of words with the words from there on: pos and run, which has a, b and c."""
    later = [F.slice(words, n, F.size(words)).alias(c) for n, c in ((2, "b"), (3, "c"))]
    return F.posexplode(F.arrays_zip(F.col(words).alias("a"), *later)).alias("pos", "run")


def notice_runs(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    """The runs of ``RUN`` words of all notices; one of two words is a single run.

    ``least`` is how many runs of the notice a span must hold, ``slack`` how far apart the
    diagonals in a span may be. The empty word, which no text has, marks the end of a text.
    """
    if any(not 2 <= n.words.count(" ") + 1 < 63 + RUN for n in notices):
        raise ValueError(f"a notice needs 2 to {62 + RUN} words")
    rows = [F.struct(F.lit(i).alias("notice"), *[F.lit(v).alias(k) for k, v in n._asdict().items()]) for i, n in enumerate(notices)]
    end = F.struct(F.lit(END).alias("notice"), F.lit("").alias("label"), F.lit("").alias("words"), F.lit(1.0).alias("alike"))
    runs = F.greatest(F.size("words") - (RUN - 1), F.lit(1))
    return (
        spark.range(1)
        .select(F.inline(F.array(end, *rows)))
        .withColumn("words", F.split("words", " "))
        .withColumns({"runs": runs, "slack": F.when(F.col("alike") < 1, F.floor(F.size("words") / 5)).otherwise(0)})
        .select("notice", "label", "runs", F.ceil(F.col("runs") * F.col("alike")).alias("least"), "slack", word_runs("words"))
        .where(F.col("pos") < F.col("runs"))
        .select("notice", "label", "runs", "least", "slack", F.col("pos").alias("place"), F.col("run").alias("known"))
        .withColumn("key", F.xxhash64("known.a", "known.b"))
    )


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """All places of ``notices`` in every document.

    ``docs`` needs doc_id and text; other columns are ignored, a missing text counts as
    empty and a missing id is an id of its own. Returns one row per row of ``docs``, repeated
    ones too: doc_id, n_words and finds, an array of (start, notice, label, alike) in order. start
    counts words from 0, notice is the place in ``notices``, alike the share of its runs found.

    Each run of words looks up the notices that have it, by a hash and then by the words
    themselves, and votes for a diagonal: its place in the text less that in the notice. Words that
    stand as in the notice vote for the same one. Neighbouring diagonals of a notice that needn't
    stand word for word are taken together, so a word put in or left out only costs the runs
    across it. A span counts if enough of the notice's runs are in it. The notices are
    sent to all tasks; only votes, and a row for the end of each text, leave the scan.
    """
    text = [id_key().alias("id"), F.xxhash64(whole_text()).alias("version")]
    runs = docs.select(*text, F.concat(word_list(whole_text()), F.array(F.lit(""))).alias("words")).select("id", "version", word_runs("words"))
    same = F.col("run.a") == F.col("known.a")
    for c in ("b", "c"):
        same &= F.col(f"known.{c}").isNull() | F.coalesce(F.col(f"run.{c}") == F.col(f"known.{c}"), F.lit(False))
    span = ["id", "version", "notice", "label", "least", "runs"]
    along = Window.partitionBy("id", "version", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack")
    spans = (
        runs.withColumn("key", F.xxhash64("run.a", "run.b"))
        .join(F.broadcast(notice_runs(docs.sparkSession, notices)), "key")
        .where(same)
        .select(*span, "slack", "place", "pos", (F.col("pos") - F.col("place")).alias("diagonal"))
        .repartition("id", "version")  # serves all groupings below
        .groupBy(*span, "slack", "diagonal")
        .agg(
            F.bit_or(F.expr("shiftleft(1L, place)")).alias("found"),
            F.min("pos").alias("start"),
            F.count("*").alias("copies"),
        )
        .withColumn("number", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
        .groupBy(*span, "number")
        .agg(F.bit_or("found").alias("found"), F.min("start").alias("start"), F.max("copies").alias("copies"))
        .where(F.bit_count("found") >= F.col("least"))
    )
    is_end = F.col("notice") == END
    find = F.struct("start", "notice", "label", (F.bit_count("found") / F.col("runs")).alias("alike"))
    return (
        spans.groupBy("id", "version")
        .agg(
            F.max(F.when(is_end, F.col("start"))).cast("long").alias("n_words"),
            F.array_sort(F.collect_list(F.when(~is_end, find))).alias("finds"),
            F.max(F.when(is_end, F.col("copies"))).alias("copies"),
        )
        .select(id_of("id").alias("doc_id"), "n_words", "finds", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .drop("copy")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices of the ``documents`` table, with places and labels of ``PHRASES`` on their own.

    These must stand word for word, so their columns stay as they are when other notices change.
    """
    phrases = F.filter("finds", lambda x: x["notice"] < len(PHRASES))
    starts = F.transform(phrases, lambda x: x["start"])
    labels = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda x: x["label"]))), ",")
    return scan_licenses(read_documents(spark, root)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels("finds").alias("labels"),
        F.coalesce(F.array_max(F.transform("finds", lambda x: x["alike"])), F.lit(0.0)).alias("score"),
    )
