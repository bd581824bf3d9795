"""Scans for leaked credentials that read every distinct text once per version of a rule."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staybase.llm.corpus import id_key, id_of, read_documents, salt, whole_text
from staybase.sources.tables import fresh_folder, read_if_present

SALTS = 16
LEDGER = "digest string, rule string, version int, spans array<struct<start: int, end: int>>"


class Rule(NamedTuple):
    """Matches of ``pattern`` are findings if their ``group`` has ``least`` characters or more.

    Raise ``version`` with every change, so that texts scanned before are scanned again.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _pieces(rule: Rule) -> Column:
    """The lengths that the spans follow from: of the text before each match, the match, its group.

    The last piece is the text after the last match, so every text has one at least.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match")
    )
    lengths = F.transform(
        pieces,
        lambda x: F.struct(
            F.char_length(x["gap"]).alias("gap"),
            F.char_length(x["match"]).alias("match"),
            F.char_length(F.regexp_extract(x["match"], rule.pattern, rule.group)).alias("checked"),
        ),
    )
    nothing = F.array(F.struct(F.lit(0).alias("gap"), F.lit(None).cast("int").alias("match"), F.lit(None).cast("int").alias("checked")))
    return F.when(text.rlike(rule.pattern), lengths).otherwise(nothing)


def scan_new(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Scan texts for the rules that the ledger doesn't hold for them yet, and add what is found.

    ``versions`` has digest and text, any number of rows for a text. The ledger is a
    Parquet folder with a row for each text digest, rule and rule version scanned,
    findings or not; a run that fails adds nothing.
    """
    spark = versions.sparkSession
    blobs = versions.groupBy("digest").agg(F.first("text").alias("text"))
    due = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules])
    known = read_if_present(lambda: spark.read.schema(LEDGER).parquet(ledger))
    if known is None:
        todo = blobs.withColumn("todo", due)
    else:
        seen = known.groupBy("digest").agg(F.collect_set(F.struct("rule", "version")).alias("seen"))
        todo = blobs.join(seen, "digest", "left").withColumn(
            "todo", F.when(F.col("seen").isNull(), due).otherwise(F.array_except(due, "seen"))
        )
    scans = [
        F.when(
            F.array_contains("todo.rule", r.name),
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), _pieces(r).alias("pieces")),
        )
        for r in rules
    ]
    so_far = Window.partitionBy("digest", "rule").orderBy("pos")
    rule = {r.name: r for r in rules}
    enough = F.array_contains(F.array(*map(F.lit, [n for n, r in rule.items() if not r.least])), F.col("rule"))
    for r in rules:
        enough |= (F.col("rule") == r.name) & (F.col("piece.checked") >= r.least)
    span = F.struct((F.col("end") - F.col("piece.match")).alias("start"), F.col("end").cast("int").alias("end"))
    (
        todo.where(F.size("todo") > 0)
        .select("digest", F.explode(F.array_compact(F.array(*scans))).alias("scan"))
        .select("digest", "scan.rule", "scan.version", F.posexplode("scan.pieces").alias("pos", "piece"))
        .withColumn("end", F.sum(F.col("piece.gap") + F.coalesce("piece.match", F.lit(0))).over(so_far))
        .groupBy("digest", "rule", "version")
        .agg(F.array_sort(F.collect_list(F.when(F.col("piece.match").isNotNull() & enough, span))).alias("spans"))
        .select(F.col("digest"), "rule", "version", F.col("spans").cast("array<struct<start: int, end: int>>"))
        .write.mode("append")
        .parquet(ledger)
    )


def find_secrets(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, salts: int = SALTS) -> DataFrame:
    """All findings of the current rules in every document, scanning only what is new.

    ``docs`` needs doc_id and text; other columns are ignored, a missing text counts
    as empty. Returns one row per row of ``docs``: doc_id and findings, an array of
    (start, rank, kind, end) in order of start and then of the rules; positions count
    characters, ends are exclusive. Matches of one rule don't overlap.

    Equal texts are scanned once, however many documents, paths or versions hold
    them. The findings of a text meet its holders in salted groups.
    """
    held = docs.select(
        "doc_id", F.sha2(whole_text(), 256).alias("digest"), whole_text().alias("text"), salt("doc_id", salts).alias("salt")
    )
    scan_new(held.select("digest", "text"), ledger, rules)
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))])
    current = F.lit(False)
    for r in rules:
        current |= (F.col("rule") == r.name) & (F.col("version") == r.version)
    findings = (
        docs.sparkSession.read.schema(LEDGER)
        .parquet(ledger)
        .where(current & (F.size("spans") > 0))
        .dropDuplicates(["digest", "rule"])
        .select("digest", "rule", F.explode("spans").alias("span"))
        .groupBy("digest")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("span.start", rank[F.col("rule")].alias("rank"), F.col("rule").alias("kind"), "span.end")
                )
            ).alias("findings")
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    return (
        held.drop("text")
        .join(findings, ["digest", "salt"], "left")
        .select("doc_id", F.coalesce("findings", F.array().cast(findings.schema["findings"].dataType)).alias("findings"))
    )


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Findings per document of the ``documents`` table, counted and listed as kind:start:end.

    ``base_sha256`` is the digest of the list of the first three rules alone, which
    tells whether a change of the further rules left their findings as they were.
    """
    base = [r.name for r in RULES[:3]]
    found = find_secrets(read_documents(spark, root), fresh_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(_listed(F.filter("findings", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
    )
