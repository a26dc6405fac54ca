"""Secret scanning over an incremental ledger of text blobs.

Texts are addressed by their SHA-256.  The ledger remembers, for every blob, the
rule versions it was scanned with and where they matched.  A run scans only
blob and rule-version pairs the ledger lacks, however many documents or
historical versions carry the same text, and findings are joined back to all of
them.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeatlas.llm.common import read_corpus
from tradeatlas.session import fresh_path


@dataclass(frozen=True)
class Rule:
    """A secret pattern; a match counts if its ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# Matches are leftmost and do not overlap.  Runs of hex digits are maximal, so
# their least length can stand in the pattern, which skips ordinary letters.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)

LEDGER_SCHEMA = ("run string, blob binary, scans array<struct<rule:string, kind:string, "
                 "gaps:array<int>, sizes:array<int>, kept:array<boolean>>>")


def blob_id(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(text: Column, rule: Rule, group: int) -> Column:
    return F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))


def _scan(text: Column, rule: Rule) -> Column:
    """Lengths of the matches and of the text between them, in code points."""
    return F.struct(
        F.lit(rule.name).alias("rule"), F.lit(rule.kind).alias("kind"),
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gaps"),
        F.transform(_matches(text, rule, 0), F.length).alias("sizes"),
        F.transform(_matches(text, rule, rule.group), lambda m: F.length(m) >= rule.least)
        .alias("kept"))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame | None:
    """The ledger's rows, or None before its first run."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def update_ledger(texts: DataFrame, ledger_dir: str, run: str, rules=RULES) -> DataFrame:
    """Scan the blobs of column ``text`` that some rule version has not seen yet.

    Null texts count as empty.  The new rows are appended in one commit; a run
    that stops earlier leaves the ledger as it was.  Returns the whole ledger.
    """
    spark = texts.sparkSession
    blobs = (texts.select(F.coalesce("text", F.lit("")).alias("text")).distinct()
             .withColumn("blob", blob_id(F.col("text"))))
    known = read_ledger(spark, ledger_dir)
    if known is None:
        seen = F.array().cast("array<string>")
    else:
        done = known.groupBy("blob").agg(
            F.flatten(F.collect_set(F.col("scans.rule"))).alias("seen"))
        blobs = blobs.join(done, "blob", "left")
        seen = F.coalesce("seen", F.array().cast("array<string>"))
    scans = F.filter(F.array(*[
        F.when(~F.array_contains(seen, rule.name), _scan(F.col("text"), rule)) for rule in rules]),
        lambda s: s.isNotNull())
    todo = ~F.forall(F.array(*[F.lit(r.name) for r in rules]), lambda r: F.array_contains(seen, r))
    (blobs.filter(todo).select(F.lit(run).alias("run"), "blob", scans.alias("scans"))
     .write.mode("append").parquet(ledger_dir))
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)


def ledger_findings(ledger: DataFrame, rules=RULES) -> DataFrame:
    """One row per finding of the given rules: ``blob, kind, start, end`` (end exclusive)."""
    names = [r.name for r in rules]
    hits = (ledger.select("run", "blob", F.explode("scans").alias("scan"))
            .filter(F.col("scan.rule").isin(names) & (F.size("scan.sizes") > 0))
            .select("run", "blob", "scan.rule", "scan.kind",
                    F.posexplode(F.arrays_zip("scan.gaps", "scan.sizes", "scan.kept"))
                    .alias("pos", "hit"))
            .filter(F.col("hit.sizes").isNotNull()))
    until = Window.partitionBy("run", "blob", "rule").orderBy("pos")
    end = F.sum(F.col("hit.gaps") + F.col("hit.sizes")).over(until)
    return (hits.withColumn("end", end).filter("hit.kept")
            .select("blob", "kind", (F.col("end") - F.col("hit.sizes")).alias("start"), "end")
            .distinct())


def findings_by_blob(ledger: DataFrame, rules=RULES) -> DataFrame:
    """Per blob with findings: their spans in text order, ties in rule order."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return (ledger_findings(ledger, rules).groupBy("blob").agg(F.sort_array(F.collect_list(
        F.struct("start", F.array_position(kinds, F.col("kind")).alias("order"), "end", "kind")))
        .alias("spans")))


def scan_documents(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets of every document, by way of the blob ledger in ``ledger_dir``.

    Returns counts per kind and all spans as ``kind:start:end`` text.  Documents
    without findings have zero counts and an empty list.  Without a given ledger
    the run starts a new one below the checkpoint folder.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    path = ledger_dir or fresh_path(spark, "secret-ledger")
    found = findings_by_blob(update_ledger(docs, path, run=path.rsplit("-", 1)[-1]))
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    listed = F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long")
              .alias(f"n_{rule.kind}") for rule in RULES]
    return (docs.select("doc_id", blob_id(F.col("text")).alias("blob"))
            .join(found, "blob", "left")
            .select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"),
                    listed.alias("spans")))


def hidden_runs(findings: DataFrame) -> DataFrame:
    """Per blob, the union of its findings in text order.

    ``runs`` holds ``shown``, where the readable text before a run begins, and the run's
    ``start`` and ``end``.  Findings may overlap; a run holds what no earlier one hides.
    """
    before = Window.partitionBy("blob").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return (findings.select("blob", "start", "end").distinct()
            .withColumn("shown", F.coalesce(F.max("end").over(before), F.lit(0)))
            .filter("end > shown").withColumn("start", F.greatest("start", "shown"))
            .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("shown", "start", "end")))
                                 .alias("runs")))


def masked(text: Column, runs: Column) -> Column:
    """``text`` with the characters of all ``runs`` replaced by asterisks."""
    def between(points: Column, start: Column, length: Column) -> Column:
        # The mark in front is taken for the byte order, so one in the text stays.
        part = F.substring(points, (4 * start + 1).cast("int"), (4 * length).cast("int"))
        return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), part), "UTF-32")

    def hide(points: Column) -> Column:
        parts = F.transform(runs, lambda r: F.concat(
            between(points, r["shown"], r["start"] - r["shown"]),
            F.repeat(F.lit("*"), (r["end"] - r["start"]).cast("int"))))
        last = F.element_at(runs, -1)["end"]
        return F.concat(F.array_join(parts, ""), between(points, last, F.length(points) / 4 - last))

    # Four bytes per code point: parts are found without reading the text from its start.
    # The array makes the lambda's argument, which is encoded once and not for every run.
    return F.transform(F.array(F.encode(text, "UTF-32")), hide)[0]


def mask_documents(docs: DataFrame, ledger_dir: str | None = None) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; all else stays as it is."""
    path = ledger_dir or fresh_path(docs.sparkSession, "secret-ledger")
    found = hidden_runs(ledger_findings(update_ledger(docs, path, run=path.rsplit("-", 1)[-1])))
    rows = docs.select(F.struct("*").alias("row"), blob_id(F.col("text")).alias("blob"))
    text = (F.when(F.col("runs").isNotNull(), masked(F.col("row.text"), F.col("runs")))
            .otherwise(F.col("row.text")))
    return rows.join(found, "blob", "left").select(*[
        text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
