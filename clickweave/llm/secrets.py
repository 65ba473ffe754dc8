"""Secrets in texts, found once per text version and rule version.

The ledger under a shared folder addresses every text by its SHA-256.  A run
first looks up which rules each text has already met, in the versions in force,
and scans only what is left, each distinct text once however many documents
hold it.  Findings are then joined back to every document with that text.

A ledger has two Parquet tables: ``scans`` (blob, rules), the rules met by a
text, and ``findings`` (blob, rule, start, end), written before the scans that
they belong to.  A run that fails in between is simply repeated: findings are
read without repetition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.llm.common import free_name, let, stored, text_of
from clickweave.runtime import work_dir
from clickweave.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """One kind of secret.  Matches are taken leftmost first without overlap,
    and kept when ``group`` has ``least`` characters.  Raise ``version`` with
    every change, so that texts already scanned are scanned again."""

    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    # The shortest length kept is part of these two patterns: their matches are whole runs.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
KEY_BEGIN, KEY_END = (f"-----{side} [A-Z ]{{0,40}}PRIVATE KEY-----" for side in ("BEGIN", "END"))
RULES = (
    *BASE_RULES,
    # Up to the END line, whatever stands between: escaped line ends in JSON, header lines of encrypted keys.  The
    # search ends at the next BEGIN line, so each text is read once.  A key cut off before its END line goes as far
    # as its header lines, base64 and line ends do.
    Rule("private_key", rf"{KEY_BEGIN}(?:(?:(?!{KEY_BEGIN})[\s\S])*?{KEY_END}"
                        r"|(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|\\+[rn]|[A-Za-z0-9+/=\s])*+)", version=2),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
#: Up to this many unseen texts are looked up by broadcast, 64 bytes each.
BROADCAST_BLOBS = 20_000

SCANS = "blob string, rules array<string>"
FINDINGS = "blob string, rule string, start long, end long"


def blob_of(text: Column) -> Column:
    return F.sha2(text, 256)


def matches(text: Column, rule: Rule) -> Column:
    """Each match in order: the characters before it since the last one, its
    own, and whether it is kept."""
    p = F.lit(rule.pattern)
    long_enough = lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least
    found = let(F.split(text, rule.pattern, -1), lambda gaps: F.transform(
        F.regexp_extract_all(text, p, F.lit(0)),
        lambda m, i: F.struct(F.lit(rule.name).alias("rule"), i.alias("i"), F.length(F.get(gaps, i)).cast("long").alias("gap"),
                              F.length(m).cast("long").alias("chars"),
                              (long_enough(m) if rule.group else F.lit(True)).alias("kept"))))
    return F.when(text.rlike(rule.pattern), found)


def scan(texts: DataFrame, rules=RULES) -> DataFrame:
    """The findings in ``texts`` (blob, text, rules): of each text, by the
    rules that its ``rules`` names."""
    todo = lambda r: F.when(F.array_contains("rules", r.name), matches(F.col("text"), r))
    found = texts.select("blob", F.inline(F.flatten(F.array_compact(F.array(*[todo(r) for r in rules])))))
    before = Window.partitionBy("blob", "rule").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("chars")).over(before)
    return found.withColumn("end", end).where("kept").select("blob", "rule", (F.col("end") - F.col("chars")).alias("start"), "end")


def update_ledger(docs: DataFrame, ledger: str, text: str = "text", rules=RULES) -> DataFrame:
    """Scan what the ledger does not know yet of the texts in ``docs``.
    Returns the texts scanned and the rules each one met in this run."""
    spark, names = docs.sparkSession, [r.name for r in rules]
    for table, schema in (("scans", SCANS), ("findings", FINDINGS)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{ledger}/{table}")
    texts = docs.select(text_of(text).alias("text")).select(blob_of(F.col("text")).alias("blob"), "text")
    met = (spark.read.schema(SCANS).parquet(f"{ledger}/scans").groupBy("blob")
           .agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("met")))
    missing = F.array_except(F.array(*[F.lit(n) for n in names]), F.coalesce("met", F.array().cast("array<string>")))
    todo = stored(texts.select("blob").distinct().join(met, "blob", "left").select("blob", missing.alias("rules"))
                  .where(F.size("rules") > 0), "unseen_blobs")
    if todo.count() <= BROADCAST_BLOBS:
        unseen = texts.join(F.broadcast(todo), "blob").dropDuplicates(["blob"])
    else:  # copies are merged before the shuffle, so a text that many documents hold is moved once per task
        unseen = texts.dropDuplicates(["blob"]).join(todo, "blob")
    scan(unseen, rules).write.mode("append").parquet(f"{ledger}/findings")
    todo.write.mode("append").parquet(f"{ledger}/scans")
    return todo


def spans_of(docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text", rules=RULES) -> DataFrame:
    """``key``, ``blob`` and ``spans`` of every row of ``docs``: an array of
    (start, place, end, kind), sorted; ``place`` is the rule's place in
    ``rules``, positions are in characters and ``end`` is exclusive."""
    place = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))])
    kind = F.create_map(*[x for r in rules for x in (F.lit(r.name), F.lit(r.kind))])
    found = (docs.sparkSession.read.schema(FINDINGS).parquet(f"{ledger}/findings")
             .where(F.col("rule").isin([r.name for r in rules])).distinct().groupBy("blob")
             .agg(F.sort_array(F.collect_list(F.struct("start", place[F.col("rule")].alias("place"), "end",
                                                       kind[F.col("rule")].alias("kind")))).alias("spans")))
    paths = docs.select(key, blob_of(text_of(text)).alias("blob"))
    none = F.array().cast(found.schema["spans"].dataType)
    return paths.join(found, "blob", "left").select(key, "blob", F.coalesce("spans", none).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every row: counts and spans of the base kinds, and all spans.

    A null text is an empty one, without secrets.  Repeated rows are reported
    as often as they occur.  Only the two named columns are read.
    """
    update_ledger(docs, ledger, text)
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    return spans_of(docs, ledger, key, text).select(
        key, *[of(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES], F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with every secret replaced by ``[kind]``.

    Where spans overlap, the first to start is named and all of them go.
    Rows without secrets, null texts included, stay as they are.
    """
    update_ledger(docs, ledger, text)
    blob, spans = free_name(docs, "blob"), free_name(docs, "spans")
    found = (spans_of(docs, ledger, text, text).where(F.size("spans") > 0).dropDuplicates(["blob"])
             .select(F.col("blob").alias(blob), F.col("spans").alias(spans)))
    value = F.col(text)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(so_far: Column, span: Column) -> Column:
        upto = F.substring(value, (so_far["at"] + 1).cast("int"), (span["start"] - so_far["at"]).cast("int"))
        return F.when(span["start"] >= so_far["at"], F.struct(
            span["end"].alias("at"), F.concat(so_far["out"], upto, F.lit("["), span["kind"], F.lit("]")).alias("out"),
        )).otherwise(F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), so_far["out"].alias("out")))

    clean = F.aggregate(spans, start, step, lambda end: F.concat(
        end["out"], F.substring(value, (end["at"] + 1).cast("int"), F.length(value))))
    return (docs.withColumn(blob, blob_of(text_of(text))).join(found, blob, "left")
            .withColumn(text, F.when(F.col(spans).isNull(), value).otherwise(clean)).select(docs.columns))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, scanned into a new ledger."""
    return secret_report(read_table(spark, root, "documents"), work_dir(spark, "secret_ledger"))
