"""Secrets in texts, found once for each distinct text and version of the rules.

A ledger remembers which contents (blobs, named by their SHA-256 digest) were scanned with which
version of the rules, and what was found. A scan content-addresses every version of every path that
it is given, reads only the blobs that the ledger lacks for the present rules, and joins findings
back to all paths that hold them. All work is done by built-in functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import stored
from tallyframe.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret. Matches of ``pattern`` count when their first group, if any, has at least
    ``least`` characters; a match that does not count still uses up its text."""

    kind: str
    pattern: str
    least: int = 0


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Raise it with every change of the rules, so that known blobs are scanned again.
RULES_VERSION = 1

_SPANS = "array<struct<start:bigint,rank:int,stop:bigint>>"


def _matches(rule: Rule, rank: int) -> Column:
    """The rule's matches in ``text`` in order: ``gap`` is the length of the text between the match
    before and this one, ``hit`` the length of the match."""
    hits = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    gaps = F.split("text", rule.pattern, -1)  # one more than hits, as no pattern matches the empty text

    def match(hit: Column, gap: Column) -> Column:
        counts = F.length(F.regexp_extract(hit, rule.pattern, 1)) >= rule.least if rule.least else F.lit(True)
        return F.struct(
            F.lit(rank).alias("rank"), F.length(gap).alias("gap"), F.length(hit).alias("hit"), counts.alias("counts")
        )

    found = F.zip_with(hits, F.slice(gaps, F.lit(1), F.size(hits)), match)
    return F.when(F.col("text").rlike(rule.pattern), found)


def scan_texts(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(blob, spans)`` of those ``blobs`` (blob, text) in which a rule finds something. A span has
    its start and stop in code points, stop exclusive, and the rank of its rule."""
    numbered = blobs.select(F.monotonically_increasing_id().alias("row"), "blob", "text")
    by_rule = F.array(*[_matches(rule, rank) for rank, rule in enumerate(rules)])
    matches = numbered.select("row", "blob", F.explode(by_rule).alias("ms")).select(
        "row", "blob", F.posexplode("ms").alias("i", "m")
    ).select("row", "blob", "i", "m.*")
    # The lengths up to and with a match add up to where it stops.
    before = Window.partitionBy("row", "blob", "rank").orderBy("i")
    stop = F.sum(F.col("gap") + F.col("hit")).over(before)
    spans = matches.withColumn("stop", stop).where("counts").groupBy("row", "blob").agg(
        F.sort_array(F.collect_list(F.struct((F.col("stop") - F.col("hit")).alias("start"), "rank", "stop"))).alias("spans")
    )
    return spans.groupBy("blob").agg(F.first("spans").alias("spans"))


def blob_of(text: Column) -> Column:
    """The name of a text's content; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan ``versions`` (path, text), any number for each path.

    Returns ``(findings, ledger)``: every row's ``path``, ``blob`` and ``spans`` (empty where
    nothing was found), and the given ledger with what this scan added, to be saved for the next."""
    versions = versions.select("path", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "blob", blob_of(F.col("text"))
    )
    held = stored(versions.select("path", "blob"))
    unseen = held
    if ledger is not None:
        unseen = held.join(ledger.where(F.col("rules") == RULES_VERSION), "blob", "left_anti")
    # One path stands for each unseen blob. In later runs these are few, and Spark then sends them
    # to the texts instead of moving all texts.
    chosen = stored(unseen.groupBy("blob").agg(F.min("path").alias("path"))).hint("shuffle_hash")
    same = versions["path"].eqNullSafe(chosen["path"]) & (versions["blob"] == chosen["blob"])
    found = stored(scan_texts(versions.join(chosen, same, "left_semi")))
    scanned = chosen.join(found, "blob", "left").select(
        "blob", F.lit(RULES_VERSION).alias("rules"), F.coalesce("spans", F.expr("cast(array() as " + _SPANS + ")")).alias("spans")
    )
    ledger = stored(scanned if ledger is None else ledger.unionByName(scanned))
    known = ledger.where(F.col("rules") == RULES_VERSION).select("blob", "spans")
    return held.join(known, "blob"), ledger


def _listed(spans: Column) -> Column:
    """``kind:start:stop`` of each span, comma-joined."""
    kinds = F.array(*[F.lit(rule.kind) for rule in RULES])
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["rank"]), x["start"], x["stop"])), ","
    )


def secret_findings(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, the number of findings of each kind
    as ``n_<kind>``, ``base_sha256`` (of the list of spans) and ``spans``."""
    findings, _ = scan_versions(docs.select(F.col("doc_id").alias("path"), "text"))
    count = lambda rank: F.size(F.filter("spans", lambda x: x["rank"] == rank)).cast("long")
    return findings.select(
        F.col("path").alias("doc_id"), *[count(rank).alias(f"n_{rule.kind}") for rank, rule in enumerate(RULES)],
        F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return secret_findings(read_table(spark, tables_dir, "documents"))
