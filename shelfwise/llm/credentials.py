"""Secrets in texts: plain patterns, and credentials whose parts only mean something together.

Plain patterns (assigned passwords and keys, cloud access identifiers, long hexadecimal strings)
are reported wherever they match. Weak candidates, such as a bare 40-character string, a user name or an
endpoint's address, occur in harmless text all the time. They are reported only when the parts of
one credential stand together: an interval join looks, within a scope of so many characters, for an
identifier near a secret, and for both near an endpoint.

Positions are code points from 0, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import columns_but
from shelfwise.llm.staging import staged

#: Plain patterns: kind, pattern, the group whose length counts, and that length at least.
PLAIN = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}+", 0, 32),
]
#: Weak candidates by the part of a credential that they may be.
WEAK = [
    ("identifier", r"""(?i)\b(?:client_id|access_key_id|key_id|user(?:name)?|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{4,}+""", 0, 4),
    ("secret", r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    ("endpoint", r"""(?i)\b(?:(?:https?|ftp|postgres(?:ql)?|mysql|redis|amqp|s3)://|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9_.:/-]{4,}+""", 0, 4),
]
KINDS = [kind for kind, *_ in PLAIN + WEAK]
#: Which part of a credential each kind of finding can stand for.
PARTS = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "secret": "secret",
         "endpoint": "endpoint"}
#: Characters between the parts of one credential at most.
SCOPE = 200


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans ``(start, kind, end)`` of the pattern's matches whose ``group`` has ``least`` characters.

    ``kind`` is its place in ``KINDS``. The text between matches, from splitting by the pattern, gives
    the positions.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    steps = F.transform(F.arrays_zip(between.alias("gap"), found.alias("match"), counted.alias("part")),
                        lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("size"),
                                           (F.length(p["part"]) >= least).alias("counts")))
    span = "array<struct<start:int,kind:int,end:int>>"
    opening = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        one = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["counts"], F.array_append(state["spans"], one))
                        .otherwise(state["spans"]).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(steps, opening, step)["spans"]).otherwise(F.array().cast(span))


def linked_parts(findings: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak findings that belong to a whole credential: ``(row, start, kind, end)``, each once.

    ``findings`` has a line per finding with its text's ``row``. An identifier and a secret link when at most
    ``scope`` characters lie between them; an endpoint joins when it is as near to one of the two.
    """
    parts = F.element_at(F.array(*[F.lit(PARTS[k]) for k in KINDS]), F.col("kind") + 1)
    lines = findings.withColumn("part", parts)
    pairs = _near(lines.where("part = 'identifier'"), lines.where("part = 'secret'"), scope)
    members = pairs.select("row", F.explode(F.array("a", "b")).alias("span")).distinct()
    ends = _near(members.select("row", "span.*"), lines.where("part = 'endpoint'"), scope)
    linked = members.unionByName(ends.select("row", F.col("b").alias("span")))
    return linked.select("row", "span.*").where(F.col("kind") >= len(PLAIN)).distinct()


def _near(a: DataFrame, b: DataFrame, scope: int) -> DataFrame:
    """Pairs ``(row, a, b)`` of spans of one text with at most ``scope`` characters between them.

    Each span of ``a``, widened by the scope, stands in every block of ``scope`` characters it
    reaches, each of ``b`` in those it covers, so only neighbours meet.
    """
    def block(at: Column) -> Column:
        return F.floor(F.greatest(at, F.lit(0)) / scope)

    span = F.struct("start", "kind", "end")
    reach = F.sequence(block(F.col("start") - scope), block(F.col("end") + scope))
    wide = a.select("row", span.alias("a"), F.explode(reach).alias("block"))
    other = b.select("row", span.alias("b"), F.explode(F.sequence(block(F.col("start")), block(F.col("end")))).alias("block"))
    gap = F.greatest(F.col("a.start") - F.col("b.end"), F.col("b.start") - F.col("a.end"))
    return wide.join(other, ["row", "block"]).where(gap <= scope).select("row", "a", "b").distinct()


def scan_secrets(docs: DataFrame, scope: int = SCOPE, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``secrets``: an array of ``(start, kind, end)`` in order.

    ``kind`` is an index into ``KINDS``. Null and empty texts have an empty array; texts of any length are
    scanned whole; repeated rows are scanned each; other columns stay as they are, but for one named ``secrets``.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    kept = columns_but(docs, text, "secrets")
    plain = F.array_sort(F.concat(*[matches(value, *p) for p in PLAIN]))
    weak = F.concat(*[matches(value, *p) for p in WEAK])
    scanned = staged(docs.select(F.struct(*kept).alias("kept") if kept else F.lit(None).alias("kept"),
                                 plain.alias("plain"), weak.alias("weak"))
                     .withColumn("row", F.monotonically_increasing_id()), "secret-scan")
    found = scanned.where(F.size("weak") > 0).select("row", F.explode(F.concat("plain", "weak")).alias("s"))
    linked = (linked_parts(found.select("row", "s.*"), scope)
              .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked")))
    every = F.when(F.col("linked").isNull(), F.col("plain")).otherwise(F.array_sort(F.concat("plain", "linked")))
    return scanned.join(linked, "row", "left").select("kept.*", every.alias("secrets"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
