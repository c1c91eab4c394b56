"""Secrets in documents: values that give themselves away, and credentials
whose parts only count together.

Assignments to words like ``password``, access keys and long hexadecimal runs
are reported wherever they stand.  Other parts of a credential are too common
to report alone: an identifier (``client_id: ...``), a bare 40-character key,
an endpoint.  They are joined by position: an identifier or a key is reported
when its counterpart stands within :data:`SCOPE` characters, an endpoint when
both do.

Only built-in functions run, a row at a time: no text is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.spans import match_spans, with_neighbour

NAMES = r"(?i:password|passwd|secret|token|api_?key)"
#: Patterns of what is reported by itself, in the order of equal starts.
ASSIGN = NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
SHORTEST_VALUE = 6

#: Patterns of what is reported only beside its counterpart.
IDENTIFIER = r"""(?i:client_?id|access_?key_?id|account_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{4,}"""
KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"(?i:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9._~:@/-]+"

#: Characters between the parts of one credential, at most.
SCOPE = 400

KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")
FOUND = "array<struct<start:int,kind:int,end:int>>"


def _of_kind(spans: Column, kind: str) -> Column:
    place = KINDS.index(kind)
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("kind"), s["end"].alias("end")))


def _near(parts: Column, others: Column) -> Column:
    """Those of ``parts`` with one of ``others`` within the scope."""
    return with_neighbour(parts, others, lambda p, o: (o["start"] <= p["end"] + SCOPE) & (p["start"] <= o["end"] + SCOPE), reach=SCOPE)


def _outside(parts: Column, base: Column) -> Column:
    """Those of ``parts`` that don't lie within a finding of ``base``."""
    return with_neighbour(parts, base, lambda p, b: (b["start"] <= p["start"]) & (p["end"] <= b["end"]), negate=True)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` per document.

    ``spans`` lists every finding as ``kind:start:end`` (code points, the end
    exclusive) by start, then kind; ``base_sha256`` is the digest of the same
    list of assignments, access keys and hexadecimal runs alone.  A value of
    an assignment shorter than six characters is no secret, yet the search
    goes on after it.  Null texts count as empty; repeated rows are repeated;
    extra columns are ignored.
    """
    text = F.col("text")
    # Every finding needs one of these, be it as the counterpart.
    some = F.contains(text, F.lit("AKIA")) | text.rlike(HEX) | text.rlike(ASSIGN) | text.rlike(KEY)
    text = F.when(some, text).otherwise(F.lit(""))
    assigned = F.filter(match_spans(F.col("hit_text"), ASSIGN), lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 1)) >= SHORTEST_VALUE)
    found = {
        "assign": _of_kind(assigned, "assign"),
        "access": _of_kind(match_spans(F.col("hit_text"), ACCESS), "access"),
        "hex": _of_kind(match_spans(F.col("hit_text"), HEX), "hex"),
        "identifier": _of_kind(match_spans(F.col("hit_text"), IDENTIFIER), "identifier"),
        "key": _of_kind(match_spans(F.col("hit_text"), KEY), "key"),
        "endpoint": _of_kind(match_spans(F.col("hit_text"), ENDPOINT), "endpoint"),
    }
    empty = F.array().cast(FOUND)
    rows = docs.select("doc_id", text.alias("hit_text"))
    rows = rows.select("doc_id", *[F.when(F.col("hit_text") != "", spans).otherwise(empty).alias(kind) for kind, spans in found.items()])
    base = F.concat("assign", "access", "hex")
    identifiers, keys = F.concat("access", "identifier"), F.concat("assign", "hex", "key")
    linked = [
        _outside(_near(F.col("identifier"), F.col("keys")), F.col("base")),
        _outside(_near(F.col("key"), F.col("identifiers")), F.col("base")),
        _outside(_near(_near(F.col("endpoint"), F.col("keys")), F.col("identifiers")), F.col("base")),
    ]
    rows = rows.withColumns({"base": F.array_sort(base), "keys": keys, "identifiers": identifiers})
    return rows.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(reduce(F.concat, linked, F.col("base")))).alias("spans"),
    )
