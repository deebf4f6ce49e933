"""Secrets in texts, and who owns them.

Patterns find candidate credentials. Their values are then counted over the whole
corpus by distinct documents and distinct owners (the `source` column): a value that
many owners share is a copied example, one that few hold looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets in the order in which spans with the same start are listed: the
#: pattern, the group that holds the value and the least length of the value.
BASE = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: A private key, through its END line or else to the end of its base64 lines.
_KEY_BREAK, _KEY_LINE = r"""(?:[\s>#"',]|\\[nr])++""", r"[A-Za-z0-9+/]{24,}+={0,2}"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:{_KEY_BREAK}(?:Proc-Type|DEK-Info):\x20?\S++)*+(?:{_KEY_BREAK}{_KEY_LINE})++"
    # The last line is shorter: it ends in = or stands alone.
    rf"(?:{_KEY_BREAK}[A-Za-z0-9+/]++={{1,2}}|(?:\r?\n|\\n)[>\x20\t]*+[A-Za-z0-9+/]++(?=[\x20\t\r]*(?:\n|\z)))?"
    r"|)")
#: What stands around and between the lines of a private key.
_KEY_FRAME = r"-----[A-Z ]+-----|\\[nr]|[^A-Za-z0-9+/=_.-]"
#: Well-known token formats. They count only where few owners hold the value.
KNOWN = {
    "known": (r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"
              r"|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"
              rf"|{PRIVATE_KEY}", 0, 14),
}
KINDS = BASE | KNOWN
#: A value that at least this many owners hold is a copied example.
EXAMPLE_OWNERS = 5
PLACEHOLDER = "[secret]"

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:bigint>>"


def _spans(text: Column, kind: str) -> Column:
    """The spans of one kind: the texts between the matches and the matches give,
    summed up, their positions in code points."""
    pattern, group, least = KINDS[kind]
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        value = F.regexp_extract(piece["hit"], pattern, group) if group else piece["hit"]
        held = F.regexp_replace(value, _KEY_FRAME, "") if kind in KNOWN else value
        span = F.struct(start.alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), F.xxhash64(held).alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(value) >= least, F.concat(seen["out"], F.array(span)))
                        .otherwise(seen["out"]).alias("out"))

    none = F.array().cast(_SPAN)
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))
    return F.when(F.size(hits) > 0, F.aggregate(pieces, start, add, lambda seen: seen["out"])).otherwise(none)


def find_secrets(docs: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per row of `docs` (doc_id, text, source) that has a span: doc_id,
    text_key (a digest of the text) and `spans` in order of start and kind. A span has
    start and end (code points, end exclusive), kind, value (a hash), `documents` and
    `owners` that hold the value, and `live`: fewer than `example_owners` owners do.

    Equal texts under one id are listed once. A null text has no span; rows without a
    source count as one owner. Other columns of `docs` are ignored."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("owner"), F.md5(text).alias("text_key"),
                        *(_spans(text, kind).alias(kind) for kind in KINDS))
    found = found.select("doc_id", "owner", "text_key", F.explode(F.concat(*KINDS)).alias("span"))
    each = found.groupBy(F.col("span.value").alias("value"), "owner").agg(F.count_distinct("text_key").alias("n"))
    held = each.groupBy("value").agg(F.sum("n").alias("documents"), F.count(F.lit(1)).alias("owners"))
    span = F.struct("span.start", "span.rank", "span.end", "span.kind", "value", "documents", "owners",
                    (F.col("owners") < example_owners).alias("live"))
    return (found.withColumn("value", F.col("span.value")).join(held, "value")
            .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(span)).alias("spans")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_report(docs: DataFrame) -> DataFrame:
    """Every row of `docs` with the number of its spans of each base kind, a digest of
    those spans, all spans as text, and how many look live. A known token format is
    listed only where it looks live. A null or clean text has zeros and no spans."""
    rows = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    found = find_secrets(docs).withColumnRenamed("doc_id", "id").withColumnRenamed("text_key", "key")
    rows = rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE))
    return rows.select(
        "doc_id",
        *(_count(spans, kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.filter(spans, lambda s: s["kind"].isin(*BASE) | s["live"])).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with `[secret]` in the place of every credential that looks
    live; copied examples stay. `n_chars`, if there is one, follows the new text."""
    found = find_secrets(docs).select(
        F.col("doc_id").alias("secret_id"), F.col("text_key").alias("secret_key"),
        F.filter("spans", lambda s: s["live"]).alias("secret_spans")).where(F.size("secret_spans") > 0)
    rows = docs.join(found, docs["doc_id"].eqNullSafe(found["secret_id"])
                     & (F.md5(docs["text"]) == found["secret_key"]), "left")
    text = docs["text"]

    def put(seen: Column, s: Column) -> Column:
        inside = s["start"] < seen["at"]
        gap = F.substr(text, seen["at"] + 1, F.greatest(s["start"] - seen["at"], F.lit(0)))
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"),
                        F.when(inside, seen["out"]).otherwise(F.concat(seen["out"], gap, F.lit(PLACEHOLDER))).alias("out"))

    clean = F.aggregate("secret_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), put,
                        lambda seen: F.concat(seen["out"], F.substr(text, seen["at"] + 1, F.length(text))))
    new = {"text": F.when(found["secret_key"].isNull(), text).otherwise(clean)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(found["secret_key"].isNull(), docs["n_chars"]).otherwise(F.length(clean)).cast("long")
    return rows.select(*(new[c].alias(c) if c in new else docs[c] for c in docs.columns))
