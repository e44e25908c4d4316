"""Secrets in texts, and credentials whose parts only mean something together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgate.llm.spans import match_spans

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")

# Spans that count by themselves.
STRONG = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
}
# Spans that are reported only as part of a credential.
WEAK = {
    "identifier": r"(?<![A-Za-z0-9_])(?i:client_?id|account_?id|user_?name|user|login)"
                  r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+""",
    "key": r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": r"""(?<![A-Za-z0-9+.-])[a-z][a-z0-9+]{1,15}+://[^\s"'<>]++""",
}
ROLES = {"access": "identifier", "identifier": "identifier", "assign": "secret", "hex": "secret",
         "key": "secret", "endpoint": "endpoint"}


def find_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """Secret spans of every document, in the form of ``match_spans``.

    Assigned passwords and tokens, access key ids and long hexadecimal strings
    are always reported.  Names of accounts, bare 40-character keys and
    endpoints are common in harmless text, so they count only as parts of one
    credential: each is joined with the parts that overlap it or have at most
    ``scope`` characters between them and it.  An identifier needs a secret there, a bare key an
    identifier or an endpoint, and an endpoint both of the others.

    The join is a window over each document's own spans, so texts are not
    shuffled and the work grows with the spans, not with their pairs.  Null and
    empty texts have no spans but keep their row; repeated rows are documents
    of their own; other columns are not read.
    """
    spans = match_spans(docs, STRONG | WEAK)
    value = F.regexp_extract("value", ASSIGNED, 2)
    spans = spans.withColumn("kind", F.when((F.col("kind") != "assign") | (F.length(value) >= 6), F.col("kind")))
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("kind")]
    # Both windows grow from row to row; one that shrinks would be summed up anew for each span.
    ahead = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    behind = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)

    def has(wanted: str) -> Column:
        part = F.col("_role") == wanted
        return (F.coalesce(F.max(F.when(part, F.col("end"))).over(ahead) >= F.col("start") - scope, F.lit(False))
                | F.coalesce(F.min(F.when(part, F.col("start"))).over(behind) <= F.col("end") + scope, F.lit(False)))

    linked = (F.when(F.col("kind") == "identifier", F.col("_secret"))
              .when(F.col("kind") == "key", F.col("_identifier") | F.col("_endpoint"))
              .when(F.col("kind") == "endpoint", F.col("_identifier") & F.col("_secret"))
              .otherwise(True))
    return (spans.withColumn("_role", role)
            .withColumns({f"_{wanted}": has(wanted) for wanted in ("identifier", "secret", "endpoint")})
            .withColumn("kind", F.when(linked, F.col("kind")))
            .select("row", "doc_id", "kind", "start", "end", "value"))
