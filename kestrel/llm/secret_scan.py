"""Credentials in text, told apart by how widely their values are shared.

Patterns find candidates.  Each candidate's value is hashed, and the hashes are
counted over the whole corpus by distinct repositories and owners: a value that
many owners hold is a copied example, one that a single owner holds may be
live.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.spans import quoted, stored

# Kinds always reported: name, pattern, group that holds the value, least characters of that group.
BASE_KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Kinds reported where the value belongs to one owner only: well-known token prefixes and signed web tokens.
OWNED_KINDS = (
    ("issued", r"\b(?:gh[pousr]_|xox[abprs]-|sk_live_|glpat-)[A-Za-z0-9_-]{16,}", 0, 20),
    ("signed", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 30),
)
_SPAN = "array<struct<kind:string,order:int,start:int,stop:int,value:string>>"


def _matches(text: Column, name: str, pattern: str, group: int, least: int, order: int) -> Column:
    """Spans of a pattern's leftmost matches that do not overlap, from the text between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = (lambda x: F.regexp_extract(x, pattern, group)) if group else lambda x: x
    pairs = F.arrays_zip(F.transform(F.split(text, pattern), lambda x: F.length(x)).alias("gap"), found.alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        stop = begin + F.length(x["hit"])
        span = F.struct(F.lit(name).alias("kind"), F.lit(order).alias("order"), begin.alias("start"), stop.alias("stop"),
                        value(x["hit"]).alias("value"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.filter(pairs, lambda x: x["hit"].isNotNull()), start, add)["spans"]
    return F.when(F.size(found) > 0, F.filter(spans, lambda x: F.length(x["value"]) >= least)).otherwise(F.array().cast(_SPAN))


def candidates(text: Column, kinds: tuple = BASE_KINDS + OWNED_KINDS) -> Column:
    """All spans of all kinds, with positions in characters; null and blank texts have none."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*(_matches(text, *kind, order) for order, kind in enumerate(kinds)))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 repository_column: str = "source", owner_column: str = "source") -> DataFrame:
    """One row for each document: its id and ``secrets``, sorted by start and then kind.

    Each secret has kind, start, stop, repositories, owners and ``live``: a value
    that only one owner's documents hold.  A null owner or repository counts as
    one of its own.  Kinds of :data:`OWNED_KINDS` are reported only when live.
    """
    owner, repository = (F.coalesce(quoted(x).cast("string"), F.lit("")) for x in (owner_column, repository_column))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), quoted(id_column).alias("id"),
                              owner.alias("owner"), repository.alias("repository"),
                              candidates(quoted(text_column)).alias("found")), "secret-candidates")
    found = (rows.filter(F.size("found") > 0).select("row", "owner", "repository", F.inline("found"))
             .withColumn("digest", F.sha2("value", 256)).drop("value"))
    shared = (found.groupBy("digest", "owner", "repository").agg(F.lit(1)).groupBy("digest")
              .agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories")))
    judged = (found.drop("owner", "repository").join(shared, "digest").withColumn("live", F.col("owners") == 1)
              .filter(F.col("live") | F.col("kind").isin([x[0] for x in BASE_KINDS])))
    secrets = judged.groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("start", "order", "kind", "stop", "owners", "repositories", "live"))).alias("secrets"))
    none = F.filter(F.array(F.struct(*(F.lit(0).cast(kind).alias(name) for name, kind in secrets.select(
        F.inline("secrets")).dtypes))), lambda x: F.lit(False))
    return (rows.select("row", "id").join(secrets, "row", "left")
            .select(F.col("id").alias(id_column), F.coalesce("secrets", none).alias("secrets")))


def listed(secrets: Column) -> Column:
    """Spans as text, ``kind:start:stop`` joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
