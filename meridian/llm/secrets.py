"""Secrets in documents, told apart by who else has them.

Patterns find candidates and their places. What a pattern can't tell is whether a value is a
credential or an example that everybody copies; how many owners and repositories have it can. Hashes of
all candidates are counted over the whole corpus by distinct repository and owner, where equal or
nearly equal texts count once: a copied document says nothing about the values in it. A long
mixed value outside the well-known forms is reported only if it isn't widely copied.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.line_dedup import repeated_lines
from meridian.llm.storage import written

# Kind, pattern, the group that has the value, and its least length in characters.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
OWNED = ("owned", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}", 0, 20)
# A team may use a credential in several places; what more have in texts of their own is widely copied.
MOST_OWNERS = 4
MOST_REPOSITORIES = 9

_SPAN = "struct<start:int,end:int,kind:int,value:bigint>"


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def spans(text: str, kind: int, pattern: str, group: int, least: int, also: str = "true") -> Column:
    """All matches of a pattern that don't overlap, as start and end in characters and a hash of the value.

    The pieces between matches and the matches themselves add up to each match's place.
    """
    p = _quoted(pattern)
    return F.expr(f"""if({text} rlike {p},
        filter(transform(array(struct(split({text}, {p}, -1) as gaps, regexp_extract_all({text}, {p}, 0) as hits, regexp_extract_all({text}, {p}, {group}) as own)),
            m -> aggregate(sequence(0, size(m.hits) - 1), struct(0 as at, cast(array() as array<struct<start:int,end:int,kind:int,value:bigint,own:string>>) as found),
                (s, i) -> struct(s.at + length(m.gaps[i]) + length(m.hits[i]) as at, concat(s.found, array(struct(
                    s.at + length(m.gaps[i]) as start, s.at + length(m.gaps[i]) + length(m.hits[i]) as end, {kind} as kind, xxhash64(m.own[i]) as value, m.own[i] as own))) as found)).found)[0],
            x -> length(x.own) >= {least} and ({also})),
        cast(array() as array<struct<start:int,end:int,kind:int,value:bigint,own:string>>))""").cast(f"array<struct<start:int,end:int,kind:int,value:bigint,own:string>>")


def _listed(column: str) -> Column:
    """The spans as kind:start:end, in order of start and kind."""
    names = ", ".join(f"'{k[0]}'" for k in [*KINDS, OWNED])
    return F.expr(f"array_join(transform(array_sort(transform({column}, x -> struct(x.start, x.kind, x.end))), x -> concat_ws(':', array({names})[x.kind], x.start, x.end)), ',')")


def _spread(each: DataFrame, texts: DataFrame) -> DataFrame:
    """How many owners and repositories have each value, with equal and nearly equal texts counted once.

    Only texts that share a value with another text are compared, each as a single line.
    """
    places = written(each.groupBy("value", "text_key").agg(F.min(F.struct("owner", "repository")).alias("first")), "values")
    shared = places.groupBy("value").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low != high").select("value")
    wanted = places.join(shared, "value", "left_semi").select("text_key").distinct()
    lines = texts.select(F.xxhash64("text").alias("text_key"), "text").join(wanted, "text_key").select(F.col("text_key").alias("doc_id"), F.translate("text", "\n", " ").alias("text"))
    copies = repeated_lines(lines).select(F.col("doc_id").alias("text_key"), F.col("keep_doc_id").alias("original")).where("text_key != original").distinct()
    once = places.join(copies, "text_key", "left").groupBy("value", F.coalesce("original", "text_key").alias("original")).agg(F.min("first").alias("first"))
    by_owner = once.select("value", "first.owner", "first.repository").distinct()
    owners = by_owner.select("value", "owner").distinct().groupBy("value").agg(F.count("*").alias("owners"))
    repositories = by_owner.groupBy("value").agg(F.count("*").alias("repositories"))
    return owners.join(repositories, "value")


def secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = MOST_OWNERS, most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """Find secrets in every row of ``docs``.

    Returns doc_id, the number of spans of each well-known form (n_assign, n_access, n_hex), the
    SHA-256 of their list, the list of all spans, and how many of the row's values few have (n_live) and how
    many are widely copied (n_copied): by more than ``most_owners`` or in more than ``most_repositories``. Spans are kind:start:end in characters.
    A null text is an empty one, a null owner or repository counts as one more, and
    repeated rows are reported each. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"), F.coalesce("text", F.lit("")).alias("text"))
    base = [spans("text", k, pattern, group, least).alias(name) for k, (name, pattern, group, least) in enumerate(KINDS)]
    name, pattern, group, least = OWNED
    mixed = "x.own rlike '[0-9]' and x.own rlike '[a-z]' and x.own rlike '[A-Z]'"
    found = texts.select("doc_id", "owner", "repository", F.xxhash64("text").alias("text_key"), F.monotonically_increasing_id().alias("row"), *base, spans("text", len(KINDS), pattern, group, least, mixed).alias(name))
    bare = f"array<{_SPAN}>"
    dropped = "transform({0}, x -> struct(x.start, x.end, x.kind, x.value))"
    rows = written(
        found.select("doc_id", "owner", "repository", "text_key", "row", *[F.size(k[0]).alias(f"n_{k[0]}") for k in KINDS], F.expr(dropped.format("concat(assign, access, hex)")).cast(bare).alias("base"), F.expr(dropped.format("owned")).cast(bare).alias("owned")),
        "secrets",
    )
    rows = rows.withColumn("owned", F.expr("filter(owned, o -> not exists(base, b -> b.start < o.end and o.start < b.end))"))

    each = rows.where("size(base) + size(owned) > 0").select("row", "owner", "repository", "text_key", F.explode(F.concat("base", "owned")).alias("span")).withColumn("value", F.col("span.value"))
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    judged = each.join(written(_spread(each, texts), "values"), "value").withColumn("live", live)
    extra = judged.groupBy("row").agg(
        F.collect_list(F.when(F.col("live") & (F.col("span.kind") == len(KINDS)), F.col("span"))).alias("more"),
        F.count_if("live").alias("n_live"),
        F.count_if(~F.col("live")).alias("n_copied"),
    )
    out = rows.join(extra, "row", "left").withColumn("every", F.concat("base", F.coalesce("more", F.expr(f"cast(array() as {bare})"))))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied")]
    return out.select("doc_id", *[F.col(f"n_{k[0]}").cast("long").alias(f"n_{k[0]}") for k in KINDS], F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("every").alias("spans"), *counts)
