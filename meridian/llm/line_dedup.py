"""Lines that repeat across documents, exactly or nearly.

A line's signature are the smallest hashes of its runs of six words; brief lines and those with few blanks
have further bands from shorter pieces. Lines that agree in a band are compared
by the exact Jaccard similarity of their runs of five characters, and of each component of
similar lines the first stays. All of it is DataFrame expressions.

Equal lines are one node from the start, and in each band's list every line is first compared with the
list's two outermost members, which ties most families without all their pairs. Where members of a
list are still apart after that, they are compared with each other, in long lists by their rarest runs: two
similar lines share one of these for certain, while words that a whole family has in common bring no lines together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.components import connected_components
from meridian.llm.storage import written

BANDS = 8
SIMILARITY = 0.8
RUN = 5
# Words to a shingle: unrelated lines hardly ever have so many in a row in common.
WORDS = 6
# Lines of fewer words than this have bands from the beginnings of their words as well.
BRIEF = 24
# From so many characters for each word on, a line's words alone say too little about it.
SPARSE = 10
# Lines of so few shingles have a band for each of them as well, as no two in a row need be shared.
FEW = 4
# Members of lists up to this length are compared pair by pair, those of longer ones by their rarest runs.
SHORT = 4096
# Longs in a line's bitmap of runs, a power of two: 64 rule out nearly all unlike lines of up to about 4,000 characters.
MARKS = 64
# Bounds are eased by this much, so that no pair of exactly the least similarity is lost to rounding.
ROUNDING = 1e-6


def _band_keys(line: str) -> Column:
    """The hashes by which similar lines find each other: the smallest of the line's shingles of six words.

    A small change touches a large part of a brief line's shingles. Brief lines have bands of two successive values
    among the smallest hashes of their words' first nine characters as well, and lines with few blanks for
    their length (other scripts, records, addresses) have such bands from all their runs of characters.
    """

    def pairs(hashes: Column) -> Column:
        def keys(h: Column) -> Column:
            two = F.zip_with(F.slice(h, 1, BANDS), F.slice(h, 2, BANDS), lambda a, b: F.xxhash64(a, b))
            return F.when(F.size(h) > FEW, two).otherwise(F.array_union(two, F.transform(h, lambda a: F.xxhash64(a))))

        # The outer transform gives the hashes a name, so that they are worked out once.
        return F.transform(F.array(F.slice(F.sort_array(F.array_distinct(hashes)), 1, BANDS + 1)), keys)[0]

    def of_words(words: Column) -> Column:
        shingles = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - (WORDS - 1), F.lit(1))), lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WORDS)]))
        long = F.slice(F.sort_array(F.array_distinct(shingles)), 1, BANDS)
        starts = F.transform(F.regexp_extract_all(line, F.lit("(?<![^ ])(?=([^ ].{5,8}))"), F.lit(1)), lambda s: F.xxhash64(s))
        sparse = F.length(line) >= SPARSE * F.size(words)
        return (
            F.when(sparse, F.array_union(F.array_union(long, pairs(starts)), pairs(F.expr(_runs(line)))))
            .when(F.size(words) < BRIEF, F.array_union(long, pairs(starts)))
            .otherwise(long)
        )

    return F.transform(F.array(F.transform(F.split(line, " "), lambda w: F.xxhash64(w))), of_words)[0]


def _runs(line: str) -> str:
    """SQL for the hashes of a line's runs of five characters, repeats included; a shorter line is one run.

    Every character has four bytes here, so that a run is found by its place and not by reading up to it.
    """
    hashes = f"transform(sequence(1, greatest(4 * length({line}) - {4 * RUN - 1}, 1), 4), i -> xxhash64(substring(b, i, {4 * RUN})))"
    return f"transform(array(encode({line}, 'UTF-32')), b -> {hashes})[0]"


def _marks(texts: DataFrame) -> DataFrame:
    """For each line (node) the number of its runs as size, and a bitmap of MARKS longs with a bit set for each run's hash.

    spare is the number of runs that share their bit with another run of the line.
    """
    # Lines are dealt by node first, so that neither step of counting deals their runs.
    runs = texts.repartition("node").select("node", F.explode(F.array_distinct(F.expr(_runs("line")))).alias("h"))
    bits = runs.select("node", F.expr(f"int((h >> 6) & {MARKS - 1})").alias("k"), F.expr("shiftleft(1L, int(h & 63))").alias("bit"))
    longs = bits.groupBy("node", "k").agg(F.count("*").alias("runs"), F.bit_or("bit").alias("m"))
    spare = F.sum(F.col("runs") - F.bit_count("m")).cast("int").alias("spare")
    return longs.groupBy("node").agg(F.sum("runs").cast("int").alias("size"), spare, *[F.expr(f"bit_or(if(k = {k}, m, 0L))").alias(f"m{k}") for k in range(MARKS)])


def _without_nulls(marks: DataFrame) -> DataFrame:
    """The same bitmaps in columns that can't be null: with checks for nulls, the code that compares them is too long for the JVM to compile."""
    return marks.select("node", *[F.coalesce(c, F.lit(0).cast(kind)).alias(c) for c, kind in marks.dtypes if c != "node"])


def _may_be_similar(similarity: float) -> Column:
    """False only for pairs (x, y) that their bitmaps prove too different: a bit that one line lacks is a run that it lacks."""
    least = f"{similarity}D * (x.size + y.size) - {ROUNDING:.9f}D"
    common = " + ".join(f"bit_count(x.m{k} & y.m{k})" for k in range(MARKS))
    # The sizes alone rule out many pairs, so they come first.
    return F.expr(f"{1 + similarity}D * least(x.size, y.size) >= {least} and {1 + similarity}D * (least(x.spare, y.spare) + {common}) >= {least}")


def _likely(pairs: DataFrame, marks: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) that their bitmaps don't rule out, with the sum of both numbers of runs as sizes."""
    marks = _without_nulls(marks)
    both = pairs.join(marks.alias("x"), F.col("a") == F.col("x.node")).join(marks.alias("y"), F.col("b") == F.col("y.node"))
    return both.where(_may_be_similar(similarity)).select("a", "b", (F.col("x.size") + F.col("y.size")).alias("sizes"))


def _similar(likely: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b, sizes) whose lines have a high enough Jaccard similarity of their runs."""
    likely = written(likely, "likely")
    both = likely.join(texts.select(F.col("node").alias("a"), F.col("line").alias("x")), "a")
    both = both.join(texts.select(F.col("node").alias("b"), F.col("line").alias("y")), "b")
    # The sizes are known, so that only the runs in common are counted, once for each pair.
    shared = F.size(F.array_intersect(F.expr(_runs("x")), F.expr(_runs("y"))))
    return both.where(shared >= F.ceil(F.col("sizes") * (similarity / (1 + similarity)) - ROUNDING)).select("a", "b")


def _apart(inner: DataFrame, tied: DataFrame, texts: DataFrame, marks: DataFrame, similarity: float) -> DataFrame:
    """Pairs of lines with a common list that may be similar though they are in different components.

    ``inner`` has the members (key, node) of lists that weren't compared with each other. Short lists
    give all their pairs that bitmaps don't rule out. In longer ones the members put their runs in one order, the rarest in
    the list first. Two similar lines then have a run in common among the first of both, and
    where it lies tells how much they can share at most. Runs that a single member has are only counted.
    """
    members = inner.join(tied, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    split = members.groupBy("key").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    members = written(members.join(split.select("key", "members"), "key"), "lists")
    lists = members.where(F.col("members") <= SHORT).groupBy("node", "component").agg(F.collect_set("key").alias("keys"))
    marked = lists.join(_without_nulls(marks), "node").withColumn("key", F.explode("keys"))
    x, y = marked.alias("x"), marked.alias("y")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & (F.col("x.node") < F.col("y.node"))
    # Lines with several lists in common are a pair in the first of these only.
    once = F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")
    short = x.join(y, apart & _may_be_similar(similarity) & once)

    long = members.where(F.col("members") > SHORT).join(texts, "node").join(marks.select("node", "size"), "node")
    runs = written(long.select("key", "node", "component", "size", F.explode(F.array_distinct(F.expr(_runs("line")))).alias("run")), "runs")
    common = runs.groupBy("key", "run").agg(F.count("*").alias("lines")).where("lines > 1")
    ordered = runs.join(common, ["key", "run"]).groupBy("key", "node", "component", "size").agg(F.sort_array(F.collect_list(F.struct("lines", "run"))).alias("shared"))
    alone = F.col("size") - F.size("shared")
    first = F.col("size") - F.ceil(F.col("size") * similarity - ROUNDING) + 1 - alone
    early = ordered.where(first > 0).select("key", "node", "component", "size", alone.alias("alone"), F.slice("shared", F.lit(1), first.cast("int")).alias("early"))
    places = early.select("key", "node", "component", "size", "alone", F.posexplode("early").alias("at", "early"))
    places = written(places.select("key", "node", "component", "size", (F.col("size") - F.col("alone") - F.col("at")).alias("rest"), "early.run"), "places")

    # Lines of a run's largest component are only compared with those of others.
    groups = places.groupBy("key", "run").agg(F.mode("component").alias("main"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    places = written(places.join(groups.select("key", "run", "main"), ["key", "run"]).withColumn("far", F.col("component") != F.col("main")).drop("main"), "places")
    x, y = places.where("far").alias("x"), places.alias("y")
    met = (
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.run") == F.col("y.run"))
        & (F.col("x.component") != F.col("y.component"))
        & (~F.col("y.far") | (F.col("x.node") < F.col("y.node")))
        & ((1 + similarity) * F.least("x.rest", "y.rest") >= similarity * (F.col("x.size") + F.col("y.size")) - ROUNDING)
    )
    ends = F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
    long = _likely(x.join(y, met).select(*ends).distinct(), marks, similarity)
    return short.select(*ends, (F.col("x.size") + F.col("y.size")).alias("sizes")).unionAll(long).distinct()


def _lines(docs: DataFrame) -> DataFrame:
    """All lines but blank ones, in lower case and without white space around them."""
    each = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return each.withColumn("line", F.lower(F.expr(r"trim(BOTH ' \r\t' FROM line)"))).where("line != ''").withColumn("node", F.xxhash64("line"))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Lines that an earlier line repeats or resembles.

    Returns doc_id and line_no (from 0) of each line to drop, and keep_doc_id and keep_line_no of the one
    that stays for it: the first by doc_id and line. Case and white space around a line don't count.
    Blank lines and null texts are never dropped; null doc_ids come first; rows that
    repeat a document count as one; an empty table gives no rows. Other columns are ignored.
    """
    lines = _lines(docs)
    signed = written(lines.select("doc_id", "line_no", "node", _band_keys("line").alias("keys")), "lines")
    postings = signed.select("node", F.explode("keys").alias("key"))
    lists = postings.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    members = written(postings.join(lists, "key").distinct(), "lists")
    met = members.select("node", F.explode(F.array("low", "high")).alias("other")).where("node != other")
    pairs = written(met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct(), "pairs")

    wanted = members.select("node").distinct()
    texts = lines.select("node", "line").join(wanted, "node").groupBy("node").agg(F.min("line").alias("line"))
    texts = written(texts, "lines")
    marks = written(_marks(texts), "marks")
    tied = connected_components(_similar(_likely(pairs, marks, similarity), texts, similarity))
    inner = members.where("node != low and node != high").select("key", "node")
    more = _similar(_apart(inner, tied, texts, marks, similarity), texts, similarity)
    tied = connected_components(tied.select("node", "component").unionAll(more))

    grouped = signed.select("doc_id", "line_no", "node").join(tied, "node", "left").select("doc_id", "line_no", F.coalesce("component", "node").alias("group"))
    place = F.struct("doc_id", "line_no")
    firsts = grouped.groupBy("group").agg(F.min(place).alias("keep"), F.max(place).alias("last")).where("keep != last").select("group", "keep")
    dropped = grouped.join(firsts, "group").where(~F.struct("doc_id", "line_no").eqNullSafe(F.col("keep")))
    return dropped.select("doc_id", "line_no", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"))
