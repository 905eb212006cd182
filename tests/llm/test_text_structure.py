"""Fingerprints, periodic runs and rearranged texts against plain versions, on rows made up here and on the odd table."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from meridian.llm.components import connected_components
from meridian.llm.fill_in_middle import fill_in_middle, fill_in_middle_digests
from meridian.llm.periodic_runs import periodic_runs, run_report
from meridian.llm.simhash import fingerprints, linked, near_duplicates_by_fingerprint

SPACE = r"\x20\x09-\x0D"
# Made-up texts: copies with small edits, repeats, marks, odd white space, letters of several bytes, missing and very long ones.
BASE = " ".join(f"w{i * i % 97}" for i in range(300))
TEXTS = [
    BASE, BASE.upper(), BASE.replace("w25", "changed", 1), BASE + " end", "", None, " \t\n", "one", "one two", "One  two\n",
    "a " * 40, "x " + "a b c " * 5 + "d", "go go go go go stop", "é " * 7 + "𝛼 b　c " * 9, "has <S> in it " * 4,
    ("ab " * 9 + "c ") * 6, " lead and trail \n\n", "w " * 3000 + BASE * 40, "\0 \0 \0 \0 \0 \0 \0",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "clash", k) for k, t in enumerate(TEXTS)] + [(0, TEXTS[0], "clash", 0), (None, TEXTS[11], "clash", 0), (None, TEXTS[0], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, print long").repartition(3)


def words_of(text):
    return re.findall(f"[^{SPACE}]+", text or "")


def plain_print(text):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """The smallest id that each id reaches by steps of at most three bits."""
    ids = sorted(prints)
    values, component = np.array([prints[k] for k in ids], np.uint64), np.arange(len(ids))
    for i in range(len(ids)):
        near = component[np.bitwise_count(values ^ values[i]) <= 3]
        component[np.isin(component, near)] = near.min()
    return {k: ids[c] for k, c in zip(ids, component)}


def test_fingerprints_and_their_groups(docs):
    prints = {k: plain_print(t) for k, t in enumerate(TEXTS)}
    component = plain_components(prints)
    rows = near_duplicates_by_fingerprint(docs).collect()
    assert len(rows) == docs.count() and component[1] == 0 and component[6] == 4
    for r in rows:
        if r["doc_id"] is not None:
            assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", component[r["doc_id"]])
    assert sorted(r["component_id"] for r in rows if r["doc_id"] is None) == sorted([component[0], component[11]])
    assert near_duplicates_by_fingerprint(docs.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [5, 20, 64])
def test_links_of_dense_families_over_many_segments(spark, spread):
    """Made-up fingerprints of which thousands share most bits, so that one top node lies in several segments."""
    rng = np.random.default_rng(spread)
    flips = [sum(1 << int(b) for b in rng.choice(spread, rng.integers(0, 5), replace=False)) for _ in range(4000)]
    prints = sorted({0x9E3779B97F4A7C15 ^ f for f in flips} | {int(x) for x in rng.integers(0, 2**63, 200)})
    rows = [(k, int(np.uint64(p).view(np.int64))) for k, p in enumerate(prints)]
    found = connected_components(linked(spark.createDataFrame(rows, "doc_id long, print long"))).collect()
    component = plain_components(dict(enumerate(prints)))
    sizes = Counter(component.values())
    assert {r["node"]: r["component"] for r in found} == {k: c for k, c in component.items() if sizes[c] > 1}


def test_links_between_segments(spark):
    """Segments are cut wherever the order's ranges end; here every few fingerprints."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        test_links_of_dense_families_over_many_segments(spark, 12)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def plain_runs(words):
    """Every stretch that keeps a period, at least four periods and six words long, by its smallest period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            own = words[i : j + q]
            if len(own) >= max(6, 4 * q) and not any(own[p:] == own[:-p] for p in range(1, q)):
                found.append((i, len(own), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words):
    gone = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_periodic_runs(docs, spark, odd):
    for rows in (docs, spark.read.parquet(f"{odd}/documents.parquet")):
        texts = {(r["doc_id"], r["text"]) for r in rows.where("length(text) < 3000 or text is null").collect()}
        found = periodic_runs(rows).collect()
        assert len(found) == rows.count()
        plain = {(k, tuple(plain_runs(words_of(t))), collapsed(words_of(t))) for k, t in texts}
        assert plain <= {(r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in found}
    assert run_report(docs.limit(0)).count() == 0


def test_periodic_runs_of_few_words(spark):
    """Made-up texts of two or three different words, in which runs overlap and lie within each other."""
    rng, texts = np.random.default_rng(1), []
    for k in range(400):
        unit = rng.choice(list("abc")[: 2 + k % 2], rng.integers(1, 14)).tolist()
        texts.append((unit * int(rng.integers(1, 9)) + rng.choice(list("ab"), rng.integers(0, 30)).tolist()) * int(rng.integers(1, 6)))
    rows = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: list(map(tuple, r["runs"])) for r in periodic_runs(rows).collect()} == {k: plain_runs(t) for k, t in enumerate(texts)}


def test_run_report_names_the_run_that_repeats_most_often(spark):
    text = "a b a b a b a b a x " + "c " * 6 + "y " + "d " * 6
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = sorted(run_report(rows).collect())
    assert tuple(first)[:6] == (1, 3, 10, 6, 1, 6000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,9,2\n10,6,1\n17,6,1\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"a b x c y d").hexdigest()
    assert tuple(second)[:6] == (2, 0, None, None, None, None) and second["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def plain_arrangement(doc_id, text):
    text = text or ""
    units = re.findall(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    i, j = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(docs, spark, odd):
    many = spark.createDataFrame([(100 * k + n, t) for n, t in enumerate(TEXTS) for k in range(1, 13)], "doc_id long, text string")
    for rows in (docs, many, spark.read.parquet(f"{odd}/documents.parquet")):
        order = lambda found: sorted(found, key=str)
        assert order(map(tuple, fill_in_middle(rows).collect())) == order(plain_arrangement(r["doc_id"], r["text"]) for r in rows.collect())
        texts = rows.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("restored_sha256"))
        assert fill_in_middle_digests(rows).select(texts.columns).exceptAll(texts).isEmpty()
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_fingerprints_of_one_row_per_text(docs):
    assert fingerprints(docs).count() == docs.count()
