"""Every job on training text against a plain version, on small rows made up here and on the odd table."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import line_dedup, token_files
from meridian.llm.decontamination import contaminated
from meridian.llm.exact_dedup import exact_duplicates
from meridian.llm.licenses import licensed
from meridian.llm.line_dedup import _band_keys, repeated_lines
from meridian.llm.line_quality import document_quality, marginals
from meridian.llm.near_dedup import near_duplicates
from meridian.llm.packing import Example, Limits, Packer, pack_texts
from meridian.llm.queries import tokenizer_file
from meridian.llm.secrets import secrets
from meridian.llm.suffix_dedup import merged, repeated_passages
from meridian.llm.word_tokens import WordTokens

WORDS = [f"w{i}{'abcdefgh'[i % 8]}" for i in range(400)]


def sentence(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), n))


BASE = sentence(1, 120)
# Made-up texts: copies, near copies, odd white space, empty, missing and very long ones, and a made-up credential.
TEXTS = {
    1: BASE,
    2: BASE.replace(" ", "\n", 3) + " ",
    3: BASE.replace(WORDS[5], "changed", 1) + " and more",
    4: sentence(2, 60) + " " + BASE[100:300] + " " + sentence(3, 60),
    5: "",
    6: None,
    7: " \t\n ",
    8: "one two",
    9: "One two",
    10: sentence(4, 30_000),
    11: 'Shown here: token = "0123456789abcdef0123456789abcdef" 𝛼 and password: short',
    12: "Released under the MIT License.\n" + sentence(5, 40) + "\nreleased under the mit license.",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", f"s{k % 3}", "clash") for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs, empty):
    groups = defaultdict(list)
    for k, t in TEXTS.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), k))
    found = by_id(exact_duplicates(docs))
    for text, members in groups.items():
        for _, k in members:
            r = found[k]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(members)[1], len(members), min(members)[1] == k)
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates(empty).count() == 0


def test_exact_duplicates_keep_one_of_repeated_rows(docs):
    twice = docs.where("doc_id in (1, 10)").union(docs.where("doc_id = 1")).union(docs.where("doc_id = 10").withColumn("doc_id", F.lit(None).cast("long")))
    rows = exact_duplicates(twice).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"], r["kept"]) for r in rows) == [(0, 10, False), (1, 1, False), (1, 1, True), (10, 10, True)]


def jaccard_components(texts, n):
    sets = {}
    for k, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    parent = {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
    return sets, parent


def test_near_duplicates(docs, empty):
    sets, component = jaccard_components(TEXTS, 4)
    for k, r in by_id(near_duplicates(docs, words=4)).items():
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[k]), component[k], component[k] == k)
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_of_a_family_without_a_centre(spark):
    """Copies with different edits, of which only some are similar to one another."""
    words, texts = BASE.split(), {}
    for k in range(60):
        own = list(words)
        for i in np.random.default_rng(k).integers(0, len(own), k % 7):
            own[i] = f"edit{k % 13}"
        texts[k] = " ".join(own)
    _, component = jaccard_components(texts, 4)
    found = by_id(near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=4))
    assert {k: r["component_id"] for k, r in found.items()} == component


def plain_removal(texts):
    seen, out = set(), {}
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        gone, own = np.zeros(len(data), bool), set()
        for i in range(len(data) - 49):
            if data[i : i + 50] in seen:
                gone[i : i + 50] = True
            own.add(data[i : i + 50])
        seen |= own
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[k] = (len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())
    return out


def test_repeated_passages(docs, empty):
    expected = plain_removal(TEXTS)
    assert expected[4][1] >= 190
    for k, r in by_id(repeated_passages(docs)).items():
        assert tuple(r)[1:] == expected[k]
    assert repeated_passages(empty).count() == 0


def test_repeated_passages_of_edited_copies_in_many_blocks(spark):
    """Made-up texts that share passages with different edits and surroundings, also with zero bytes and long runs."""
    rng, texts = np.random.default_rng(8), {}
    for k in range(120):
        words = BASE.split()[k % 7 : 30 + k % 50] + sentence(k, 12).split() + BASE.split()[60 : 60 + k % 40]
        words[int(rng.integers(len(words)))] = ("\0" * 60, "a" * 70, f"é{k % 5}", "\0")[k % 4]
        texts[int(rng.integers(10**12)) - 10**11] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(9)
    assert {k: tuple(r)[1:] for k, r in by_id(repeated_passages(docs)).items()} == plain_removal(texts)


def test_merged_runs_are_sorted_and_know_common_prefixes():
    rng = np.random.default_rng(3)
    runs = [sorted({bytes(rng.integers(97, 99, 9, dtype=np.uint8)) for _ in range(40)}) for _ in range(5)]
    suffixes = [s for r in runs for s in r]
    shares = [len(os.path.commonprefix([a, b])) for r in runs for a, b in zip([b"", *r], r)]
    order, lengths = merged(suffixes, shares, np.cumsum([0, *map(len, runs[:-1])]).tolist())
    found = [suffixes[i] for i in order]
    assert found == sorted(suffixes)
    assert lengths == [len(os.path.commonprefix([a, b])) for a, b in zip([b"", *found], found)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_tokens_equal_the_tokenizer(name):
    encoder, rng = WordTokens(tokenizer_file(name)), np.random.default_rng(5)
    texts = ["".join(rng.choice(list("ab.,!' \n\tÉ1 "), rng.integers(0, 14))) for _ in range(1500)] + [t or "" for t in TEXTS.values()]
    direct = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert all(d.ids == ids.tolist() for d, ids in zip(direct, encoder.encode(texts)))


def all_ids(name):
    encoder = WordTokens(tokenizer_file(name))
    return {k: encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for k, t in TEXTS.items()}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_texts_hold_every_id_once(docs, empty):
    ids, pieces = all_ids("word_bpe_49k.json"), pack_texts(docs, tokenizer_file("word_bpe_49k.json")).collect()
    for k, own in ids.items():
        at = 0
        for r in sorted((r for r in pieces if r["doc_id"] == k), key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(own), checksum(own[at : at + r["length"]]))
            at += r["length"]
        assert at == len(own)
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 4096 and total & (total - 1) == 0
    assert pack_texts(empty, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_packer_respects_every_limit():
    rng, limits = np.random.default_rng(1), Limits(tokens=64, segments=4, loss_tokens=30)
    packer = Packer(limits)
    for k in range(600):
        n = int(rng.integers(1, 90))
        packer.add(Example(k, np.arange(n, dtype=np.uint32), rng.random(n) < 0.6))
    packer.finish()
    used = defaultdict(lambda: np.zeros(3, int))
    for _, _, length, _, _, sequence, _, loss in packer.rows():
        used[sequence] += (length, 1, loss)
    assert all((u <= (64, 4, 30)).all() for u in used.values())


def test_token_files_round_trip(docs, empty):
    start, found = 0, by_id(token_files.token_file_round_trip(docs, tokenizer_file("byte_bpe_50k.json")))
    for k, own in sorted(all_ids("byte_bpe_50k.json").items()):
        assert tuple(found[k]) == (k, start, len(own), checksum(own))
        start += len(own)
    assert token_files.token_file_round_trip(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("top", [1, 3, 1000, 10**12])
def test_elias_fano(top):
    values = np.sort(np.random.default_rng(2).integers(0, top, 9000)).astype(np.uint64)
    coded = token_files.EliasFano(token_files.EliasFano.encode(values))
    assert (coded.slice(0, len(values)) == values).all() and (coded.slice(4000, 4100) == values[4000:4100]).all()
    assert all(coded.select(i) == values[i] for i in (0, 1, 4095, 8999))


def test_marginals_equal_a_sum_over_all_labellings():
    scores, at, same = np.array([0.5, -1.0, 2.0, 0.3]), np.array([0, 3, 4]), 0.7
    good, alike = marginals(scores, at, same)
    weight = {y: np.exp(sum(s * b for s, b in zip(scores, y)) + same * sum(a == b for a, b in zip(y, y[1:]))) for y in np.ndindex(2, 2, 2)}
    total = sum(weight.values())
    for t in range(3):
        assert good[t] == pytest.approx(sum(w for y, w in weight.items() if y[t]) / total)
    assert alike[1] == pytest.approx(sum(w for y, w in weight.items() if y[0] == y[1]) / total)


def test_quality_on_held_out_documents(spark, medium):
    docs, labels = spark.read.parquet(f"{medium}/documents.parquet"), spark.read.parquet(f"{medium}/labels.parquet")
    rows = document_quality(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)


def test_quality_without_labels(docs, empty, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {(r["score"], r["predicted"]) for r in document_quality(docs, labels).collect()} == {(0.5, 1)}
    assert document_quality(empty, labels).count() == 0


def test_contaminated_documents(docs, empty, spark):
    item = " ".join(BASE.split()[20:60])
    edited = item.split()
    edited[30] = "another"
    passages = spark.createDataFrame([(1, item), (2, sentence(77, 30)), (3, None), (None, item), (4, " ".join(edited))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in contaminated(docs, passages).collect()}
    assert found[1, 1] == 1 and found[2, 1] == 1 and {k for _, k in found} <= {1, 4}
    assert all(s >= 0.8 for s in found.values())
    assert contaminated(empty, passages).count() == contaminated(docs, passages.limit(0)).count() == 0


def test_licenses(docs, empty):
    assert [(r["doc_id"], r["license"], r["containment"], r["start"]) for r in licensed(docs).collect()] == [(12, "MIT", 1.0, 0)]
    assert licensed(empty).count() == 0


def test_short_passages_inside_longer_texts(spark):
    """Made-up texts that hold a notice and an item of fewer words than a shingle."""
    rows = [(1, f"{sentence(8, 30)}\n(c) Example. All rights reserved.\n{sentence(9, 30)}"), (2, "all rights"), (3, "All Rights Reserved"), (4, "all your rights reserved")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r["doc_id"], r["license"], r["start"]) for r in licensed(texts).collect()) == [(1, "LicenseRef-All-Rights-Reserved", 32), (3, "LicenseRef-All-Rights-Reserved", 0)]
    items = spark.createDataFrame([(1, "example all rights reserved"), (2, "rights")], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], r["similarity"], r["start"]) for r in contaminated(texts, items).collect())
    assert found == [(1, 1, 1.0, 31), (1, 2, 1.0, 33), (2, 2, 1.0, 1), (3, 2, 1.0, 1), (4, 2, 1.0, 2)]


def test_secrets(docs, empty):
    found = by_id(secrets(docs))
    text = TEXTS[11]
    a, h = text.index("token"), text.index("0123")
    base = f"assign:{a}:{h + 32},hex:{h}:{h + 32}"
    assert (found[11]["n_assign"], found[11]["n_hex"], found[11]["spans"]) == (1, 1, base)
    assert found[11]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    assert found[6]["base_sha256"] == hashlib.sha256(b"").hexdigest() and len(found) == len(TEXTS)
    assert secrets(empty).count() == 0


def test_values_of_several_owners_are_examples(spark):
    """A made-up mixed value is reported for its only owner and not where many share it in texts of their own."""
    own, shared = "Zx81kLm92QpR47tYv65WsE", "Ab12Cd34Ef56Gh78Ij90Kl"
    rows = [(1, f"key {own} x", "a"), *[(k, f"key {shared} {sentence(k, 20)}", f"s{k}") for k in range(2, 8)]]
    found = by_id(secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert {k: (r["spans"], r["n_live"], r["n_copied"]) for k, r in found.items()} == {1: ("owned:4:26", 1, 0)} | {k: ("", 0, 1) for k in range(2, 8)}


def test_copied_documents_do_not_make_their_values_examples(spark):
    """Made-up values: one in copies of a document under many owners, one in many different documents of one owner."""
    own, shared = "Zx81kLm92QpR47tYv65WsE", "Ab12Cd34Ef56Gh78Ij90Kl"
    copies = [(k, f"key {own} {sentence(1, 60)}{' copied' * (k % 2)}", f"s{k}") for k in range(12)]
    examples = [(k, f"key {shared} {sentence(k, 20)}", "hot") for k in range(20, 32)]
    found = by_id(secrets(spark.createDataFrame(copies + examples, "doc_id long, text string, source string")))
    assert {(r["spans"], r["n_live"], r["n_copied"]) for k, r in found.items() if k < 12} == {("owned:4:26", 1, 0)}
    assert {(r["spans"], r["n_live"], r["n_copied"]) for k, r in found.items() if k >= 20} == {("", 0, 1)}


def test_repeated_lines(docs, empty, spark):
    line = "A line that several documents share with hardly any change in it at all"
    rows = [(1, f"{line}\n\nfirst"), (2, f"second\n {line.upper()} "), (3, f"{line}s\nthird"), (4, None), (5, "\n\n")]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(2, 1, 1, 0), (3, 0, 1, 0)]
    assert repeated_lines(empty).count() == 0


def test_repeated_lines_of_a_family_with_a_common_template(spark):
    """Made-up lines with most words in common, each with one near copy that only its own words tell from the others."""
    template, rng = sentence(6, 14), np.random.default_rng(6)
    own = [" ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 8)) for _ in range(6)) for _ in range(1500)]
    rows = [(2 * k + copy, f"{template} {words}{' again' * copy}") for k, words in enumerate(own) for copy in (0, 1)]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["keep_doc_id"]) for r in found) == [(2 * k + 1, 2 * k) for k in range(len(own))]


@pytest.mark.parametrize("letters,between", [("天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏", ""), ("abcdefghijklmnopqrstuvwxyz", "\t")])
def test_repeated_lines_without_blanks(spark, letters, between):
    """Made-up lines in a script without blanks, and records with tabs, each with a copy in which one character differs."""
    rng = np.random.default_rng(9)
    lines = [between.join("".join(rng.choice(list(letters), 8)) for _ in range(10)) for _ in range(300)]
    rows = [(2 * k + copy, f"{line[:30]}{'#' * copy or line[30]}{line[31:]}") for k, line in enumerate(lines) for copy in (0, 1)]
    found = {(r["doc_id"], r["keep_doc_id"]) for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pairs = {(2 * k + 1, 2 * k) for k in range(len(lines))}
    assert found <= pairs and len(found) >= 0.98 * len(pairs)


def test_lines_of_the_same_common_words_do_not_meet(spark):
    """Made-up lines of thirty common words in any order: hardly any two may have a key in common."""
    rng = np.random.default_rng(7)
    lines = [(k, " ".join(WORDS[i] for i in rng.integers(0, 30, 60))) for k in range(1000)]
    keys = spark.createDataFrame(lines, "node long, line string").select("node", F.explode(_band_keys("line")).alias("key"))
    assert keys.groupBy("key").count().where("count > 1").count() < 10


def test_repeated_lines_in_lists_too_long_for_all_pairs(spark, monkeypatch):
    """Made-up lines with a common passage, each with one near copy, compared by their rarest runs."""
    monkeypatch.setattr(line_dedup, "SHORT", 16)
    passage, rng = sentence(8, 30), np.random.default_rng(8)
    own = [" ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 8)) for _ in range(12)) for _ in range(100)]
    rows = [(2 * k + copy, f"{passage} {words}{' again' * copy}") for k, words in enumerate(own) for copy in (0, 1)]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["keep_doc_id"]) for r in found) == [(2 * k + 1, 2 * k) for k in range(len(own))]


def test_lines_that_only_share_a_passage_are_hardly_compared(spark, monkeypatch):
    """Made-up lines that have four fifths of their words in common: bitmaps must rule out their pairs before texts are compared."""
    similar, compared = line_dedup._similar, []

    def counted(likely, *rest):
        compared.append(likely.count())
        return similar(likely, *rest)

    monkeypatch.setattr(line_dedup, "_similar", counted)
    rng = np.random.default_rng(10)

    def words(n):
        return " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 8)) for _ in range(n))

    passage = words(60)
    rows = [(k, f"{passage} {words(14)}") for k in range(120)]
    assert repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert sum(compared) < len(rows)


def test_repeated_lines_of_different_length(spark):
    """A made-up line that repeats a phrase has no more distinct runs than one that has it once."""
    rows = [(1, "the same words over " * 3), (2, "the same words over " * 9)]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(2, 0, 1, 0)]


def test_repeated_lines_at_exactly_the_least_similarity(spark):
    """Made-up lines that share 80 of 100 runs, then 80 of 101; a repeated phrase adds no runs to either line."""
    letters = "".join(chr(0x4E00 + k) for k in range(400))
    line, other = letters[:84], letters[200:284]
    rows = [(1, line), (2, letters[:104]), (3, other), (4, letters[200:305]), (5, f"{line}{line}"), (6, f"{line}{line}{line}")]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["keep_doc_id"]) for r in found) == [(2, 1), (5, 1), (6, 1)]


def test_pipeline_keeps_clean_documents(spark, medium):
    import corpus_pipeline

    docs = spark.read.parquet(f"{medium}/documents.parquet")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    good = corpus_pipeline.good_documents(spark, docs, medium)
    kept = {r["doc_id"] for r in good.select("doc_id").collect()}
    clean = [k for k, q in labels.items() if q == 1]
    assert good.columns == docs.columns and sum(k in kept for k in clean) >= 0.99 * len(clean)
    once = corpus_pipeline.distinct_documents(spark, good, medium)
    assert Counter(r["kept"] for r in exact_duplicates(once).collect()) == {True: once.count()}
