"""Corpus operators on small tables against plain Python.  All texts are made up
for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import decontaminate, hash_tree, mixing, quality, simhash, toxicity
from quarry.llm.additive_model import fit_additive
from quarry.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, sources=("a", "b")):
    rows = [(i, t, None if i % 3 else "en", sources[i % len(sources)], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words)]


# near duplicates

def plain_fingerprint(text, n=3):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if bin(prints[i] ^ prints[j]).count("1") <= 3 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 300)
    texts = [None, "", "  \n", "one", "ONE", "one two", " ".join(base), " ".join(base).upper(), " ".join(prose(2, 50))]
    texts += [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 300, 12)]
    texts += ["x " * 5000, "é" * 40]
    got = {r.doc_id: (r.fp % 2 ** 64, r.component_id) for r in simhash.near_duplicate_groups(table(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints)
    assert got == {i: (prints[i], groups[i]) for i in prints}


def test_crowded_meeting_points_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 8)
    draw = random.Random(4)
    prints = {0} | {sum(1 << b for b in draw.sample(range(64), draw.randint(1, 3))) for _ in range(60)}
    prints |= {draw.getrandbits(64) for _ in range(40)}
    nodes = dict(enumerate(sorted(prints)))
    frame = spark.createDataFrame([(f - (f >> 63 << 64), i) for i, f in nodes.items()], "fp long, node long")
    found = {r.node: r.component for r in connected_components(simhash.close_links(frame, 3), "a", "b").collect()}
    assert {i: found.get(i, i) for i in nodes} == plain_groups(nodes)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(prose(3, 80))
    docs = table(spark, [text, text, "other words here", None, ""])
    kept = simhash.drop_near_duplicates(docs.unionByName(docs.where("doc_id = 2")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert simhash.drop_near_duplicates(docs.where("false")).count() == 0


def test_rows_without_an_id_link_and_rows_that_share_one_stay(spark, monkeypatch):
    """Fingerprints 0, 7 and 63 are connected through a row without an id."""
    prints = {"none": 0, "low": 7, "high": 63, "far": (1 << 40) - 1}
    monkeypatch.setattr(simhash, "fingerprint_column", lambda text, n: F.element_at(F.create_map(*(F.lit(x) for p in prints.items() for x in p)), F.col(text)).cast("long"))
    docs = spark.createDataFrame([(5, "none", 1), (None, "low", 2), (3, "high", 3), (3, "far", 4), (3, "far", 4), (None, "high", 5)], "doc_id long, text string, fp int")
    got = sorted((r.fp, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == [(0, 3), (7, 3), (63, 3), (63, 3), (prints["far"], 3), (prints["far"], 3)]
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == [(3, "far", 4), (3, "high", 3)]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (200, 200), (None, 3), (1, 0)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {x: 100 for x in range(100, 130)}


# benchmark passages

def test_contamination_matches_brute_force(spark):
    items = [(1, " ".join(prose(5, 30))), (2, "Short ITEM, here"), (10, " ".join(prose(5, 12))), (3, None), (4, "?!"), (2, "Short ITEM, here")]
    texts = [None, "", "nothing", "a short, item here!", " ".join(prose(6, 20) + prose(5, 30)[3:14] + prose(6, 5)),
             " ".join(prose(5, 30) * 3), " ".join(prose(5, 9)), "short item"]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        for i in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    expected = {}
    for doc, text in enumerate(texts):
        w = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        hit, own = set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    own |= names
        expected[doc] = (len(w), sorted(hit), sorted(own))
    for part_windows in (500_000, 5):  # a benchmark in one part, and in several
        found = decontaminate.find_contamination(table(spark, texts), bench, part_windows=part_windows).collect()
        got = {r.doc_id: (r.hits.n_words, [i for a, b in r.hits.spans for i in range(a, b)], r.hits["items"]) for r in found}
        assert got == expected


def test_removal_of_documents_and_of_spans(spark):
    bench = spark.createDataFrame([(1, "secret answer key")], "item_id long, text string")
    docs = table(spark, ["Before: secret ANSWER, key. After", "clean", None])
    assert [r.text for r in decontaminate.decontaminate(docs, bench).orderBy("doc_id").collect()] == ["clean", None]
    cut = decontaminate.decontaminate(docs, bench, remove="spans").orderBy("doc_id")
    assert cut.columns == docs.columns
    assert [r.text for r in cut.collect()] == ["Before: . After", "clean", None]
    with pytest.raises(ValueError):
        decontaminate.decontaminate(docs, bench, remove="words")


# shards

def test_growth_moves_rows_only_into_the_new_shard(spark):
    tree = hash_tree.even_tree(16)
    rows = hash_tree.assign_shards(spark.range(20_000).withColumnRenamed("id", "doc_id"), tree)
    rows = hash_tree.assign_shards(rows, hash_tree.with_new_region(tree), name="grown").collect()
    assert all(r.grown in (r["shard"], 16) for r in rows)
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.25 * min(sizes.values())
    assert abs(sum(r.grown == 16 for r in rows) / 20_000 - 1 / 17) < 0.01


def test_a_heavier_shard_draws_rows_only_into_its_subtree(spark):
    tree = hash_tree.even_tree(16)
    heavier = [(*leaf[:3], 3.0) if leaf[2] == 5 else leaf for leaf in tree]
    rows = hash_tree.assign_shards(spark.range(10_000).withColumnRenamed("id", "doc_id"), tree)
    rows = hash_tree.assign_shards(rows, heavier, name="new").where("shard != new").collect()
    region = {leaf[2]: leaf[0] for leaf in tree}
    assert rows and all(region[r.new] == region[5] for r in rows)


def test_slots_are_gapless_also_for_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(None if i % 7 == 0 else i // 3, f"t{i % 4}") for i in range(500)], "doc_id long, text string")
    placed = hash_tree.number_slots(hash_tree.assign_shards(rows, hash_tree.even_tree(4)), "doc_id", ranges=8).collect()
    assert len(placed) == 500
    for shard in {r["shard"] for r in placed}:
        own = sorted(r.slot for r in placed if r["shard"] == shard)
        assert own == list(range(len(own)))


# mixing

def test_fill_finds_the_nearest_sum():
    draw = random.Random(8)
    for _ in range(60):
        lengths = draw.sample(range(2, 40), 5)
        counts = [draw.randint(1, 3) for _ in lengths]
        goal = draw.randint(1, 120)
        sums = {0}
        for length, count in zip(lengths, counts):
            sums = {s + k * length for s in sums for k in range(count + 1)}
        taken = mixing.fill(goal, lengths, counts)
        assert sum(k * v for k, v in taken.items()) == max(s for s in sums if s <= goal)
        assert all(taken.get(length, 0) <= count for length, count in zip(lengths, counts))


def test_budgets_share_what_is_above_the_limit():
    got = mixing.budgets({"a": 100, "b": 10, None: 0}, {"a": 1.0, "b": 2.0, None: 3.0})
    assert got == {"a": 80.0, "b": 30.0, None: 0.0}


def test_mix_meets_every_budget(spark):
    draw = random.Random(9)
    texts = [" ".join(["w"] * draw.randint(0, 60)) for _ in range(600)] + [None]
    docs = table(spark, texts, sources=("a", "b", "b", "b", "c", None))
    rows = mixing.mix_to_weights(docs).collect()
    assert len(rows) == len(texts)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 1
        assert max(r.copies for r in own) <= 3 and all(r.copies == 0 for r in own if not r.size)
    again = {r.doc_id: r.copies for r in mixing.mix_to_weights(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    assert Counter(r.doc_id for r in taken.collect()) == Counter({r.doc_id: r.copies for r in rows if r.copies})
    assert mixing.mix_to_weights(docs.where("false")).count() == 0


def test_mix_takes_rows_with_missing_and_repeated_ids(spark):
    rows = [((None, 7, i)[i % 3], " ".join([f"w{i}"] * (1 + i % 20)), "ab"[i % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target = {r.source: r.target for r in mixing.mix_to_weights(docs).select("source", "target").distinct().collect()}
    taken = mixing.take_mix(docs).collect()
    assert {tuple(r) for r in taken} <= set(rows)
    for source in "ab":
        assert abs(sum(len(r.text.split()) for r in taken if r.source == source) - target[source]) <= 1


# classifiers

def test_additive_model_learns_single_features_and_a_pair():
    draw = np.random.default_rng(1)
    x = draw.random((4000, 3))
    y = ((x[:, 0] > 0.7) | ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.5))).astype(float)
    model = fit_additive(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == (y[3000:] > 0.5)).mean() > 0.95
    assert np.allclose(fit_additive(x[:0], y[:0]).probability(x[:2]), 0.5)
    assert (fit_additive(x[:50], np.ones(50)).probability(x[:2]) > 0.9).all()


def test_quality_separates_prose_from_junk(spark):
    good = [" ".join(prose(i, 60)) + "." for i in range(80)]
    junk = [" ".join(prose(i, 2) * 40) if i % 2 else " ".join(w.upper() + "!!" for w in prose(i, 60)) for i in range(80)]
    docs = table(spark, good + junk + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(160) if i % 4] + [(0, None), (999, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    held = [i for i in range(160) if i % 4 == 0]
    assert sum((i in ids) == (i < 80) for i in held) >= 0.95 * len(held)
    assert all(0 <= r.s <= 1 for r in docs.select(quality.quality_column(model).alias("s")).collect())


def test_toxicity_finds_marked_words(spark):
    texts = [" ".join(prose(i, 40) + (["grumblefrotz"] if i % 2 else []) + prose(i + 900, 40)) for i in range(160)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(160) if i % 8 > 1], "doc_id long, toxic int")
    model = spark.sparkContext.broadcast(toxicity.fit_from_documents(docs, labels))
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_column(model).alias("s")).collect()}
    held = [i for i in range(160) if i % 8 <= 1]
    assert sum((got[i] >= 0.7) == (i % 2 == 1) for i in held) >= 0.95 * len(held)
    assert 0 <= got[160] == got[161] < 0.7
