"""Graph, taxonomy and word-form jobs on small made-up records."""

from __future__ import annotations

import os
import random

import pytest

from quarry.plans import knowledge
from quarry.sources.tables import SCHEMAS


def record(i, kind, group=0, child=0, pos=0, name="", label="", target="", stem="", confidence=None, plus=0.0, minus=0.0):
    return (i, kind, group, child, pos, name, label, target, stem, confidence, plus, minus)


@pytest.fixture()
def tables(spark, scratch_dir):
    def save(**rows):
        for name, own in rows.items():
            spark.createDataFrame(own, SCHEMAS[name]).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
        return scratch_dir
    return save


def family():
    names = [("Ann", "PERSON"), ("Bob", "PERSON"), ("Cat", "PERSON"), ("Dan", "PERSON"), ("Eve", "PERSON"), ("Inn", "ORG"), ("Rome", "GPE"), ("May", "DATE")]
    rows = [record(i, "mention", 1, pos=i, name=n, label=la) for i, (n, la) in enumerate(names)]
    rows += [record(20, "mention", 2, name="Ann", label="ORG"), record(20, "mention", 2, name="Ann", label="ORG")]
    facts = [("Ann", "father", "Bob"), ("Bob", "child", "Ann"), ("Bob", "child", "Cat"), ("Bob", "spouse", "Eve"), ("Bob", "father", "Dan"),
             ("Ann", "lives in", "Inn"), ("Cat", "lives in", "Inn"), ("Inn", "is located in", "Rome"), ("Ann", "talked", "Cat"), ("Cat", "talked", "Ann"),
             ("Eve", "talked", "Ann"), ("Ann", "talked", "May"), ("Dan", "father", "Dan")]
    rows += [record(100 + i, "relation", 1, name=a, label=r, target=b, confidence=0.9) for i, (a, r, b) in enumerate(facts)]
    rows += [record(200, "relation", 1, name="Ann", label="father", target="Bob", confidence=0.95),
             record(201, "relation", 1, name="Ann", label="father", target="Cat", confidence=0.8),
             record(202, "relation", 1, name="Ann", label="father", target="Cat"),
             record(203, "relation", 2, name="Ann", label="spouse", target="Cat", confidence=0.99)]
    return rows


def test_graph_edges_labels_and_rerun(spark, tables, tmp_path):
    root = tables(language_records=family())
    for _ in range(2):
        edges = {(r.source, r.relation, r.target): r for r in knowledge.build_knowledge_graph(spark, root, str(tmp_path / "graph")).collect()}
        assert len(edges) == 11
    assert edges["Ann", "father", "Bob"].confidence == 0.95
    assert (edges["Ann", "lives_in", "Inn"].source_label, edges["Ann", "lives_in", "Inn"].target_label) == ("PERSON", "ORG")
    assert spark.read.parquet(str(tmp_path / "graph" / "nodes")).count() == 7


def test_inferred_relations_and_friends(spark, tables):
    root = tables(language_records=family())
    new = {(r.source, r.relation, r.target) for r in knowledge.infer_relations(spark, root).collect() if r.inferred}
    assert new == {("Ann", "sibling", "Cat"), ("Cat", "sibling", "Ann"), ("Ann", "mother", "Eve"), ("Eve", "child", "Ann"),
                   ("Ann", "grandfather", "Dan"), ("Dan", "grandchild", "Ann"), ("Ann", "belongs_to", "Rome"), ("Cat", "belongs_to", "Rome")}
    assert [tuple(r) for r in knowledge.find_friends(spark, root).collect()] == [("Ann", "Cat", 1, ["Inn"])]


def test_taxonomy_with_two_parents_and_a_cycle(spark, tables):
    steps = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 4), (1, 2)]
    rows = [record(i, "step", a, b) for i, (a, b) in enumerate(steps)]
    rows += [record(50, "lemma", 1, name="Product_Part"), record(51, "lemma", 4, name="screen"), record(52, "lemma", 4, name="Display"),
             record(53, "lemma", 5, name="glass_edge"), record(54, "lemma", 9, name="battery"), record(55, "lemma", 5, name="edge")]
    tokens = [(1, 0, "Screen", "NN", "", 0, "O"), (1, 1, "screen", "NNS", "", 0, "O"), (2, 0, "edge", "NN", "", 0, "O"),
              (2, 1, "display", "VB", "", 0, "O"), (3, 0, "battery", "NN", "", 0, "O"), (4, 0, "screen", "NN", "", 0, "O")]
    root = tables(language_records=rows, tagged_tokens=tokens)
    below = {(r.ancestor_id, r.descendant_id): (r.depth, r.lemmas) for r in knowledge.taxonomy_closure(spark, root).collect()}
    assert {k: v[0] for k, v in below.items()} == {(1, 2): 1, (1, 3): 1, (1, 4): 2, (1, 5): 3, (2, 4): 1, (2, 5): 2, (3, 4): 1, (3, 5): 2,
                                                   (4, 5): 1, (4, 4): 2, (5, 4): 1, (5, 5): 2}
    assert below[1, 4][1] == ["Display", "screen"] and below[1, 2][1] == []
    assert [tuple(r) for r in knowledge.concept_mentions(spark, root).orderBy("rank").collect()] == [("screen", 2, 1), ("edge", 1, 2)]


def test_senses_and_word_forms(spark, tables):
    rows = [record(1, "sense", name="good", label="a", pos=1, plus=0.75), record(2, "sense", name="good", label="n", pos=2, plus=0.5, minus=0.25),
            record(2, "sense", name="good", label="n", pos=2, plus=0.5, minus=0.25), record(3, "sense", name="bad", minus=0.5),
            record(10, "form", name="ran", label="VBD", target="run", stem="ran"), record(9, "form", name="ran", label="VBD", target="run", stem="run")]
    reviews = [(i, 1, 1, 5, "en", "t", body, None) for i, body in enumerate(["Good GOOD thing", "bad", "nothing here", "  ", None])]
    tokens = [(1, 0, "Ran", "VBD", "", 0, "O"), (1, 1, "ran", "NN", "", 0, "O"), (1, 2, "the", "DT", "", 0, "O")]
    root = tables(language_records=rows, reviews=reviews, tagged_tokens=tokens)
    got = {r.review_id: (round(r.positive, 6), round(r.negative, 6), r.polarity) for r in knowledge.sense_sentiment(spark, root).collect()}
    assert got == {0: (round(2.5 / 3, 6), round(0.5 / 3, 6), "positive"), 1: (0.0, 0.25, "negative"), 2: (0.0, 0.0, "negative")}
    words = [tuple(r) for r in knowledge.canonical_tokens(spark, root).orderBy("pos").collect()]
    assert words == [(1, 0, "ran", "run", "run"), (1, 1, "ran", "ran", "ran")]


def test_pooled_descriptors(spark, tables):
    point = lambda media, pos, values: (media, "point", 0, pos, None, None, None, None, None, None, values)
    rows = [point(1, 1, [3.0, 4.0]), point(1, 0, [1.0, 2.0]), point(1, 0, [1.0, 2.0]), point(2, 0, None), point(3, 0, [5.0, 6.0])]
    got = {(r.image_id, r.mode): r.vector for r in knowledge.pool_descriptors(spark, tables(visual_records=rows)).collect()}
    assert got == {(1, "mean"): [2, 3], (1, "sum"): [4, 6], (1, "concat"): [1, 2, 3, 4], (3, "mean"): [5, 6], (3, "sum"): [5, 6], (3, "concat"): [5, 6]}


def replay(nodes, edges, log):
    """Applies every edit one after the other."""
    nodes, edges = set(nodes), dict(edges)
    for _, action, name, relation, target in sorted(log):
        if action == "delete node":
            nodes.discard(name)
            edges = {e: a for e, a in edges.items() if name not in (e[0], e[2])}
        elif action == "delete relation":
            edges = {e: a for e, a in edges.items() if e[:2] != (name, relation)}
        elif action == "delete pair":
            edges = {e: a for e, a in edges.items() if (e[0], e[2]) != (name, target)}
        elif {name, target} <= nodes and name != target:
            edges.setdefault((name, relation, target), True)
    return nodes, edges


def test_edits_match_a_replay(spark):
    draw = random.Random(4)
    names, relations = "abcdefgh", "rst"
    actions = ["delete node"] + ["delete relation", "delete pair"] * 4 + ["add"] * 12
    node_table = spark.createDataFrame([(n, "PERSON") for n in names], "name string, label string")
    for size in (0, 30, 120):
        start = {(draw.choice(names), draw.choice(relations), draw.choice(names)) for _ in range(20)}
        log = [(i, draw.choice(actions), draw.choice(names + "x"), draw.choice(relations), draw.choice(names)) for i in range(size)]
        nodes, edges = replay(names, {e: False for e in start}, log)
        frame = lambda part: spark.createDataFrame(part, "edit long, action string, name string, relation string, target string")
        graph = (node_table, spark.createDataFrame([(*e, False) for e in start], "source string, relation string, target string, added boolean"))
        once = knowledge.apply_edits(*graph, frame(log))
        pieces = knowledge.apply_edits(*knowledge.apply_edits(*graph, frame(log[:size // 3])), frame(log[size // 3:]))
        for found, exact in ((once, True), (pieces, False), (knowledge.apply_edits(*once, frame(log)), False)):
            rows = {tuple(r)[:3]: r.added for r in found[1].select("source", "relation", "target", "added").collect()}
            assert set(rows) == set(edges) and {r.name for r in found[0].collect()} == nodes
            if exact:  # a start edge that was deleted and added again is no new one
                assert rows == {e: e not in start for e in edges}


def test_corrected_graph_is_stored(spark, tables, tmp_path):
    doubts = [record(301, "relation", 9, name="Ann", label="father", target="x"), record(302, "relation", 9, name="Bob", label="x", target="Cat", confidence=0.2),
              record(303, "relation", 9, name="Cat", label="works with", target="Dan", confidence=0.8), record(320, "relation", 9, name="Inn", label="x", target="x"),
              record(304, "relation", 9, name="Cat", label="lives in", target="Inn"), record(307, "relation", 9, name="Cat", label="talked", target="Ann")]
    root = tables(language_records=[r for r in family() if r[0] < 201] + doubts)
    got = {(r.source, r.relation, r.target): r.added for r in knowledge.edit_graph(spark, root, str(tmp_path)).collect()}
    assert got == {("Bob", "child", "Ann"): False, ("Bob", "spouse", "Eve"): False, ("Bob", "father", "Dan"): False, ("Ann", "talked", "Cat"): False,
                   ("Cat", "talked", "Ann"): False, ("Eve", "talked", "Ann"): False, ("Cat", "works_with", "Dan"): True}
    assert {r.name for r in spark.read.parquet(str(tmp_path / "nodes")).collect()} == {"Ann", "Bob", "Cat", "Dan", "Eve", "Rome"}
