"""Article extraction, conversation repair and periodic runs against plain Python.
All pages, turns and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import conversation_repair, jobs, page_template, periodic_runs
from quarry.llm.markup import read_page
from quarry.llm.survivors import COMPLETE, NEXT_ROLE, START, STEPS, TurnRepair
from tests.llm.test_documents import prose

PAGES = "page_id long, url string, html string, n long"


# pages

def articles(spark, pages):
    rows = [(i, u, h, 1) for i, (u, h) in enumerate(pages)]
    found = page_template.extract_articles(spark.createDataFrame(rows, PAGES))
    assert sorted(found.columns) == ["html", "n", "page_id", "text", "url"]
    return [r.text for r in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just text", "just text"), ("a &lt;b&gt; &amp;amp; &eacute;&nbsp;c", "a <b> &amp; é c"),
    ("<article><h1>T</h1><p><b>one<br>two\n three<p>four</article>", "T\n\none two three\n\nfour"),
    ("<script>if (a<b) '</p>'</script><p>x</p><style>p{}</style><!-- <p>no</p> -->", "x"),
    ("<nav><a href=x>Menu</a></nav><p>body <a href='/y'>link</a> text</p><footer>f</footer>", "body link text"),
    ("<div class='cookie-notice'>accept</div><div class=has-sidebar><p>kept</p></div><aside>side</aside>", "kept"),
    ("<main><header>Title</header><p>t</p><section id=comments><p>first!</p></section></main><p>after</p>", "Title\n\nt"),
    ("<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>", "one\n\ntwo\n\na\n\nb"),
    ("<p title=\"a > b\">quoted</p><p title='open>rest</p>", "quoted\n\nrest"),
    ("<form>name <input></form><p>" + "long " * 50_000 + "</p>", ("long " * 50_000).strip()),
])
def test_single_pages(html, text):
    assert page_template.article_text(html, []) == text


def test_common_text_is_told_from_articles_by_the_template(spark):
    """No element names help on these pages: only the template does."""
    made = []
    for i in range(40):
        body = [" ".join(prose(1000 * i + k, 12)) for k in range(1 + i % 4)]
        shared = ["A sentence that a third of all articles quote."] * (i % 3 == 0)
        page = ("<html><body><div><b>Our Site</b></div><div><div>Home</div><div>News of the day</div></div><table><tr><td>"
                + "".join(f"<p>{t}</p>" for t in body + shared) + "</td></tr></table><div>All rights kept by us</div></body></html>")
        made.append(("http://Site.example/" + str(i), page, "\n\n".join(body + shared)))
    lone = "<div>Our Site</div><p>one page only</p>"
    pages = [(u, h) for u, h, _ in made] + [made[0][:2], ("http://other.example/", lone), (None, lone), ("http://site.example/x", None)]
    expected = [t for *_, t in made] + [made[0][2], "Our Site\n\none page only", "Our Site\n\none page only", ""]
    assert articles(spark, pages) == expected


def test_copies_of_one_page_keep_their_article(spark):
    page = "<html><body><article><h1>Same</h1><p>text everywhere</p></article></body></html>"
    assert articles(spark, [("http://a.example/", page)] * 30) == ["Same\n\ntext everywhere"] * 30


def test_classes_that_cross_are_not_part_of_the_template():
    assert page_template.template_places([1, 2, 3, 4, 5], [[1, 5], [2, 4], [4, 3]]) == [0, 1, 3, 4]
    assert page_template.template_places([1, 2, 3, 4], [[1, 3], [2, 4]]) == [0, 2]


def test_no_pages(spark):
    assert page_template.extract_articles(spark.createDataFrame([], PAGES)).collect() == []


def test_tags_close_in_any_order():
    tags, blocks = read_page("<div><p>a<div>b</p></div>c</div>d")
    assert [b.text for b in blocks] == ["a", "b", "c", "d"] and len(tags) == 6


# conversations

def plain_repair(rows):
    """Cheapest edits by trying all of them, ties by letters: cost, letters, turns."""
    @lru_cache(None)
    def best(i, state, inserted):
        ways = [(0, "", ())] if i == len(rows) and state in COMPLETE else []
        new = NEXT_ROLE[state]
        steps = [(5, "I", new, "", i, inserted + 1)] if inserted < 3 else []
        if i < len(rows):
            role, text, removed, truncated = rows[i]
            steps.append((2, "D", None, None, i + 1, 0))
            if not removed:
                steps.append((1 + 5 * truncated, "R", new, text, i + 1, 0))
                if role[:1] in STEPS[state]:
                    steps.append((5 * truncated, "K", role, text, i + 1, 0))
        for cost, letter, role, text, j, count in steps:
            after = state if role is None else STEPS[state][role[0]]
            rest = best(j, after, count)
            if rest:
                ways.append((cost + rest[0], letter + rest[1], (((role, text),) if role else ()) + rest[2]))
        return min(ways) if ways else None
    return best(0, START, 0)


def test_repairs_match_trying_everything():
    draw = random.Random(5)
    for _ in range(3000):
        weights = draw.choice([(1, 1, 1, 1), (1, 9, 9, 1), (0, 0, 0, 1), (1, 5, 5, 0)])
        rows = tuple((draw.choices(["system", "user", "assistant", ""], weights)[0], str(i), draw.random() < .15, draw.random() < .2)
                     for i in range(draw.randint(0, 11)))
        repair = TurnRepair()
        edits = [e for r in rows for e in repair.add(*r)] + list(repair.finish())
        got = (sum(e.cost for e in edits), "".join(e.letter for e in edits), tuple((e.role, e.text) for e in edits if e.role))
        assert got == plain_repair(rows)


def test_long_conversations_settle_early():
    draw, repair, waiting, most = random.Random(6), TurnRepair(), 0, 0
    for i in range(20_000):
        role = draw.choice(["user", "assistant"]) if draw.random() < .1 else ("user", "assistant")[i % 2]
        waiting += 1 - sum(e.letter != "I" for e in repair.add(role, "x", False, draw.random() < .1))
        most = max(most, waiting)
    assert most < 100


TURNS = "conv_id long, turn long, role string, text string, ts string"


def test_conversation_report(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello."), (1, 5, "assistant", "Hello."),
            (2, 0, "user", "so"), (2, 1, "assistant", "Yes. \n"), (3, None, None, None), (3, 7, "user", " \t"),
            (None, 1, "user", "No id?"), (None, 2, "assistant", "None.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    everyone = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (1,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in jobs.conversation_report(turns, everyone).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (2, 0, 1, 0, 1, 2, "KKKD", sha("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (0, 0, 0, 1, 0, 4, "DD", sha("")),
        3: (0, 2, 0, 0, 1, 4, "DD", sha("")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:No id?", "assistant:None.")),
    }
    assert conversation_repair.repaired_turns(turns).where("conv_id = 1").count() == 3
    assert jobs.conversation_report(turns.where("false"), everyone.where("false")).collect() == []


# periodic runs

def plain_runs(words):
    """All runs by comparing words at every distance."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(24, 3 * q) and not any(
                    all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q)):
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(draw):
    letters, words = "abcdefghijklmnopqrstuvwxyz"[:draw.choice([1, 2, 3, 26])], []
    while len(words) < draw.choice([0, 5, 30, 100, 200]):
        words += [draw.choice(letters) for _ in range(draw.randint(1, 12))] * draw.choice([1, 1, 2, 3, 4, 9])
        words = words[:len(words) - draw.randint(0, 1)]
    return words


def test_runs_match_brute_force(spark):
    draw = random.Random(7)
    lists = [repetitive_words(draw) for _ in range(300)] + [["x"] * 3000, ["a", "b", "c"] * 8, ["a", "b", "c"] * 8 + ["a"]]
    texts = [None, "", " \n"] + [("  " if i % 2 else "\n").join(w) + " " * (i % 3) for i, w in enumerate(lists)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = {r.doc_id: tuple(r)[1:] for r in jobs.run_report(docs).collect()}
    for i, words in enumerate([[], [], []] + lists):
        runs = plain_runs(words)
        again = {k for s, n, q in runs for k in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else None
        assert rows[i] == (len(runs), *((*best, 1000 * best[1] // best[2]) if best else [None] * 4),
                           sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)), sha(" ".join(w for k, w in enumerate(words) if k not in again)))
    assert jobs.run_report(docs.where("false")).collect() == []


def test_runs_do_not_cross_texts_or_depend_on_blocks(monkeypatch):
    texts = pa.array(["a b " * 10, "a b " * 11, "a b " * 12 + "\x1cc d", None, "é " * 40])
    whole = periodic_runs._search_in_blocks(texts).to_pylist()
    monkeypatch.setattr(periodic_runs, "_BLOCK_BYTES", 10)
    assert periodic_runs._search_in_blocks(texts).to_pylist() == whole
    assert [[tuple(r.values()) for r in w["runs"]] for w in whole] == [[], [], [(0, 24, 2)], [], [(0, 40, 1)]]
    assert periodic_runs.find_runs(np.zeros(0, dtype=int), np.zeros(0, dtype=int)).shape == (0, 3)


def test_collapse_keeps_other_texts_as_they_are(spark):
    docs = spark.createDataFrame([("in  order", 1), ("so " * 30 + "end", 2), (None, 3)], "text string, runs int")
    assert [tuple(r) for r in periodic_runs.collapse_runs(docs).orderBy("runs").collect()] == [("in  order", 1), ("so end", 2), (None, 3)]
