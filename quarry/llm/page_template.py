"""The main text of web pages, by deducing the template that pages of one host share.

A page is read as tokens: its tags, told apart by the path of elements down to
them, and its blocks of text.  The counts of a token over the pages of a host are
its occurrence vector.  Tokens with equal vectors form an equivalence class.
Classes that hold tags and occur on at least half of a host's pages make up its
template.  On a page, a class is valid if its tokens stand there in the class's
order and the class lies within one gap of every class accepted before, or around
it.  The gaps between the template's tokens are the slots that the host fills, and
the article is taken from those.

Vectors are never put together: a token's vector is known by the number of its
pages and the exclusive or of one hash for each page and count, so any number of
pages adds up to one row per token and host.

Defined results: a null or empty page has an empty text.  A page without a host, or
of a host with fewer than ``LEAST_PAGES`` different pages, has no template; there
only the meaning of its elements decides.  Repeated rows count as one page.  Pages
of any length are read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.markup import Block, read_page
from quarry.session import scratch_path, ship_package

LEAST_PAGES = 10  # different pages that a host needs before its common text is told from its articles
_TOKENS = T.ArrayType(T.StructType([T.StructField("token", T.LongType()), T.StructField("mark", T.LongType()),
                                    T.StructField("place", T.IntegerType())]))


def _token(value: str, is_text: bool) -> int:
    """A 63-bit name; odd for text and even for tags."""
    return xxhash.xxh64_intdigest(value.encode("utf-8", "surrogatepass")) >> 2 << 1 | is_text


def _sequence(tags: list[str], blocks: list[Block]) -> list[int]:
    """All tokens of a page in order."""
    tokens, at = [], 0
    names: dict[str, int] = {}
    for block in blocks:
        for tag in tags[at:block.position]:
            tokens.append(names.get(tag) or names.setdefault(tag, _token(tag, False)))
        at = block.position
        tokens.append(_token(block.path + "\n" + block.text, True))
    tokens.extend(names.get(tag) or names.setdefault(tag, _token(tag, False)) for tag in tags[at:])
    return tokens


@F.arrow_udf(_TOKENS)
def _marked_tokens(pages: pa.Array, keys: pa.Array) -> pa.Array:
    """Each different token of a page once, with a hash of page and count and the
    place where it stands first."""
    ends, parts = [0], []
    for page, key in zip(pages, keys.to_numpy(zero_copy_only=False).view(np.uint64)):
        tokens, first, counts = np.unique(np.array(_sequence(*read_page(page.as_py())), dtype=np.int64), return_index=True, return_counts=True)
        mixed = (key + counts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
        parts.append((tokens, (mixed ^ (mixed >> np.uint64(32))).view(np.int64), first.astype(np.int32)))
        ends.append(ends[-1] + len(tokens))
    token, mark, place = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, t)
                          for i, t in enumerate((np.int64, np.int64, np.int32)))
    rows = pa.StructArray.from_arrays([pa.array(token), pa.array(mark), pa.array(place)], ["token", "mark", "place"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


def host_of(url: Column) -> Column:
    """The host that a URL names, in lower case; null if it names none."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def deduce_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """One row per host: its equivalence classes, each a list of tokens in order."""
    rows = pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html")).where("host is not null and html is not null")
    rows = rows.withColumn("key", F.xxhash64("html"))
    hosts = rows.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.approx_count_distinct("key").alias("different"))
    tokens = rows.select("host", F.explode(_marked_tokens("html", "key")).alias("t")).groupBy("host", "t.token").agg(
        F.count(F.lit(1)).alias("n"), F.expr("bit_xor(t.mark)").alias("vector"), F.avg("t.place").alias("place"))
    tokens = tokens.where(F.col("n") >= LEAST_PAGES / 2)  # too few for any template, and most tokens: text that occurs once
    common = tokens.join(hosts.where(F.col("different") >= LEAST_PAGES), "host").where("2 * n >= pages")
    classes = common.groupBy("host", "n", "vector").agg(
        F.array_sort(F.collect_list(F.struct("place", "token"))).alias("tokens"), F.count_if(F.expr("token % 2 = 0")).alias("tags"))
    return classes.where("tags >= 2").groupBy("host").agg(
        F.transform(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), F.col("tokens.token").alias("tokens")))),
                    lambda c: c.tokens).alias("classes"))


def template_places(tokens: list[int], classes: list[list[int]]) -> list[int]:
    """Places on a page that belong to its template: those of classes whose tokens
    stand there once each and in order, and that nest with one another."""
    where: dict[int, int] = {}
    for i, token in enumerate(tokens):
        where[token] = -1 if token in where else i  # repeated tokens belong to lists inside a slot
    accepted: list[np.ndarray] = []
    for members in classes:
        places = np.array([where.get(t, -1) for t in members])
        places = places[places >= 0]
        if len(places) < 2 or (np.diff(places) <= 0).any():
            continue
        if all(np.ptp(np.searchsorted(a, places)) == 0 or np.ptp(np.searchsorted(places, a)) == 0 for a in accepted):
            accepted.append(places)
    return sorted(int(p) for a in accepted for p in a)


def article_text(page: str | None, classes: list[list[int]]) -> str:
    """The article of one page: what stands in its ``article`` elements, else in its
    ``main`` element, else in slots that do not mostly hold links."""
    tags, blocks = read_page(page)
    if not blocks:
        return ""
    fixed: set[int] = set()
    slots = [0] * len(blocks)
    if classes:
        places = template_places(_sequence(tags, blocks), classes)
        at = [b.position + i for i, b in enumerate(blocks)]  # blocks before it are tokens too
        fixed = set(places).intersection(at)
        slots = np.searchsorted(places, at).tolist()
    open_blocks = [(b, s) for b, s, p in zip(blocks, slots, (b.position + i for i, b in enumerate(blocks))) if not b.apart and p not in fixed]
    for element in ("article", "main"):
        inside = [b.text for b, _ in open_blocks if element in b.path.split(">")]
        if inside:
            return "\n\n".join(inside)
    size, linked = {}, {}
    for i, (b, s) in enumerate(open_blocks):
        s = s if classes else -i  # without a template every block is judged by itself
        size[s], linked[s] = size.get(s, 0) + len(b.text), linked.get(s, 0) + b.linked
    return "\n\n".join(b.text for i, (b, s) in enumerate(open_blocks) if 2 * linked[s if classes else -i] <= size[s if classes else -i])


@F.arrow_udf(T.StringType())
def _article_texts(pages: pa.Array, classes: pa.Array) -> pa.Array:
    return pa.array([article_text(p.as_py(), c.as_py() or []) for p, c in zip(pages, classes)], pa.string())


def extract_articles(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each in column ``into``.

    Templates are written to the shared scratch folder first, so Spark knows their
    size when it plans the join: it sends them to all pages if they are small, and
    otherwise brings pages and templates together by host, splitting large hosts.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "templates")
    deduce_templates(pages, url, html).write.parquet(folder)
    templates = spark.read.parquet(folder).select(F.col("host").alias("_template_host"), F.col("classes").alias("_template_classes"))
    joined = pages.join(templates, host_of(F.col(url)) == F.col("_template_host"), "left")
    others = [c for c in pages.columns if c != into]
    return joined.select(*others, _article_texts(F.col(html).cast("string"), "_template_classes").alias(into))
