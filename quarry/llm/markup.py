"""Reads web pages as a sequence of tags and blocks of text.

The reader is as lenient as browsers are: tags may stay open, close in the wrong
order or carry unquoted values.  Only elements that lay out the page form the
path of a block; bold text, links and the like stand inside of it.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe|object)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attrs>(?:[^>=\"']+|=\s*(?:\"[^\"]*\"|'[^']*')|[=\"'])*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))|(?=[\s/]|$))", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[^\W_]+")

# elements that stand inside a line of text
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter nobr output progress q "
                   "ruby rt rp s samp small span strike strong sub sup time tt u var wbr img picture source map area".split())
EMPTY = frozenset("base br col embed hr img input link meta param source track wbr area".split())
# elements that an element of the same kind ends, and the element that holds both
ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table menu select".split())

# elements that never hold text of an article, and words in names of such elements
APART = frozenset("head nav footer aside form button select menu dialog".split())
APART_NAMES = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav navbar "
                        "navigation breadcrumb breadcrumbs footer comment comments respond cookie cookies consent notice notices alert "
                        "popup modal newsletter subscribe share sharing social related toolbar pagination pager login signup search "
                        "copyright masthead contentinfo complementary".split())
_KEEPS_TEXT = frozenset("has no with without".split())


class Block(NamedTuple):
    """A stretch of text without a block's edge inside."""
    text: str       # white space runs are one space
    path: str       # names of the elements around it
    position: int   # number of tags before it
    apart: bool     # stands in an element that is no part of an article
    linked: int     # characters inside links


def _stands_apart(name: str, attrs: str, path: list) -> bool:
    if name in APART or name == "header" and not any(p[0] in ("article", "main") for p in path):
        return True
    if not attrs or name in ("html", "body"):
        return False
    for found in _ATTRIBUTE.finditer(attrs):
        kind, value = found[1].lower(), (found[2] or found[3] or found[4] or "").lower()
        if kind == "hidden" or kind == "style" and "display:none" in value.replace(" ", ""):
            return True
        if kind in ("class", "id", "role"):
            for item in value.split():
                words = _NAME_WORDS.findall(item)
                if words and words[0] not in _KEEPS_TEXT and (words[0] in APART_NAMES or words[-1] in APART_NAMES):
                    return True
    return False


def _first_ended(path: list, name: str) -> int:
    """Depth of the outermost element that a new element ``name`` ends."""
    if name not in ENDED_BY:  # any other block ends the paragraph it starts in
        return len(path) - (bool(path) and path[-1][0] == "p")
    first = len(path)
    for i in range(len(path) - 1, -1, -1):
        if path[i][0] in HOLDERS:
            break
        if path[i][0] in ENDED_BY[name]:
            first = i
    return first


def read_page(source: str | None) -> tuple[list[str], list[Block]]:
    """The tags of a page in order, each as the path down to its element with
    ``/`` after those that end one, and its blocks of text."""
    source = source or ""
    tags: list[str] = []
    blocks: list[Block] = []
    path: list[tuple[str, str, bool]] = []  # name, path down to it, stands apart
    pieces: list[str] = []
    links, linked, at = 0, 0, 0

    def end_block():
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append(Block(text, path[-1][1] if path else "", len(tags), bool(path) and path[-1][2], min(linked, len(text))))
        linked = 0

    def close(depth: int):
        for _, down, _ in reversed(path[depth:]):
            tags.append(down + "/")
        del path[depth:]

    for token in _TOKEN.finditer(source):
        if token.start() > at:
            pieces.append(source[at:token.start()])
            if links:
                linked += token.start() - at
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if token["end"] else 1
            continue
        if name == "br":
            pieces.append(" ")
            continue
        end_block()
        if token["end"]:
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == name), None)
            if depth is not None:
                close(depth)
                links = 0
            continue
        if name in EMPTY:
            continue
        close(_first_ended(path, name))
        down = f"{path[-1][1] if path else ''}>{name}"
        apart = name != "main" and bool(path) and path[-1][2] or _stands_apart(name, token["attrs"], path)
        path.append((name, down, apart))
        tags.append(down)
    pieces.append(source[at:])
    end_block()
    close(0)
    return tags, blocks
