"""Reads HTML as a stream of blocks with the containers around them."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|iframe|object|svg|title|button)(?![^\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-zA-Z][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")
_SPACING = {"br", "hr", "wbr"}
_EMPTY = {"img", "input", "meta", "link", "source", "area", "base", "col", "embed", "track"} | _SPACING
_BLOCKS = set(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address details summary nav header footer aside form fieldset center".split()
)
_CLOSES_P = _BLOCKS - {"caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SIDE_TAGS = {"nav", "footer", "aside"}
_SIDE_FORMS = {"form", "fieldset"}
#: Elements nested deeper than this are read as neighbours, as browsers do.
_MAX_OPEN = 512
#: Their names tell about the page's layout, as in ``<body class="has-sidebar">``.
_PAGE_TAGS = {"html", "body", "main"}
#: Words in class, id and role names that mark what is not the article.
_SIDE_NAMES = set(
    "ad ads advert advertisement advertising adsense banner sponsor sponsored promo promotion nav navigation navbar menu "
    "breadcrumb breadcrumbs sidebar aside footer masthead comment comments disqus reply replies respond cookie cookies "
    "consent notice gdpr popup modal newsletter subscribe subscription signup login share sharing social related "
    "recommended widget toolbar pagination pager search contentinfo complementary".split()
)


class Block(NamedTuple):
    """Text of one block, the labels of the containers around it, and whether it is beside the article."""

    path: tuple[str, ...]
    text: str
    aside: bool


class _Element:
    """An open or closed element; ``size`` counts the characters in it that are outside links."""

    def __init__(self, tag: str, names: str, open_tags: list[str]) -> None:
        found = [next(filter(None, m), "").lower() for m in _NAMES.findall(names)]
        words = {w for name in found for w in _WORDS.findall(name)}
        self.tag, self.label, self.size = tag, ".".join([tag, *sorted(words)]), 0
        inside = "article" in open_tags  # an article in an article is a comment or a teaser
        named = bool(words & _SIDE_NAMES) and tag not in _PAGE_TAGS and (tag != "article" or inside)
        self.beside = tag in _SIDE_TAGS
        self.maybe_beside = named or tag in _SIDE_FORMS or tag == "header" and not inside


def blocks(html: str) -> list[Block]:
    """All blocks of a page in order, with character references decoded and white space folded.

    Comments, titles, scripts, styles and form controls give none.  Unclosed tags end where
    HTML ends them: a paragraph with the next block, a list item with the next item.
    A form, a header or a side name does not put an element beside the article if it
    holds most of the page's text: then it wraps the page.
    """
    stack: list[_Element] = []
    found: list[tuple[list[_Element], str]] = []
    parts: list[str] = []
    links = linked = at = total = 0

    def flush() -> None:
        nonlocal linked, total
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((stack.copy(), text))
            size = max(len(text) - linked, 0)
            total += size
            for element in stack:
                element.size += size
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        piece = html[at : token.start()]
        parts.append(piece)
        linked += len(piece) if links else 0
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            links = 0 if token[2] else 1
        if tag in _SPACING:
            parts.append(" ")
        if tag not in _BLOCKS or tag in _EMPTY:
            continue
        flush()
        open_tags = [x.tag for x in stack]
        if token[2]:
            if tag in open_tags:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
            continue
        if tag in _CLOSES_P and open_tags[-1:] == ["p"] or open_tags[-1:] and open_tags[-1] in _SIBLINGS.get(tag, ()):
            stack.pop()
        if len(stack) == _MAX_OPEN:
            stack.pop()
        stack.append(_Element(tag, token[4], open_tags))
    parts.append(html[at:])
    flush()
    return [Block(tuple(x.label for x in path), text, any(x.beside or x.maybe_beside and 2 * x.size <= total for x in path)) for path, text in found]
