"""Union-free regular expressions for the pages of a site.

A wrapper is a sequence of elements, each with its own sequence inside, a text
slot if it ever held text, and a quantifier: once, optional, repeated, or both.
It starts as one page.  Aligning it with another page resolves each mismatch
without unions: an element that only one side has becomes optional, and elements
that come again, or in another order, become one repeated group from the first of
them to the last.  Wrappers of any two sets of pages merge in the same way, so they
can be inferred in parallel.

A sequence holds each label once, so two of them align in one pass, and a wrapper
grows with the kinds of elements of a site, not with the length of its pages.

Each element also knows on how many pages it held text, on how many of these it was
beside the article, and which texts it held on all of them.  From this follows what
belongs to the site rather than to a page (see ``boilerplate``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

from tilth.llm.html_tree import Block

#: An element: label, optional, repeated, in one group with the element before it,
#: pages with own text, those where it is aside, texts on all of them, inner elements.
_LABEL, _OPTIONAL, _REPEATED, _JOINED, _PAGES, _ASIDE, _FIXED, _INSIDE = range(8)
_MAIN = {"article", "main"}
#: A text belongs to the site if it is on every page that has its element, and these are so many at least.
_SITE_PAGES = 10
#: Wrappers tell containers apart down to this depth; what lies deeper counts as part of the last.
_DEPTH = 100


def _in_main(path: Iterable[str]) -> bool:
    return any(label.split(".")[0] in _MAIN for label in path)


def _digest(*parts: str) -> str:
    return blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).hexdigest()


def _place(block: Block) -> tuple[str, ...]:
    return block.path[:_DEPTH] or ("body",)


def page_wrapper(page: Iterable[Block]) -> list:
    """The wrapper of one page, whose repeated elements are already folded."""
    top: list = []
    for block in page:
        level, new, path = top, False, _place(block)
        for depth, label in enumerate(path, 1):
            if new or not level or level[-1][_LABEL] != label:
                level.append([label, False, False, False, 0, 0, [], []])
                new = True
            elif depth == len(path):
                level[-1][_REPEATED] = True
            element = level[-1]
            level = element[_INSIDE]
        element[_ASIDE] = int(block.aside and element[_ASIDE] == element[_PAGES])
        element[_PAGES] = 1
        if not block.aside and not _in_main(block.path):
            element[_FIXED].append(_digest(block.text))
    return _fold(top)


def _fold(level: list) -> list:
    """Joins the elements of one page that have the same label; what lies between them is in their group."""
    out: list = []
    places: dict[str, int] = {}
    groups, latest = [], -1
    for element in level:
        element[_INSIDE] = _fold(element[_INSIDE])
        place = places.setdefault(element[_LABEL], len(out))
        if place == len(out):
            out.append(element)
        else:
            out[place] = _join(out[place], element, one_page=True)
            groups.append((place, latest))
        latest = place
    return _grouped(out, groups)


def _grouped(level: list, groups: Iterable[tuple[int, int]]) -> list:
    """Makes one repeated group of the elements between each two places; groups that share an element unite."""
    ends: dict[int, int] = {}
    for first, last in groups:
        ends[first] = max(ends.get(first, first), last)
    end = -1
    for place, element in enumerate(level):
        element[_JOINED] = place <= end
        end = max(end, ends.get(place, -1))
    return level


def _common(a: list, b: list) -> list:
    """Texts on all pages of both; an element without own text on one side has no say."""
    if not a[_PAGES] or not b[_PAGES]:
        return a[_FIXED] or b[_FIXED]
    return sorted(set(a[_FIXED]).intersection(b[_FIXED]))


def _join(a: list, b: list, one_page: bool = False) -> list:
    if one_page:
        pages = max(a[_PAGES], b[_PAGES])
        aside = int(pages > 0 and all(x[_ASIDE] == x[_PAGES] for x in (a, b)))
        fixed = a[_FIXED]
        fixed += b[_FIXED]  # in place, as a page may repeat an element many times
    else:
        pages, aside, fixed = a[_PAGES] + b[_PAGES], a[_ASIDE] + b[_ASIDE], _common(a, b)
    return [a[_LABEL], a[_OPTIONAL] or b[_OPTIONAL], a[_REPEATED] or b[_REPEATED], False, pages, aside, fixed, align(a[_INSIDE], b[_INSIDE], one_page)]


def align(a: list, b: list, one_page: bool = False) -> list:
    """One sequence that matches whatever either of the two matches.

    ``one_page`` says that both are parts of the same page, which then counts once.
    """
    places = {element[_LABEL]: place for place, element in enumerate(a)}
    same: dict[int, list] = {}
    added: dict[int, list] = {}  # elements that only b has, by the place in a after which they come
    groups = [((place - 1, 0), (place, 0)) for place, element in enumerate(a) if element[_JOINED]]
    before = furthest = (-1, 0)
    for element in b:
        place = places.get(element[_LABEL])
        if place is None:
            news = added.setdefault(furthest[0], [])
            news.append(element)
            here = (furthest[0], len(news))
        else:
            same[place] = element
            here = (place, 0)
        if here < furthest:
            groups.append((here, furthest))
        if element[_JOINED]:
            groups.append((min(before, here), max(before, here)))
        before, furthest = here, max(here, furthest)
    out: list = []
    final: dict[tuple[int, int], int] = {}
    for place in range(-1, len(a)):
        if place >= 0:
            final[place, 0] = len(out)
            out.append(_join(a[place], same[place], one_page) if place in same else [a[place][_LABEL], True, *a[place][2:]])
        for number, element in enumerate(added.get(place, ()), 1):
            final[place, number] = len(out)
            out.append([element[_LABEL], True, *element[2:]])
    return _grouped(out, [(final[first], final[last]) for first, last in groups])


def expression(wrapper: list) -> str:
    """The wrapper in writing: ``#`` is a text slot; ``?``, ``+`` and ``*`` have their usual meaning."""
    groups: list[list[str]] = []
    for place, e in enumerate(wrapper):
        text = f"(<{e[_LABEL]}>{'#' if e[_PAGES] else ''}{expression(e[_INSIDE])}</>)"
        if e[_JOINED]:
            groups[-1].append(text)
        elif place + 1 < len(wrapper) and wrapper[place + 1][_JOINED]:
            groups.append([text])
        else:
            groups.append([text + ("*" if e[_OPTIONAL] and e[_REPEATED] else "?" * e[_OPTIONAL] + "+" * e[_REPEATED])])
    return "".join(g[0] if len(g) == 1 else "(" + "".join(f"{text}?" for text in g) + ")*" for g in groups)


def _slots(wrapper: list, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], list]]:
    for element in wrapper:
        here = (*path, element[_LABEL])
        if element[_PAGES]:
            yield here, element
        yield from _slots(element[_INSIDE], here)


def boilerplate(wrapper: list) -> dict[str, list[str]]:
    """What a site's pages share: digests of ``fixed`` texts, and of paths mostly ``beside`` the article.

    Paths that are beside it on all pages are left out, as each page shows that itself.
    """
    fixed: set[str] = set()
    votes: dict[tuple[str, ...], list[int]] = {}
    for path, element in _slots(wrapper):
        vote = votes.setdefault(path, [0, 0])
        vote[0] += element[_PAGES]
        vote[1] += element[_ASIDE]
        if element[_PAGES] >= _SITE_PAGES:
            fixed.update(_digest(*path, text) for text in element[_FIXED])
    return {"fixed": sorted(fixed), "beside": sorted(_digest(*path) for path, (pages, aside) in votes.items() if pages < 2 * aside < 2 * pages)}


def article_blocks(page: list[Block], site: dict[str, list[str]]) -> list[Block]:
    """The page's blocks without those beside the article and those that belong to the site.

    A page that would lose most of its text to the site keeps it: it is a copy of
    others, or of a kind that only copies have.
    """
    wanted = [b for b in page if not b.aside]
    if site.get("beside"):
        beside = set(site["beside"])
        wanted = [b for b in wanted if _digest(*_place(b)) not in beside] or wanted
    if site.get("fixed"):
        fixed = set(site["fixed"])
        own = [b for b in wanted if _in_main(b.path) or _digest(*_place(b), _digest(b.text)) not in fixed]
        if 2 * sum(len(b.text) for b in own) > sum(len(b.text) for b in wanted):
            return own
    return wanted
