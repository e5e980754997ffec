"""How many guesses a password takes, as a power of ten.

Dynamic programming finds the cheapest way to cut the value into words, dates,
repeats, keyboard walks and single characters tried by brute force.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from math import log10

#: Words that people put into passwords and placeholders, most common first.
COMMON = (
    "password pass admin user test welcome login master dragon monkey shadow sunshine princess football baseball hello "
    "secret letmein changeme change example your token key api none null true false default root guest demo sample "
    "value here insert placeholder xxx foo bar baz love summer winter spring autumn company office server database"
).split()
_KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "qwertzuiop", "azertyuiop")
_DATE = re.compile(r"(?:19|20)\d\d[-./]?(?:0[1-9]|1[0-2])[-./]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:(?:19|20)\d\d|\d\d)|(?:19|20)\d\d")
_DATE_COST, _YEAR_COST, _WALK_COST = log10(365 * 120), log10(120), log10(2 * sum(map(len, _KEYBOARD)))
_PLAIN = str.maketrans("0134578@$!", "oleastbasi")
#: How early a guesser tries each word.
RANKS = {word: rank for rank, word in enumerate(COMMON, 1)}
LONGEST_WORD = 24
#: Values that begin like a path or an address.
_PLACE = re.compile(r"(?:[a-z][a-z0-9+.-]*:/|~|\.{1,2})?/|[a-z]:\\", re.I | re.A)
_PLACE_SIGNS = re.compile(r"[/\\?&=#:]+")


def _character_cost(c: str) -> float:
    return log10(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33 if c.isascii() else 1000)


def _walks(text: str) -> list[int]:
    """For each position, where the longest walk along keys or letters from there ends."""
    ends = [0] * len(text)
    for row in _KEYBOARD:
        for line in (row, row[::-1]):
            end = len(text)
            for i in range(len(text) - 1, -1, -1):
                if i + 1 == len(text) or text[i : i + 2] not in line:
                    end = i + 1
                ends[i] = max(ends[i], end)
    return ends


def guess_cost(value: str, words: Collection[str] = (), ranks: Mapping[str, int] = RANKS) -> float:
    """The power of ten of the guesses for ``value``.

    Words cost by their rank; ``words`` are tried after all of those.  A path or an
    address is as hard to guess as its hardest part.
    """
    if _PLACE.match(value):
        return max(_cost(part, words, ranks) for part in _PLACE_SIGNS.split(value))
    return _cost(value, words, ranks)


def _cost(value: str, words: Collection[str], ranks: Mapping[str, int]) -> float:
    text = value.lower()
    plain = text.translate(_PLAIN)
    walks = _walks(text)
    size = log10(len(words) + len(ranks) + 1)
    best = [0.0] + [float("inf")] * len(value)

    def offer(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    run = 0
    for i in range(len(value)):
        so_far = best[i]
        offer(i + 1, so_far + _character_cost(value[i]))
        run = run if i and i < run else i + 1
        while run < len(value) and value[run] == value[i]:
            run += 1
        if run - i >= 3:
            offer(run, so_far + _character_cost(value[i]) + log10(run - i))
        if walks[i] - i >= 3:
            offer(walks[i], so_far + _WALK_COST + log10(walks[i] - i))
        if value[i].isdigit() and (date := _DATE.match(value, i)):
            offer(date.end(), so_far + (_YEAR_COST if date.end() - i == 4 else _DATE_COST))
        for end in range(i + 3, min(len(value), i + LONGEST_WORD) + 1):
            for form, extra in ((text[i:end], 0.0), (plain[i:end], 0.5)):
                if form in ranks or form in words:
                    cased = 0.0 if value[i:end].islower() else 0.5
                    offer(end, so_far + (log10(ranks[form] + 1) if form in ranks else size) + extra + cased)
    return best[-1]
