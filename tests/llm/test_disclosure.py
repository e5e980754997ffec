"""Personal data: identifiers against plain patterns, and terms that disclose them.

All people, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from tilth.llm.disclosure import disclosing_terms, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    odd = [int(d) for d in digits[::-1]]
    return sum(odd[::2] + [2 * d - 9 * (d > 4) for d in odd[1::2]]) % 10 == 0


def _valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def _plainly(text: str | None) -> list[tuple[int, str, int]]:
    order = list(PLAIN)
    found = [(m.start(), order.index(kind), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or "") if _valid(kind, m.group())]
    return [(start, order[rank], end) for start, rank, end in sorted(found)]


def _found(spark, texts, **settings):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in personal_data(docs, **settings).collect()}


def test_identifiers_equal_the_plain_patterns(spark):
    rng = random.Random(4)
    pieces = ["a", "Z9", "@", ".", "..", "-", "+", "+1", " ", "  ", "(", ")", "%", "1", "42", "255", "0256", "4111111111111111", "10.0.0.1", "é", "𝄞", "x@y.de", "\n", "_", "555-0134"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(3000)]
    texts += [None, "", "a@b.c_d@e.f g@h@i.j", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "+1 (555) 010-4477 0", "300.1.1.1 001.002.003.004"]
    none = spark.createDataFrame([], "term string")
    found = _found(spark, texts, terms=none)
    for i, text in enumerate(texts):
        assert [(s.start, s.kind, s.end) for s in found[i].personal] == _plainly(text), text


def test_very_long_texts(spark):
    none = spark.createDataFrame([], "term string")
    texts = ["a" * 400_000, "7" * 400_000, "a@" + "b." * 100_000, "1.2." * 100_000, "+1" + " " * 200_000, "ann.x@mail.org é " * 5_000]
    found = _found(spark, texts, terms=none)
    assert [(s.start, s.end) for s in found[5].personal] == [(17 * i, 17 * i + 14) for i in range(5_000)]
    assert found[5].sanitized == "[email] é " * 5_000
    assert found[0].sanitized == texts[0]


def _people(rng):
    """Texts in which one person's nickname often stands near their address, and copies of another text."""
    words = [a + b for a in ("ba", "de", "ki", "lo", "mu", "na", "po", "ru", "sa", "te") for b in ("lan", "mer", "nid", "pos", "rel", "sun", "tav", "vik", "wom", "zel")]
    some = lambda n: " ".join(rng.choices(words, k=n))
    texts = [some(60) for _ in range(150)]
    texts += [f"{some(20)} Quillfeather wrote from quill@made-up.example {some(20)}" for _ in range(6)]
    texts += [f"{some(30)} Quillfeather {some(30)}"]
    copied = f"{some(5)} Marrowby sells lamps, see lamps@made-up.example {some(5)}"
    return texts + [f"{copied} {some(1)}" for _ in range(20)]


def test_terms_that_stand_for_an_identifier_are_withheld_everywhere(spark):
    texts = _people(random.Random(8))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.term for r in disclosing_terms(docs).collect()} >= {"Quillfeather"}
    assert "Marrowby" not in {r.term for r in disclosing_terms(docs).collect()}
    found = _found(spark, texts)
    assert "Quillfeather" not in "".join(r.sanitized for r in found.values())
    only_name = found[156]
    assert [s.kind for s in only_name.personal] == ["term"]
    assert only_name.sanitized == texts[156].replace("Quillfeather", "[...]")


def test_disclosure_equals_plain_counting(spark):
    """The terms and their measures, worked out with sets."""
    import math

    texts = _people(random.Random(9))
    contexts, docs_of, held = {}, {}, {}
    for i, text in enumerate(texts):
        for word in set(re.findall(r"[^\W_]+", text)):
            held.setdefault(word, set()).add(i)
        for m in re.finditer(PLAIN["email"], text):
            before, after = text[: m.start()], text[m.end() :]
            before = re.sub(r"^[^\W_]+", "", before[-100:]) if len(before) >= 100 else before
            after = re.sub(r"[^\W_]+$", "", after[:100]) if len(after) >= 100 else after
            words = frozenset(re.findall(r"[^\W_]+", before + " " + after))
            contexts.setdefault(m.group(), set()).add(words)
            docs_of.setdefault(m.group(), []).append((i, words))
    expected = {}
    for name, different in contexts.items():
        n, sizes = len(different), sum(map(len, different))
        counts = {w: sum(w in c for c in different) for c in different for w in c}
        if n < 3 or sum(c * (c - 1) for c in counts.values()) > 0.5 * (n - 1) * sizes:
            continue
        for word, count in counts.items():
            chance = min(1, len({i for i, c in docs_of[name] if word in c}) / len(held[word]))
            doubt, gain = -math.log2(chance), math.log2(chance * len(texts) / len({i for i, _ in docs_of[name]}))
            if count >= 3 and doubt <= 1 and gain >= 3:
                expected[word] = (round(doubt, 9), round(gain, 9))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert expected and {r.term: (round(r.doubt, 9), round(r.gain, 9)) for r in disclosing_terms(docs).collect()} == expected


def test_odd_rows_and_columns(spark):
    rows = [(None, "call +1 555 010 4477 5", "x", 1), (None, None, "y", 2), (7, "", None, 3), (7, "a@b.cd a@b.cd", "z", 4), (7, "a@b.cd a@b.cd", "z", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, personal int")
    found = personal_data(docs).collect()
    assert len(found) == 5 and found[0].asDict().keys() == {"doc_id", "text", "spans", "personal", "sanitized"}
    assert sorted(r.sanitized for r in found) == ["", "", "[email] [email]", "[email] [email]", "call [phone]"]
    assert personal_data(docs.limit(0)).count() == 0
