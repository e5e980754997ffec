"""Removal of repeated passages and strings, and near-duplicate groups, against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tilth.llm.simhash import fingerprint, one_per_group, segments, simhash_groups
from tilth.llm.substring_dedup import substring_dedup
from tilth.llm.suffix_dedup import suffix_dedup
from tilth.llm.suffixes import repeated_starts

SCHEMA = "doc_id long, text string, chunk int, target string"


def _rows(seed: int, pieces: list[str], most: int) -> list[tuple]:
    """Invented texts with many repeats, and a null, an empty, a uniform and a repeated one."""
    pick = random.Random(seed)
    rows = [(i, "".join(pick.choice(pieces) for _ in range(pick.randint(0, most))), 1, "x") for i in range(50)]
    return [*rows, (90, None, 1, None), (91, "", None, "x"), (92, pieces[0] * 300, 1, "x"), (93, rows[3][1], 1, "x")]


def test_words_of_windows_seen_earlier_go(spark):
    window, rows = 8, _rows(1, ["a ", "b ", "é\n", "c\t", "d e f g "], 80)
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen.add(key)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expected[doc_id] = (len(words), sum(gone), kept.decode(), hashlib.sha256(kept).hexdigest())
    got = substring_dedup(spark.createDataFrame(rows, SCHEMA), window, chunk_bytes=500).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected
    assert sum(x[1] for x in expected.values()) > 100


@pytest.mark.parametrize("crowd", [500, 1])
def test_bytes_of_strings_found_twice_go(spark, crowd):
    length, rows = 20, _rows(2, ["ab", "ba", "a", "é"], 70)
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    starts = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    expected = {}
    for doc_id, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone[i + 1 : i + length + 1] = True
        kept = bytes(b for b, g in zip(text, gone[1:], strict=True) if not g)
        expected[doc_id] = (len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept)
    got = suffix_dedup(spark.createDataFrame(rows, SCHEMA), length, crowd, chunk_bytes=500).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected


def test_repeated_starts_of_small_cyclic_texts():
    numbers = np.random.default_rng(3)
    for _ in range(300):
        text = numbers.integers(97, 97 + numbers.integers(1, 4), numbers.integers(1, 50)).astype(np.uint8)
        length = int(numbers.integers(1, 12))
        around = np.resize(text, len(text) + length).tobytes()
        strings = [around[i : i + length] for i in range(len(text))]
        assert repeated_starts(text, length).tolist() == [strings.count(s) > 1 for s in strings]


def _plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize(("bits", "crowd"), [(2, 256), (2, 1), (3, 256), (3, 1), (6, 256)])
def test_simhash_groups_are_components_within_the_distance(spark, bits, crowd):
    pick = random.Random(4)
    base = [pick.choice("the of and red tree ÉTÉ Stone river".split()) + str(pick.randint(0, 9)) for _ in range(150)]
    rows = []
    for i in range(60):
        words = list(base)
        for _ in range(i // 12):
            words[pick.randrange(150)] = f"w{pick.randint(0, 3)}"
        rows.append((i + 5, " ".join(words), 1, "x"))
    rows += [(1, None, 1, "x"), (2, " \n", 1, "x"), (3, "One two", 1, "x"), (4, "one TWO", 1, "x")]
    prints = {doc_id: _plain_fingerprint(text or "") for doc_id, text, *_ in rows}
    groups = {doc_id: doc_id for doc_id in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if groups[a] < groups[b] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    groups[b], changed = groups[a], True
    docs = spark.createDataFrame(rows, SCHEMA)
    got = simhash_groups(docs, max_bits=bits, crowd=crowd).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {d: (f"{prints[d]:016x}", groups[d]) for d in prints}
    kept = one_per_group(docs.union(docs.where("doc_id = 3")), max_bits=bits)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert fingerprint(b"") == 0


@pytest.mark.parametrize("bits", range(1, 8))
def test_near_fingerprints_are_near_in_a_segment(bits):
    parts = segments(bits)
    assert [first for first, _, _ in parts] == [0, *(end for _, end, _ in parts[:-1])] and parts[-1][1] == 64
    assert sum(radius + 1 for _, _, radius in parts) > bits and max(radius for _, _, radius in parts) <= 1


def test_empty_tables_give_empty_results(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    for operator in (substring_dedup, suffix_dedup, simhash_groups):
        assert operator(nothing).count() == 0
