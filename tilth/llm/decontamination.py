"""Finds documents that contain benchmark items, by greedy string tiling.

Case and signs are ignored.  Runs of ``min_match`` words, hashed as a rolling
window, are seeds; a document and an item that share seeds are compared.  The
longest common run is marked as a tile on both sides, then the longest that
avoids all tiles, and so on.  Tiles may come in any order, so an item whose
sentences were moved is found too.  The document is contaminated if tiles cover
at least ``min_covered`` of the item's words.

Documents have far more windows than benchmarks, so a bitmap of fixed size, made
from the benchmark's seeds, first drops windows that occur in no item.  It lets
some others through, which the join on the seeds removes, so results do not
depend on its size or on the benchmark's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.components import settle
from tilth.llm.rolling import word_hashes, word_ranges
from tilth.sources.tables import read_table

#: Bits of the seed bitmap, so it takes 512 KB; the driver gets at most one number per bit.
BITMAP_BITS = 1 << 22
RESULT = "doc_id long, item_id long, item_words long, covered_words long"


def _seeds(text: bytes, min_match: int) -> tuple[np.ndarray, int]:
    words = word_hashes(text, lower=True, signs=True)
    return word_ranges(words).windows(min_match), len(words)


def matching_runs(places: np.ndarray, seeds: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs of equal windows: first place in the document and in the item, and windows.

    ``seeds`` are the document's windows at ``places``, ``item`` all windows of the item.
    The item is read window by window, so places that match often, as in a text that
    repeats one word, are never held as pairs, only as the runs that they form.
    """
    order = np.lexsort((places, seeds))
    places, seeds = places[order].astype(np.int64), seeds[order]
    firsts, ends = np.searchsorted(seeds, item), np.searchsorted(seeds, item, "right")
    last, sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = []
    for to in range(len(item) + 1):
        here = places[firsts[to] : ends[to]] if to < len(item) else np.zeros(0, np.int64)
        at = np.searchsorted(last, here - 1)
        goes_on = np.zeros(len(here), bool)
        goes_on[at < len(last)] = last[at[at < len(last)]] == here[at < len(last)] - 1
        over = np.ones(len(last), bool)
        over[at[goes_on]] = False
        runs.append(np.stack([last[over] - sizes[over] + 1, to - sizes[over], sizes[over]]))
        grown = np.ones(len(here), np.int64)
        grown[goes_on] += sizes[at[goes_on]]
        last, sizes = here, grown
    return tuple(np.concatenate(runs, axis=1))


def tiles(i: np.ndarray, j: np.ndarray, windows: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(document place, item place, words)`` from runs of equal windows.

    Of equally long matches the first in the document wins, then the first in the item.
    """
    found = []
    while len(i):
        longest = np.flatnonzero(windows == windows.max())
        best = longest[np.lexsort((j[longest], i[longest]))[0]]
        at, to, size = int(i[best]), int(j[best]), int(windows[best]) + min_match - 1
        found.append((at, to, size))
        # The tile cuts up to two gaps into each run, one for its words on either side.
        gaps = [(np.clip(x - min_match + 1 - own, 0, windows), np.clip(x + size - own, 0, windows)) for x, own in ((at, i), (to, j))]
        (a, a_end), (b, b_end) = gaps
        swap = b < a
        a, b, a_end, b_end = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, b_end, a_end), np.where(swap, a_end, b_end)
        begin = np.concatenate([np.zeros_like(a), a_end, np.maximum(a_end, b_end)])
        left = np.concatenate([a, b, windows]) - begin
        i, j, windows = (np.tile(i, 3) + begin)[left > 0], (np.tile(j, 3) + begin)[left > 0], left[left > 0]
    return found


def _benchmark_items(benchmark: DataFrame, min_match: int, item_col: str, text_col: str) -> DataFrame:
    """Each different item once, with the hashes of all its windows in order."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_seeds(text or b"", min_match) for text in batch.column(2).cast(pa.binary()).to_pylist()]
            windows = pa.array([seeds.view(np.int64) for seeds, _ in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([n for _, n in found], pa.int64()), windows], names=["item_key", "item_id", "item_words", "windows"])

    item, text = F.col(item_col).cast("long"), F.col(text_col).cast("string")
    rows = benchmark.select(F.xxhash64(item, text).alias("item_key"), item.alias("item_id"), text.alias("text")).dropDuplicates(["item_key"])
    return rows.mapInArrow(each, "item_key long, item_id long, item_words long, windows array<long>")


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_covered: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and item that it contains, with the words covered.

    Items of fewer than ``min_match`` words, null and blank texts match nothing.
    Documents that share an id are told apart by their texts and reported once per
    item, with the best cover.  Clean documents give no rows.
    """
    items = settle(_benchmark_items(benchmark, min_match, item_col, item_text_col))
    seeds = items.select("item_key", "item_words", F.explode(F.array_distinct("windows")).alias("seed"))
    slots = seeds.select(F.col("seed").bitwiseAND(F.lit(BITMAP_BITS - 1)).cast("int").alias("slot")).distinct()
    bitmap = np.zeros(BITMAP_BITS, bool)
    bitmap[slots.toArrow()["slot"].to_numpy()] = True
    packed = np.packbits(bitmap)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).view(bool)
        for batch in batches:
            ids, keys, places, hashes = [], [], [], []
            texts = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary()).to_pylist(), strict=True)
            for doc_id, key, text in texts:
                seeds, _ = _seeds(text or b"", min_match)
                at = np.flatnonzero(wanted[(seeds & np.uint64(BITMAP_BITS - 1)).astype(np.int64)])
                ids += [doc_id] * len(at)
                keys += [key] * len(at)
                places.append(at)
                hashes.append(seeds[at].view(np.int64))
            join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), join(places), join(hashes)], names=["doc_id", "text_key", "place", "seed"])

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = []
            for matches, item in zip(batch["matches"], batch["windows"], strict=True):
                own = pa.RecordBatch.from_struct_array(matches.values)
                runs = matching_runs(own["place"].to_numpy(), own["seed"].to_numpy(), item.values.to_numpy())
                covered.append(sum(size for _, _, size in tiles(*runs, min_match)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["item_id"], batch["item_words"], pa.array(covered, pa.int64())], names=["doc_id", "item_id", "item_words", "covered_words"])

    text = F.col(text_col).cast("string")
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    found = found.mapInArrow(windows, "doc_id long, text_key long, place long, seed long").join(seeds, "seed").distinct()
    grouped = found.groupBy("doc_id", "text_key", "item_key", "item_words").agg(F.collect_list(F.struct("place", "seed")).alias("matches"))
    enough = F.col("item_words") * min_covered
    possible = grouped.where(F.size("matches") * min_match >= enough)  # each window covers so many words at most
    both = possible.drop("item_words").join(items, "item_key").select("doc_id", "item_id", "item_words", "matches", "windows")
    covered = both.mapInArrow(tile, RESULT)
    return covered.where(F.col("covered_words") >= enough).groupBy("doc_id", "item_id", "item_words").agg(F.max("covered_words").alias("covered_words"))


def contaminated_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain at least half of a benchmark item."""
    return contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
