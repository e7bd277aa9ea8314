"""Finds benchmark items in training documents, also in edited copies.

1. Word frequencies of all documents say which n-grams of a test item are rare,
   that is, would hardly occur in a corpus of this size by chance.
2. Each document is scanned for those rare n-grams. A filter of fixed size passes
   on the places that may hold one, with the words around them.
3. A join on the n-gram pairs these passages with test items, and Smith-Waterman
   alignment scores each pair, allowing for words changed, added or left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sinks.scratch import saved
from orderlens.llm.words import find_words, mixed, text_blocks
from orderlens.sources.tables import read_table

#: Words per seed.
SEED_WORDS = 3
#: A seed is rare if chance would put it into the corpus at most this often per million words.
CHANCE_PER_MILLION = 0.2
#: So many of an item's rarest n-grams are seeds in any case, so that items of frequent words are searched too.
ALWAYS_SEEDS = 3
#: A seed that more items hold, such as a common way to ask, is left out where an item has others.
ITEMS_PER_SEED = 100
#: Word frequencies are kept in this many counters, seeds in a filter of this many bits (powers of two).
COUNTER_BITS, FILTER_BITS = 18, 24
#: Words on either side of a seed that belong to its passage, in lengths of the longest item.
MARGIN = 1.25
#: Alignment: equal words, unequal words, and a word that only one side has.
MATCH, MISMATCH, GAP = 2, -1, -1
PAIRS_AT_ONCE = 256
#: Share of an item's best possible score from which a document counts as contaminated.
THRESHOLD = 0.5


def _counter(ids: np.ndarray) -> np.ndarray:
    return (ids >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _word_counter(wanted: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for _, data, offsets in text_blocks(batches):
            counts += np.bincount(_counter(find_words(data, offsets).ids), minlength=len(counts))
        used = np.flatnonzero(counts) if wanted is None else wanted
        places, totals = np.append(used, -1), np.append(counts[used], counts.sum())
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals)], names=["counter", "n"])

    return count


def _summed_counts(texts: DataFrame, wanted: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, int]:
    counted = texts.select("text").mapInArrow(_word_counter(wanted), "counter long, n long")
    rows = counted.groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    words = rows[rows["counter"] >= 0].sort_values("counter")
    return words["counter"].to_numpy(), words["n"].to_numpy(), int(rows.loc[rows["counter"] < 0, "n"].sum())


def word_frequencies(docs: DataFrame, items: DataFrame) -> np.ndarray:
    """The share of all words of ``docs`` for each word of ``items``; others are 1.

    Words are spread over a fixed number of counters by hash, so the table never outgrows its size.
    """
    wanted, _, _ = _summed_counts(items, None)
    used, counts, total = _summed_counts(docs, wanted)
    shares = np.ones(1 << COUNTER_BITS)
    shares[used] = (counts + 1) / (total + 1)
    return shares


def _seeds(ids: np.ndarray) -> np.ndarray:
    """A hash of each run of ``SEED_WORDS`` words."""
    count = max(0, len(ids) - SEED_WORDS + 1)
    codes = np.zeros(count, np.uint64)
    for k in range(SEED_WORDS):
        codes = mixed(codes * np.uint64(31) + ids[k : k + count])
    return codes


def _item_reader(frequencies: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            words = find_words(data, offsets)
            items, seeds = [], []
            for i, j in zip(words.bounds[:-1], words.bounds[1:]):
                ids = words.ids[i:j]
                codes = _seeds(ids)
                chance = np.ones(len(codes))
                for k in range(SEED_WORDS):
                    chance *= frequencies[_counter(ids[k : k + len(codes)])]
                items.append(ids.view(np.int64))
                codes, first = np.unique(codes, return_index=True)
                rare = chance[first] * 1e6 <= CHANCE_PER_MILLION
                rare[np.argsort(chance[first], kind="stable")[:ALWAYS_SEEDS]] = True
                seeds.append(codes[rare].view(np.int64))
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (items, seeds)]
            yield pa.RecordBatch.from_arrays([rows.column("item_id"), *lists], names=["item_id", "words", "seeds"])

    return read


def _filter_places(codes: np.ndarray) -> list[np.ndarray]:
    """The two bits of the filter that stand for a seed."""
    return [(codes >> np.uint64(shift) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64) for shift in (40, 16)]


def _all_set(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    one, two = (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 for at in _filter_places(codes))
    return one & two


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of ``seed``, whose size does not depend on their number."""
    places = [F.shiftrightunsigned("seed", shift).bitwiseAND((1 << FILTER_BITS) - 1) for shift in (40, 16)]
    bytes_used = seeds.select(F.explode(F.array(*places)).alias("at")).groupBy(F.shiftright("at", 3).alias("byte"))
    held = bytes_used.agg(F.bit_or(F.expr("shiftleft(1, int(at & 7))")).alias("set")).toPandas()
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    bits[held["byte"]] = held["set"]
    return bits


def _scanner(bits: np.ndarray, margin: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            words = find_words(data, offsets)
            codes = _seeds(words.ids)
            hits = np.flatnonzero(_all_set(bits, codes))
            text = np.searchsorted(words.bounds, hits, side="right") - 1
            inside = hits + SEED_WORDS <= words.bounds[text + 1]
            hits, text = hits[inside], text[inside]
            # Hits of one text that lie close together make one passage, cut where it grows long.
            new = np.ones(len(hits), bool)
            new[1:] = (np.diff(text) > 0) | (np.diff(hits) > margin)
            first = np.maximum.accumulate(np.where(new, np.arange(len(hits)), 0))
            new |= np.diff((hits - hits[first]) // (4 * margin + 1), prepend=0) > 0
            cuts = np.flatnonzero(new)
            ends = np.append(cuts[1:], len(hits))
            passages, seeds, starts = [], [], []
            for i, j in zip(cuts, ends):
                low = max(words.bounds[text[i]], hits[i] - margin)
                high = min(words.bounds[text[i] + 1], hits[j - 1] + SEED_WORDS + margin)
                passages.append(words.ids[low:high].view(np.int64))
                seeds.append(np.unique(codes[hits[i:j]]).view(np.int64))
                starts.append(low - words.bounds[text[i]])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(text[cuts])),
                    pa.array(starts, pa.int64()),
                    *(pa.array(x, pa.list_(pa.int64())) for x in (passages, seeds)),
                ],
                names=["doc_id", "start", "passage", "seeds"],
            )

    return scan


def align(passages: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best Smith-Waterman score of each row of ``items`` in its row of ``passages``.

    Also returns the number of passage words up to the end of that alignment. All pairs advance together, one passage word at a time. Within a row, words missing from the
    passage are settled by a running maximum, since each step to the right costs the same.
    """
    slope = GAP * np.arange(items.shape[1] + 1, dtype=np.int32)
    score = np.zeros((len(items), items.shape[1] + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for k in range(passages.shape[1]):
        straight = score[:, :-1] + np.where(items == passages[:, k, None], np.int32(MATCH), np.int32(MISMATCH))
        np.maximum(straight, score[:, 1:] + GAP, out=straight)
        np.maximum(straight, 0, out=score[:, 1:])
        score = np.maximum.accumulate(score - slope, axis=1) + slope
        top = score.max(axis=1)
        end[top > best] = k + 1
        np.maximum(best, top, out=best)
    return best, end


def _padded(rows: list[np.ndarray], filler: int) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows))), filler)
    for k, row in enumerate(rows):
        out[k, : len(row)] = row
    return out


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages, items = ([x.values.to_numpy() for x in batch.column(name)] for name in ("passage", "words"))
        score, end = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
        order = np.argsort([len(x) for x in passages], kind="stable")
        for low in range(0, len(order), PAIRS_AT_ONCE):
            group = order[low : low + PAIRS_AT_ONCE]
            # The fillers differ, so they never match.
            found, end[group] = align(_padded([passages[k] for k in group], 0), _padded([items[k] for k in group], 1))
            score[group] = found / [MATCH * len(items[k]) for k in group]
        until = pa.array(batch.column("start").to_numpy() + end)
        columns = {"doc_id": batch.column("doc_id"), "item_id": batch.column("item_id"), "score": pa.array(score), "end_word": until}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _telling_seeds(seeds: DataFrame) -> DataFrame:
    """``seeds`` without those that very many items share; each item keeps those that it shares with the fewest."""
    held = seeds.groupBy("seed").agg(F.count_distinct("item_id").alias("items"))
    fewest = F.min("items").over(Window.partitionBy("item_id"))
    ranked = seeds.join(held, "seed").withColumn("fewest", fewest)
    return saved(ranked.where((F.col("items") <= ITEMS_PER_SEED) | (F.col("items") == F.col("fewest"))).select("item_id", "seed"), "seeds")


def benchmark_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` (0 to 1) and ``end_word``, the number of words up to the leak's end.

    One row per document and item, for its best passage. Null and empty texts, and items of fewer
    than ``SEED_WORDS`` words, match nothing. Documents that share an id
    count as one; equal items are all reported.
    """
    frequencies = word_frequencies(docs, items)
    schema = "item_id long, words array<long>, seeds array<long>"
    known = saved(items.select("item_id", "text").mapInArrow(_item_reader(frequencies), schema), "items")
    seeds = _telling_seeds(known.select("item_id", F.explode("seeds").alias("seed")))
    longest = known.agg(F.max(F.size("words"))).first()[0] or 0
    margin = int(longest * MARGIN)
    passages = saved(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _scanner(seed_filter(seeds), margin), "doc_id long, start long, passage array<long>, seeds array<long>"
        ),
        "passages",
    )
    held = passages.select("doc_id", "start", F.explode("seeds").alias("seed"))
    pairs = held.join(seeds, "seed").select("doc_id", "start", "item_id").distinct()
    # Passages of documents with the same id and place are all aligned; the best one counts.
    full = pairs.join(passages.drop("seeds"), ["doc_id", "start"]).join(known.select("item_id", "words"), "item_id")
    aligned = full.select("doc_id", "item_id", "start", "passage", "words").mapInArrow(
        _align_pairs, "doc_id long, item_id long, score double, end_word long"
    )
    leaks = aligned.where(F.col("score") >= threshold).groupBy("doc_id", "item_id")
    return leaks.agg(F.max(F.struct("score", "end_word")).alias("best")).select("doc_id", "item_id", "best.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document that holds a benchmark item or an edited copy of one."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item; rows with a null doc_id stay."""
    leaks = saved(benchmark_leaks(docs, items).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
