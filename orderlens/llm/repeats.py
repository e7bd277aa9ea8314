"""Text that stands in an earlier document, removed byte by byte, by prefix-free parsing.

A string of ``length`` bytes counts as repeated when it also starts in a document
with a smaller id. Sorting every suffix of a corpus would find all such strings,
but takes many times the corpus. Prefix-free parsing sorts phrases instead:

1. Triggers. A rolling hash covers every window of half the length. The smallest
   window of each string of ``length`` bytes is a trigger, so every such string
   holds a trigger that depends on nothing but the string itself.
2. Phrases. A phrase is a trigger with all the bytes that a string around it can
   reach. Each document becomes the sequence of its phrases.
3. Dictionary. Phrases are sorted by trigger, then phrase, then document. All but
   the first document of a phrase repeat it as a whole. This settles nearly all
   text, since a phrase whose trigger is found nowhere else repeats nothing.
4. Corpus order. Only phrases that share their trigger with other phrases, at the
   edges of repeated passages, are compared byte by byte: one suffix array orders
   what leads up to the trigger (the dictionary's part of a suffix), another what
   follows it (the parse's part). Two strings are equal when they lie in one
   interval of both, and the smallest document of each interval comes first.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.words import mixed, text_blocks
from orderlens.operators.joins import join_unique_key
from orderlens.sinks.scratch import saved
from orderlens.sources.tables import read_table

LENGTH = 50
#: Positions hashed at once (their number must fit the low bits of a hash).
STRETCH, LOW_BITS = 1 << 17, 18
#: Phrases compared in one group; a trigger with more phrases than this is compared by Spark alone.
GROUP = 200_000
#: A trigger with at least this share of the phrases of some sampled documents is dealt over many tasks.
HOT_SHARE, SAMPLED_DOCUMENTS, SALTS = 0.001, 10_000, 64
#: Stands for a missing id, which counts as larger than all others.
NO_ID = 2**63 - 1
_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = 31


def _widths(length: int) -> tuple[int, int]:
    """Bytes of a trigger's window, and how far a string that holds it can reach beyond."""
    window = length // 2
    return window, length - window


class Phrases(NamedTuple):
    """Triggers of a block of texts: their ``starts``, ``texts`` (row numbers), hashes of ``windows`` and of whole ``phrases``."""

    starts: np.ndarray
    texts: np.ndarray
    windows: np.ndarray
    phrases: np.ndarray


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def find_phrases(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> Phrases:
    """The phrases of texts that lie one after another in ``data``; texts shorter than ``length`` have none."""
    window, reach = _widths(length)
    up, down = _powers(STRETCH + 4 * length)
    found: list[tuple[np.ndarray, ...]] = []
    for first in range(0, max(0, len(data) - length + 1), STRETCH):
        last = min(first + STRETCH, len(data) - length + 1)  # strings that start in [first, last)
        origin, end = max(0, first - reach), min(len(data), last + 2 * length)
        sums = np.zeros(end - origin + 1, np.uint64)
        np.cumsum((data[origin:end].astype(np.uint64) + np.uint64(1)) * up[: end - origin], out=sums[1:])
        head, count = first - origin, last - first + reach
        rolling = mixed((sums[head + window : head + window + count] - sums[head : head + count]) * down[head : head + count])
        # The low bits of each hash give way to its place, so the smallest value also says where it is.
        lowest = (rolling >> np.uint64(LOW_BITS) << np.uint64(LOW_BITS)) | np.arange(count, dtype=np.uint64)
        span = 1
        while span <= reach:
            step = min(span, reach + 1 - span)
            lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
            span += step
        places = (lowest & np.uint64((1 << LOW_BITS) - 1)).astype(np.int64)
        starts = np.arange(first, last)
        holder = np.searchsorted(offsets, starts[[0, -1]], side="right") - 1
        edges = offsets[holder[0] + 1 : holder[1] + 2]
        inside = np.zeros(last - first + 1, np.int64)
        np.add.at(inside, np.clip(edges - length + 1 - first, 0, last - first), 1)
        np.add.at(inside, np.clip(edges - first, 0, last - first), -1)
        places = places[np.cumsum(inside[:-1]) == 0]
        places = places[np.r_[True, places[1:] != places[:-1]]] if len(places) else places
        texts = np.searchsorted(offsets, places + first, side="right") - 1
        left = np.maximum(places + first - reach, offsets[texts]) - origin
        right = np.minimum(places + first + window + reach, offsets[texts + 1]) - origin
        size = (right - left + (places + head - left) * 4 * length).astype(np.uint64)
        phrases = mixed((sums[right] - sums[left]) * down[left] + size * np.uint64(0xC2B2AE3D27D4EB4F))
        found.append((places + first, texts, rolling[places], phrases))
    if not found:
        none = np.empty(0, np.int64)
        return Phrases(none, none, none.astype(np.uint64), none.astype(np.uint64))
    joined = [np.concatenate(x) for x in zip(*found)]
    fresh = np.r_[True, joined[0][1:] != joined[0][:-1]] if len(joined[0]) else np.empty(0, bool)
    return Phrases(*[x[fresh] for x in joined])


def _of_each_text(found: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The first occurrence of every distinct phrase of each text, and for every phrase the number of that occurrence."""
    key = found.phrases ^ mixed(found.texts.astype(np.uint64) + np.uint64(1))
    _, first, group = np.unique(key, return_index=True, return_inverse=True)
    return first, group


def _text_numbers(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Put above the bits of a place: a checksum that tells apart the texts under one id, 0 where there is only one."""
    numbers = np.zeros(len(batch), np.int64)
    for k in np.flatnonzero(batch.column("shared_id").to_numpy(zero_copy_only=False)):
        numbers[k] = zlib.crc32(data[offsets[k] : offsets[k + 1]].tobytes())
    return numbers << _PLACE_BITS


def _parse(length: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            found = find_phrases(data, offsets, length)
            first, _ = _of_each_text(found)
            texts = found.texts[first]
            places = found.starts[first] - offsets[texts] + _text_numbers(batch, data, offsets)[texts]
            columns = [found.windows[first].view(np.int64), found.phrases[first].view(np.int64), batch.column("doc").to_numpy()[texts], places]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["trigger", "phrase", "doc", "place"])

    return parse


def _first_documents(hot: list[int], whole: int):
    """Marks repeated phrases with ``whole`` and those that only share their trigger with 0; drops all others.

    Rows come sorted by trigger, phrase and document. Only the first row of the current phrase is kept between batches.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shares = [np.empty(0, np.int64)] * 4, False
        for batch in batches:
            if not len(batch):
                continue
            trigger, phrase, doc, place = rows = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns)]
            other = trigger[1:] != trigger[:-1]
            new_trigger = np.r_[not shares, other]
            new_phrase = np.r_[True, other | (phrase[1:] != phrase[:-1])]
            starts = np.flatnonzero(new_phrase)
            repeated = doc > doc[starts][np.cumsum(new_phrase) - 1]
            near = ~new_trigger[starts]
            near[:-1] |= near[1:]
            near |= np.isin(trigger[starts], hot)
            compared = ~repeated & ~new_phrase
            compared[starts] = near
            held, shares = [x[starts[-1:]] for x in rows], bool(near[-1])
            compared[starts[-1]] = False
            kept = repeated | compared
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[kept]), pa.array(place[kept]), pa.array(np.where(repeated, whole, 0)[kept])], names=["doc", "place", "mask"]
            )
        if shares:
            yield pa.RecordBatch.from_arrays([pa.array(held[2]), pa.array(held[3]), pa.array([0])], names=["doc", "place", "mask"])

    return compare


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on in as few bytes each as the largest needs, compressed where that helps."""
    narrow = values.astype(np.min_scalar_type(int(values.max())))
    plain, small = narrow.tobytes(), zlib.compress(narrow.tobytes())
    return bytes([narrow.itemsize]) + plain if len(plain) <= len(small) else bytes([narrow.itemsize + 16]) + small


def _unpacked(held: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(held[1:]) if held[0] > 16 else held[1:], f"u{held[0] % 16}").astype(np.int64)


def _pack_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of each document's marks and, in the same order, their masks."""
    for batch in batches:
        lists = batch.column(1)
        edges, values = lists.offsets.to_numpy(), lists.values
        places, masks = (values.field(k).to_numpy() for k in range(2))
        out: list[list[bytes]] = [[], []]
        for i, j in zip(edges[:-1], edges[1:]):
            order = np.argsort(places[i:j])
            out[0].append(_packed(np.diff(places[i:j][order], prepend=0)))
            out[1].append(_packed(masks[i:j][order]))
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(x, pa.binary()) for x in out]], names=["doc", "places", "masks"])


def _marks_by_document(marks: DataFrame, name: str) -> DataFrame:
    """``doc`` and ``name``, a struct of packed ``places`` and ``masks``: small enough to be sent to the texts of a mid-sized corpus."""
    lists = marks.groupBy("doc").agg(F.collect_list(F.struct("place", "mask")))
    packed = lists.mapInArrow(_pack_marks, "doc long, places binary, masks binary")
    return saved(packed.select("doc", F.struct("places", "masks").alias(name)), name)


def _marks(batch: pa.RecordBatch, column: str, numbers: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The marks of a block's texts as positions in the block, and their masks."""
    places, masks = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for k, packed in enumerate(batch.column(column).to_pylist()):
        if packed:
            place = np.cumsum(_unpacked(packed["places"]))
            mine = place >> _PLACE_BITS == numbers[k] >> _PLACE_BITS
            places.append(place[mine] - numbers[k] + offsets[k])
            masks.append(_unpacked(packed["masks"])[mine])
    return np.concatenate(places), np.concatenate(masks)


def _surroundings(length: int):
    """The bytes before (nearest first) and after the window of each phrase that is still to be compared."""
    window, reach = _widths(length)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            numbers = _text_numbers(batch, data, offsets)
            places, _ = _marks(batch, "open", numbers, offsets)
            texts = np.searchsorted(offsets, places, side="right") - 1
            held = data.tobytes()
            before = [held[max(a, p - reach) : p][::-1] for a, p in zip(offsets[texts], places)]
            after = [held[p + window : min(b, p + window + reach)] for b, p in zip(offsets[texts + 1], places)]
            windows = [int.from_bytes(hashlib.blake2b(held[p : p + window], digest_size=8).digest(), "big", signed=True) for p in places]
            arrays = [pa.array(windows, pa.int64()), pa.array(before, pa.binary()), pa.array(after, pa.binary())]
            arrays += [pa.array(batch.column("doc").to_numpy()[texts]), pa.array(places - offsets[texts] + numbers[texts])]
            yield pa.RecordBatch.from_arrays(arrays, names=["trigger", "before", "after", "doc", "place"])

    return read


def _suffix_array(groups: np.ndarray, texts: pa.BinaryArray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of ``texts`` within their groups, how many bytes each shares with the one before it, and their lengths."""
    texts = texts.cast(pa.large_binary())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    lengths = np.diff(edges)
    letters = np.zeros((len(texts), -(-reach // 8) * 8), np.uint8)
    held = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    letters[np.arange(letters.shape[1]) < lengths[:, None]] = held
    words = letters.view(">u8").astype(np.uint64)
    order = np.lexsort((*words.T[::-1], groups))
    differs = letters[order][1:] != letters[order][:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), letters.shape[1])
    shared[groups[order][1:] != groups[order][:-1]] = -1
    return order, np.r_[-1, shared], lengths


def repeated_strings(groups: np.ndarray, before: pa.BinaryArray, after: pa.BinaryArray, docs: np.ndarray, reach: int) -> np.ndarray:
    """For each phrase a mask: bit j is set if the string that starts j bytes before its window stands in a smaller document.

    Phrases of one group have the same window. ``before`` is read away from the window.
    """
    first, second = _suffix_array(groups, before, reach), _suffix_array(groups, after, reach)
    masks = np.zeros(len(docs), np.int64)
    for j in range(reach + 1):
        intervals = []
        for (order, shared, _), depth in ((first, j), (second, reach - j)):
            interval = np.empty(len(docs), np.int64)
            interval[order] = np.cumsum(shared < depth)
            intervals.append(interval)
        whole = np.flatnonzero((first[2] >= j) & (second[2] >= reach - j))
        _, group = np.unique(intervals[0][whole] * (len(docs) + 1) + intervals[1][whole], return_inverse=True)
        smallest = np.full(len(whole), NO_ID)
        np.minimum.at(smallest, group, docs[whole])
        masks[whole] |= (docs[whole] > smallest[group]).astype(np.int64) << j
    return masks


def _compare_groups(reach: int):
    def compare(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks()
        trigger, before, after, doc, place = (rows.column(c).chunk(0) for c in ("trigger", "before", "after", "doc", "place"))
        masks = repeated_strings(trigger.to_numpy(), before, after, doc.to_numpy(), reach)
        found = masks != 0
        return pa.table({"doc": doc.filter(pa.array(found)), "place": place.filter(pa.array(found)), "mask": masks[found]})

    return compare


def _compare_frequent(phrases: DataFrame, reach: int) -> DataFrame:
    """The same marks as ``repeated_strings``, by aggregation: for triggers with more phrases than one task should hold."""
    each = phrases.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(reach))))
    each = each.where((F.octet_length("before") >= F.col("j")) & (F.octet_length("after") >= reach - F.col("j")))
    sides = [F.hex(F.substring("before", F.lit(1), F.col("j"))), F.hex(F.substring("after", F.lit(1), reach - F.col("j")))]
    each = each.select("doc", "place", "j", F.concat_ws(":", "trigger", *sides).alias("string"))
    smallest = each.groupBy(F.col("string").alias("same")).agg(F.min("doc").alias("smallest"))
    found = join_unique_key(each, "string", smallest, "same").where("doc > smallest")
    return found.groupBy("doc", "place").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("j"))).alias("mask"))


def _without_repeats(length: int):
    _, reach = _widths(length)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            covered = np.zeros(len(data) + 1, np.int32)
            numbers = _text_numbers(batch, data, offsets)
            marks = [_marks(batch, c, numbers, offsets) for c in ("whole", "part")]
            if any(len(places) for places, _ in marks):
                found = find_phrases(data, offsets, length)
                first, group = _of_each_text(found)
                of_phrase = np.zeros(len(first), np.int64)
                for places, masks in marks:
                    np.bitwise_or.at(of_phrase, group[np.searchsorted(found.starts, places)], masks)
                masks = of_phrase[group]
                for j in range(reach + 1):
                    hit = (masks >> j & 1).astype(bool)
                    starts, texts = found.starts[hit] - j, found.texts[hit]
                    starts = starts[(starts >= offsets[texts]) & (starts + length <= offsets[texts + 1])]
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + length, -1)
            removed = np.cumsum(covered[:-1]) > 0
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            edges = offsets[(offsets > 0) & (offsets < len(data))]
            begins[edges] = removed[edges]
            totals = [np.concatenate(([0], np.cumsum(x)))[offsets] for x in (removed, begins)]
            kept, ends = data[~removed].tobytes(), offsets - totals[0]
            hashes = [hashlib.sha256(kept[i:j]).hexdigest() for i, j in zip(ends[:-1], ends[1:])]
            counts = [np.diff(offsets), *[np.diff(t) for t in totals]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in counts], pa.array(hashes, pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return remove


def repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each row's text without the strings of ``length`` (5 to 100) bytes that a smaller ``doc_id`` holds too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256``
    (of the remaining bytes). Strings are judged on the texts as given, so a text that repeats itself
    stays. A null text is empty. Rows with equal ids, repeated rows among them, do not remove each
    other's text; a null id counts as the largest. Only ``doc_id`` and ``text`` are read.
    """
    _, reach = _widths(length)
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
    ids = texts.groupBy("doc").count()
    shared = saved(ids.where("count > 1").select("doc", F.lit(True).alias("shared_id")), "shared-ids")
    texts = texts.join(shared, "doc", "left").withColumn("shared_id", F.coalesce("shared_id", F.lit(False)))
    columns = "trigger long, phrase long, doc long, place long"
    # A trigger that many documents hold is dealt over many tasks; its phrases are then compared in any case.
    step = max(1, texts.count() // SAMPLED_DOCUMENTS)
    sample = texts.where(F.pmod(F.xxhash64("doc"), F.lit(step)) == 0).mapInArrow(_parse(length), columns)
    hot = sample.select("trigger").freqItems(["trigger"], HOT_SHARE).first()[0] or []
    salt = F.when(F.col("trigger").isin(hot), F.pmod(F.xxhash64("doc"), F.lit(SALTS))).otherwise(0)
    dictionary = texts.mapInArrow(_parse(length), columns).repartition("trigger", salt).sortWithinPartitions("trigger", "phrase", "doc")
    marks = saved(dictionary.mapInArrow(_first_documents(hot, (2 << reach) - 1), "doc long, place long, mask long"), "marks")

    open_texts = texts.join(_marks_by_document(marks.where("mask = 0"), "open"), "doc")
    phrases = saved(open_texts.mapInArrow(_surroundings(length), "trigger long, before binary, after binary, doc long, place long"), "phrases")
    large = phrases.groupBy("trigger").count().where(F.col("count") > GROUP).select("trigger")
    groups = max(1, phrases.count() // (GROUP // 2))
    group = F.pmod(F.xxhash64("trigger"), F.lit(groups))
    small = phrases.join(large, "trigger", "left_anti").groupBy(group).applyInArrow(_compare_groups(reach), "doc long, place long, mask long")
    compared = small.union(_compare_frequent(phrases.join(large, "trigger", "left_semi"), reach))

    marked = texts.join(_marks_by_document(marks.where("mask != 0"), "whole"), "doc", "left")
    marked = marked.join(_marks_by_document(compared, "part"), "doc", "left")
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return marked.mapInArrow(_without_repeats(length), result)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document without the text that earlier documents hold."""
    return repeated_text(read_table(spark, folder, "documents"))
