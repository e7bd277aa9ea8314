"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

A fingerprint has 64 bits; a bit is set when it is set in more than half of the
document's shingle hashes. Two documents are linked when their fingerprints
differ in at most three bits.

Candidates: the 64 bits are cut into five blocks. Three differing bits touch at
most three blocks, so any linked pair agrees on two whole blocks, and the ten
ways to choose two blocks give ten bucket keys of at least 25 bits that miss no
link. Copies share a fingerprint and enter the buckets once.

Comparison: the fingerprints of a bucket are stored vertically, one packed bit
plane per bit position. For a tile of fingerprints all distances are counted at
once with a carry-save counter (two bits and an overflow flag per distance), and
a tile is abandoned as soon as every distance in it has exceeded the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.sinks.scratch import saved
from orderlens.sources.tables import read_table

HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3
#: First bit and width of the five blocks.
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
#: Fingerprints compared with one another in one go, and the largest part of a bucket in one group.
TILE, BUCKET_PART = 256, 8192


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()  # on bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(SHINGLE_WORDS, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in spans), dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 65536):
        part = hashes[k : k + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        values = pa.array([fingerprint(t.as_py() or b"") for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["doc_id", "fp"])


def near_pairs(fps: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per tile, the index pairs of fingerprints that differ in at most ``radius`` (1 to 3) bits, and how many planes were read."""
    n = len(fps)
    bits = np.unpackbits(fps.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)  # n x 64
    planes = np.zeros((64, -(-n // 64) * 64), dtype=np.uint8)
    planes[:, :n] = bits.T
    planes = np.packbits(planes, axis=1, bitorder="little").view(np.uint64)  # 64 x n/64
    full = np.uint64(2**64 - 1)
    flips = np.where(bits, full, np.uint64(0))  # n x 64
    for first in range(0, n, TILE):
        rows = np.arange(first, min(first + TILE, n))
        columns = planes[:, first // 64 :]  # pairs with earlier tiles are done
        ones, twos, over = (np.zeros((len(rows), columns.shape[1]), dtype=np.uint64) for _ in range(3))
        # A fingerprint is not compared with itself, nor with the padding: both count as too far from the start.
        own = rows - first // 64 * 64
        over[np.arange(len(rows)), own // 64] = np.uint64(1) << (own % 64).astype(np.uint64)
        if n % 64:
            over[:, -1] |= full << np.uint64(n % 64)
        for b in range(64):
            carry = columns[b] ^ flips[rows, b, None]
            ones, carry = ones ^ carry, ones & carry
            twos, carry = twos ^ carry, twos & carry
            over |= carry
            if b % 8 == 7:
                live = ~(over == full).all(axis=1)
                if not live.any():
                    break
                if live.sum() < len(rows) // 2:
                    rows, ones, twos, over = rows[live], ones[live], twos[live], over[live]
        if radius < 3:
            over |= twos if radius == 1 else twos & ones
        i, j = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little"))
        yield rows[i], j + first // 64 * 64, b + 1


def linked_roots(fps: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each of the unsigned fingerprints, the index of its group's first member.

    Groups are the connected components of "differs in at most ``radius`` (1 to 3) bits".
    """
    root = np.arange(len(fps))
    for i, j, _ in near_pairs(fps, radius):
        _join(root, i, j)
    return root


def _join(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merges the groups of each pair, keeping the smallest index of a group as its root."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each fingerprint to the first of its group, for lists of fingerprints.

    Small buckets are compared together: a pair within the radius is a link wherever it is found.
    """
    for batch in batches:
        lists = batch.column(0)
        edges = lists.offsets.to_numpy()
        values = lists.values.to_numpy().view(np.uint64)
        k = 0
        while k < len(lists):
            last = max(k + 1, int(np.searchsorted(edges, edges[k] + BUCKET_PART // 4, side="right")) - 1)
            fps = np.unique(values[edges[k] : edges[last]])
            root = linked_roots(fps)
            moved = np.flatnonzero(root != np.arange(len(fps)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(fps[x].view(np.int64)) for x in (moved, root[moved])], names=["a", "b"]
            )
            k = last


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect every two distinct values of ``fp`` within the radius."""
    keys = []
    for k, pair in enumerate(combinations(BLOCKS, 2)):
        parts = [F.shiftrightunsigned("fp", first).bitwiseAND((1 << width) - 1) for first, width in pair]
        keys.append(F.lit(k << 26) + F.shiftleft(parts[0], 13) + parts[1])
    buckets = fingerprints.select("fp").distinct().select("fp", F.explode(F.array(*keys)).alias("bucket"))
    # A bucket too large for one group is dealt into parts, and every two parts meet in a group of their own.
    parts = F.ceil(F.col("n") / (BUCKET_PART // 2)).cast("int")
    large = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_PART)
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    dealt = (
        buckets.join(large.select("bucket", parts.alias("parts")), "bucket", "left")
        .withColumn("part", F.coalesce(part, F.lit(0)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1)))
        .groupBy("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
    )
    return dealt.select("fps").mapInArrow(_bucket_links, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links. A null, empty or
    blank text has fingerprint zero and is linked like any other; repeated rows are
    kept; a null doc_id never names a group unless the group has no other id. Only
    ``doc_id`` and ``text`` are read, so further columns do not matter.
    """
    prints = saved(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, fp long"), "fingerprints")
    roots = connected_components(fingerprint_links(prints))
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    rooted = first.join(roots, first.fp == roots.node, "left")
    rooted = saved(rooted.select("fp", "first_id", F.coalesce("root", "fp").alias("root")), "fingerprint-roots")
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(names, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group, all columns kept.

    Rows that repeat a doc_id count as one document; rows without one stay. The ids
    to drop are written first: where they are few, the planner sees it and filters
    the texts where they lie.
    """
    groups = saved(near_duplicate_groups(docs).select("doc_id", "component_id"), "groups")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    copies = groups.where("doc_id != component_id").select("doc_id")
    dropped = saved(copies.union(repeated).distinct(), "copies")
    once_more = saved(repeated.join(copies, "doc_id", "left_anti"), "repeated-ids")
    same_id = docs.join(once_more, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns).unionByName(same_id.select(docs.columns))
