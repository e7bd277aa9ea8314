"""Shards of equal size that keep linked documents together.

Balanced label propagation: documents are linked by equal texts and by all lines
they share; a line counts by its length. They start in the shard that the hash of their text names, so copies
start together. In each round every linked document looks at the shards of its
neighbours and wishes itself to the most frequent one; shards
exchange as many documents as wish to go either way, and admit others while their
quota has room. At the end unlinked documents fill what is
free, so the numbers of rows per shard differ by one at most.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sinks.scratch import saved
from orderlens.operators.joins import frequent_values, join_unique_key
from orderlens.operators.ranking import running_totals
from orderlens.sources.tables import read_table

SHARDS = 8
ROUNDS = 4
_SLICES = 1 << 20


def _nodes(docs: DataFrame) -> DataFrame:
    """Each row's id, size in bytes plus one, checksum and text hash; a null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("node"),
    )


def _links(docs: DataFrame) -> DataFrame:
    """Distinct ``node`` (hash of a text), ``link`` (hash of a line) and ``length`` where a line occurs in several texts.

    Blank lines link nothing.
    """
    lines = F.array_distinct(F.filter(F.split("text", "\n"), lambda line: F.trim(line) != ""))
    links = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("link"), F.length(line).alias("length")))
    held = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("node"), F.inline(links))
    held = saved(held.distinct(), "shard-lines")
    shared = held.groupBy(F.col("link").alias("shared")).count().where("count > 1").select("shared")
    return saved(join_unique_key(held, "link", shared, "shared").select("node", "link", "length"), "shard-links")


def _start(node: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(node, F.lit("start")), F.lit(shards)).cast("int")


def admitted_moves(counts: dict[tuple[int, int], int], shards: int, quota: float) -> list[list[float]]:
    """The part of the rows in shard a wishing to be in b that may move, as ``[a][b]``; ``counts`` has their numbers.

    Moves from a to b are matched with those from b to a. What remains takes the free room, also
    that which other moves leave behind.
    """
    pairs = [(a, b) for a, b in counts if a != b]
    moved = {(a, b): float(min(counts[a, b], counts.get((b, a), 0))) for a, b in pairs}
    room = [quota - sum(n for (a, _), n in counts.items() if a == k) for k in range(shards)]
    for _ in range(shards):
        for k in range(shards):
            waiting = {a: counts[a, b] - moved[a, b] for a, b in pairs if b == k}
            part = min(1.0, max(0.0, room[k]) / (sum(waiting.values()) or 1))
            for a, rows in waiting.items():
                moved[a, k] += part * rows
                room[a] += part * rows
                room[k] -= part * rows
    return [[moved[a, b] / counts[a, b] if (a, b) in moved else 0.0 for b in range(shards)] for a in range(shards)]


def propagate(links: DataFrame, weights: DataFrame, shards: int, quota: float) -> DataFrame:
    """``node`` and ``shard`` of every linked text after ``ROUNDS`` rounds.

    ``weights`` gives the number of rows (``copies``) of each ``node``. A round costs two joins on
    the links; counts per line and shard are combined before they are shuffled, so a line held by
    a third of all texts adds one row per task. The driver sees one row per pair of shards.
    """
    state = weights.join(links.select("node").distinct(), "node").withColumn("shard", _start("node", shards))
    state, hot = saved(state, "shard-state"), frequent_values(links, "link")
    for turn in range(ROUNDS):
        held = [F.sum(F.when(F.col("shard") == k, F.col("copies")).otherwise(0)).alias(f"in{k}") for k in range(shards)]
        per_line = links.join(state, "node").groupBy("link").agg(F.sum("copies").alias("all"), *held)
        # On a tie the texts of a line all prefer the same shard. Lines differ in it, so that wishes go both ways.
        ranks = [F.xxhash64("link", F.lit(turn), F.lit(k)) for k in range(shards)]
        # The shard with most of a line's rows counts double: else two texts that share one long line would each
        # stay where they are for the sake of their other, short lines.
        most = F.greatest(*[F.struct(F.col(f"in{k}").alias("rows"), ranks[k], F.lit(k).alias("to")) for k in range(shards)])["to"]
        per_line = per_line.withColumn("most", most)
        double = [F.when(F.col("most") == k, 2).otherwise(1) for k in range(shards)]
        shares = [F.sum(F.col("length") * double[k] * F.col(f"in{k}") / F.col("all")).alias(f"v{k}") for k in range(shards)]
        per_line = per_line.withColumnRenamed("link", "line")
        votes = join_unique_key(links, "link", per_line, "line", hot=hot).groupBy("node").agg(*shares)
        options = [F.struct(F.round(f"v{k}", 9), F.lit((k + turn) % shards), F.lit(k).alias("to")) for k in range(shards)]
        wish = F.greatest(*options)["to"].alias("wish")
        wished = saved(state.join(votes, "node").select("node", "copies", "shard", wish), "shard-wishes")
        moves = wished.groupBy("shard", "wish").agg(F.sum("copies").alias("rows")).collect()
        counts = {(r.shard, r.wish): r.rows for r in moves}
        if all(a == b for a, b in counts):
            break
        admitted = admitted_moves(counts, shards, quota)
        chance = F.array(*[F.array(*[F.lit(x) for x in row]) for row in admitted])[F.col("shard")][F.col("wish")]
        drawn = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(_SLICES)) / _SLICES
        placed = F.when(drawn < chance, F.col("wish")).otherwise(F.col("shard")).alias("shard")
        state = saved(wished.select("node", "copies", placed), "shard-state")
    return state.select("node", "shard")


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``node``, ``shard``, ``slot`` for every row of ``docs``.

    Numbers of rows differ by one at most between shards; slots count from 0 without gaps. Null and
    empty texts are equal. Repeated rows are placed each on their own, next to one another. A group of
    copies larger than a shard fills one and runs over into the next free ones.
    """
    nodes = saved(_nodes(docs), "shard-nodes")
    total = nodes.count()
    weights = nodes.groupBy("node").agg(F.count("*").alias("copies"))
    linked = propagate(_links(docs), weights, shards, total / shards)
    # Texts without any link wait behind the last shard, to fill what the others leave free.
    wish = F.coalesce("shard", F.when(F.col("copies") > 1, _start("node", shards)), F.lit(shards))
    wishes = saved(weights.join(linked, "node", "left").select("node", wish.alias("wish")), "shard-wishes")
    wished = nodes.join(wishes, "node").withColumn("one", F.lit(1))
    order = running_totals(wished, ["wish", "node", "doc_id"], ["one"])
    order = saved(order, "shard-order")
    rows = dict(order.groupBy("wish").count().collect())
    placed = _fill_quotas(order, [rows.get(k, 0) for k in range(shards + 1)], shards, total)
    return placed.drop("wish", "one", "_cum_one")


def _fill_quotas(order: DataFrame, wishes: list[int], shards: int, total: int) -> DataFrame:
    """Gives the first rows of each wish their shard, and all that are left over the free slots in order."""
    quotas = [total // shards + (k < total % shards) for k in range(shards)] + [0]
    kept = [min(w, q) for w, q in zip(wishes, quotas)]
    left_over = [w - k for w, k in zip(wishes, kept)]
    free = [q - k for q, k in zip(quotas, kept)]

    def pick(values: list[int], index: Column) -> Column:
        return F.array(*[F.lit(v).cast("long") for v in values])[index]

    place = F.col("_cum_one") - 1 - pick([sum(wishes[:k]) for k in range(shards + 1)], F.col("wish"))
    beyond = place - pick(kept, F.col("wish"))
    waiting = pick([sum(left_over[:k]) for k in range(shards + 1)], F.col("wish")) + beyond
    free_until = [sum(free[: k + 1]) for k in range(shards)]
    next_free = reduce(add, [(F.col("waiting") >= n).cast("int") for n in free_until])
    free_before = pick([n - f for n, f in zip(free_until, free)], F.col("shard"))
    late = F.col("waiting") - free_before + pick(kept, F.col("shard"))
    placed = order.withColumn("waiting", F.when(beyond >= 0, waiting)).withColumn("place", place)
    placed = placed.withColumn("shard", F.coalesce(next_free, F.col("wish")))
    return placed.withColumn("slot", F.coalesce(late, F.col("place"))).drop("waiting", "place")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every stored document, with equal numbers of rows per shard."""
    placed = balanced_shards(read_table(spark, folder, "documents"))
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def sharded_corpus(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_shard`` and ``_slot``, which replace columns of these names.

    Rows that repeat an id and text are joined to their places once each.
    """
    places = {"doc_id": "_id", "node": "_node", "shard": "_shard", "slot": "_slot"}
    placed = balanced_shards(docs).select(*[F.col(name).alias(new) for name, new in places.items()])
    texts = docs.drop("_shard", "_slot").withColumn("_text", F.xxhash64(F.coalesce("text", F.lit(""))))
    texts = texts.dropDuplicates(["doc_id", "_text"])
    same = texts.doc_id.eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_node"))
    return texts.join(placed, same).drop("_id", "_node", "_text")
