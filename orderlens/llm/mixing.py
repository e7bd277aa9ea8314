"""Mixes documents of several, possibly overlapping sources to target weights.

Documents are added up by membership pattern (the set of sources they belong to).
A minimum-cost flow routes each pattern's words to the quotas of its sources: the
first pass over a text is free, and every repetition costs more than the last, so
nothing is repeated while unused text can fill a quota. Each pattern's share is
then met by whole documents: all of them as often as the flow repeats the whole
pattern, and a seeded choice once more.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sinks.scratch import saved
from orderlens.operators.ranking import running_totals
from orderlens.sources.tables import read_table

#: Relative weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document may be taken.
MOST_REPEATS = 3
#: Passes that fill a pattern's last words with ever smaller documents.
FILLING_PASSES = 4


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words wanted of each source: the total shared by weight, none above ``MOST_REPEATS`` times its size.

    Sources take their weights in code point order, null last.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: WEIGHTS[k % len(WEIGHTS)] for k, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = float(sum(sizes.values())), names
    while open_names:
        share = left / sum(weights[name] for name in open_names)
        full = [name for name in open_names if share * weights[name] > MOST_REPEATS * sizes[name]]
        if not full:
            return targets | {name: share * weights[name] for name in open_names}
        targets |= {name: float(MOST_REPEATS * sizes[name]) for name in full}
        left -= sum(targets[name] for name in full)
        open_names = [name for name in open_names if name not in targets]
    return targets


def route_words(patterns: dict[tuple, int], quotas: dict[str | None, int]) -> dict[tuple, int]:
    """Words taken of each membership pattern so that the quotas are met at the least repetition cost.

    ``patterns`` gives the words of each tuple of sources. The cost of a word depends only on how
    often its pattern has been used up, so the cheapest flow sends all it can through one pass over
    the texts before it opens the next, along augmenting paths that may reroute earlier words.
    """
    free = dict(quotas)
    sent: dict[tuple, dict] = {pattern: dict.fromkeys(pattern, 0) for pattern in patterns}
    users: dict[str | None, list[tuple]] = {name: [] for name in quotas}
    for pattern in patterns:
        for name in pattern:
            users[name].append(pattern)
    for _ in range(MOST_REPEATS):
        for pattern, words in patterns.items():
            while words:
                path = _path_to_free_quota(pattern, free, sent, users)
                if path is None:
                    break
                # The path alternates patterns and sources; a pattern after a source gives words back to it.
                moved = min([words, free[path[-1]], *(sent[path[k]][path[k - 1]] for k in range(2, len(path), 2))])
                for k in range(0, len(path), 2):
                    sent[path[k]][path[k + 1]] += moved
                    if k:
                        sent[path[k]][path[k - 1]] -= moved
                free[path[-1]] -= moved
                words -= moved
    return {pattern: sum(to.values()) for pattern, to in sent.items()}


def _path_to_free_quota(start: tuple, free: dict, sent: dict, users: dict) -> list | None:
    seen, reached, waiting = {start}, set(), deque([[start]])
    while waiting:
        path = waiting.popleft()
        for name in path[-1]:
            if name in reached:
                continue
            reached.add(name)
            if free[name] > 0:
                return [*path, name]
            for other in users[name]:
                if other not in seen and sent[other][name] > 0:
                    seen.add(other)
                    waiting.append([*path, name, other])
    return None


def plan_mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """What the mix takes of each membership pattern of ``docs`` (``doc_id``, ``size``, ``sources``).

    Every document of a ``pattern`` is taken ``repeats`` times, and once more if one of its ``cuts``
    admits it: its size is at most ``most`` and its seeded number at most ``last``. The driver holds
    one such row per pattern, never one per document.
    """
    spark = docs.sparkSession
    docs = saved(docs.select("doc_id", "size", _pattern("sources"), _seeded("doc_id", "size", seed), "sources"), "mix-input")
    found = docs.groupBy("pattern").agg(F.sum("size").alias("words"), F.first("sources").alias("sources")).collect()
    rows = {tuple(dict.fromkeys(r.sources)): r for r in found}
    sizes: dict[str | None, int] = {}
    for names, row in rows.items():
        for name in names:
            sizes[name] = sizes.get(name, 0) + row.words
    quotas = {name: round(target) for name, target in source_targets(sizes).items()}
    taken = route_words({names: row.words for names, row in rows.items()}, quotas)
    parts = {row.pattern: divmod(taken[names], row.words) if row.words else (0, 0) for names, row in rows.items()}
    left, cuts = {pattern: rest for pattern, (_, rest) in parts.items()}, {pattern: [] for pattern in parts}

    def plan() -> DataFrame:
        lines = [(pattern, parts[pattern][0], left[pattern], cuts[pattern]) for pattern in parts]
        return spark.createDataFrame(lines, "pattern string, repeats long, left long, cuts array<struct<most:long,last:long>>")

    docs = docs.drop("sources")
    for _ in range(FILLING_PASSES):
        # A document too large for what is left ends a pass; the next pass goes on with those that fit.
        fits = ~_admitted() & (F.col("size") <= F.col("left")) & (F.col("size") > 0)
        ordered = docs.join(F.broadcast(plan()), "pattern").select(
            "pattern", "seeded", "doc_id", "left", F.when(fits, F.col("size")).otherwise(0).alias("open")
        )
        summed = running_totals(ordered, ["pattern", "seeded", "doc_id"], ["open"])
        before = summed.groupBy("pattern").agg(F.min(F.col("_cum_open") - F.col("open")).alias("before"))
        chosen = (F.col("open") > 0) & (F.col("_cum_open") - F.col("before") <= F.col("left"))
        picked = summed.join(F.broadcast(before), "pattern").where(chosen).groupBy("pattern")
        for row in picked.agg(F.sum("open").alias("words"), F.max("seeded").alias("last")).collect():
            cuts[row.pattern].append((left[row.pattern], row.last))
            left[row.pattern] -= row.words
    return plan()


def _pattern(sources: str | Column) -> Column:
    return F.to_json(F.struct(F.array_sort(sources))).alias("pattern")


def _seeded(doc_id: str, size: str | Column, seed: int) -> Column:
    return F.xxhash64(doc_id, size, F.lit(seed)).alias("seeded")


def _admitted() -> Column:
    return F.exists("cuts", lambda cut: (F.col("size") <= cut["most"]) & (F.col("seeded") <= cut["last"]))


def mix_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id``, ``size``, ``sources``, ``taken`` for each row of ``docs`` (``doc_id``, ``size``, ``sources``).

    ``sources`` is an array of names; a null name is a source of its own. ``taken`` is a multiple of
    ``size``, at most ``MOST_REPEATS`` times. Documents of size 0 take no part; rows that repeat an id
    and size are taken alike. The choice depends only on ids, sizes and ``seed``.
    """
    rows = docs.select("doc_id", "size", "sources", _pattern("sources"), _seeded("doc_id", "size", seed))
    times = F.col("repeats") + _admitted().cast("long")
    planned = rows.join(F.broadcast(plan_mix(docs, seed)), "pattern")
    return planned.select("doc_id", "size", "sources", (F.col("size") * times).alias("taken"))


def sized_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", word_count("text").alias("size"), F.array("source").alias("sources"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every stored document, with its source's size and target."""
    mixed = saved(mix_documents(sized_documents(read_table(spark, folder, "documents"))), "mix")
    mixed = mixed.withColumn("source", F.col("sources")[0]).drop("sources")
    sizes = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    rows = [(name, sizes[name], float(target)) for name, target in source_targets(sizes).items()]
    targets = spark.createDataFrame(rows, "source string, source_size long, target double")
    return mixed.join(F.broadcast(targets), mixed.source.eqNullSafe(targets.source)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def mixed_corpus(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` with each row as often as the mix takes it (0 to 3 times), all columns kept.

    The plan is applied where the texts lie; none is moved.
    """
    row = F.struct(*docs.columns).alias("row")
    sized = docs.select(row, "doc_id", word_count("text").alias("size"), _pattern(F.array("source")))
    numbered = sized.select("row", "size", "pattern", _seeded("doc_id", "size", seed))
    planned = numbered.join(F.broadcast(plan_mix(sized_documents(docs), seed)), "pattern").where("size > 0")
    times = (F.col("repeats") + _admitted().cast("long")).cast("int")
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
