"""The source mix: targets, flow and whole documents."""

from __future__ import annotations

import itertools
import random

from orderlens.llm import mixing


def test_targets_share_everything_and_stop_at_three_times_the_size():
    targets = mixing.source_targets({"b": 100, "a": 10, None: 890})
    assert targets["a"] == 30  # 5/8 of 1000 would be more
    assert targets["b"] == 300 and targets[None] == 670
    assert mixing.source_targets({}) == {} and mixing.source_targets({"a": 0}) == {"a": 0.0}


def plain_cheapest(patterns: dict, quotas: dict) -> tuple[int, int]:
    """Most words that can be placed and their least repetition cost, by trying all routings."""
    best = (0, 0)
    options = []
    for pattern, words in patterns.items():
        options.append([x for x in itertools.product(range(3 * words + 1), repeat=len(pattern)) if sum(x) <= 3 * words])
    for routing in itertools.product(*options):
        used = dict.fromkeys(quotas, 0)
        for pattern, parts in zip(patterns, routing):
            for name, part in zip(pattern, parts):
                used[name] += part
        if all(used[name] <= quotas[name] for name in quotas):
            cost = sum(sum(k // words for k in range(sum(parts))) for words, parts in zip(patterns.values(), routing))
            best = max(best, (sum(used.values()), -cost))
    return best


def test_flow_places_all_it_can_at_the_least_cost():
    draw = random.Random(4)
    for _ in range(25):
        patterns = {("a",): draw.randint(1, 3), ("a", "b"): draw.randint(1, 3), ("b",): draw.randint(1, 2)}
        quotas = {"a": draw.randint(0, 9), "b": draw.randint(0, 9)}
        sent = mixing.route_words(patterns, quotas)
        cost = sum(sum(k // patterns[p] for k in range(n)) for p, n in sent.items())
        assert (sum(sent.values()), -cost) == plain_cheapest(patterns, quotas)


def test_every_source_comes_near_its_target(make_docs):
    draw = random.Random(5)
    names = ["a", "b", None, "d"]
    texts = ["w " * draw.randint(1, 60) for _ in range(600)]
    docs = make_docs(texts, sources=[names[min(3, k % 7)] for k in range(600)])
    mixed = mixing.mix_documents(mixing.sized_documents(docs))
    rows = mixed.collect()
    sizes, taken = dict.fromkeys(names, 0), dict.fromkeys(names, 0)
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].split()) and r.taken % r["size"] == 0 and r.taken <= 3 * r["size"]
        sizes[r.sources[0]] += r["size"]
        taken[r.sources[0]] += r.taken
    targets = mixing.source_targets(sizes)
    assert all(abs(taken[name] - targets[name]) < 30 for name in names)  # half of the largest document
    assert sorted(map(tuple, mixing.mix_documents(mixing.sized_documents(docs.repartition(5))).drop("sources").collect())) == sorted(
        (r.doc_id, r["size"], r.taken) for r in rows
    )


def test_documents_of_several_sources_fill_whichever_lacks_words(spark):
    rows = [(k, 10, ["a"]) for k in range(20)] + [(100 + k, 10, ["b", "a"]) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    taken = {r.doc_id: r.taken for r in mixing.mix_documents(docs).collect()}
    assert sum(taken.values()) == 600 and all(taken[100 + k] >= 10 for k in range(20))


def test_odd_documents(odd_docs, no_docs):
    mixed = mixing.mixed_corpus(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert all((r.text or "").strip() for r in mixed.collect())
    assert mixing.mix_documents(mixing.sized_documents(odd_docs)).count() == odd_docs.count()
    assert mixing.mixed_corpus(no_docs).count() == 0
