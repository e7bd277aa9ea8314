"""Shards of equal size with linked documents together."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from orderlens.llm import sharding


def check_slots(rows: list, shards: int = 8) -> dict[int, set[int]]:
    """Numbers of rows differ by one at most and slots have no gaps; returns the shards of each text."""
    sizes = Counter(r.shard for r in rows)
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(n)) for k, n in sizes.items())
    assert len(rows) < shards or max(sizes.values()) - min(sizes.values()) <= 1
    assert set(sizes) <= set(range(shards))
    of_text = defaultdict(set)
    for r in rows:
        of_text[r.text_crc32].add(r.shard)
    return of_text


def test_copies_share_a_shard_and_sizes_are_equal(make_docs):
    draw = random.Random(1)
    texts = [f"text {draw.randint(0, 150)}" for _ in range(403)]
    rows = sharding.balanced_shards(make_docs(texts)).collect()
    of_text = check_slots(rows)
    assert sum(len(s) == 1 for s in of_text.values()) > 0.9 * len(of_text)
    assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == {(k, len(t) + 1, zlib.crc32(t.encode())) for k, t in enumerate(texts)}


def test_documents_move_to_those_that_share_a_long_line(make_docs):
    line = "a long common line " * 30
    texts = [f"start {k}\n{line}{k % 20}\nend" for k in range(60)] + [f"alone {k}" for k in range(340)]
    rows = sharding.balanced_shards(make_docs(texts)).collect()
    check_slots(rows)
    together = defaultdict(set)
    for r in rows:
        if r.doc_id < 60:
            together[r.doc_id % 20].add(r.shard)
    assert sum(len(s) == 1 for s in together.values()) >= 14  # by chance it would be about one in 64


def test_short_lines_link_but_weigh_less_than_long_ones(make_docs):
    draw = random.Random(1)
    # Each text shares a line of 8 words with one other text, and a line of one word with every tenth.
    texts = [f"start {k}\nthe eight words of this line are number{k % 30}\nword{draw.randint(0, 9)}" for k in range(60)]
    rows = sharding.balanced_shards(make_docs(texts + [f"alone {k}" for k in range(340)])).collect()
    check_slots(rows)
    together = defaultdict(set)
    for r in rows:
        if r.doc_id < 60:
            together[r.doc_id % 30].add(r.shard)
    assert sum(len(s) == 1 for s in together.values()) >= 20  # by chance it would be about one in 8


def test_full_shards_exchange_documents(make_docs):
    # Every text is linked, so no shard has free room at the start.
    texts = [f"start {k}\nthe line that only the texts of group {k % 100} share" for k in range(400)]
    rows = sharding.balanced_shards(make_docs(texts)).collect()
    check_slots(rows)
    groups = defaultdict(Counter)
    for r in rows:
        groups[r.doc_id % 100][r.shard] += 1
    together = sum(max(g.values()) for g in groups.values())
    assert together >= 300  # by chance about 170 of 400


def test_moves_are_matched_and_the_rest_fills_free_room():
    counts = {(0, 0): 90, (0, 1): 10, (1, 0): 4, (1, 1): 96, (2, 0): 20, (2, 2): 70}
    admitted = sharding.admitted_moves(counts, 3, 100)
    assert admitted[1][0] == 1 and admitted[0][1] == 0.4 and admitted[2][0] == 0


def test_a_group_larger_than_a_shard_runs_over(make_docs):
    rows = sharding.balanced_shards(make_docs(["same"] * 50 + [f"own {k}" for k in range(30)])).collect()
    of_text = check_slots(rows)
    assert len(of_text[zlib.crc32(b"same")]) <= 6


def test_odd_documents(odd_docs, no_docs):
    check_slots(sharding.balanced_shards(odd_docs).collect())
    placed = sharding.sharded_corpus(odd_docs)
    rows = placed.collect()
    assert placed.columns == [*odd_docs.columns, "_shard", "_slot"]
    assert sorted(Counter((r.doc_id, r.text) for r in rows).values()) == [1] * 10 + [2]
    assert len({(r._shard, r._slot) for r in rows}) == len(rows) == 12
    assert sharding.sharded_corpus(no_docs).count() == 0
