"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from orderlens.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    parts = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps: list[int]) -> list[int]:
    root = list(range(len(fps)))
    for _ in fps:
        for i, a in enumerate(fps):
            for j, b in enumerate(fps):
                if (a ^ b).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_bit_sliced_groups_equal_a_comparison_of_all_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 70, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for n in (1, 2, 3, 4) for _ in range(25)]
    fps = np.unique(np.concatenate([base, base[rng.integers(0, 70, 100)] ^ np.array(flips, dtype=np.uint64)]))
    assert list(simhash.linked_roots(fps)) == plain_groups([int(x) for x in fps])


def test_groups_of_odd_documents(odd_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    assert all(r.fingerprint == f"{plain_fingerprint(texts[r.doc_id]):016x}" for r in rows)
    groups = {r.doc_id: r.component_id for r in rows}
    assert {groups[k] for k in (0, 1, 2)} == {0} and groups[6] == groups[7] == 6 and groups[4] == 4


def test_a_bucket_dealt_into_parts_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_PART", 8)
    fps = [(1 << 62) + (1 << b) for b in range(30)]  # each differs from every other in two bits
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in fps], "fp long"))
    roots = simhash.connected_components(links).collect()
    assert {r.node for r in roots} == set(fps) and {r.root for r in roots} == {min(fps)}


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [0, 3, 4, 5, 6, 8, 9] and ids.count(None) == 1
    assert simhash.keep_one_of_each_group(no_docs).count() == 0
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_tiles_are_abandoned_once_every_pair_is_too_far_apart():
    fps = np.unique(np.random.default_rng(8).integers(0, 2**63, 1000, dtype=np.uint64))
    tiles = list(simhash.near_pairs(fps))
    assert len(tiles) == 4 and all(len(i) == 0 and planes < 64 for i, _, planes in tiles)
    fps[900] = fps[10] ^ np.uint64(5)
    tiles = list(simhash.near_pairs(fps))
    assert [(i.tolist(), j.tolist()) for i, j, _ in tiles if len(i)] == [([10], [900])] and tiles[1][2] < tiles[0][2] == 64
