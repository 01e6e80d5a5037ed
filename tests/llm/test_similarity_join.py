"""Split buckets: few common paths for texts that share half their words, and recall for similar ones."""

from __future__ import annotations

import numpy as np

from logscope.llm import similarity_join as J

SCHEMA = "doc_id long, text string"


def words(rng: np.random.Generator, count: int) -> list[str]:
    return ["".join(rng.choice(list("abcdefghijklmnop"), rng.integers(2, 9))) for _ in range(count)]


def test_texts_that_share_much_but_not_enough_part_with_each_split():
    rng = np.random.default_rng(2)
    common = rng.integers(0, 1 << 32, 600)
    bodies = [np.unique(np.concatenate([common, rng.integers(0, 1 << 32, 400)])).astype(np.uint32).tobytes() for _ in range(2)]
    paths, left = [list(range(2000))] * 2, []
    for _ in range(6):
        split = J._split({"set_id": [0, 1], "sketch": [0, 0], "paths": paths, "runs": [1, 1], "shingles": bodies})
        of = np.array(split["set_id"])
        paths = [np.array(split["path"])[of == k].tolist() for k in range(2)]
        assert len(paths[0]) == len(paths[1])
        paths = [sorted(set(paths[0]) & set(paths[1]))] * 2
        left.append(len(paths[0]))
    # their similarity is 0.43
    assert all(0.3 * a < b < 0.6 * a for a, b in zip([2000, *left[:2]], left[:3], strict=True)) and left[-1] < 60


def test_split_buckets_keep_nine_in_ten_links(spark, monkeypatch):
    monkeypatch.setattr(J, "BUCKET", 20)
    rng = np.random.default_rng(3)
    passages = [words(rng, 40) for _ in range(8)]
    texts = []
    for _ in range(150):
        # nothing but common passages, in pairs that differ in a few words
        some = sum((passages[k] for k in rng.choice(8, 4, replace=False)), words(rng, 20))
        other = some.copy()
        for place in rng.choice(len(some), 3, replace=False):
            other[place] = "changed"
        texts += [" ".join(some), " ".join(other)]
    sets = [{tuple(text.split()[k : k + 5]) for k in range(len(text.split()) - 4)} for text in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    found = {row.doc_id: row for row in J.near_duplicates(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    assert len(links) > 100 and sum(row.n_links for row in found.values()) <= 2 * len(links)
    assert sum(row.n_links for row in found.values()) >= 0.9 * 2 * len(links)
    assert sum(found[a].class_id == found[b].class_id for a, b in links) >= 0.9 * len(links)
