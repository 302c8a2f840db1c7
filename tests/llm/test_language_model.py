import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starmart.llm.language_model import build_segment, counts_at, levels_held, score_documents


def test_base_scores_equal_exact_counts(docs, no_docs, rows):
    scored = score_documents(docs.withColumn("held_out", F.col("doc_id") % 2 == 1)).collect()
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").encode().split()
    texts = [(r[0], bool(r[0] and r[0] % 2), [*lower(r[1]), None]) for r in rows]
    counts = Counter(w for _, held_out, words in texts if not held_out for w in words)
    total = sum(counts.values())
    expected = [
        (d, h, len(w), sum(x in counts for x in w), total,
         round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 6))
        for d, h, w in texts
    ]
    found = [(*tuple(r)[:5], round(r.base_score, 6)) for r in scored]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert all(r.score < 0 for r in scored)
    assert score_documents(no_docs.withColumn("held_out", F.lit(False))).count() == 0


def test_scores_follow_the_counts_of_word_pairs(docs, rows):
    scored = score_documents(docs.withColumn("held_out", F.col("doc_id") % 2 == 1)).collect()
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").encode().split()
    texts = [(r[0], bool(r[0] and r[0] % 2), [None, *lower(r[1]), None]) for r in rows]
    words = Counter(w for _, held_out, text in texts if not held_out for w in text[1:])
    pairs = Counter(p for _, held_out, text in texts if not held_out for p in zip(text, text[1:]))
    total = sum(words.values()) + len(words) + 1

    def probability(before, word):
        seen = pairs[before, word]
        seen = min(0.75 * 2 ** seen.bit_length() if seen > 1 else seen, words[before], words[word])
        base = (words[word] + 1) / total
        return 0.3 * seen / words[before] + 0.7 * base if words[before] else base

    expected = [(repr(d), len(t) - 1, sum(math.log10(probability(*p)) for p in zip(t, t[1:]))) for d, _, t in texts]
    found = [(repr(r.doc_id), r.n_tokens, r.score) for r in scored]
    for one, other in zip(sorted(found), sorted(expected), strict=True):
        assert one[:2] == other[:2] and math.isclose(one[2], other[2], rel_tol=0.01)


def test_filter_gives_back_counts_to_the_nearest_power():
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(0, 1 << 32, 5000).astype(np.uint32))
    counts = rng.integers(1, 300, len(keys))
    held = build_segment(keys, counts)
    ratio = counts_at(levels_held(held, keys)) / counts
    assert ratio.min() > 0.7 and np.quantile(ratio, 0.99) <= 1.5
    others = np.setdiff1d(keys ^ np.uint32(0x12345678), keys)
    assert (levels_held(held, others) > 0).mean() < 0.01


def test_pairs_seen_once_stay_known_however_many_there_are():
    for size in (1000, 400_000):
        keys = np.arange(size, dtype=np.uint32)
        counts = np.where(keys < 100, 64, 1)
        held = build_segment(keys, counts)
        assert levels_held(held, keys).min() == 1
        assert (levels_held(held, keys + np.uint32(size)) > 0).mean() < 0.01
