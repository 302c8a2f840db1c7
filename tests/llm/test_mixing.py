from collections import Counter, defaultdict

from starmart.llm import mixing
from starmart.llm.mixing import mixed_sources, mixed_texts


def test_sources_meet_their_targets_and_reruns_agree(spark, docs, no_docs, rows):
    found = [tuple(r)[:5] for r in mixed_sources(docs).drop("key").collect()]
    assert sorted(found, key=repr) == sorted((tuple(r)[:5] for r in mixed_sources(docs.repartition(2)).drop("key").collect()), key=repr)
    taken, targets = defaultdict(int), {}
    for _, size, source_size, target, words in found:
        assert words <= 3 * size
        taken[source_size, target] += words
        targets[source_size, target] = target
    assert all(abs(taken[k] - t) <= 0.51 for k, t in targets.items())
    assert sum(targets.values()) == sum(len((r[1] or "").encode().split()) for r in rows)
    assert mixed_sources(no_docs).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate([("a", 600), ("b", 20), ("c", 10), (None, 5)])]
    found = {r.doc_id: r for r in mixed_sources(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert [round(found[i].target, 6) for i in range(4)] == [530, 60, 30, 15]
    assert [found[i].taken for i in range(4)] == [530, 60, 30, 15]


def test_sources_weigh_by_code_point_and_targets_are_met_with_short_last_blocks(spark):
    names = ["web", "web crawl", 'web"s', "we\u00e9", None]
    rows = [(10 * i + j, "w " * (41 + 7 * j), s) for i, s in enumerate(names) for j in range(10)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = mixed_sources(docs).collect()
    total = sum(r.size for r in found)
    for i, weight in enumerate([1, 2, 3, 1, 2]):
        own = [r for r in found if r.doc_id // 10 == i]
        assert all(abs(r.target - total * weight / 9) < 1e-6 for r in own)
        assert sum(r.taken for r in own) == round(own[0].target)


def test_the_texts_hold_the_words_taken(docs):
    unique = docs.where("doc_id is not null and doc_id not in (15, 18)")
    words = defaultdict(int)
    for row in mixed_texts(unique).collect():
        words[row.doc_id] += len(row.text.encode().split())
        assert row.n_chars == len(row.text)
    assert dict(words) == {r.doc_id: r.taken for r in mixed_sources(unique).collect() if r.doc_id in words}


def test_every_copy_is_dealt_to_the_shard_it_drew(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD", 40)
    rows = [(i, f"d{i} " * 150, "abc"[i % 3]) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    drawn = {r.doc_id: r for r in mixed_sources(docs).collect()}
    assert all(len(r.shards) == r.whole + bool(r.parts) for r in drawn.values())
    dealt = defaultdict(list)
    for row in mixed_texts(docs).collect():
        dealt[row.doc_id].append(row.shard)
    assert {k: sorted(v) for k, v in dealt.items()} == {k: sorted(r.shards) for k, r in drawn.items() if r.taken}
    counts = Counter(s for shards in dealt.values() for s in shards)
    assert set(counts) == set(range(5)) and max(counts.values()) < 2.5 * min(counts.values())
