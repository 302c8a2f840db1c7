import re
from collections import Counter

import numpy as np

from starmart.llm.quality_model import Network, fit, good_documents, score_quality, train
from starmart.llm.quality_rules import MEASURES, ablation, rule_ledger


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measurements_and_ablation(docs, no_docs, rows):
    ledger = rule_ledger(docs)
    found = [tuple(r) for r in ledger.select("doc_id", *MEASURES[:5]).collect()]
    assert sorted(found, key=repr) == sorted(((r[0], *measured(r[1])) for r in rows), key=repr)
    counts = {r.rule: r.failed for r in ablation(ledger, "v1").collect()}
    assert counts["few_words"] == sum(measured(r[1])[0] < 50 for r in rows)
    assert rule_ledger(no_docs).count() == 0


def test_the_network_learns_and_reads_whole_texts():
    rng = np.random.default_rng(0)
    text = lambda mark: " ".join("".join(rng.choice(list("abcdef"), 5)) + mark for _ in range(rng.integers(20, 200)))
    make = lambda n: ([text("") for _ in range(n)] + [text("$$") for _ in range(n)], np.repeat([1.0, 0.0], n).astype(np.float32))
    network = fit(*make(60), 0.5)
    texts, labels = make(40)
    assert ((network.probabilities(texts) >= 0.5) == labels).mean() > 0.95
    long = ["a" * 5000 + " ab$$ cd$$" * 100, "a" * 6000]
    assert (Network.new(3).probabilities(long) != Network.new(3).probabilities([x[:5000] for x in long]))[0]


def test_odd_rows_and_no_labels(spark, docs, no_docs, rows):
    network = train(docs, spark.createDataFrame([], "doc_id int, quality int"))
    scores = score_quality(docs, network).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert good_documents(docs, network, 0.0).count() == len(rows)
    assert score_quality(no_docs, network).count() == 0
