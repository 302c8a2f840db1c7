from itertools import combinations

import numpy as np
import xxhash

from starmart.llm.near_copies import links, near_copies, position_triples


def fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, ids):
    """The smallest id reachable from each row, by comparing all pairs."""
    label = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4:
            old, new = label[j], label[i]
            label = [new if x == old else x for x in label]
    smallest = {}
    for x, doc in zip(label, ids, strict=True):
        smallest[x] = min((d for d in (doc, smallest.get(x)) if d is not None), default=None)
    return [smallest[x] for x in label]


def test_any_four_positions_hold_a_listed_triple():
    triples = [set(t) for t in position_triples()]
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_links_keep_members_connected():
    rng = np.random.default_rng(1)
    members = np.unique(np.uint64(1) << rng.integers(0, 64, (60, 3), np.uint64)).astype(np.uint64)
    members = np.unique(np.concatenate([members, members ^ np.uint64(7), rng.integers(0, 1 << 63, 50).astype(np.uint64)]))
    pairs = list(links(members, 4))
    assert len(pairs) < len(members)
    groups = {int(x): int(x) for x in members}
    for a, b in pairs:
        old, new = groups[b], groups[a]
        groups = {k: new if v == old else v for k, v in groups.items()}
    expected = components([int(x) for x in members], list(range(len(members))))
    assert len(set(groups.values())) == len(set(expected))


def test_equal_to_comparing_all_fingerprints(docs, rows):
    prints = [fingerprint(r[1]) for r in rows]
    expected = zip([r[0] for r in rows], [f"{p:016x}" for p in prints], components(prints, [r[0] for r in rows]), strict=True)
    found = [tuple(r) for r in near_copies(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_rows_without_an_id_link_others(spark):
    words = [f"w{i * i % 997}" for i in range(600)]  # made-up text
    prints, rows = set(), []
    for i in range(100):
        text = " ".join(words[: 600 - i])
        if len(rows) < 6 and fingerprint(text) not in prints:
            prints.add(fingerprint(text))
            rows.append((None if len(rows) % 2 else 9 - len(rows), text))
    expected = components([fingerprint(t) for _, t in rows], [i for i, _ in rows])
    assert len(set(expected)) < 3
    found = near_copies(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(r.component_id for r in found) == sorted(expected)


def test_no_documents(no_docs):
    assert near_copies(no_docs).count() == 0
