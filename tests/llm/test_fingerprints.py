from starmart.llm.fingerprints import fingerprint_versions, passages


def alike(a, b):
    a, b = (set(passages([x])[0].tolist()) for x in (a, b))
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_equals_comparing_all_passages(spark, docs, no_docs, rows):
    ordered = sorted(((r[0] is not None, r[0] or 0, r[1] or "") for r in rows))
    expected = []
    for i, (known, doc, text) in enumerate(ordered):
        following, half = ordered[(i + 1) % len(ordered)][2], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        expected.append((doc if known else None, len(text), round(alike(text, edited), 9), round(alike(text, following), 9)))
    found = fingerprint_versions(docs).collect()
    got = [(r.doc_id, r.n_chars, round(r.near_edited, 9), round(r.near_next, 9)) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    prints = {}
    for r in found:
        prints.setdefault(r.doc_id, set()).add(r.fingerprint)
    assert prints[9] == prints[108] == prints[111]
    assert fingerprint_versions(no_docs).count() == 0
