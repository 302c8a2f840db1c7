from starmart.llm.repeats import WINDOW, remove_repeats


def brute_force(rows):
    """Every window of every row, and the smallest id it starts in."""
    texts = [(r[0], (r[1] or "").encode().split()) for r in rows]
    first = {}
    for doc, words in texts:
        for i in range(len(words) - WINDOW + 1 if doc is not None else 0):
            window = tuple(words[i : i + WINDOW])
            first[window] = min(doc, first.get(window, doc))
    for doc, words in texts:
        cut = set()
        for i in range(len(words) - WINDOW + 1 if doc is not None else 0):
            if first[tuple(words[i : i + WINDOW])] < doc:
                cut.update(range(i, i + WINDOW))
        yield doc, len(words), len(cut), b" ".join(w for i, w in enumerate(words) if i not in cut).decode()


def test_equal_to_comparing_all_windows(docs, rows):
    found = [tuple(r) for r in remove_repeats(docs).collect()]
    assert sorted(found, key=repr) == sorted(brute_force(rows), key=repr)
    assert sum(r[2] for r in found) > 200


def test_no_documents(no_docs):
    assert remove_repeats(no_docs).count() == 0
