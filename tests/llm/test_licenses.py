import re

from starmart.llm.licenses import document_licenses, scan_licenses

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def scanned(text):
    """Base places by trying every phrase at every word."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in found]
    labels = ",".join(sorted({label for _, label in found}))
    return len(words), len(found), min(starts, default=None), max(starts, default=None), labels


# Made-up notices: several in a text, at its very start, broken over lines, and near misses.
TEXTS = [
    "MIT License", "mit-license, the MIT\nLICENSE; apache license", "mit mit license license", "MIT Licenses", "MIT é License",
    "This is under the GNU General Public License, version 3. Or the Apache License, Version 2.0.", "public license general",
    "Licensed under CC BY-NC 4.0.", "GNU Lesser General Public License", "apaKhe license mıt license", "license mit", None, "", "...",
    "word " * 30_000 + "mit license " * 3_000, "MIT_License", "\U0001f600MIT License \U0001f600 mit license",
]


def test_places_match_brute_force(spark, docs, no_docs, rows, tmp_path):
    more = [(1000 + i, t, None, None, None, None, None, None, None) for i, t in enumerate(TEXTS)]
    folder = str(tmp_path)
    docs.union(spark.createDataFrame(more + more[:2], docs.schema)).write.parquet(f"{folder}/documents.parquet")
    found = document_licenses(spark, folder).collect()
    expected = [(r[0], *scanned(r[1])) for r in rows + more + more[:2]]
    assert sorted([tuple(r)[:6] for r in found], key=repr) == sorted(expected, key=repr)
    labels = {r.doc_id: r.labels for r in found}
    assert labels[1007] == "cc-by,cc-by-nc" and labels[1008] == "gpl,lgpl"
    assert all(0 <= r.score <= 1 and (r.score > 0) == (r.labels != "") for r in found)
    assert scan_licenses(no_docs).count() == 0
