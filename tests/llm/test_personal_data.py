"""The identifiers in these tests are made up."""

import re

from starmart.llm.personal_data import accepted_instances, personal_data, redacted

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "card":
        total = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    return [(k, m.start(), m.end()) for k, f in FORMS.items() for m in re.finditer(f, text or "") if holds(k, m[0])]


def test_known_kinds_equal_their_plain_patterns(spark, docs, no_docs, rows):
    texts = [
        "a@b.com_c@d.org x@y 😀 é.q@w.e-r.t.", "1.2.3.4.5.6.7.8 0001.2.3.4 1.2.3.256", "4111-1111 1111-1111 2 4111111111111111",
        "+1 (2) 3.4-5678 +12 +123456789012345678 +49 89 1234567", "1." * 4000 + "1", "9" * 30000, "a" * 30000 + "@", "a@b" + ".c" * 6000,
    ]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: [tuple(s) for s in r.known] for r in found} == {i: expected(t) for i, t in enumerate(texts)}
    found = [(r.doc_id, [tuple(s) for s in r.known]) for r in personal_data(docs).collect()]
    assert sorted(found, key=repr) == sorted(((r[0], expected(r[1])) for r in rows), key=repr)
    assert personal_data(no_docs).count() == 0


def test_long_texts_are_searched_in_pieces(spark):
    parts = ["call +1 (555) 010-0199 or", "a.b@mail.example.org,", "4111 1111 1111 1111\n", "10.0.0.25 😀 x", "+1 555\t0100199", "12  34  56"]
    texts = [" ".join(parts[(i * i + j) % 6] for i in range(3000)) for j in range(3)] + [" ".join(f"ab{i}c@d.org" for i in range(9000))]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: [tuple(s) for s in r.known] for r in found} == {i: expected(t) for i, t in enumerate(texts)}


def test_long_texts_are_redacted_whole(spark):
    text = " ".join(f"call {i} +1 (555) 010-0199 or 😀 a{i}@mail.example.org,\nplease" for i in range(2000))
    want = re.sub(FORMS["phone"], "[phone]", re.sub(FORMS["email"], "[email]", text))
    assert redacted(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().text == want


def test_contexts_of_known_kinds_reveal_other_identifiers(spark):
    texts = [f"please call +1 (555) 010-01{i:02} now" for i in range(20)]
    texts += ["please call AB12345678 now", "later AB12345678 again", "version 20240101x of it", "call me"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data(table).collect()}
    assert [found[i] for i in range(20, 24)] == [[("id", 12, 22)], [("id", 6, 16)], [], []]
    hidden = {r.doc_id: r.text for r in redacted(table).collect()}
    assert hidden[0] == "please call [phone] now" and hidden[21] == "later [id] again" and hidden[23] == "call me"


def test_contexts_spread_until_nothing_new_is_accepted(spark):
    # Each pattern shares its instances with the next one, which has just enough of them to be trusted in its turn.
    sizes = [311, 131, 54, 21, 7, 1]
    instances = [[f"{step}-{n}" for n in range(size)] for step, size in enumerate(sizes)]
    rows = [(f"p{step}", x, step == 0 and x in instances[0]) for step in range(5) for x in instances[step] + instances[step + 1]]
    rows += [("rare", "5-0", False), ("rare", "unsure", False)]
    words = spark.createDataFrame(rows, "pattern string, instance string, known boolean")
    found = {r.instance for r in accepted_instances(words).collect()}
    assert found == {x for step in instances[1:] for x in step}
