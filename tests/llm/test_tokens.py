import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import packing
from starmart.llm.packing import pack_documents, slots, solve
from starmart.llm.token_counts import count_long, count_short, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]


def test_counts_equal_the_tokenizer(docs, no_docs, rows):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    expected = [(r[0], len((r[1] or "").encode()), len(whole.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows]
    found = [tuple(r) for r in token_counts(docs, path).collect()]
    assert sorted(found, key=repr) == sorted(((*r, r[2] > 2048) for r in expected), key=repr)
    assert token_counts(no_docs, path).count() == 0


def test_short_texts_with_odd_letters_and_special_strings():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = ["\u039f\u0394\u039f\u03a3 \u03a3\u03a3", "\u0130x e\u0301 E\u0301 \ufb01 \u1e9e", "a\u00a0b\u2003\n c", "A <|ENDOFTEXT|> b", "<|endoftext|>B", "x' S it'S",
             "ab\ua7cbcd \ua7cbx", "\ua7dcb", "a<|endoftext|>\u0338b"]
    together = [len(x.ids) for x in whole.encode_batch(texts, add_special_tokens=False)]
    assert count_short(path, texts) == together
    assert [count_long(whole, " ".join([x] * 300), 700, 32) for x in texts] == [len(whole.encode(" ".join([x] * 300), add_special_tokens=False).ids) for x in texts]
    for text in texts:
        assert count_short(path, [text]) == [len(whole.encode(text, add_special_tokens=False).ids)]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize(
    "text", ["it's \n\n don't 1234 " * 300, "a" * 5000, " " * 4000, "<|endoftext|>x " * 300, "é" * 2500 + " b" * 2500]
)
def test_spliced_chunks_equal_the_whole(file, text):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, file))
    assert count_long(tokenizer, text, 700, 32) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_wide_gaps_are_encoded_as_within_the_text(monkeypatch):
    ranks, whole = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert len(packing.encode(ranks, " " * 1_500_000 + "x")) > 1
    monkeypatch.setattr(packing, "WIDE_GAP", 50)
    text = "ab" + " " * 77 + "c " + "\n" * 99 + "<|endoftext|>" + " \t" * 60 + "'s" + "\u3000" * 51 + "  x" + " " * 64
    assert packing.encode(ranks, text) == whole.encode(text, add_special_tokens=False).ids


def test_every_item_has_one_slot_and_little_is_wasted():
    demand = np.random.default_rng(0).integers(0, 900, 64)
    plan = solve(demand)
    assert (sum(p * n for p, n in plan) == demand).all()
    assert all(p @ np.arange(1, 65) <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.03 * (demand @ np.arange(1, 65)) / 64 + 1
    assert slots(plan).keys() == set(np.flatnonzero(demand).tolist())


def test_packed_pieces_give_back_every_document(docs, no_docs, rows):
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = pack_documents(docs, ranks, length=256).collect()
    sequences, found = defaultdict(list), defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: (p.start, p.sequence_id, p.offset)):
        sequences[p.sequence_id].append((p.offset, p.length))
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        found[p.doc_id] += p.ids
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 256
    once = {r[0]: r[1] for r in rows if [x[0] for x in rows].count(r[0]) == 1}
    for doc, text in once.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[doc] == np.array(ids, "<u4").tobytes()
    assert len({p.doc_id for p in pieces}) == len({r[0] for r in rows})
    assert pack_documents(no_docs, ranks).count() == 0
