import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.words import find_words, run_hashes, within_text


@settings(max_examples=60, deadline=None)
@given(st.lists(st.none() | st.text("ab é\t\n ", max_size=40), max_size=6))
def test_words_and_hashes_follow_the_bytes(texts):
    words = find_words(pa.array(texts, pa.string()))
    expected = [(t or "").encode().split() for t in texts]
    found = [words.data[a:b].tobytes() for a, b in zip(words.starts, words.ends, strict=True)]
    assert found == [w for own in expected for w in own]
    assert words.counts.tolist() == [len(x) for x in expected]
    assert len(set(words.hashes().tolist())) == len(set(found))
    runs = [own[i : i + 3] for own in expected for i in range(len(own) - 2)]
    inside = within_text(words, 3)
    assert inside.sum() == len(runs)
    assert len(set(run_hashes(words.hashes(), 3)[inside].tolist())) == len({tuple(r) for r in runs})
