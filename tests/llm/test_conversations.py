import hashlib
import heapq
import random
import re

from starmart.llm.conversations import CUT, DELETED, cheapest_edits, repair_report

SCHEMA = "conv_id int, turn int, role string, text string, position string, edit int"


def best_by_search(turns):
    """(cost, edits, repaired turns) by trying repairs in order of cost, then letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, used, roles, kept = heapq.heappop(heap)
        if used == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, kept
        state = (used, roles[-1:])
        if state in done:
            continue
        done.add(state)
        go = lambda letter, price, step, more: heapq.heappush(
            heap, (cost + price, audit + letter, used + step, roles + "".join(r[:1] for r, _ in more), kept + more))
        fits = lambda role: re.fullmatch("s?(ua)*u?", roles + (role[:1] or "?"))
        for role in filter(fits, ("user", "assistant")):
            go("I", 5, 0, ((role, ""),))
        if used < len(turns):
            role, text, fault = turns[used]
            go("D", 2, 1, ())
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if fits(role):
                    go("K", extra, 1, ((role, text),))
                for new in filter(fits, ("user", "assistant")):
                    go("R", 1 + extra, 1, ((new, text),))


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for _, t, r, x, *_ in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        turns.append((role, text, fault))
        seen.add((role, text))
    known = [t for t, *_ in rows if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    count = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit, kept = best_by_search(turns)
    return gaps, *count, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest()


def made_up_turns():
    """Chat turns made up for this test, damaged in every way that the repair knows."""
    rng, rows = random.Random(3), []
    texts = ["Yes.", "No!", "Why? ", "it stops", "", " \n", None, "Fin.\r\n", "é…", "Ok.\x0b", " "]
    for conversation in range(150):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = rng.choice(texts) if rng.random() < 0.5 else f"Turn {turn} of {rng.random()}."
            rows += [(conversation, rng.choice([turn, turn, turn + 3, None]), role, text, "p", 1)] * rng.choice([1, 1, 1, 2])
    return rows + [(None, 0, "user", "Hello.", None, None), (None, 1, "assistant", "Hello!", None, None), (500, None, None, None, None, None)]


def test_repairs_match_a_plain_search(spark):
    rows = made_up_turns()
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert found == {c: expected([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_conversation_of_one_speaker():
    edits = list(cheapest_edits(bytes([2]) * 100_000))
    assert sum(cost for _, cost, _ in edits) == 50_000 and "".join(e[0] for e in edits[:4]) == "KRKR"
    assert [e[0] for e in cheapest_edits(bytes([2 + DELETED, 2 + CUT]))] == ["D", "D"]
