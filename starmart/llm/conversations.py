"""Repair of conversations at the lowest cost, as a shortest path.

A conversation must read: perhaps one system turn, then user and assistant in turn, ending with the assistant;
or hold nothing. Turns can be kept, given another role or deleted, and empty turns can be inserted. The states
before each turn form a lattice whose arcs are these edits. An auction finds the shortest paths: each node has
a price, never above the cost of the way that is left. The path's last node raises its price to what its best
arc asks and leaves the path (contraction), or, if it already asks that, passes the path on along this arc
(extension). Nodes are settled from the last turn to the first, so a path ends at the first settled node.
The prices are then exact, and arcs whose cost is the difference in price are tight: each tight path is
a cheapest repair, and following the least edit letter at each node gives the first of them.

A turn is one byte for the search. Texts stay in rows that Spark sorts, so a long conversation needs little memory.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VISIBLE = r"[^\x20\x09-\x0D]"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # what each edit costs, and a truncated turn that stays
DELETED, CUT = 4, 8  # bits of a turn's code, beside its role
ROWS = 10_000


def judged_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name their first fault: blank, duplicate or truncated.

    Turns are in order of `turn` (null first), then role and text; null roles and texts count as one space.
    """
    space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), space("role"), space("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("position", F.row_number().over(order).cast("long")).withColumn("before", F.lag("role").over(order))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")) > 1
    end = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    fault = F.when(~F.col("text").rlike(VISIBLE), "blank").when(earlier, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    pair = F.concat(F.left("before", F.lit(1)), F.left("role", F.lit(1)))
    return rows.select("conv_id", "turn", "position", "role", "text", fault.alias("fault"), (~pair.isin("su", "ua", "au")).alias("illegal"))


def after_role(state: int, role: int) -> int | None:
    """The state after a turn of this role, or None where it may not stand."""
    allowed = {SYSTEM: state == NOTHING, USER: state != USER, ASSISTANT: state == USER}
    return role if allowed.get(role) else None


def edits_from(state: int, code: int | None) -> list[tuple[str, int, int, int]]:
    """The arcs of a node by letter: (letter, cost, turns used, next state); no code after the last turn."""
    spoken = ASSISTANT if state == USER else USER
    arcs = [("I", INSERT, 0, spoken)]
    if code is not None:
        arcs.insert(0, ("D", DELETE, 1, state))
        extra = TRUNCATED if code & CUT else 0
        if not code & DELETED:
            kept = after_role(state, code & 3)
            arcs += [("K", KEEP + extra, 1, kept)] if kept else []
            arcs += [("R", REROLE + extra, 1, spoken)]
    return arcs


ARCS = [[edits_from(state, code) for state in range(4)] for code in range(16)]
LAST_ARCS = [edits_from(state, None) for state in range(4)]


def settle(codes: bytes) -> array:
    """The price of every node (4 * turns used + state): the cost of the cheapest repair of what is left."""
    last = len(codes)
    prices = array("q", bytes(32 * (last + 1)))
    for used in range(last, -1, -1):
        base = 4 * used
        by_state = ARCS[codes[used]] if used < last else LAST_ARCS
        settled = [used == last and state in (NOTHING, ASSISTANT) for state in range(4)]
        if used < last:  # no arc costs less than nothing, so these prices are not too high
            prices[base : base + 4] = array("q", [min(prices[base + 4 : base + 8])] * 4)
        for origin in range(4):
            path = [origin]
            while path:
                state = path[-1]
                if settled[state]:
                    path.pop()
                    continue
                asked, step, following = min((cost + prices[base + 4 * step + after], step, after) for _, cost, step, after in by_state[state])
                if prices[base + state] < asked:
                    prices[base + state] = asked
                    if len(path) > 1:
                        path.pop()
                elif step or settled[following]:
                    settled[state] = True
                else:
                    path.append(following)
    return prices


def cheapest_edits(codes: bytes) -> Iterator[tuple[str, int, int]]:
    """The cheapest repair, first by letters among equals: (letter, cost, state after it)."""
    prices, used, state = settle(codes), 0, NOTHING
    while used < len(codes) or state not in (NOTHING, ASSISTANT):
        arcs = ARCS[codes[used]][state] if used < len(codes) else LAST_ARCS[state]
        price = prices[4 * used + state]
        letter, cost, step, state = next(a for a in arcs if a[1] + prices[4 * (used + a[2]) + a[3]] == price)
        used += step
        yield letter, cost, state


def by_conversation(batches: Iterator[pa.RecordBatch], start, add) -> Iterator[tuple[int | None, object]]:
    """Fold sorted rows into one value for each conversation, whatever batches they come in."""
    current, held = None, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if held is None or row[0] != current:
                if held is not None:
                    yield current, held
                current, held = row[0], start()
            add(held, row)
    if held is not None:
        yield current, held


def find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("conv_id", "step", "position", "edit", "cost", "new_role")
    types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string())
    schema = pa.schema(list(zip(names, types, strict=True)))
    out = []
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], schema=schema)
    for conversation, codes in by_conversation(batches, bytearray, lambda held, row: held.append(row[2])):
        used = 0
        for step, (letter, cost, state) in enumerate(cheapest_edits(bytes(codes))):
            used += letter != "I"
            role = {USER: "user", ASSISTANT: "assistant"}.get(state) if letter in "RI" else None
            out.append((conversation, step, None if letter == "I" else used, letter, cost, role))
            if len(out) == ROWS:
                yield pack()
                out = []
    if out:
        yield pack()


def repair_turns(judged: DataFrame) -> DataFrame:
    """The cheapest repair of judged turns: (conv_id, step, edit, cost, role, text), deleted turns included."""
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    fault = F.when(F.col("fault") == "truncated", CUT).when(F.col("fault").isNotNull(), DELETED).otherwise(0)
    codes = judged.select("conv_id", "position", (role + fault).cast("int").alias("code"))
    edits = codes.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        find_edits, "conv_id long, step long, position long, edit string, cost long, new_role string"
    )
    texts = judged.select(F.col("conv_id").alias("__conv"), F.col("position").alias("__position"), "role", "text")
    same = F.col("conv_id").eqNullSafe(F.col("__conv")) & (F.col("position") == F.col("__position"))
    return edits.join(texts, same, "left").select(
        "conv_id", "step", "edit", "cost", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    def add(held: dict, row: tuple) -> None:
        _, _, edit, cost, role, text = row
        held["audit"] += edit.encode()
        held["cost"] += cost
        if edit != "D":
            held["hash"].update(f"{held['join']}{role}:{text}".encode())
            held["join"] = "\n"

    start = lambda: {"audit": bytearray(), "cost": 0, "hash": sha256(), "join": ""}
    for conversation, held in by_conversation(batches, start, add):
        yield pa.RecordBatch.from_arrays(
            [pa.array([conversation], pa.int64()), pa.array([held["cost"]], pa.int64()), pa.array([held["audit"].decode()]),
             pa.array([held["hash"].hexdigest()])],
            names=["conv_id", "cost", "audit", "repaired_sha256"],
        )


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    Takes `conv_id`, `turn` (integers), `role` and `text`; other columns are ignored. Returns one row for each
    conv_id (null is one too): `gaps` in the turn numbers, how many turns are blank, duplicate and truncated, how many
    neighbours have `illegal` roles, the repair's cost, its edits as letters (`audit`: Keep, Rerole, Delete,
    Insert) and the SHA-256 of the repaired turns.
    """
    judged = judged_turns(turns)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0))
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    faults = judged.groupBy("conv_id").agg(
        gaps.alias("gaps"), count("blank"), count("duplicate"), count("truncated"), F.count_if("illegal").alias("illegal")
    )
    repaired = repair_turns(judged).repartition("conv_id").sortWithinPartitions("conv_id", "step")
    schema = "conv_id long, cost long, audit string, repaired_sha256 string"
    repairs = repaired.mapInArrow(digests, schema).withColumnRenamed("conv_id", "__conv")
    return faults.join(repairs, F.col("conv_id").eqNullSafe(F.col("__conv"))).drop("__conv")
