"""Repair of chat logs whose turns were lost, emptied, repeated, cut off or mislabelled.

A well-formed conversation has an optional system turn and then user and assistant turns
that alternate and end with the assistant. Each conversation gets the cheapest edits that
make it so: keep a turn (free), change its role to user or assistant (1), delete it (2),
or insert an empty user or assistant turn (5). Blank turns and repeats must be deleted;
a turn that stops without closing punctuation costs 5 more unless it is deleted.

The edits are a shortest path through a lattice of turns read and roles expected next,
found by Dijkstra's search from both ends. It goes on until no equally cheap path can be
missing, and of those the one whose edit initials (D, I, K, R) sort first is taken.

Turns are sorted once and cut into parts of bounded size, so a conversation of any length
spreads over many tasks. Most are whole within a part. For the others each part is solved
between all pairs of states, and only costs and edit letters come together to choose the
way through; per conversation that is about as much as the audit it returns.

Defined results: turns are ordered by number, nulls first, then by role and text. Null
roles and texts count as empty; a null conv_id is a conversation of its own. An empty
table gives an empty result, and extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import same, stored

PART_TURNS, PART_CHARS = 512, 1 << 23
WHITE = " \t\n\x0b\x0c\r"

# The role initial that may come next in each state, and the state it leads to:
# nothing yet, after the system turn, after a user turn, after an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FINAL = (0, 3)
ORDERLY = {"su", "ua", "au"}
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

Edits = tuple[int, str]


def _steps(mark: str | None, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) for the turn ``mark`` describes, or for an insertion where it is None."""
    if mark is None:
        yield from (("I", INSERT, to) for role, to in NEXT[state].items() if role != "s")
        return
    yield "D", DELETE, state
    if mark in "-=":
        return
    extra = CUT_OFF if mark.isupper() else 0
    for role, to in NEXT[state].items():
        if role == mark.lower():
            yield "K", KEEP + extra, to
        elif role != "s":
            yield "R", REROLE + extra, to


_MARKS = ["s", "u", "a", "x", "S", "U", "A", "X", "-", "=", None]
_AHEAD = {(m, s): list(_steps(m, s)) for m in _MARKS for s in range(4)}
_BACK = {(m, s): [(e, c, p) for p in range(4) for e, c, to in _AHEAD[m, p] if to == s] for m in _MARKS for s in range(4)}


@lru_cache(maxsize=1 << 15)
def cheapest_edits(marks: str, start: int = 0, ends: tuple[int, ...] = FINAL) -> Edits | None:
    """Cost and initials of the best edits from one state to any of ``ends``, or None if there is no way.

    One mark per turn: its role initial (x: any other role), upper case if cut off; - blank; = repeated.
    """
    n = len(marks)
    # From either end: cost and initials per node (turns behind, state), and a heap ordered by
    # cost, then turns covered, so that all equally cheap ways into a node are known when it is taken.
    known = ({(0, start): (0, "")}, {(n, e): (0, "") for e in ends})
    heaps = ([(0, 0, start)], [(0, 0, e) for e in ends])
    done: tuple[set, set] = (set(), set())
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0] < heaps[0][0])
        cost, covered, state = heapq.heappop(heaps[side])
        at = n - covered if side else covered
        if (at, state) in done[side]:
            continue
        done[side].add((at, state))
        initials = known[side][at, state][1]
        steps = [(0, s) for s in (_BACK if side else _AHEAD)[None, state]]
        if covered < n:
            steps += [(1, s) for s in (_BACK if side else _AHEAD)[marks[at - 1 if side else at], state]]
        for moved, (edit, price, to) in steps:
            node = (at - moved if side else at + moved, to)
            way = (cost + price, edit + initials if side else initials + edit)
            old = known[side].get(node)
            if old is None or way < old:
                known[side][node] = way
                if old is None or way[0] < old[0]:
                    heapq.heappush(heaps[side], (way[0], covered + moved, to))
                if node in known[1 - side]:
                    best = min(best, way[0] + known[1 - side][node][0])
        if (at, state) in known[1 - side]:
            best = min(best, cost + known[1 - side][at, state][0])
    ways = [(f[0] + known[1][node][0], f[1] + known[1][node][1]) for node, f in known[0].items() if node in known[1]]
    return min(ways, default=None)


def route(parts: list[dict[tuple[int, int], Edits]]) -> tuple[int, str, list[int]]:
    """Best edits through consecutive parts, each given between all pairs of states, and the state after each part."""
    ways = [{(a, b): (*edits, str(b)) for (a, b), edits in p.items()} for p in parts]
    while len(ways) > 1:
        joined = []
        for left, right in zip(ways[::2], ways[1::2]):
            both: dict = {}
            for (a, b), x in left.items():
                for (c, d), y in right.items():
                    if b == c:
                        way = (x[0] + y[0], x[1] + y[1], x[2] + y[2])
                        both[a, d] = min(both.get((a, d), way), way)
            joined.append(both)
        ways = joined + ways[2 * len(joined):]
    cost, initials, states = min(ways[0][0, e] for e in FINAL if (0, e) in ways[0])
    return cost, initials, [int(s) for s in states]


def apply_edits(edits: str, state: int, roles: list[str], texts: list[str]) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns that the edits leave, starting in ``state``."""
    turns = iter(zip(roles, texts))
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == 2 else "user"
        state = NEXT[state][role[0]]
        yield role, text


def _summary(initials: str, marks: str, turns: list[tuple], cost: int) -> dict:
    """Counts of a conversation; ``turns`` holds (first, last, distinct) turn numbers of its parts in order."""
    turns = [t for t in turns if t[2]]
    distinct = sum(t[2] for t in turns) - sum(a[1] == b[0] for a, b in zip(turns, turns[1:]))
    return {"gaps": turns[-1][1] - turns[0][0] + 1 - distinct if turns else 0,
            "blank": marks.count("-"), "duplicate": marks.count("="), "truncated": sum(map(str.isupper, marks)),
            "illegal": sum(a + b not in ORDERLY for a, b in zip(initials, initials[1:])), "cost": cost}


COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"


def _parts(conversations: DataFrame, part_turns: int) -> DataFrame:
    """Turns in order, as rows of up to ``part_turns``; ``whole`` where a row is sure to hold a full conversation."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    written = F.rtrim(F.col("text"), F.lit(WHITE))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    order = ["conv_id", "turn", "role", "begins", "digest", "copy"]
    turns = (conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
             .select("*", F.substring("text", 1, 64).alias("begins"), F.unhex(F.md5("text")).alias("digest"),
                     F.monotonically_increasing_id().alias("copy"), initial.alias("initial"),
                     F.when(written == "", "-").when(F.right(written, F.lit(1)).isin(".", "!", "?"), initial)
                     .otherwise(F.upper(initial)).alias("mark"))
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .select(F.spark_partition_id().alias("task"), "conv_id", "turn", "role", "text", "digest", "initial", "mark"))
    schema = (f"conv_id {kind}, part long, whole boolean, roles array<string>, texts array<string>, initials string, marks string, "
              "first long, last long, n_turns long, fresh array<struct<place:int,role:string,digest:binary>>")

    def cut(batches):
        ready, size, number, task = [], 0, 0, 0
        held: list[tuple] = []
        chars, open_start = 0, True  # the first conversation of a task may have begun in the one before

        def part(whole):
            seen, marks, fresh = set(), [], []
            for place, (_, _, role, _, digest, _, mark) in enumerate(held):
                if mark != "-":
                    if (role, digest) in seen:
                        mark = "="
                    else:
                        seen.add((role, digest))
                        if not whole:
                            fresh.append({"place": place, "role": role, "digest": digest})
                marks.append(mark)
            numbers = [h[1] for h in held if h[1] is not None]
            return {"conv_id": held[0][0], "part": (task << 33) + number, "whole": whole, "roles": [h[2] for h in held],
                    "texts": [h[3] for h in held], "initials": "".join(h[5] for h in held), "marks": "".join(marks),
                    "first": min(numbers, default=None), "last": max(numbers, default=None), "n_turns": len(set(numbers)), "fresh": fresh}

        for batch in batches:
            arrow = arrow_schema(batch.schema.field("conv_id").type)
            columns = [c.to_pylist() for c in batch.columns]
            task = columns[0][0] if columns[0] else task
            for turn in zip(*columns[1:]):
                ends = bool(held) and held[0][0] != turn[0]
                if ends or len(held) >= part_turns or chars >= PART_CHARS:
                    ready.append(part(ends and not open_start))
                    number, size, open_start, held, chars = number + 1, size + chars, not ends, [], 0
                    if size >= PART_CHARS or len(ready) >= 5000:
                        yield pa.RecordBatch.from_pylist(ready, arrow)
                        ready, size = [], 0
                held.append(turn)
                chars += len(turn[3])
        if held:
            ready.append(part(False))
        if ready:
            yield pa.RecordBatch.from_pylist(ready, arrow)

    return turns.mapInArrow(cut, schema)


def arrow_schema(key: pa.DataType) -> pa.Schema:
    text, fresh = pa.list_(pa.string()), pa.struct([("place", pa.int32()), ("role", pa.string()), ("digest", pa.binary())])
    return pa.schema([("conv_id", key), ("part", pa.int64()), ("whole", pa.bool_()), ("roles", text), ("texts", text),
                      ("initials", pa.string()), ("marks", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                      ("n_turns", pa.int64()), ("fresh", pa.list_(fresh))])


def _solve_whole(parts: DataFrame) -> DataFrame:
    """Edits of conversations that lie within one part."""
    def solve(batches):
        for batch in batches:
            rows = []
            for initials, marks, first, last, n in zip(*(batch.column(c).to_pylist() for c in ("initials", "marks", "first", "last", "n_turns"))):
                cost, audit = cheapest_edits(marks)
                rows.append({"state": 0, "audit": audit, **_summary(initials, marks, [(first, last, n)], cost)})
            solved = pa.RecordBatch.from_pylist(rows, pa.schema([("state", pa.int32()), ("audit", pa.string())] + [(c.split()[0], pa.int64()) for c in COUNTS.split(", ")]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *solved.columns], names=kept + solved.schema.names)

    kept = ["conv_id", "part", "roles", "texts"]
    columns = parts.select(*kept, "initials", "marks", "first", "last", "n_turns")
    return columns.mapInArrow(solve, f"{_fields(columns, kept)}, state int, audit string, {COUNTS}")


def _fields(df: DataFrame, names: list[str]) -> str:
    return ", ".join(f"{n} {df.schema[n].dataType.simpleString()}" for n in names)


def _solve_split(parts: DataFrame) -> DataFrame:
    """Edits of conversations that may span several parts."""
    fresh = parts.select("conv_id", "part", F.inline("fresh"))
    firsts = (fresh.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"))
              .agg(F.min("part").alias("_first"), F.count("*").alias("_n")).where("_n > 1"))
    repeats = (fresh.join(firsts, same(F.col("conv_id"), F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest")))
               .where("part > _first").groupBy(F.col("part").alias("_part")).agg(F.collect_list("place").alias("repeats")))
    slim = (parts.drop("roles", "texts", "fresh", "whole").join(repeats, F.col("part") == F.col("_part"), "left").drop("_part"))

    def between_states(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                marks = list(row["marks"])
                for place in row.pop("repeats") or []:
                    marks[place] = "="
                row["marks"] = "".join(marks)
                row["ways"] = [{"start": a, "end": b, "cost": way[0], "audit": way[1]} for a in range(4) for b in range(4)
                               if (way := cheapest_edits(row["marks"], a, (b,)))]
            way = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
            yield pa.RecordBatch.from_pylist(rows, pa.schema([f for f in batch.schema if f.name != "repeats"] + [pa.field("ways", pa.list_(way))]))

    slim = slim.select("conv_id", "part", "initials", "marks", "first", "last", "n_turns", "repeats")
    solved = slim.mapInArrow(between_states, f"{_fields(slim, slim.columns[:-1])}, ways array<struct<start:int,end:int,cost:bigint,audit:string>>")

    def choose(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        ways = [{(w["start"], w["end"]): (w["cost"], w["audit"]) for w in r["ways"]} for r in rows]
        cost, _, states = route(ways)
        counts = _summary("".join(r["initials"] for r in rows), "".join(r["marks"] for r in rows),
                          [(r["first"], r["last"], r["n_turns"]) for r in rows], cost)
        before = [0, *states]
        out = [{"_part": r["part"], "state": a, "audit": w[a, b][1], **(dict.fromkeys(counts, 0) if i else counts)}
               for i, (r, w, a, b) in enumerate(zip(rows, ways, before, states))]
        return pa.Table.from_pylist(out, pa.schema([("_part", pa.int64()), ("state", pa.int32()), ("audit", pa.string())] + [(c, pa.int64()) for c in counts]))

    chosen = solved.groupBy("conv_id").applyInArrow(choose, f"_part long, state int, audit string, {COUNTS}")
    return parts.select("conv_id", "part", "roles", "texts").join(chosen, F.col("part") == F.col("_part")).drop("_part")


def repair_conversations(conversations: DataFrame, part_turns: int = PART_TURNS) -> tuple[DataFrame, DataFrame]:
    """Repaired parts of conversations: those that are whole, and those that may continue in another part.

    Columns: conv_id, part (ascending within a conversation), the original ``roles`` and ``texts``, the ``audit`` of
    their edits and the ``state`` they begin in; counts of faults and the cost stand on a conversation's first part.
    """
    parts = stored(_parts(conversations, part_turns), "conversation_parts")
    return _solve_whole(parts.where("whole")), stored(_solve_split(parts.where("not whole")), "split_conversations")


def repaired_turns(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The repaired conversations as (conv_id, part, place, role, text), ordered by part and place."""
    whole, split = repair_conversations(conversations, part_turns)
    both = whole.unionByName(split).select("conv_id", "part", "roles", "texts", "audit", "state")

    def edit(batches):
        for batch in batches:
            out = [(r["conv_id"], r["part"], place, role, text) for r in batch.to_pylist()
                   for place, (role, text) in enumerate(apply_edits(r["audit"], r["state"], r["roles"], r["texts"]))]
            fields = [("conv_id", batch.schema.field("conv_id").type), ("part", pa.int64()), ("place", pa.int32()), ("role", pa.string()), ("text", pa.string())]
            yield pa.RecordBatch.from_pylist([dict(zip([n for n, _ in fields], row)) for row in out], pa.schema(fields))

    return both.mapInArrow(edit, f"{_fields(both, ['conv_id', 'part'])}, place int, role string, text string")


def audit_conversations(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Per conversation: counts of its faults, cost and initials of its edits, and a digest of the repaired turns.

    ``gaps`` are turn numbers missing between the first and the last, ``illegal`` neighbouring roles out of order.
    The digest covers ``role:text`` of all repaired turns, joined by line breaks; texts stream through it in order.
    """
    whole, split = repair_conversations(conversations, part_turns)

    def digest(batches):
        current, sha, audit, counts, begun = None, None, [], None, False
        names = [c.split()[0] for c in COUNTS.split(", ")]

        def finished():
            return {"conv_id": current, **counts, "audit": "".join(audit), "repaired_sha256": sha.hexdigest()}

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if sha is None or row["conv_id"] != current:
                    if sha is not None:
                        out.append(finished())
                    current, sha, audit, begun = row["conv_id"], hashlib.sha256(), [], False
                    counts = {n: row[n] for n in names}
                audit.append(row["audit"])
                for role, text in apply_edits(row["audit"], row["state"], row["roles"], row["texts"]):
                    sha.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
                    begun = True
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), *((n, pa.int64()) for n in names), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            yield pa.RecordBatch.from_pylist(out, schema)
        if sha is not None:
            yield pa.RecordBatch.from_pylist([finished()], schema)

    schema = f"{_fields(whole, ['conv_id'])}, {COUNTS}, audit string, repaired_sha256 string"
    in_order = split.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return whole.mapInArrow(digest, schema).unionByName(in_order.mapInArrow(digest, schema))
