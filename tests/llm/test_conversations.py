"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import collections
import hashlib
import itertools
import random
import re

import pytest

from promolens.llm import conversations as c

COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def brute(marks):
    """The cheapest edits by relaxing every node of the lattice until nothing changes."""
    best = {(0, 0): (0, "")}
    while True:
        new = dict(best)
        for (i, state), (cost, audit) in best.items():
            roles = {0: "su", 1: "u", 2: "a", 3: "u"}[state]
            ways = [((i, {"u": 2, "a": 3}[r]), "I", 0) for r in roles if r != "s"]
            if i < len(marks):
                ways.append(((i + 1, state), "D", 0))
                if marks[i] not in "-=":
                    late = 5 * marks[i].isupper()
                    ways += [((i + 1, {"s": 1, "u": 2, "a": 3}[r]), "K" if marks[i].lower() == r else "R", late)
                             for r in roles if r != "s" or marks[i].lower() == "s"]
            for node, edit, more in ways:
                way = (cost + COST[edit] + more, audit + edit)
                if node not in new or way < new[node]:
                    new[node] = way
        if new == best:
            return min(best[len(marks), s] for s in (0, 3) if (len(marks), s) in best)
        best = new


def test_search_from_both_ends_finds_the_least_of_the_cheapest_edits():
    for n in range(5):
        for marks in itertools.product("suaxUA-", repeat=n):
            assert c.cheapest_edits("".join(marks)) == brute(marks), marks
    rng = random.Random(1)
    for _ in range(300):
        marks = "".join(rng.choices("suaxSUAX-=", [1, 9, 9, 1, 1, 2, 2, 1, 1, 1], k=rng.randint(5, 30)))
        assert c.cheapest_edits(marks) == brute(marks), marks
        cuts = sorted(rng.choices(range(len(marks)), k=3))
        parts = [marks[i:j] for i, j in zip([0, *cuts], [*cuts, len(marks)])]
        ways = [{(a, b): w for a in range(4) for b in range(4) if (w := c.cheapest_edits(p, a, (b,)))} for p in parts]
        assert c.route(ways)[:2] == brute(marks)


def expected_report(rows):
    out = {}
    for conv, turns in itertools.groupby(sorted(rows, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")), lambda r: r[0]):
        turns = [(t, role or "", text or "") for _, t, role, text in turns]
        seen, marks = set(), ""
        for _, role, text in turns:
            written = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
            initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
            if not written:
                marks += "-"
            elif (role, text) in seen:
                marks += "="
            else:
                marks += initial if written[-1] in ".!?" else initial.upper()
            seen.add((role, text))
        cost, audit = brute(marks)
        left, lines, state = iter(turns), [], "a"
        for edit in audit:
            _, role, text = (0, "", "") if edit == "I" else next(left)
            if edit != "D":
                role = role if edit == "K" else "assistant" if state == "u" else "user"
                lines.append(f"{role}:{text}")
                state = role[0]
        numbers = [t for t, *_ in turns if t is not None]
        out[conv] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, marks.count("-"), marks.count("="),
                     sum(m.isupper() for m in marks), sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
                     cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.mark.parametrize("part_turns", [c.PART_TURNS, 4])  # with 4, most conversations span several parts
def test_reports_and_repaired_turns(spark, part_turns):
    rng = random.Random(2)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 9) if conv != 7 else 90):
            text = rng.choice(["Yes.", "No!", "Why?\n", "cut off", "", " \t", "Ünicode 日本.", None, "long " * 5000 + "."])
            rows.append((conv, rng.choice([turn, turn, turn + 1, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), text, 1))
    rows += rows[:20] + [(None, 0, "user", "Hi.", 2), (None, 1, "assistant", "Hello.", 2)]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part int").repartition(5)
    expected = expected_report([r[:4] for r in rows])
    found = {r[0]: tuple(r[1:]) for r in c.audit_conversations(chats, part_turns).collect()}
    assert found == expected
    lines = collections.defaultdict(list)
    for r in c.repaired_turns(chats, part_turns).orderBy("part", "place").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert all(hashlib.sha256("\n".join(lines[k]).encode()).hexdigest() == v[-1] for k, v in expected.items())


def test_text_ids_and_empty_tables(spark):
    chats = spark.createDataFrame([("a", 0, "user", "Hi."), ("a", 1, "assistant", "Hello."), ("b", 3, "assistant", "Lost.")],
                                  "conv_id string, turn long, role string, text string")
    assert {r.conv_id: (r.cost, r.audit) for r in c.audit_conversations(chats).collect()} == {"a": (0, "KK"), "b": (2, "D")}
    assert c.audit_conversations(chats.limit(0)).count() == 0
