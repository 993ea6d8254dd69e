"""Repaired conversations against a search of all edits. The turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from areatally.llm import conversation_repair as repair

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}


def plain_repair(rows: list[tuple]) -> tuple:
    """The cheapest edits, least by letter, as the best way to each state after each turn."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    best = {"": (0, "", ())}
    for row, fault in [*zip(rows, faults), (None, None)]:
        for _ in range(3):
            for state, (cost, audit, made) in list(best.items()):
                due = "a" if state == "u" else "u"
                way = cost + 5, audit + "I", (*made, f"{ROLES[due]}:")
                best[due] = min(way, best.get(due, way))
        if row is None:
            break
        after = {}
        for state, (cost, audit, made) in best.items():
            ways = [(state, (cost + 2, audit + "D", made))]
            if fault in ("", "truncated"):
                cost, due = cost + 5 * (fault != ""), "a" if state == "u" else "u"
                ways.append((due, (cost + 1, audit + "R", (*made, f"{ROLES[due]}:{row[2]}"))))
                if row[1][:1] in NEXT[state]:
                    ways.append((row[1][:1], (cost, audit + "K", (*made, f"{row[1]}:{row[2]}"))))
            for new, way in ways:
                after[new] = min(way, after.get(new, way))
        best = after
    cost, audit, made = min(best[s] for s in ("", "a") if s in best)
    turns = {t for t, _, _ in rows if t is not None}
    starts = [role[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:])),
            cost, audit, hashlib.sha256("\n".join(made).encode()).hexdigest())


@pytest.mark.parametrize("part_turns", [3, 7, 4096])
def test_equal_to_a_plain_search_however_it_is_cut(spark, monkeypatch, part_turns):
    monkeypatch.setattr(repair, "PART_TURNS", part_turns)
    rng, rows = random.Random(part_turns), []
    for conversation in range(40):
        roles = rng.choice([["user"], ["user", "assistant"], ["user", "assistant", "system", "tool", ""]])
        for i in range(rng.choice([1, 4, 9, 60])):
            text = rng.choice([f"w{rng.randrange(999)}.", f"w{rng.randrange(999)}", "same.", " \n", f"x{i}!"])
            rows.append((conversation, rng.choice([None, i, i // 2]), rng.choice(roles), text))
    found = repair.summarise(repair.repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    assert len(found) == 40
    for r in found:
        own = sorted((x[1:] for x in rows if x[0] == r.conv_id), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
        assert tuple(r)[1:] == plain_repair(own)


def test_long_stretches_of_one_role_need_one_fix_up():
    """The costs before such a stretch depend on its far end, however long it is."""
    costs = repair.Costs()
    tables = [repair.speculate([("u", False)] * 5, costs) for _ in range(50)]
    behind = repair.FINAL
    for expected in repair.fix_up(tables)[::-1]:
        assert repair.relative(behind) == expected
        for _ in range(5):
            behind = repair.relative(costs.before(behind, "u", False))


def test_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string, part string, cost string"
    big = 2**60 + 1
    rows = [(big, None, None, None), (big, 3, "user", "hi."), (None, 1, "user", "x."), *[(5, 1, "user", "again.")] * 4]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], schema)
    found = {r.conv_id: r for r in repair.repair_conversations(turns).collect()}
    assert found.keys() == {big, 5}
    assert (found[big].audit, found[big].blank, found[big].cost) == ("DD", 1, 4)
    assert found[5].duplicate == 3 and found[5].audit == "DDDD" and found[5].repaired == []
    assert repair.summarise(repair.repair_conversations(turns.limit(0))).count() == 0
