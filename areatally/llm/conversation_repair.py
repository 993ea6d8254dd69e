"""Repair the structure of conversations with the fewest changes.

A sound conversation is empty, or has an optional system turn and then user and assistant turns by
turns. Each turn can be kept (K), given the other role (R) or deleted (D), and empty turns can be
inserted (I). The cheapest edits are a shortest path through four states, a Viterbi search.

One conversation may hold a large share of all rows, so it is cut into parts that run in parallel.
The costs to go are computed from the end backwards, but a part can't know the costs behind its end.
It starts from speculative ones: one vector for each state in which the rest could go on. A fix-up
pass over the parts' small tables then turns these into the real costs, up to a constant, which changes
no decision. With them each part traces its edits forwards. Among equally cheap edits the
trace takes the first by letter, which gives the least audit of all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatally.operators.ranking import materialize

PART_TURNS = 4096
PART_CHARS = 1 << 20
PARTS_AT_ONCE = 64
RETAG, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs of the edits, and of leaving a truncated turn in
SPACE = " \t\n\v\f\r"
INF = float("inf")

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
FOLLOWS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
MADE = [2, 2, 3, 2]  # where a retagged or inserted turn leads: to the role that is due
DUE = {2: "user", 3: "assistant"}
UNFINISHED = (1, 2)
FINAL = (0, 2 * INSERT, INSERT, 0)  # costs to go at the end of a conversation
LEGAL = ("su", "ua", "au")

TURNS = "array<struct<turn:long,role:string,text:string,copies:long>>"
TURN_TYPE = pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                                ("copies", pa.int64())]))
REPAIRED_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
NUMBERS = ("part", "blank", "duplicate", "truncated", "illegal", "cost", "first_turn", "last_turn", "new_turns")


def fault_of(text: str) -> str:
    """``blank``, ``truncated`` (it ends without a full stop, question or exclamation mark) or nothing."""
    end = text.rstrip(SPACE)
    return "blank" if not end else "" if end[-1] in ".!?" else "truncated"


def faults_of(turns: Sequence[dict], repeated: Sequence[int]) -> list[str]:
    """The first fault of each turn. ``repeated`` are the places of turns that earlier parts hold too."""
    seen, out = set(), []
    for i, t in enumerate(turns):
        fault, key = fault_of(t["text"]), (t["role"], t["text"])
        out.append(fault if fault == "blank" else "duplicate" if key in seen or i in repeated else fault)
        seen.add(key)
    return out


def relative(costs: Sequence[float]) -> tuple:
    least = min(costs)
    return tuple(c - least for c in costs)


class Costs:
    """Costs to go from each state. Vectors that differ only by a constant count as one, so
    there are few, and each step is worked out once."""

    def __init__(self):
        self.known = {}

    def before(self, after: tuple, initial: str, is_truncated: bool) -> tuple:
        """The costs to go before a turn, from those after it."""
        key = after, initial, is_truncated
        if key not in self.known:
            extra = TRUNCATED * is_truncated
            costs = [min(DELETE + after[s], extra + RETAG + after[MADE[s]], extra + kept(after, s, initial))
                     for s in STATES]
            self.known[key] = with_inserts(costs)
        return self.known[key]


def kept(after: tuple, state: int, initial: str) -> float:
    return after[FOLLOWS[state][initial]] if initial in FOLLOWS[state] else INF


def with_inserts(costs: Sequence[float]) -> tuple:
    for _ in range(2):
        costs = [min(c, INSERT + costs[MADE[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def usable(turns: Sequence[dict], faults: list[str]) -> list[tuple[str, bool]]:
    """Initial and truncation of the turns that may stay. The others cost the same in every state."""
    return [(t["role"][:1], f == "truncated") for t, f in zip(turns, faults) if f in ("", "truncated")]


def speculate(steps: list[tuple[str, bool]], costs: Costs) -> np.ndarray:
    """Costs to go from each state before a part, as if each state in turn were the only way on behind it."""
    out = np.empty((4, 4))
    for end in STATES:
        ahead, total = with_inserts([0 if s == end else INF for s in STATES]), 0
        for step in reversed(steps):
            total += min(ahead)
            ahead = costs.before(relative(ahead), *step)
        out[:, end] = np.array(ahead) + total
    return out


def fix_up(tables: list[np.ndarray]) -> list[tuple]:
    """The real costs behind each part, up to a constant, from the parts' speculative ones in order."""
    behind, out = FINAL, []
    for table in reversed(tables):
        out.append(behind)
        behind = relative((table + np.array(behind)).min(axis=1).tolist())
    return out[::-1]


class Trace:
    """Follows the cheapest edits of one conversation, part by part."""

    def __init__(self):
        self.state = 0
        self.role = self.turn = None  # of the turn before
        self.digest = hashlib.sha256()
        self.is_empty = True

    def _add(self, made: list[dict], role: str, text: str) -> None:
        made.append({"role": role, "text": text})
        self.digest.update(f"{'' if self.is_empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
        self.is_empty = False

    def _insert(self, made: list[dict]) -> str:
        self.state = MADE[self.state]
        self._add(made, DUE[self.state], "")
        return "I"

    def _edit(self, turn: dict, extra: int, after: tuple, here: tuple, audit: list[str], made: list[dict]) -> str:
        """The next edit of a turn, after the inserts before it. Edits are tried in the order of their letters."""
        while True:
            if DELETE + after[self.state] == here[self.state]:
                return "D"
            if INSERT + here[MADE[self.state]] != here[self.state]:
                break
            audit.append(self._insert(made))
        initial = turn["role"][:1]
        is_kept = extra + kept(after, self.state, initial) == here[self.state]
        self.state = FOLLOWS[self.state][initial] if is_kept else MADE[self.state]
        self._add(made, turn["role"] if is_kept else DUE[self.state], turn["text"])
        return "K" if is_kept else "R"

    def edits(self, turns: Sequence[dict], faults: list[str], behind: Sequence[float], is_last: bool,
              costs: Costs) -> tuple[str, int, list[dict]]:
        """The audit, its cost and the repaired turns of the next part."""
        ahead = [relative(behind)]
        for step in reversed(usable(turns, faults)):
            ahead.append(relative(costs.before(ahead[-1], *step)))
        audit, made, left = [], [], 0
        for t, fault in zip(turns, faults):
            edit = "D"
            if fault in ("", "truncated"):
                ahead.pop()
                here = costs.before(ahead[-1], t["role"][:1], fault == "truncated")
                edit = self._edit(t, TRUNCATED * (fault == "truncated"), ahead[-1], here, audit, made)
                left += edit != "D" and fault == "truncated"
            audit.append(edit + "D" * (t["copies"] - 1))
        while is_last and self.state in UNFINISHED:
            audit.append(self._insert(made))
        audit = "".join(audit)
        cost = (DELETE * audit.count("D") + INSERT * audit.count("I") + RETAG * audit.count("R") + TRUNCATED * left)
        return audit, cost, made

    def illegal(self, turns: Sequence[dict]) -> int:
        """How many neighbours have roles that can't follow each other, the turn before included."""
        n = 0
        for t in turns:
            role = t["role"][:1]
            n += (self.role is not None and self.role + role not in LEGAL) + (t["copies"] - 1) * (role * 2 not in LEGAL)
            self.role = role
        return n

    def new_turns(self, turns: Sequence[dict]) -> int:
        """How many turn numbers the next part adds."""
        n = 0
        for t in turns:
            n += t["turn"] is not None and t["turn"] != self.turn
            self.turn = t["turn"]
        return n


    def part(self, part: int, turns: Sequence[dict], repeated: Sequence[int], behind: Sequence[float],
             is_last: bool, costs: Costs) -> dict:
        """Everything about the next part."""
        faults = faults_of(turns, repeated)
        copies = [t["copies"] for t in turns]
        numbers = [t["turn"] for t in turns if t["turn"] is not None]
        audit, cost, made = self.edits(turns, faults, behind, is_last, costs)
        return {"part": part, "blank": sum(c for c, f in zip(copies, faults) if f == "blank"),
                "duplicate": sum(c - (f != "duplicate") for c, f in zip(copies, faults) if f != "blank"),
                "truncated": faults.count("truncated"), "illegal": self.illegal(turns), "cost": cost,
                "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None),
                "new_turns": self.new_turns(turns), "audit": audit, "repaired": made, "digest": self.digest.hexdigest()}


def cut_into_parts(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order, in parts of bounded size, as a written table.

    Turns are sorted over all tasks, so a long conversation lies in many. ``is_edge`` marks
    the parts that may have a neighbour; the others are whole conversations.
    """
    keys = ["conv_id", "turn", "role", "text"]
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    # Equal rows are counted first: however many there are, they don't meet in one task.
    rows = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("task", F.spark_partition_id()))
    kind = rows.schema["conv_id"].dataType.simpleString()

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        number = size = 0
        conversation, held, is_edge = None, [], True
        for batch in batches:
            for conv_id, turn, role, text, copies, task in zip(*(c.to_pylist() for c in batch.columns)):
                is_new = conv_id != conversation
                if held and (is_new or len(held) == PART_TURNS or size + len(text) > PART_CHARS):
                    is_edge = is_edge or not is_new
                    yield conversation, (task << 33) + number, is_edge, held
                    number, size, held, is_edge = number + 1, 0, [], is_edge and not is_new
                conversation, size = conv_id, size + len(text)
                held.append({"turn": turn, "role": role, "text": text, "copies": copies})
        if held:
            yield conversation, (task << 33) + number, True, held

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = None

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.column(0).type
                yield batch

        for some in in_steps(parts(typed())):
            ids, numbers, edges, held = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(numbers, pa.int64()), pa.array(edges),
                                              pa.array(held, TURN_TYPE)], ["conv_id", "part", "is_edge", "turns"])

    return materialize(rows.mapInArrow(cut, f"conv_id {kind}, part long, is_edge boolean, turns {TURNS}"),
                       "conversation-parts")


def in_steps(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    while some := list(islice(rows, PARTS_AT_ONCE)):
        yield some


def costs_behind(parts: DataFrame) -> DataFrame:
    """``parts`` with the costs to go ``behind`` each, whether it ``is_last``, and the places of its turns that are
    ``repeated`` from earlier parts."""
    key = F.sha2(F.concat("col.role", F.lit("\0"), "col.text"), 256).alias("key")
    keys = parts.select("conv_id", "part", F.posexplode("turns")).select("conv_id", "part", "pos", key)
    first = keys.groupBy("conv_id", "key").agg(F.min("part").alias("first"))
    repeated = (keys.join(first, ["conv_id", "key"]).where("part > first")
                .groupBy("conv_id", "part").agg(F.collect_list("pos").alias("repeated")))
    parts = parts.join(repeated, ["conv_id", "part"], "left")
    kind = parts.schema["conv_id"].dataType.simpleString()

    def speculative(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = Costs()
        for batch in batches:
            tables = [speculate(usable(turns, faults_of(turns, repeated or ())), costs).ravel()
                      for turns, repeated in zip(batch["turns"].to_pylist(), batch["repeated"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], pa.array(tables, pa.list_(pa.float64()))],
                                             ["conv_id", "part", "costs"])

    def fixed(tables: pd.DataFrame) -> pd.DataFrame:
        tables = tables.sort_values("part")
        behind = fix_up([np.reshape(t, (4, 4)) for t in tables.costs])
        return pd.DataFrame({"conv_id": tables.conv_id, "part": tables.part, "behind": behind,
                             "is_last": tables.part == tables.part.max()})

    behind = (parts.mapInArrow(speculative, f"conv_id {kind}, part long, costs array<double>")
              .groupBy("conv_id").applyInPandas(
                  fixed, f"conv_id {kind}, part long, behind array<double>, is_last boolean"))
    return parts.join(behind, ["conv_id", "part"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) at the least cost.

    The result has a row per part of a conversation; all but very long ones have one part. It
    holds the numbers of ``blank``, ``duplicate`` (role and text came before) and ``truncated`` turns by their
    first fault, of ``illegal`` neighbours, the ``cost`` and ``audit`` of the edits, the ``repaired`` turns and the
    SHA-256 ``digest`` of the repaired conversation so far, as lines ``role:text``.

    Turns are taken by number, null first, then by role and text. Null roles and texts count as one
    space. Repeated rows are duplicates. Rows without ``conv_id`` belong to no conversation and are left out.
    """
    parts = cut_into_parts(turns)
    whole = parts.where("not is_edge").select(
        "conv_id", "part", "turns", F.lit(None).cast("array<int>").alias("repeated"),
        F.array(*(F.lit(float(c)) for c in FINAL)).alias("behind"), F.lit(True).alias("is_last"))
    cut = costs_behind(parts.where("is_edge")).select(*whole.columns)
    rows = whole.unionByName(cut.repartition("conv_id").sortWithinPartitions("conv_id", "part"))
    kind = rows.schema["conv_id"].dataType.simpleString()

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs, conversation, trace = Costs(), None, None
        for batch in batches:
            found = []
            for conv_id, part, turns, repeated, behind, is_last in zip(*(c.to_pylist() for c in batch.columns)):
                if trace is None or conv_id != conversation:
                    conversation, trace = conv_id, Trace()
                found.append(trace.part(part, turns, repeated or (), behind, is_last, costs))
            columns = [pa.array([f[c] for f in found], t) for c, t in RESULT]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", *(c for c, _ in RESULT)])

    return rows.mapInArrow(repaired, f"conv_id {kind}, {', '.join(f'{c} long' for c in NUMBERS)}, audit string, "
                                     "repaired array<struct<role:string,text:string>>, digest string")


RESULT = [*((c, pa.int64()) for c in NUMBERS), ("audit", pa.string()), ("repaired", REPAIRED_TYPE),
          ("digest", pa.string())]


def summarise(repaired: DataFrame) -> DataFrame:
    """One row per conversation: the parts' numbers added up, ``gaps`` in the turn numbers, and the
    whole ``audit`` and ``digest``."""
    gaps = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("new_turns")
    audits = F.array_sort(F.collect_list(F.struct("part", "audit")))
    return repaired.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"), *(F.sum(c).alias(c) for c in NUMBERS[1:6]),
        F.array_join(F.transform(audits, lambda a: a.audit), "").alias("audit"),
        F.max_by("digest", "part").alias("digest"))
