"""Repair of the structure of conversations with the fewest edits.

A sound conversation is empty, or has pairs of a user's and an assistant's turn,
with a system turn before the first pair at most.  Each turn of a conversation is
kept, given another role or deleted, and empty turns are inserted.  The turns
and the three places in a sound conversation (after its system turn, a user's
or an assistant's) span a graph whose cheapest paths are the best repairs.

Conversations are cut into blocks, so that a long one is shared by many tasks:

1. The costs between all places before and after a stretch of turns form a small
   matrix.  Products of neighbouring matrices over 1, 2, 4 ... turns give the
   cost from every turn to the end of its block.
2. The matrices of a conversation's blocks give the costs to its end.  They tell
   which edits lie on a cheapest path.
3. Those edits are ranked by their audit, the letters of the edits from there on.
   Edits that leave one place differ in their letter, so ranks of one letter
   settle which of them is on the least path.  Pointers over 1, 2, 4 ... edits
   then find all edits of the path at once.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.batches import parts
from lotwise.session import materialize

#: Places: at the start, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
FAR = 1 << 40
LETTERS = np.frombuffer(b"DIKR", np.uint8)
DELETE, INSERT, KEEP, REROLE = range(4)
ROLES = np.array([None, None, "user", "assistant"], object)
#: The next turn's place, if it is a user's or an assistant's; and what empty turns cost from place to place.
NEXT = np.array([USER, USER, ASSISTANT, USER])
INSERTS = np.array([[0, FAR, 2, 4], [FAR, 0, 2, 4], [FAR, FAR, 0, 2], [FAR, FAR, 2, 0]])
#: What is left to do at the end of a conversation, and what it costs.
CLOSING = ("", "II", "I", "")
CLOSED = np.array([0, 4, 2, 0])


def _edits() -> tuple[np.ndarray, np.ndarray]:
    """Cost and next place of each edit, by letter, kind of turn and place.

    The kind is the first letter of the role (0 s, 1 u, 2 a, 3 another), plus 4
    for a truncated turn or 8 for one that has to go.
    """
    cost, to = np.full((4, 12, 4), FAR), np.tile(NEXT, (4, 12, 1))
    to[DELETE] = np.arange(4)
    cost[DELETE], cost[INSERT] = 3, 2
    for kind in range(8):
        cost[REROLE, kind] = 2 + kind // 4
        cost[KEEP, kind] = np.where(NEXT == (FAR, USER, ASSISTANT, FAR)[kind % 4], kind // 4, FAR)
    cost[KEEP, [0, 4], START], to[KEEP, [0, 4], START] = (0, 1), SYSTEM
    return cost, to


COST, TO = _edits()


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least costs over two stretches in a row, for arrays of matrices."""
    return np.minimum((first[..., :, :, None] + second[..., None, :, :]).min(-2), FAR)


def _turn_costs() -> np.ndarray:
    """For each kind of turn, the least costs from the places before it to those after it."""
    out = np.full((12, 4, 4), FAR)
    for letter, kind, place in itertools.product((DELETE, KEEP, REROLE), range(12), range(4)):
        after = TO[letter, kind, place]
        out[kind, place, after] = min(out[kind, place, after], COST[letter, kind, place])
    return _then(np.broadcast_to(INSERTS, out.shape), out)


TURNS = _turn_costs()


def costs_to_end(kinds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each turn, the least costs from before it to the end of its block."""
    costs, left = TURNS[kinds], np.concatenate([np.arange(n, 0, -1) for n in sizes])
    step = 1
    while step < sizes.max(initial=0):
        far = np.flatnonzero(left > step)
        costs[far] = _then(costs[far], costs[far + step])
        step *= 2
    return costs


def least_paths(kinds: np.ndarray, sizes: np.ndarray, entries: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The cheapest edits of each block, of equal ones those with the least letters.

    A block starts at the place ``entries`` and ends at places from which the
    rest of the conversation costs ``ends``.  Returns the block, turn, letter and
    next place of each edit in order, and the last place of each block.
    """
    n = len(kinds)
    block = np.repeat(np.arange(len(sizes)), sizes)
    rest = (costs_to_end(kinds, sizes) + ends[block][:, None, :]).min(-1)
    last = np.cumsum(sizes) - 1
    after = np.append(rest[1:], rest[:1], 0)
    after[last] = ends
    # The best edit at each turn and place, and the turn and place it leads to.
    turn = np.arange(n)[:, None]
    to = TO[:, kinds]
    total = COST[:, kinds] + np.stack([(rest if letter == INSERT else after)[turn, to[letter]] for letter in range(4)])
    letter = (total == rest).argmax(0)
    place = np.take_along_axis(to, letter[None], 0)[0]
    onward = np.append(4 * np.arange(1, n), 0)
    onward[last] = 4 * (n + np.arange(len(sizes)))
    pointer = np.where(letter == INSERT, 4 * turn, onward[:, None]) + place
    pointers = [np.append(pointer.ravel(), 4 * n + np.arange(4 * len(sizes)))]
    moves = [(np.arange(len(pointers[0])) < 4 * n).astype(np.int64)]
    node = 4 * (last + 1 - sizes) + entries
    while (pointers[-1][node] < 4 * n).any():
        moves.append(moves[-1] + moves[-1][pointers[-1]])
        pointers.append(pointers[-1][pointers[-1]])
    lengths, exits = moves[-1][node], pointers[-1][node] % 4
    owner = np.repeat(np.arange(len(sizes)), lengths)
    steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = node[owner]
    for k, doubled in enumerate(pointers):
        at = np.where(steps >> k & 1, doubled[at], at)
    return owner, at // 4, letter.ravel()[at], place.ravel()[at], exits


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of turns of one conversation, with the costs from their start to their end."""
    number = itertools.count()
    for batch in batches:
        for rows in parts(batch, batch.schema.get_field_index("text")):
            conv = rows.column(0).dictionary_encode().indices.fill_null(-1).to_numpy()
            starts = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
            sizes = np.diff(np.append(starts, len(rows)))
            kinds = rows.column(rows.schema.get_field_index("kind")).to_numpy()
            costs = costs_to_end(kinds, sizes)[starts]
            offsets = pa.array(np.append(starts, len(rows)).astype(np.int32))
            turns = pa.StructArray.from_arrays(rows.columns[2:], names=rows.schema.names[2:])
            first = pa.array(starts)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(first), rows.column(1).take(first), pa.array([next(number) for _ in starts], pa.int64()),
                 pa.array(costs.reshape(-1, 16).tolist(), pa.list_(pa.int64())), pa.ListArray.from_arrays(offsets, turns)],
                ["conv_id", "part", "block", "costs", "turns"])


def _costs_after(blocks: pd.DataFrame) -> pd.DataFrame:
    """For each block of a conversation, what the turns after it cost from every place."""
    blocks = blocks.sort_values(["part", "block"])
    rest, ends = CLOSED, []
    for costs in reversed(blocks["costs"].tolist()):
        ends.append(rest.tolist())
        rest = (np.reshape(costs, (4, 4)) + rest).min(1)
    return blocks[["part", "block"]].assign(ends=ends[::-1], last=np.arange(len(blocks)) == len(blocks) - 1)


def _places_before(blocks: pd.DataFrame) -> pd.DataFrame:
    """The place at which each block of a conversation starts."""
    blocks, place, entries = blocks.sort_values(["part", "block"]), START, []
    for exits in blocks["exits"]:
        entries.append(place)
        place = exits[place]
    return blocks[["part", "block"]].assign(entry=entries)


def _arrays(batch: pa.RecordBatch) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """All turns of a batch of blocks, their kinds, the sizes of the blocks and the costs after them."""
    turns = batch.column(batch.schema.get_field_index("turns"))
    flat = turns.flatten()
    ends = np.array(batch.column(batch.schema.get_field_index("ends")).to_pylist()).reshape(-1, 4)
    return flat, flat.field("kind").to_numpy(), turns.value_lengths().to_numpy().astype(np.int64), ends


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each block ends, for every place at which it may start."""
    for batch in batches:
        if len(batch):
            _, kinds, sizes, ends = _arrays(batch)
            exits = np.stack([least_paths(kinds, sizes, np.full(len(sizes), p), ends)[-1] for p in range(4)], 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(exits.tolist(), pa.list_(pa.int64()))],
                                             ["conv_id", "part", "block", "exits"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every edit."""
    for batch in batches:
        if not len(batch):
            continue
        turns, kinds, sizes, ends = _arrays(batch)
        entries, last = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in ("entry", "last"))
        owner, turn, letter, place, exits = least_paths(kinds, sizes, entries, ends)
        # A conversation that stops short gets its last turns.
        more = np.where(last, [len(CLOSING[x]) for x in exits], 0)
        owner = np.append(owner, np.repeat(np.arange(len(sizes)), more))
        added = np.concatenate([np.array([USER, ASSISTANT])[2 - m:] for m in more]) if len(more) else more
        turn, letter, place = np.append(turn, np.zeros(more.sum(), int)), np.append(letter, np.full(more.sum(), INSERT)), np.append(place, added)
        order = np.argsort(owner, kind="stable")
        owner, turn, letter, place = owner[order], turn[order], letter[order], place[order]
        inserted, gone = letter == INSERT, letter == DELETE
        source = turns.take(pa.array(turn, mask=inserted))
        role = np.where(letter == KEEP, source.field("role").to_numpy(zero_copy_only=False), np.where(gone, None, ROLES[place]))
        text = source.field("text").to_pylist()
        text = ["" if i else None if g else t for t, i, g in zip(text, inserted, gone)]
        places = np.arange(len(owner)) - np.searchsorted(owner, owner)
        cost = np.choose(letter, [3, 2, 0, 2]) + np.where(inserted | gone, 0, kinds[turn] // 4 % 2)
        yield pa.RecordBatch.from_arrays(
            [*(c.take(pa.array(owner)) for c in batch.columns[:3]), pa.array(places), pa.array([chr(LETTERS[x]) for x in letter], pa.string()),
             pa.array(cost), source.field("turn"), source.field("role"), source.field("fault"), pa.array(role, pa.string()), pa.array(text, pa.string())],
            ["conv_id", "part", "block", "place", "edit", "cost", "turn", "old_role", "fault", "role", "text"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows follow their
    turn (nulls first), then role and text.  Each has at most one ``fault``:
    ``blank`` (no words), ``duplicate`` (role and text occurred before) or
    ``truncated`` (the last character isn't one of ``.!?``).  Blank and duplicate
    rows are deleted.  Null roles and texts count as one space.

    Costs: deleting 3, inserting an empty turn 2, another role 2, a truncated row
    that stays 1.  Of equally cheap repairs the one whose letters (``D``, ``I``,
    ``K`` keep, ``R`` another role) come first counts.

    Edits of a conversation are ordered by ``part``, ``block`` and ``place``.  Their
    ``turn``, ``old_role`` and ``fault`` are those of the row, ``role`` and ``text``
    those after the repair: null for deleted rows.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    kind_of_turn = turns.schema["turn"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    body = F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))
    # Blank rows are never compared, so each gets a mark of its own turn.
    mark = F.when(body == "", F.struct(F.lit(""), F.col("turn").cast("string"))).otherwise(F.struct(F.sha2("text", 256), F.lit("")))
    before = Window.partitionBy("conv_id", "role", mark).orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(body == "", "blank").when(F.row_number().over(before) > 1, "duplicate")
             .when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    kind = (F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
            + F.when(F.col("fault") == "truncated", 4).otherwise(0))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 8).otherwise(kind)
    ordered = (rows.withColumn("fault", fault).withColumn("kind", kind.cast("int"))
               .orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text"))
    turn_type = f"struct<turn: {kind_of_turn}, role: string, text: string, fault: string, kind: int>"
    blocks = materialize(ordered.select("conv_id", F.spark_partition_id().alias("part"), "turn", "role", "text", "fault", "kind").mapInArrow(
        _blocks, f"conv_id {key}, part int, block long, costs array<long>, turns array<{turn_type}>"))

    # Most conversations lie in one block; only the others need the costs and places in between.
    cut = (blocks.select("conv_id", "part", "block", "costs", F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n"))
           .filter("n > 1").drop("n"))
    costs = materialize(cut.groupBy("conv_id").applyInPandas(_costs_after, "part int, block long, ends array<long>, last boolean"))
    exits = blocks.join(costs, ["part", "block"]).select("conv_id", "part", "block", "turns", "ends").mapInArrow(
        _exits, f"conv_id {key}, part int, block long, exits array<long>")
    entries = exits.groupBy("conv_id").applyInPandas(_places_before, "part int, block long, entry int")
    known = materialize(costs.join(entries, ["part", "block"]))
    placed = blocks.drop("costs").join(known, ["part", "block"], "left").select(
        "conv_id", "part", "block", "turns", F.coalesce("ends", F.array(*[F.lit(int(c)).cast("long") for c in CLOSED])).alias("ends"),
        F.coalesce("last", F.lit(True)).alias("last"), F.coalesce("entry", F.lit(START)).alias("entry"))
    return placed.mapInArrow(_repaired, f"conv_id {key}, part int, block long, place long, edit string, cost long, "
                                        f"turn {kind_of_turn}, old_role string, fault string, role string, text string")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the edits of each conversation, which come in order."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    legal = {"su", "ua", "au"}

    def report(conv, edits) -> tuple:
        faults, cost, illegal, audit, digest = dict.fromkeys(names[2:5], 0), 0, 0, [], hashlib.sha256()
        first = turn = before = None
        distinct, lines = 0, 0
        for edit, price, now, old_role, fault, role, text in edits:
            audit.append(edit)
            cost += price
            if fault:
                faults[fault] += 1
            if edit != "I":
                illegal += before is not None and before + old_role[:1] not in legal
                before = old_role[:1]
                if now is not None:
                    first = now if first is None else first
                    distinct += now != turn
                    turn = now
            if edit != "D":
                digest.update((b"\n" if lines else b"") + f"{role}:{text}".encode())
                lines += 1
        gaps = 0 if first is None else turn - first + 1 - distinct
        return conv, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for part in parts(batch, batch.schema.get_field_index("text")):
                yield from zip(*(c.to_pylist() for c in part.columns))

    reports = (report(conv, (r[1:] for r in edits)) for conv, edits in itertools.groupby(rows(), lambda r: r[0]))
    while held := list(itertools.islice(reports, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names)


def repair_reports(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``, summing up the result of ``repair_conversations``.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbouring rows
    whose roles may not follow each other; ``audit`` has the letters of all edits
    and ``repaired_sha256`` is the digest of the repaired conversation, a line
    ``role:text`` for each turn.  A digest needs its conversation in order, so one
    task reads each conversation, row by row.  Conversations without rows have
    zeros and the digest of an empty text.
    """
    key = edits.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = (edits.repartition("conv_id").sortWithinPartitions("conv_id", "part", "block", "place")
             .select("conv_id", "edit", "cost", "turn", "old_role", "fault", "role", "text")
             .mapInArrow(_reports, f"conv_id {key}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"))
    every = conversations.select("conv_id").distinct()
    return (every.join(found, every["conv_id"].eqNullSafe(found["conv_id"]), "left")
            .select(every["conv_id"], *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
