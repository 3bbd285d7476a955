"""Repair of conversations whose turns are out of order, repeated, empty or cut short.

A repaired conversation may open with one system turn and then alternates between
user and assistant, ending with the assistant. The repair with the lowest cost is
spelled by its edits, one letter each: K keeps a turn, R gives it the role that is
due, D deletes it, I inserts an empty turn.

What matters about a turn is one letter: its role and its fault. The letters of a
batch of conversations share one grammar: the most frequent pair of neighbours
becomes a rule, again and again. Each rule has a table with the cheapest edits
between any two states of a conversation, built once from the tables of its two
halves and then used wherever the rule stands. Edits are kept as ropes, so a rule
refers to the edits of its halves instead of copying them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmatch.llm.workspace import saved

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
# A pair becomes a rule if it stands in at least so many places.
RULE_USES = 16
# Turn numbers that are read as one stretch; a long conversation has many stretches.
STRETCH = 4096

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = ("system", "user", "assistant")
FAULTS = ("none", "truncated", "duplicate", "blank")
# States: nothing said yet, and the role that spoke last. The next role leads to the state of that role.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}
COMPLETE = (START, ASSISTANT)

Rope = str | tuple[int, "Rope", "Rope"]
Table = dict[tuple[int, int], tuple[int, Rope]]


# ------------------------------------------------------------------- ropes

def _length(rope: Rope) -> int:
    return len(rope) if isinstance(rope, str) else rope[0]


def _joined(left: Rope, right: Rope) -> Rope:
    size = _length(left) + _length(right)
    return "".join(map(_spelled, (left, right))) if size <= 16 else (size, left, right)


def _spelled(rope: Rope) -> str:
    pieces, waiting = [], [rope]
    while waiting:
        piece = waiting.pop()
        if isinstance(piece, str):
            pieces.append(piece)
        else:
            waiting += (piece[2], piece[1])
    return "".join(pieces)


def _comes_first(left: Rope, right: Rope) -> bool:
    """Whether ``left`` spells the smaller text; pieces that both share are not read."""
    a, b = [left], [right]
    while a and b:
        x, y = a.pop(), b.pop()
        if x is y:
            continue
        if not isinstance(x, str) and _length(x) >= _length(y):
            a += (x[2], x[1])
            b.append(y)
        elif not isinstance(y, str):
            b += (y[2], y[1])
            a.append(x)
        else:
            size = min(len(x), len(y))
            if x[:size] != y[:size]:
                return x < y
            a += [x[size:]] if x[size:] else []
            b += [y[size:]] if y[size:] else []
    return not a and bool(b)


# -------------------------------------------------------- tables of edits

def _offer(table: Table, states: tuple[int, int], cost: int, edits: Rope) -> None:
    """Enter the edits if they are cheaper, or cost the same and come first in the alphabet.

    Edits between the same states for the same turns never begin with one another at
    equal cost, so the smaller piece stays the smaller one within any longer text.
    """
    known = table.get(states)
    if known is None or cost < known[0] or (cost == known[0] and _comes_first(edits, known[1])):
        table[states] = (cost, edits)


def _then(left: Table, right: Table) -> Table:
    """The cheapest edits through both tables, one after the other."""
    table: Table = {}
    for (start, middle), (cost, edits) in left.items():
        for end in range(4):
            if (middle, end) in right:
                more, rest = right[middle, end]
                _offer(table, (start, end), cost + more, _joined(edits, rest))
    return table


def _insertions() -> Table:
    table: Table = {(state, state): (0, "") for state in range(4)}
    for (start, role), middle in NEXT.items():
        if role:
            _offer(table, (start, middle), INSERT, "I")
            for (again, second), end in NEXT.items():
                if again == middle and second:
                    _offer(table, (start, end), 2 * INSERT, "II")
    return table


INSERTIONS = _insertions()


def turn_table(letter: int) -> Table:
    """The edits of one turn, with insertions in front of it; ``letter`` is ``role + 4 * fault``."""
    role, fault = letter % 4, FAULTS[letter // 4]
    table: Table = {(state, state): (DELETE, "D") for state in range(4)}
    if fault in ("none", "truncated"):
        extra = TRUNCATED if fault == "truncated" else 0
        for (start, due), end in NEXT.items():
            if due == role:
                _offer(table, (start, end), KEEP + extra, "K")
            if due:
                _offer(table, (start, end), REROLE + extra, "R")
    return _then(INSERTIONS, table)


def cheapest_edits(table: Table) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that end in a complete conversation."""
    ends: Table = {}
    for (start, end), (cost, edits) in _then(table, INSERTIONS).items():
        if start == START and end in COMPLETE:
            _offer(ends, (START, START), cost, edits)
    cost, edits = ends[START, START]
    return cost, _spelled(edits)


# ---------------------------------------------------------------- grammar

def shared_grammar(sequences: list[np.ndarray], uses: int = RULE_USES) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Replace frequent pairs of neighbours by rules, numbered from 16 on, until none is frequent."""
    lengths = [len(s) + 1 for s in sequences]
    whole = np.full(sum(lengths), -1, np.int64)
    starts = np.cumsum([0, *lengths])
    for start, sequence in zip(starts, sequences):
        whole[start:start + len(sequence)] = sequence
    rules: list[tuple[int, int]] = []
    while len(whole) > 1:
        size = 16 + len(rules)
        pairs = np.where((whole[:-1] >= 0) & (whole[1:] >= 0), whole[:-1] * size + whole[1:], -1)
        values, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(counts) or counts.max() < uses:
            break
        best = values[counts.argmax()]
        places = np.flatnonzero(pairs == best)
        # Places in a row overlap (a pair of equal letters): take every other one of them.
        run = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) > 1, np.arange(len(places)), 0))
        places = places[(np.arange(len(places)) - run) % 2 == 0]
        whole[places] = size
        whole = np.delete(whole, places + 1)
        rules.append((int(best // size), int(best % size)))
    return np.split(whole, np.flatnonzero(whole < 0) + 1)[:-1], rules


def repair_plans(sequences: list[np.ndarray], uses: int = RULE_USES) -> list[tuple[int, str]]:
    """Cost and edits of the cheapest repair of every sequence of letters."""
    shortened, rules = shared_grammar(sequences, uses)
    tables = [turn_table(letter) for letter in range(16)]
    for left, right in rules:
        tables.append(_then(tables[left], tables[right]))
    plans = []
    for sequence in shortened:
        table: Table = {(START, START): (0, "")}
        for letter in sequence[:-1]:
            table = _then(table, tables[letter])
        plans.append(cheapest_edits(table))
    return plans


# ------------------------------------------------------------------ tables

def _turn_letters(turns: DataFrame) -> DataFrame:
    """``conv_id, stretch, turn, role, digest, copy, letter`` of every turn."""
    ending = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    first = F.substring("role", 1, 1)
    role = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    rows = turns.select("conv_id", "turn", "role", F.md5("text").alias("digest"), role.alias("who"),
                        (ending == "").alias("blank"), (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first()))
    fault = F.when(F.col("blank"), 3).when(F.col("copy") > 1, 2).when(F.col("truncated"), 1).otherwise(0)
    return rows.withColumn("copy", copy).select(
        "conv_id", F.floor(F.col("turn") / STRETCH).alias("stretch"), "turn", "role", "digest", "copy", (F.col("who") + 4 * fault).alias("letter"))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation's stretch: its letters, its first and last turn number and the numbers missing between them."""
    schema = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("letters", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("gaps", pa.int64())])
    held: list | None = None
    for batch in batches:
        done = []
        for conversation, stretch, turn, letter in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "stretch", "turn", "letter"))):
            if held is None or held[:2] != [conversation, stretch]:
                if held:
                    done.append(held)
                held = [conversation, stretch, bytearray(), turn, turn, 0]
            held[2].append(65 + letter)
            if turn is not None:
                held[5] += max(turn - held[4] - 1, 0)
                held[4] = turn
        if done:
            yield _as_batch(done, schema)
    if held:
        yield _as_batch([held], schema)


def _as_batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = [list(column) for column in zip(*rows)]
    if "letters" in schema.names:
        columns[2] = [bytes(letters).decode() for letters in columns[2]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_LEGAL = np.zeros((4, 4), bool)
_LEGAL[[0, 1, 2], [1, 2, 1]] = True


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("letters").dictionary_encode()
        sequences = [np.frombuffer(text.encode(), np.uint8).astype(np.int64) - 65 for text in texts.dictionary.to_pylist()]
        found = []
        for letters, (cost, edits) in zip(sequences, repair_plans(sequences)):
            faults = np.bincount(letters // 4, minlength=4)
            illegal = int((~_LEGAL[letters[:-1] % 4, letters[1:] % 4]).sum())
            found.append((int(faults[3]), int(faults[2]), int(faults[1]), illegal, cost, edits))
        columns = zip(*(found[k] for k in texts.indices.to_pylist())) if batch.num_rows else [[]] * 6
        kinds = [pa.int64()] * 5 + [pa.string()]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *(pa.array(list(c), kind) for c, kind in zip(columns, kinds))],
                                         ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Turns are taken by ``turn`` (nulls first), then role and text. A turn has at most
    one fault: ``blank`` (null or white space only), ``duplicate`` (its role and text
    stand earlier in the conversation) or ``truncated`` (not ended by ``.``, ``!`` or
    ``?``). ``gaps`` counts turn numbers missing between the first and last one,
    ``illegal`` neighbours whose roles may not follow each other. Blank and duplicate
    turns are always deleted. ``audit`` spells the cheapest edits, the first in the
    alphabet if several cost the same. Roles count by their first letter; a null or
    other role cannot be kept. An empty table gives no rows.

    A turn takes one byte here, as in the audit, so long conversations are read in stretches.
    """
    order = [F.col("conv_id"), F.col("stretch"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest"), F.col("copy")]
    stretches = _turn_letters(turns).repartition("conv_id", "stretch").sortWithinPartitions(*order).select("conv_id", "stretch", "turn", "letter") \
        .mapInArrow(_stretches, "conv_id long, stretch long, letters string, first long, last long, gaps long")
    whole = stretches.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("stretch", F.lit(-(1 << 62))).alias("stretch"), "letters", "first", "last", "gaps"))).alias("parts"))
    numbered = F.filter("parts", lambda p: p["first"].isNotNull())
    between = F.zip_with(F.slice(numbered, 2, F.greatest(F.size(numbered), F.lit(1))), numbered,
                         lambda after, before: F.coalesce(after["first"] - before["last"] - 1, F.lit(0)))
    total = F.aggregate(F.concat(between, F.transform(numbered, lambda p: p["gaps"])), F.lit(0).cast("long"), lambda a, b: a + b)
    return whole.select("conv_id", total.alias("gaps"), F.array_join(F.transform("parts", lambda p: p["letters"]), "").alias("letters")).mapInArrow(
        _reports, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _edited(audit: str, turns: Iterator[tuple[str | None, str | None]]) -> Iterator[tuple[str, str]]:
    """Apply the letters of ``audit`` to turns given in their order."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            due = "sua".index(role[0])
        else:
            due = 2 if state == USER else 1
            role = ROLES[due]
        state = NEXT[state, due]
        yield role, text


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, place, role, text``, places numbered from 1.

    ``plans`` comes from ``plan_repairs`` over the same turns. Each conversation's
    rows lie in order within one partition; they are read one by one.
    """
    rows = plans.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), *(F.lit(None).cast("string").alias(k) for k in ("role", "text"))) \
        .unionByName(turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text"))
    order = ["conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", F.md5("text")]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text") \
        .mapInArrow(_repaired, "conv_id long, place long, role string, text string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for part in range(0, batch.num_rows, 256)
            for row in zip(*(c.to_pylist() for c in batch.slice(part, 256).columns)))
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    done, size = [], 0
    for conversation, audit, _, _ in rows:
        turns = ((role, text) for _, _, role, text in rows)
        for place, (role, text) in enumerate(_edited(audit, turns), 1):
            done.append((conversation, place, role, text))
            size += len(text)
            if size > 1 << 22 or len(done) == 10_000:
                yield _as_batch(done, schema)
                done, size = [], 0
    if done:
        yield _as_batch(done, schema)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, for the result of ``apply_repairs``.

    A digest has to see a conversation's lines one after the other. They already lie
    that way, so they are neither moved nor held. Conversations without turns are absent.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, current, names = None, None, ["conv_id", "sha256"]
        for batch in batches:
            done = []
            for conversation, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 1:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    digest, current = hashlib.sha256(), conversation
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names)

    return repaired.mapInArrow(digests, "conv_id long, sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The saved plans of ``plan_repairs`` and the repaired turns."""
    plans = saved(plan_repairs(turns), "repair-plans")
    return plans, apply_repairs(turns, plans)
