"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has user and assistant turns in alternation,
starting with a user and ending with an assistant, after an optional system
turn.  Turns are kept (0), given another role (2) or deleted (3), and empty
ones are inserted (2).  Blank and repeated turns must go; a truncated one that
stays costs 1 more.  Of equally cheap repairs, the one whose edits' initials
(D, I, K, R) sort first is taken.

The least cost of the rest of a conversation depends only on the role before it,
so it is a vector of four numbers, found from the end backwards.  Such vectors
are stored only at checkpoints, one a block of turns.  The walk forward then
recomputes one block at a time, so a task holds one block of turns and one
vector per block, also of a conversation of any length.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.digests import ordered_digests

BLOCK = 4096  # the square root of 16 million turns
BLANKS = " \t\n\x0b\f\r"

# States: what the turns so far end with.  A turn's speaker plus 1 is the state after it.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = [None, "system", "user", "assistant"]
NEEDED = (USER, USER, ASSISTANT, USER)
KEPT = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)}
RE_ROLE, DELETE, INSERT = 2, 3, 2

# A turn's code is four times its speaker (system, user, assistant, other) plus its fault.
FAULTS = [None, "truncated", "duplicate", "blank"]
TRUNCATED, DUPLICATE, BLANK = 1, 2, 3
MARK, CHECKPOINT = 254, 255

Vector = tuple[float, float, float, float]


def _with_inserts(costs) -> Vector:
    user, assistant = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant


END = _with_inserts((0, np.inf, np.inf, 0))


def _before(code: int, after: Vector) -> Vector:
    """Least costs from every state before a turn, given those after it."""
    speaker, fault = code // 4 + 1, code % 4
    costs = [after[state] + DELETE for state in range(4)]
    if fault <= TRUNCATED:
        for state in range(4):
            costs[state] = min(costs[state], after[NEEDED[state]] + RE_ROLE + fault)
            if (state, speaker) in KEPT:
                costs[state] = min(costs[state], after[speaker] + fault)
    return _with_inserts(costs)


@lru_cache(None)
def _step_back(code: int, after: Vector) -> tuple[float, Vector]:
    """:func:`_before` as its least cost and what is above it, of which there are few."""
    costs = _before(code, after)
    least = min(costs)
    return least, tuple(c - least for c in costs)


@lru_cache(None)
def _edits(code: int, after: Vector, state: int) -> tuple[tuple[str, int], ...]:
    """The edits up to and with this turn on the first of the cheapest ways, each with the state that it leaves."""
    speaker, fault, costs, found = code // 4 + 1, code % 4, _before(code, after), []
    while costs[state] != after[state] + DELETE:
        if costs[state] == INSERT + costs[NEEDED[state]]:
            state = NEEDED[state]
            found.append(("I", state))
        elif (state, speaker) in KEPT and costs[state] == after[speaker] + fault:
            return *found, ("K", speaker)
        else:
            return *found, ("R", NEEDED[state])
    return *found, ("D", state)


def _block_costs(codes: bytes) -> list[tuple]:
    """Per state after a block, the least costs from every state before it."""
    columns = []
    for state in range(4):
        total, costs = 0, tuple(0 if s == state else np.inf for s in range(4))
        for code in reversed(codes):
            least, costs = _step_back(code, costs)
            total += least
        columns.append(tuple(c + total for c in costs))
    return columns


def _walk(codes: bytes, after: Vector, state: int):
    """``turn, edit, state`` of every edit in a block that is followed by the costs ``after``."""
    vectors = [after]
    for code in reversed(codes[1:]):
        vectors.append(_step_back(code, vectors[-1])[1])
    for place, code in enumerate(codes):
        for edit, state in _edits(code, vectors.pop(), state):
            yield place, edit, state


def _blocks(batches, length: int, checkpoints: dict):
    """``rows, codes, spans``: the turns in order and the ``start, stop, last`` of each block that is complete.

    A turn that follows a mark or a turn equal to it is a duplicate.  Stored
    checkpoints are put aside in ``checkpoints`` by conversation.
    """
    rest, previous = None, None
    for batch in chain(batches, [None]):
        if batch is not None:
            same, codes = (batch[c].to_numpy(zero_copy_only=False) for c in ("same", "code"))
            repeated = np.append(len(same) > 0 and previous == same[:1], same[1:] == same[:-1])[:len(same)]
            previous = same[-1] if len(same) else previous
            for row in np.flatnonzero(codes == CHECKPOINT):
                checkpoints[batch["group"][row].as_py()] = batch["ends"][row].as_py()
            codes = np.where(repeated & (codes < MARK) & (codes % 4 != BLANK), codes // 4 * 4 + DUPLICATE, codes)
            batch = batch.set_column(batch.schema.get_field_index("code"), "code", pa.array(codes, pa.int32()))
            batch = batch.filter(pa.array(codes < MARK))
            rows = batch if rest is None else pa.concat_batches([rest, batch])
        elif rest is None:
            return
        else:
            rows = rest
        groups, spans = rows["group"].to_numpy(), []
        edges = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
        start = 0
        for start, stop in zip(edges[:-1], edges[1:]):
            while stop - start > length:
                spans.append((start, start + length, False))
                start += length
            if (stop < len(groups) or batch is None) and stop > start:
                spans.append((start, stop, True))
                start = stop
        yield rows, rows["code"].to_numpy().astype(np.uint8).tobytes(), spans
        rest = rows.slice(start)


def _find_checkpoints(batches, length: int):
    """For each conversation of several blocks, the costs that follow each block but the last."""
    blocks = []
    for rows, codes, spans in _blocks(batches, length, {}):
        found, ends = [], []
        for start, stop, last in spans:
            blocks.append(_block_costs(codes[start:stop]))
            if last:
                after, vectors = END, []
                for costs in reversed(blocks[1:]):
                    before = [min(costs[p][q] + after[p] for p in range(4)) for q in range(4)]
                    after = tuple(b - min(before) for b in before)
                    vectors.append(after)
                found.append(start)
                ends.append([int(c) for vector in reversed(vectors) for c in vector])
                blocks = []
        yield pa.RecordBatch.from_arrays(
            [rows["conversation"].take(pa.array(found, pa.int64())), pa.array(ends, pa.list_(pa.int32()))], ["conversation", "ends"])


def _repair(batches, length: int):
    checkpoints, state, step, block, speaker = {}, START, 0, 0, None
    for rows, codes, spans in _blocks(batches, length, checkpoints):
        at, source, steps, edits, costs, faults, illegal, roles = ([] for _ in range(8))

        def add(place, edit, new, fault=0, wrong=False):
            at.append(place)
            source.append(None if edit == "I" else place)
            edits.append(edit)
            costs.append({"K": fault, "R": RE_ROLE + fault, "D": DELETE, "I": INSERT}[edit])
            faults.append(FAULTS[fault])
            illegal.append(wrong)
            roles.append(None if edit == "D" else ROLES[new])

        for start, stop, last in spans:
            group = rows["group"][start].as_py() if checkpoints else None
            after = END if last else tuple(checkpoints[group][4 * block:4 * block + 4])
            first = step
            for place, edit, state in _walk(codes[start:stop], after, state):
                place += start
                if edit == "I":
                    add(place, edit, state)
                else:
                    own = codes[place] // 4 + 1
                    add(place, edit, state, codes[place] % 4,
                        speaker is not None and (speaker, own) not in KEPT)
                    speaker = own
                step += 1
            while last and END[state]:
                state = NEEDED[state]
                add(stop - 1, "I", state)
                step += 1
            steps.extend(range(first, step))
            block += 1
            if last:
                checkpoints.pop(group, None)
                state, step, block, speaker = START, 0, 0, None
        at = pa.array(at, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [rows["conversation"].take(at), pa.array(steps, pa.int64()), pa.array(edits, pa.string()), pa.array(costs, pa.int64()),
             pa.array(faults, pa.string()), pa.array(illegal, pa.bool_()), pa.array(roles, pa.string()),
             rows["source"].take(pa.array(source, pa.int64()))],
            ["conversation", "step", "edit", "cost", "fault", "illegal", "role", "source"])


def _codes(role: Column, text: Column) -> Column:
    end = F.rtrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    fault = F.when(end == "", BLANK).when(F.right(end, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    speaker = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)
    return (speaker * 4 + fault).cast("int")


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", block: int = BLOCK) -> DataFrame:
    """Every edit of the cheapest repair: ``conversation, step, edit, cost, fault, illegal, role, source``.

    Turns are taken by ``turn`` (NULL first), then by role and text (its first
    64 characters, then a hash).  ``source`` holds the turn with all its columns and is NULL if the turn
    was inserted; ``role`` is the repaired one, NULL if deleted.  ``fault`` is
    blank, duplicate (role and text seen earlier) or truncated, and ``illegal``
    says that the turn could not follow the one before it as they were.  NULL
    texts are blank, and roles other than the three, NULL too, fit nowhere.
    Turns with a NULL conversation form one.  An empty table gives no edits.
    """
    order = ["conversation", "placed", "turn", "role", "beginning", "text"]
    rows = turns.select(
        turns[f"`{conversation}`"].alias("conversation"), turns[f"`{turn}`"].alias("turn"), turns[f"`{role}`"].alias("role"),
        F.left(turns[f"`{text}`"], F.lit(64)).alias("beginning"), F.xxhash64(turns[f"`{text}`"]).alias("text"), _codes(turns[f"`{role}`"], turns[f"`{text}`"]).alias("code"),
        F.lit(True).alias("placed"), F.lit(None).cast("array<int>").alias("ends"),
        F.struct(*[turns[f"`{c}`"] for c in turns.columns]).alias("source"))
    earlier = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    marks = (rows.groupBy("conversation", "turn", "role", "beginning", "text").agg(F.lit(MARK).alias("code"))
             .withColumn("earlier", F.row_number().over(earlier)).where("earlier > 1").drop("earlier"))

    def in_order(*parts: DataFrame) -> DataFrame:
        """Conversations whole and in order; a mark comes just before the turns that it is about."""
        together = parts[0]
        for part in parts[1:]:
            together = together.unionByName(part, allowMissingColumns=True)
        # A stored checkpoint has no turn, so it equals none.
        return (together.withColumn("placed", F.coalesce("placed", F.col("code") == MARK))
                .withColumn("group", F.xxhash64("conversation"))
                .withColumn("same", F.when(F.col("code") == CHECKPOINT, F.lit(0).cast("long"))
                            .otherwise(F.xxhash64("conversation", "turn", "role", "text")))
                .repartition("conversation").sortWithinPartitions(*order, F.col("code").desc())
                .drop(*order[1:]))

    long = rows.groupBy(F.col("conversation").alias("long")).count().where(F.col("count") > block).select("long")
    among = F.col("conversation").eqNullSafe(F.col("long"))
    stretches = in_order(rows.drop("source").join(long, among, "left_semi"), marks.join(long, among, "left_semi"))
    kind = rows.schema["conversation"]
    checkpoints = stretches.mapInArrow(
        lambda batches: _find_checkpoints(batches, block),
        T.StructType([kind, T.StructField("ends", T.ArrayType(T.IntegerType()))])).withColumn("code", F.lit(CHECKPOINT))
    return in_order(rows, marks, checkpoints).mapInArrow(lambda batches: _repair(batches, block), T.StructType([
        kind, T.StructField("step", T.LongType()), T.StructField("edit", T.StringType()), T.StructField("cost", T.LongType()),
        T.StructField("fault", T.StringType()), T.StructField("illegal", T.BooleanType()), T.StructField("role", T.StringType()),
        T.StructField("source", rows.schema["source"].dataType)]))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: faults, cost and edits of its repair, and a digest of the result.

    ``turns`` has the columns conv_id, turn, role and text.  ``gaps`` counts the
    turn numbers missing between the first and the last.  A conversation without
    turns has zeros, no edits and the digest of the empty string.
    """
    edits = repair_conversations(turns)
    counted = [F.count(F.when(F.col("fault") == fault, 1)).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    repaired = edits.groupBy("conversation").agg(
        *counted, F.count(F.when(F.col("illegal"), 1)).alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("step", "edit"))), lambda e: e["edit"]), "").alias("audit"))
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), F.coalesce("source.text", F.lit(""))))
    digests = ordered_digests(edits, "conversation", "step", line, "\n")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy(F.col("conv_id").alias("conversation")).agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    report = conversations.select("conv_id").distinct()
    for part, name in ((gaps, "a"), (repaired, "b"), (digests, "c")):
        part = part.withColumnRenamed("conversation", name)
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col(name)), "left").drop(name)
    zero = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in zero],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
