"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Blank and duplicate turns must go. Each turn is reduced to one letter for its role
and fault, and equal letters in a row to one run. A run is a power of a small matrix in min-plus
algebra: entry (i, j) is the cheapest way from grammar state i to state j. The powers of two of each
letter's matrix are kept, so a run of any length costs a few products on the way back from the end
of the conversation. The way forward then picks the edits.

Turns travel in blocks of neighbouring turns. Only one letter a turn, which is no more than its
edit takes in the result, is ever gathered for a whole conversation; texts stay in their blocks.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from .tables import SPACE

#: A block holds the turns whose numbers agree but for this many low bits.
BLOCK_BITS = 10
#: Turns of a run whose costs are held at once.
PIECE = 4096
FAULTS = ("none", "truncated", "blank", "duplicate")
#: One letter for each role initial (system, user, assistant, any other) and fault.
INITIALS = "sua?"
LETTERS = "ABCDEFGHIJKLMNOP"
ORDERLY = {"su", "ua", "au"}

#: What the edits cost, and what a truncated turn that stays adds.
KEEP, INSERT, REROLE, DELETE, TRUNCATED = 0, 2, 2, 3, 1
#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn that is put where the grammar wants one.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
FAR = 1 << 60


def kept_state(initial: str, state: int) -> int | None:
    """The state after keeping a turn with this role initial, or None where it does not fit."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial == "ua"[NEXT[state] == ASSISTANT] else None


def state_after(edit: str, initial: str, state: int) -> int:
    """The state after one edit; `initial` is the role initial of the turn it takes."""
    return state if edit == "D" else kept_state(initial, state) if edit == "K" else NEXT[state]


def symbol(letter: str) -> str:
    """What of a turn's letter matters to its edits: '-' if it must go, else its own letter."""
    return "-" if FAULTS[LETTERS.index(letter) % 4] in ("blank", "duplicate") else letter


def choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that take one turn from `state`, in the order of their letters: letter, cost, next state."""
    out = [("D", DELETE, state)]
    if symbol != "-":
        extra = TRUNCATED * (FAULTS[LETTERS.index(symbol) % 4] == "truncated")
        after = kept_state(INITIALS[LETTERS.index(symbol) // 4], state)
        if after is not None:
            out.append(("K", KEEP + extra, after))
        out.append(("R", REROLE + extra, NEXT[state]))
    return out


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Min-plus product: the cheapest way through `a` and then `b`."""
    return np.minimum((a[:, :, None] + b[None, :, :]).min(axis=1), FAR)


def insertions() -> np.ndarray:
    """Cheapest way from state to state by inserted turns alone."""
    one = np.full((4, 4), FAR)
    np.fill_diagonal(one, 0)
    for state, after in enumerate(NEXT):
        one[state, after] = INSERT
    return product(product(one, one), one)


class Repairer:
    """Finds the cheapest edits of a conversation given as letters; keeps the matrix powers it has used."""

    def __init__(self) -> None:
        self.inserted = insertions()
        self.powers: dict[str, list[np.ndarray]] = {}
        self.last = self.inserted[:, [START, ASSISTANT]].min(axis=1)

    def matrix(self, symbol: str, exponent: int) -> np.ndarray:
        """The matrix of 2**exponent turns with this symbol."""
        known = self.powers.setdefault(symbol, [])
        if not known:
            one = np.full((4, 4), FAR)
            for state in range(4):
                for _, cost, after in choices(symbol, state):
                    one[state, after] = min(one[state, after], cost)
            known.append(product(self.inserted, one))
        while len(known) <= exponent:
            known.append(product(known[-1], known[-1]))
        return known[exponent]

    def before(self, symbol: str, length: int, rest: np.ndarray) -> np.ndarray:
        """Cost to the end from each state before a run, given the cost `rest` after it."""
        exponent = 0
        while length:
            if length & 1:
                rest = (self.matrix(symbol, exponent) + rest).min(axis=1)
            length >>= 1
            exponent += 1
        return rest

    def repair(self, letters: str) -> tuple[int, str]:
        """The least cost and its edits, the first ones in the order of their letters if several cost the same."""
        runs = [(s, len(list(run))) for s, run in groupby(map(symbol, letters))]
        after = [self.last]
        for s, length in reversed(runs):
            after.append(self.before(s, length, after[-1]))
        state, edits = START, []
        cost = int(after.pop()[START])
        for s, length in runs:
            rest = after.pop()
            while length:
                piece = min(length, PIECE)
                length -= piece
                # Costs before each turn of the piece, from its last turn back to its first.
                steps = [self.before(s, length, rest)]
                for _ in range(piece):
                    steps.append((self.matrix(s, 0) + steps[-1]).min(axis=1))
                for i in range(piece, 0, -1):
                    state = self._take(s, state, steps[i], steps[i - 1], edits)
        while self.last[state]:
            edits.append("I")
            state = NEXT[state]
        return cost, "".join(edits)

    @staticmethod
    def _take(s: str, state: int, here: np.ndarray, there: np.ndarray, edits: list[str]) -> int:
        """Append the edits up to and with that of one turn; returns the state after it."""
        while True:
            options = choices(s, state)
            options.insert(1, ("I", INSERT, -1))
            for edit, cost, after in options:
                rest = here[NEXT[state]] if edit == "I" else there[after]
                if cost + rest == here[state]:
                    break
            edits.append(edit)
            if edit != "I":
                return after
            state = NEXT[state]


def repair_function():
    """A column function: the letters of a conversation, one string for each block, to its repair."""
    names = ["blank", "duplicate", "truncated", "illegal", "cost"]
    kind = pa.struct([*((n, pa.int64()) for n in names), ("edits", pa.list_(pa.string())), ("states", pa.list_(pa.int32()))])

    def judge(repairer: Repairer, blocks: tuple[str, ...]) -> dict:
        letters = "".join(blocks)
        place = [LETTERS.index(x) for x in letters]
        faults = [FAULTS[p % 4] for p in place]
        roles = "".join(INITIALS[p // 4] for p in place)
        cost, edits = repairer.repair(letters)
        out = {n: faults.count(n) for n in names[:3]}
        out["illegal"] = sum(a + b not in ORDERLY for a, b in zip(roles, roles[1:], strict=False))
        out["cost"], out["edits"], out["states"] = cost, [], []
        # A block's edits start right after those of the last turn before it.
        at, turn, state = 0, 0, START
        for block in blocks:
            start, end = at, turn + len(block)
            out["states"].append(state)
            while turn < end:
                state = state_after(edits[at], roles[turn], state)
                turn += edits[at] != "I"
                at += 1
            out["edits"].append(edits[start:at])
        out["edits"][-1] += edits[at:]
        return out

    def run(batches):
        repairer = Repairer()
        for batch in batches:
            known: dict[tuple[str, ...], dict] = {}
            rows = [tuple(r) for r in batch.to_pylist()]
            for r in rows:
                if r not in known:
                    known[r] = judge(repairer, r)
            yield pa.array([known[r] for r in rows], kind)

    return arrow_udf(run, ", ".join(f"{n} long" for n in names) + ", edits array<string>, states array<int>", ArrowUDFType.SCALAR_ITER)


def _key() -> Column:
    """Equal for turns of equal role and text."""
    part = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))
    return F.unhex(F.md5(F.concat(part("role"), F.lit("\n"), part("text")).cast("binary")))


def _letter(later: Column) -> Column:
    """A turn's letter, from its columns `initial`, `blank` and `cut`; `later` tells that it repeats an earlier one."""
    fault = F.when(F.col("blank"), 2).when(later, 3).when(F.col("cut"), 1).otherwise(0)
    return F.substring(F.lit(LETTERS), 4 * F.col("initial") + fault + 1, F.lit(1))


def judge_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation (`conv_id`, `turn`, `role`, `text`) with its faults and cheapest edits.

    Columns: conv_id, gaps (turn numbers missing between the first and the last), the counts blank,
    duplicate, truncated and illegal (neighbouring roles that must not follow each other), cost, and
    blocks: array of (block, edits, state), where state is that of the grammar before the block.

    A turn has one fault at most: blank (no visible character, NULL text included), else duplicate
    (role and text of an earlier turn), else truncated (does not end in `.`, `!` or `?`). Turns stand in the order of
    their number, NULL first; those of one number by role and a hash of their text. Edits are letters:
    Keep, Delete, Insert an empty turn, Rerole to user or assistant.
    """
    text = F.coalesce("text", F.lit(""))
    initial = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left(F.coalesce("role", F.lit("?")), F.lit(1))), F.lit(0)) - 1, F.lit(3))
    slim = turns.select(
        # Structs are equal where both hold NULL, which plain join keys are not.
        F.struct("conv_id").alias("conv"),
        "turn",
        F.shiftright("turn", BLOCK_BITS).alias("block"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.when(F.col("role") == "", 3).otherwise(initial).alias("initial"),
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~text.rlike(rf"[.!?]{SPACE}*\z")).alias("cut"),
        _key().alias("key"),
    )
    # Equal turns of one number become one row before anything is shuffled.
    same = slim.groupBy("conv", "block", "turn", "role", "initial", "blank", "cut", "key").agg(F.count("*").alias("n"))
    firsts = same.groupBy("conv", "key").agg(F.min(F.struct("turn")).alias("first"))
    met = same.join(firsts, ["conv", "key"])
    repeats = F.repeat(_letter(F.lit(True)), (F.col("n") - 1).cast("int"))
    letters = F.concat(_letter(F.struct("turn") > F.col("first")), repeats)
    in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "key", letters.alias("letters"))))
    blocks = met.groupBy("conv", "block").agg(
        F.array_join(F.transform(in_order, lambda t: t["letters"]), "").alias("letters"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.size(F.array_distinct(F.collect_list("turn"))).alias("numbers"),
    )
    whole = blocks.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("block", "letters"))).alias("blocks"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
    )
    judged = whole.withColumn("repair", repair_function()(F.transform("blocks", lambda b: b["letters"])))
    edits = F.transform(
        F.arrays_zip("blocks.block", "repair.edits", "repair.states"), lambda b: F.struct(b["block"], b["edits"], b["states"].alias("state"))
    )
    counts = [f"repair.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    return judged.select("conv.conv_id", "gaps", *counts, edits.alias("blocks"))


def repaired_turns(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns that the edits leave: conv_id, block, place, edit, role and text.

    `judged` comes from `judge_conversations` on the same turns. `block` (NULL first) and then `place`
    give the order. Each block is read in order by one task, its edits first, so texts are shuffled once.
    """
    given = turns.select(
        "conv_id",
        F.shiftright("turn", BLOCK_BITS).alias("block"),
        F.lit(None).cast("struct<edits: string, state: int>").alias("plan"),
        "turn", "role", "text", _key().alias("key"),
    )
    plans = judged.select("conv_id", F.explode("blocks").alias("b")).select("conv_id", "b.block", F.struct("b.edits", "b.state").alias("plan"))
    rows = plans.unionByName(given, allowMissingColumns=True).repartition("conv_id", "block")
    order = ["conv_id", "block", F.col("plan").isNull(), "turn", F.coalesce("role", F.lit("")), "key"]
    ids, blocks = (given.schema[c].dataType.simpleString() for c in ("conv_id", "block"))
    schema = f"conv_id {ids}, block {blocks}, place long, edit string, role string, text string"
    return rows.sortWithinPartitions(*order).drop("turn", "key").mapInArrow(_apply_edits, schema)


def _apply_edits(batches):
    """Turns behind the plan of their block, to what its edits leave of them."""
    edits, at, state = "", 0, START
    for batch in batches:
        roles = batch.column("role").to_pylist()
        kept = []  # row in the batch, place, edit, role
        for row, plan in enumerate(batch.column("plan").to_pylist()):
            if plan is not None:
                edits, at, state = plan["edits"], 0, plan["state"]
            else:
                role = roles[row]
                state = state_after(edits[at], (role or "?")[0], state)
                if edits[at] != "D":
                    kept.append((row, at, edits[at], role if edits[at] == "K" else ROLE_OF[state]))
                at += 1
            while at < len(edits) and edits[at] == "I":
                state = NEXT[state]
                kept.append((row, at, "I", ROLE_OF[state]))
                at += 1
        rows, places, letters, roles = (pa.array([k[i] for k in kept], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string())))
        inserted = pc.equal(letters, "I")
        texts = pc.if_else(inserted, pa.scalar("", pa.string()), batch.column("text").take(rows).cast(pa.string()))
        columns = [batch.column("conv_id").take(rows), batch.column("block").take(rows), places, letters, roles, texts]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "block", "place", "edit", "role", "text"])
