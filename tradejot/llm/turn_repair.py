"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or turns of user and assistant in pairs, after one
system turn at most. Turns can be kept, given another role or deleted, and empty
turns inserted; blank and repeated turns must go.

All edits of a conversation form a graph: places between turns, each with what
may follow there. The weight of a way to the end is one whole number: its high
digits are the cost, its low digits the edits' initials, first edit foremost, in
a fixed number of places of which those after the last edit are zero. So the
smaller number is the cheaper way and, of equally cheap ones, the one whose
initials come first in the alphabet. The graph is walked from the end, and plain
minimum decides at every place.

Spark judges the turns. A task sees a conversation as one letter a turn, never its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradejot.llm.digests import joined_sha256
from tradejot.llm.tables import stored

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; the last is of leaving a truncated turn
_SPACE = r"^[\x20\x09-\x0D]*\z"
_CUT_SHORT = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"

_EDITS = {"D": 1, "I": 2, "K": 3, "R": 4}  # digits, in the order of the alphabet
_BITS = 3
# What may follow in each state: nothing said yet, after system, after user, after assistant.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_MAY_END = (True, False, False, True)
_ROLES = {"u": "user", "a": "assistant"}


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the initials of the edits that repair a conversation.

    ``turns`` has a letter for each turn: the initial of its role, ``s``, ``u``,
    ``a`` or ``x`` for another, in upper case if it is truncated; ``-`` must go.
    """
    places = _BITS * (len(_NEXT) * (len(turns) + 1))  # between two turns, no state is worth passing twice
    letters = (1 << places) - 1

    def then(edit: str, cost: int, rest: int | None) -> list[int]:
        if rest is None:
            return []
        return [((rest >> places) + cost << places) | _EDITS[edit] << places - _BITS | (rest & letters) >> _BITS]

    def with_inserts(ways: list[int | None]) -> list[int | None]:
        for _ in _NEXT:
            ways = [
                min([*([] if way is None else [way]), *(x for role, after in follows.items() if role != "s" for x in then("I", INSERT, ways[after]))], default=None)
                for way, follows in zip(ways, _NEXT)
            ]
        return ways

    ways = with_inserts([0 if end else None for end in _MAY_END])
    for turn in reversed(turns):
        role, left = turn.lower(), TRUNCATED * turn.isupper()
        here = []
        for state, follows in enumerate(_NEXT):
            options = then("D", DELETE, ways[state])
            if turn != "-":
                if role in follows:
                    options += then("K", left, ways[follows[role]])
                for other in follows.keys() - {"s"}:
                    options += then("R", RELABEL + left, ways[follows[other]])
            here.append(min(options, default=None))
        ways = with_inserts(here)
    best, edits = ways[0], []
    for at in range(places - _BITS, -1, -_BITS):
        if not (digit := best >> at & (1 << _BITS) - 1):
            break
        edits.append(" DIKR"[digit])
    return best >> places, "".join(edits)


def repaired_roles(turns: str, edits: str) -> list[tuple[int | None, str | None]]:
    """The turns of a repaired conversation: each one's old place, from 1, if it had one, and its new role, if it gets one."""
    out, state, place = [], 0, 0
    for edit in edits:
        place += edit != "I"
        if edit == "D":
            continue
        role = turns[place - 1].lower() if edit == "K" else next(r for r in _NEXT[state] if r != "s")
        out.append((None if edit == "I" else place, None if edit == "K" else _ROLES[role]))
        state = _NEXT[state][role]
    return out


def judged_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the conversation, from 1, and its first ``fault``: blank, duplicate or truncated.

    Turns are taken by ``turn``, null first, ties by role and text. A turn is a
    duplicate if role and text were seen earlier, and truncated if its text doesn't
    end with a full stop, an exclamation or a question mark. Null roles and texts
    count as empty; rows without a conv_id belong to no conversation.
    """
    own = turns.filter("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text"))
    ).withColumn("_hash", F.md5("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    seen = Window.partitionBy("conv_id", "role", "_hash").orderBy("place")
    before = Window.partitionBy("conv_id").orderBy("place")
    fault = (
        F.when(F.col("text").rlike(_SPACE), "blank")
        .when(F.row_number().over(seen) > 1, "duplicate")
        .when(F.col("text").rlike(_CUT_SHORT), "truncated")
    )
    pair = F.concat(F.substring(F.lag("role").over(before), 1, 1), F.substring("role", 1, 1))
    placed = own.withColumn("place", F.row_number().over(order)).withColumn("fault", fault)
    return placed.withColumn("illegal", F.when(F.col("place") > 1, ~F.coalesce(pair.isin("su", "ua", "au"), F.lit(False))).otherwise(False)).drop("_hash")


def edits_of(judged: DataFrame) -> DataFrame:
    """For each conversation ``cost`` and ``audit``, the edits' initials, counts of its faults, and ``repaired``, what it becomes."""
    initial = F.substring("role", 1, 1)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").otherwise(
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    )
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    conversations = judged.withColumn("_letter", letter).groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == x, F.lit(False))).alias(x) for x in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.expr("listagg(_letter, '') within group (order by place)").alias("_letters"),
    )

    @F.arrow_udf("cost bigint, audit string, repaired array<struct<place: int, role: string>>")
    def edits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        turn = pa.struct([("place", pa.int32()), ("role", pa.string())])
        kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("repaired", pa.list_(turn))])
        for batch in batches:
            found = []
            for turns in batch.to_pylist():
                cost, audit = cheapest_edits(turns)
                roles = [{"place": place, "role": role} for place, role in repaired_roles(turns, audit)]
                found.append({"cost": cost, "audit": audit, "repaired": roles})
            yield pa.array(found, kind)

    return conversations.withColumn("_edits", edits("_letters")).select("*", "_edits.*").drop("_letters", "_edits")


def repaired_turns(judged: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` from 0, ``role`` and ``text``; inserted texts are empty."""
    wanted = edits.select("conv_id", F.posexplode("repaired").alias("turn", "_new")).select("conv_id", "turn", "_new.place", F.col("_new.role").alias("_role"))
    old = judged.select("conv_id", "place", "role", "text")
    return wanted.join(old, ["conv_id", "place"], "left").select(
        "conv_id", "turn", F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair, and a digest of the repaired turns.

    ``conversations(conv_id)`` adds those that have no turns, with zeros and no edits.
    """
    judged = stored(judged_turns(turns), "judged-turns")
    edits = stored(edits_of(judged), "turn-edits")
    lines = repaired_turns(judged, edits)
    digests = joined_sha256(lines, ["conv_id"], [F.col("turn")], F.concat("role", F.lit(":"), "text"), "\n")
    found = edits.drop("repaired")
    if conversations is not None:
        found = conversations.select("conv_id").filter("conv_id is not null").distinct().join(found, "conv_id", "left")
    return found.join(digests, "conv_id", "left").select(
        "conv_id",
        *(F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
