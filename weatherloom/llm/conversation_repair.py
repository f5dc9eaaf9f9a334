"""Repair of conversations whose turns are lost, blank, repeated, cut off or in the wrong role.

A sound conversation is an optional system turn, then user and assistant in turn.
Each conversation becomes a signature, one symbol for each turn's role and fault.
The repair of a turn and all after it depends on two things only: the rest of the
signature and the role that is due.  So all conversations share one automaton of
signatures, built from the end: a node is a distinct ending, and the cheapest way
on from it is worked out once for each role that may be due.

Sorted by their reversed text, signatures with a common ending lie together.  A task
that goes through a range of them keeps only the nodes of the current one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.llm.line_runs import WHITE_SPACE
from weatherloom.session import cut_lineage

#: What each edit costs, and what a turn that was cut off costs if it stays.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Where a conversation can stand: at its start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that is due at each of these, and where the conversation stands after it.
DUE, NEXT = "uuau", (USER, USER, ASSISTANT, USER)
#: The edits of a plan, in order of preference at equal cost: delete, insert (u, a), keep, change role (U, A).
ORDER = {"D": 0, "u": 1, "a": 1, "K": 2, "U": 3, "A": 3}

Way = tuple[int, str, object]


def _node(symbol: str, after: tuple[Way, ...] | None) -> tuple[Way, ...]:
    """The cheapest way on from each state: its cost, its first edit, and the way that follows.

    ``after`` is the node of the rest of the signature; without it, the signature has ended.
    """
    ways: list[Way | None] = []
    for state in range(4):
        if after is None:
            ways.append((0, "", None) if state in (START, ASSISTANT) else None)
            continue
        options = [(DELETE + after[state][0], "D", after[state])]
        if symbol != "x":
            stays = CUT_OFF if symbol.isupper() else 0
            role = symbol.lower()
            if role == "s" and state == START:
                options.append((stays + after[SYSTEM][0], "K", after[SYSTEM]))
            follow = after[NEXT[state]]
            options.append((stays + follow[0], "K", follow) if role == DUE[state]
                           else (stays + REROLE + follow[0], DUE[state].upper(), follow))
        ways.append(min(options, key=lambda way: (way[0], ORDER[way[1]])))
    found = list(ways)
    for state in (ASSISTANT, USER, SYSTEM, START):  # inserting leads to another state of the same node
        follow = ways[NEXT[state]] if state in (USER, ASSISTANT) else found[USER]
        if follow is not None:
            added = (INSERT + follow[0], DUE[state], follow)
            if ways[state] is None or (added[0], ORDER[added[1]]) < (ways[state][0], ORDER.get(ways[state][1], -1)):
                found[state] = added
    return tuple(found)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and plan of each reversed signature; they come sorted, so ``nodes`` holds all that the next one can share."""
    last, nodes = "", [_node("", None)]
    for batch in batches:
        costs, plans = [], []
        for ending in batch.column("ending").to_pylist():
            shared = 0
            while shared < min(len(last), len(ending)) and last[shared] == ending[shared]:
                shared += 1
            del nodes[shared + 1:]
            for symbol in ending[shared:]:
                nodes.append(_node(symbol, nodes[-1]))
            way, edits = nodes[-1][START], []
            costs.append(way[0])
            while way[2] is not None:
                edits.append(way[1])
                way = way[2]
            plans.append("".join(edits))
            last = ending
        yield pa.RecordBatch.from_arrays([batch.column("ending"), pa.array(costs, pa.int64()), pa.array(plans, pa.string())],
                                         names=["ending", "cost", "plan"])


def cheapest_plans(signatures: DataFrame) -> DataFrame:
    """Rows ``signature, cost, plan`` for the distinct values of ``signature``.

    A signature has a symbol for each turn: ``x`` if it must go, else the role's initial
    (``s``, ``u``, ``a``, or ``o`` for any other), as a capital if the turn was cut off.  A
    plan has the edits in order: D delete, u and a insert a turn, K keep, U and A change the role.
    """
    endings = signatures.select(F.reverse("signature").alias("ending")).distinct()
    parts = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return endings.repartitionByRange(parts, "ending").sortWithinPartitions("ending") \
        .mapInArrow(_plans, "ending string, cost long, plan string") \
        .select(F.reverse("ending").alias("signature"), "cost", "plan")


def _last_char(text: str) -> Column:
    """The last character of a text that is no white space; empty without any."""
    return F.substring(F.btrim(text, F.lit(WHITE_SPACE)), -1, 1)


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns ``conv_id, turn, role, text`` in order, with ``place`` (from 1), ``fault``, ``symbol``, ``illegal`` and ``fresh``.

    ``fault`` is the first that applies: blank, duplicate (role and text as in an earlier
    turn), truncated (no ``.``, ``!`` or ``?`` at the end).  ``illegal`` says that the role
    doesn't follow from the one before, ``fresh`` that the turn number is a new one.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial, last = F.substring("role", 1, 1), _last_char("text")
    fault = F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return rows.withColumns({
        "place": F.row_number().over(order),
        "illegal": ~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au"),
        "fresh": F.coalesce(F.col("turn") != F.lag("turn").over(order), F.isnotnull("turn")),
    }).withColumn("fault", fault).withColumn(
        "symbol", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faults and cheapest repair of each conversation, and the repaired turns.

    The first result has a row for each ``conv_id``: ``gaps`` (turn numbers missing between
    the least and the largest), ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost``
    and ``audit``, the initials of the edits: Delete, Insert, Keep, Rerole.  The second has
    ``conv_id, place, part, role, text``: sorted by place and part, the repaired conversation.

    Turns are taken by number, null first, equal numbers by role and text.  A null role or
    text is one space: such a role fits nowhere, such a text is blank.  Turns with a null
    ``conv_id`` are one conversation.  Other columns are left out; an empty table gives no
    rows.  A conversation is sorted in one task, which spills if it is long.
    """
    rows = cut_lineage(marked_turns(turns))

    def number(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - number(F.col("fresh")), F.lit(0)).alias("gaps"),
        *(number(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        number(F.col("illegal")).alias("illegal"), F.expr("listagg(symbol) within group (order by place)").alias("signature"))
    found = cut_lineage(found)
    found = cut_lineage(found.join(cheapest_plans(found), "signature"))
    # Each turn takes the edits up to its own; what is inserted at the end has no turn.
    steps = found.select("conv_id", F.posexplode(F.regexp_extract_all(F.concat("plan", F.lit("E")), F.lit("[ua]*[DKUAE]"), F.lit(0)))
                         .alias("before", "edits")).select("conv_id", (F.col("before") + 1).alias("place"), "edits")
    edits = steps.join(rows.select(F.col("conv_id").alias("of"), F.col("place").alias("at"), "role", "text"),
                       F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")), "left") \
        .select("conv_id", "place", "role", "text", F.posexplode(F.split("edits", "")).alias("part", "edit"))
    new_role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    repaired = edits.where("edit not in ('D', 'E', '')").select(
        "conv_id", "place", "part", new_role.alias("role"), F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                        F.translate("plan", "uaUA", "IIRR").alias("audit")), repaired


def repair_report(turns: DataFrame) -> DataFrame:
    """The first result of ``repair``, with ``repaired_sha256``: the digest of the repaired ``role:text`` lines."""
    found, repaired = repair(turns)
    texts = repaired.groupBy("conv_id").agg(F.expr(
        "listagg(concat(role, ':', text), '\n') within group (order by struct(place, part))").alias("whole"))
    return found.join(texts.select(F.col("conv_id").alias("of"), "whole"), F.col("conv_id").eqNullSafe(F.col("of")), "left") \
        .select(*found.columns, F.sha2(F.coalesce("whole", F.lit("")), 256).alias("repaired_sha256"))
