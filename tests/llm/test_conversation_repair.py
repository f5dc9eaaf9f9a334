"""Repair of conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import Counter, defaultdict

import pytest

from weatherloom.llm.conversation_repair import cheapest_plans, repair, repair_report

TURNS = "conv_id long, turn long, role string, text string, place string, edits int"


def cheapest(signature):
    """Cost and edits of the cheapest repair, equal costs by the edits' initials: the first end that a search over all edits reaches."""
    heap, seen = [(0, "", 0, "start", "")], set()
    while True:
        cost, audit, at, last, plan = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(signature) and last in ("start", "a"):
            return cost, plan
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", at, due, plan + due))
        if at < len(signature):
            symbol = signature[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, plan + "D"))
            stays = cost + (5 if symbol.isupper() else 0)
            if symbol.lower() == due or symbol.lower() == "s" and last == "start":
                heapq.heappush(heap, (stays, audit + "K", at + 1, symbol.lower(), plan + "K"))
            if symbol != "x":
                heapq.heappush(heap, (stays + 1, audit + "R", at + 1, due, plan + due.upper()))


def test_plans_equal_a_search_over_all_edits(spark):
    rnd = random.Random(4)
    signatures = {"".join(rnd.choice("suaoSUAOx" if rnd.random() < 0.4 else "ua") for _ in range(rnd.randrange(12))) for _ in range(1500)}
    signatures.add("uaUx" * 600)
    got = cheapest_plans(spark.createDataFrame([(s,) for s in [*signatures, "ua", "ua"]], "signature string")).collect()
    assert {r.signature: (r.cost, r.plan) for r in got} == {s: cheapest(s) for s in signatures | {"ua"}}
    assert len(got) == len(signatures | {"ua"})


@pytest.fixture(scope="module")
def turns(spark):
    """Faulty and odd turns, repeated rows; the last two columns clash with names inside."""
    rnd = random.Random(5)
    rows = [(c, t, rnd.choice(["user", "assistant", "system", "tool", None]) if rnd.random() < 0.3 else ("user", "assistant")[t % 2],
             rnd.choice(["Yes.", "No!", "cut off", "", " \n", None, f"Text {t}? ", "é."]), "p", 1)
            for c in range(80) for t in range(rnd.randrange(1, 9)) if rnd.random() < 0.9]
    rows += [(200, None, "user", "No number.", None, None), (200, 5, "assistant", "x" * 300_000 + ".", None, None), (201, None, None, None, None, None)]
    rows += [(202, t, ("user", "assistant")[t % 2], f"Turn {t}.", "p", 1) for t in range(3000)]
    return spark.createDataFrame(rows + rows[:20] + [(None, 1, "user", "Hello.", "p", 1)], TURNS)


def test_report_equals_plain_python(turns):
    talks = defaultdict(list)
    for r in turns.collect():
        talks[r.conv_id].append((r.turn, " " if r.role is None else r.role, " " if r.text is None else r.text))
    expected = {}
    for conv_id, rows in talks.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        numbers, seen, faults, signature = {r[0] for r in rows} - {None}, set(), Counter(), ""
        for _, role, text in rows:
            bare = text.strip(" \t\n\x0b\x0c\r")
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
            seen.add((role, text))
            faults[fault] += 1
            known = role[0] if role[0] in "sua" else "o"
            signature += "x" if fault in ("blank", "duplicate") else known.upper() if fault else known
        cost, plan = cheapest(signature)
        repaired, at = [], 0
        for edit in plan:
            name = {"u": "user", "a": "assistant"}.get(edit.lower())
            if edit not in "ua":
                _, role, text = rows[at]
                at += 1
            if edit != "D":
                repaired.append(f"{name or role}:{'' if edit in 'ua' else text}")
        expected[conv_id] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults["blank"], faults["duplicate"], faults["truncated"],
            sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost,
            plan.translate(str.maketrans("uaUA", "IIRR")), hashlib.sha256("\n".join(repaired).encode()).hexdigest())
    got = repair_report(turns).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def test_repaired_turns_alternate(turns):
    found, repaired = repair(turns)
    talks = defaultdict(str)
    for r in sorted(repaired.collect(), key=lambda r: (r.place, r.part)):
        talks[r.conv_id] += r.role[0]
    assert all(roles.removeprefix("s").replace("ua", "") == "" for roles in talks.values())
    assert found.count() == turns.select("conv_id").distinct().count()


def test_empty_table(turns):
    assert repair_report(turns.limit(0)).count() == 0
