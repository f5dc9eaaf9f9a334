"""Removal of common lines against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from weatherloom.llm.line_runs import WHITE_SPACE, LineRuns, drop_common_lines
from weatherloom.session import work_dir

DOCS = "doc_id long, text string, keys string, row int, batch string"
LINE = "line {} of some forty characters, or even more"


@pytest.fixture(scope="module")
def docs(spark):
    """Common lines in other case and spacing, odd texts, repeated rows and ids; the last three columns clash with names inside."""
    rnd = random.Random(1)
    rows = []
    for i in range(60):
        lines = [LINE.format(min(int(rnd.expovariate(0.2)), 30)) for _ in range(rnd.randrange(6))] + ["short", LINE.format(100 + i)]
        rows.append((i, "\n".join(rnd.choice([x, x.upper(), f"\t {x}\r"]) for x in lines), "k", 1, "b"))
    odd = [None, "", "\n\n", " \n" + "É" * 40 + "\n" + "é" * 40, (LINE.format(1) + "\n") * 20_000, "x" * 1_200_000]
    rows += [(100 + i, text, None, None, None) for i, text in enumerate(odd)]
    return spark.createDataFrame(rows + rows[:4] + [(None, LINE.format(0), "k", 1, "b")], DOCS)


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE_SPACE))


def without_common_lines(rows, least_docs):
    holders = defaultdict(list)
    for r in rows:
        for k in {key(x) for x in (r.text or "").split("\n")}:
            if len(k) >= 40:
                holders[k].append(-1 if r.doc_id is None else r.doc_id)
    keeper = {k: max(ids) for k, ids in holders.items() if len(ids) >= least_docs}
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if keeper.get(key(x), r.doc_id) in (r.doc_id, -1 if r.doc_id is None else r.doc_id)]
        yield r.doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("least_docs", [2, 5])
def test_equals_plain_python(docs, least_docs):
    got = drop_common_lines(docs, least_docs=least_docs).select("row.doc_id", "n_lines", "n_dropped", "kept").collect()
    expected = Counter(without_common_lines(docs.collect(), least_docs))
    assert Counter(map(tuple, got)) == expected
    assert sum(n for _, _, n, _ in expected) > 50


def test_empty_table_and_other_columns(spark, docs):
    assert drop_common_lines(docs.limit(0)).count() == 0
    rows = drop_common_lines(docs).select("row.*")
    assert rows.columns == docs.columns and rows.exceptAll(docs).count() == 0


def test_runs_are_merged_by_level_and_found_again(spark):
    name, folder = f"test_runs_{uuid.uuid4().hex[:8]}", work_dir(spark, "test_runs")
    levels = []
    for batch in range(9):
        held = spark.range(batch, batch + 30).select((F.lit(100) - batch).alias("doc_id"), F.unhex(F.md5(F.col("id").cast("string"))).alias("key"))
        index = LineRuns(spark, name, folder, least_docs=4)  # a new object each time: the catalog knows the runs
        index.add(held)
        levels.append([run[0] for run in index.runs()])
    assert levels == [[0], [0, 0], [1], [1, 0], [1, 0, 0], [1, 1], [1, 1, 0], [1, 1, 0, 0], [2]]
    common = index.common().collect()
    assert len(common) == 32 and {r.keeper for r in common} == set(range(95, 101))
