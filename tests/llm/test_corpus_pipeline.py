"""Each stage of the corpus pipeline on a table with one planted case for it.  All texts and credentials are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from weatherloom.llm import tokenizer
from weatherloom.session import work_dir
from weatherloom.sources.tables import table_path

SECRET = "password: hunter22hunter"


def test_every_stage_takes_effect(spark):
    rnd = random.Random(9)
    prose = [" ".join(f"word{rnd.randrange(4000)}" for _ in range(80)) + "." for _ in range(200)]
    texts = prose + [prose[3] + " again", prose[4], f"{SECRET} " + prose[5][::-1].replace(".", ""), "%%% ### " * 40, "too short", None]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    folder = work_dir(spark, "pipeline_test")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(table_path(folder, "documents"))

    after = {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        after[name] = docs.collect()
        assert name == "token ids" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]

    assert {r.doc_id for r in after["quality rules"]} == set(range(203))
    assert {r.doc_id for r in after["near duplicates"]} == set(range(203)) - {200, 201}
    masked = {r.doc_id: r for r in after["secrets"]}
    assert len(masked) == 201 and "hunter" not in masked[202].text and masked[202].n_chars == len(masked[202].text)
    assert all(masked[i].text == prose[i] for i in range(200))
    taken = Counter(r.doc_id for r in after["source mix"])
    assert set(taken.values()) <= {1, 2} and abs(sum(taken.values()) - 1.5 * 201) <= 2
    known = tokenizer.load(tokenizer.definition())
    assert Counter(r.doc_id for r in after["token ids"]) == taken
    assert all(r.decoded == known.decode(known.encode(masked[r.doc_id].text, add_special_tokens=False).ids, skip_special_tokens=False)
               for r in after["token ids"])
    assert corpus_pipeline.run(spark, folder).count() == sum(taken.values())
