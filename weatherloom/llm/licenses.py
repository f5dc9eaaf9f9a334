"""License notices and license texts, found by likeness to templates.

Stretches of a text, each about as long as a template, are compared with it by the
Dice coefficient of their sets of word pairs.  Most texts hold none of the words that a
match needs, and few hold enough pairs of a template, so few are compared at all.
Everything is a column expression: the scan needs no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from importlib import resources
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
       "the Free Software Foundation; either version {1} of the License, or (at your option) any later version")
CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Notices as authors put them into their files.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "under the Apache License 2.0"],
    "MIT": ["Released under the MIT License", "under the MIT License", "The MIT License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "GNU General Public License version 2",
                GNU.format("General Public License", 2)],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "GNU General Public License version 3",
                GNU.format("General Public License", 3)],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", GNU.format("Lesser General Public License", "2.1")],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", GNU.format("Lesser General Public License", 3)],
    "AGPL-3.0": ["GNU Affero General Public License version 3", GNU.format("Affero General Public License", 3)],
    "BSD-2-Clause": ["under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met", "under the BSD 3-Clause License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "under the Mozilla Public License 2.0"],
    **{f"CC-{kind}-4.0": [f"This work is licensed under a Creative Commons {name} 4.0 International License",
                          f"Creative Commons {name} 4.0", f"Licensed under CC {kind} 4.0", f"under CC {kind} 4.0"]
       for kind, name in CREATIVE.items()},
    "all-rights-reserved": ["All rights reserved"],
}
#: Licenses whose full text lies in ``license_texts``.
TEXTS = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"]
#: Word pairs of the longest notice; its numbers name a version, those of longer templates count sections.
NOTICE = 60


def known_templates() -> dict[str, list[str]]:
    """The notices and full texts of each license; the texts are read on the driver (under 200 KB)."""
    folder = resources.files(__package__) / "license_texts"
    full = {name: [(folder / f"{name}.txt").read_text("utf-8")] for name in TEXTS}
    return {name: NOTICES.get(name, []) + [f"SPDX-License-Identifier: {name}"] * (name in full) + full.get(name, [])
            for name in [*NOTICES, *(n for n in TEXTS if n not in NOTICES)]}


def words(text: Column) -> Column:
    """The words of ``text`` in lower case, without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(found: Column) -> Column:
    """The pairs of words that follow each other, in order."""
    return F.zip_with(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))),
                      F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def signs(pairs: Sequence[str], needed: float) -> set[str]:
    """Word pairs of a notice, or long words of a full text, of which every text with ``needed`` of ``pairs`` has one."""
    if len(pairs) <= NOTICE:
        return set(sorted(pairs, key=len)[max(0, math.ceil(needed) - 1):])
    chosen, left = set(), set(pairs)
    while left and len(left) >= needed:
        counts = Counter(w for pair in left for w in set(pair.split()))
        word = max(counts, key=lambda w: (min(len(w), 7), counts[w], w))
        chosen.add(word)
        left = {pair for pair in left if word not in pair.split()}
    return chosen


def one_of(marks: set[str]) -> str:
    """A pattern for any of ``marks`` as whole words, by first letter so that most words are passed over at once."""
    by_letter = groupby(sorted(marks), key=lambda mark: mark[0])
    rest = (first + "(?:" + "|".join(mark[1:].replace(" ", r"[^\p{L}\p{N}]+") for mark in same) + ")" for first, same in by_letter)
    return r"(?<![\p{L}\p{N}])(?:" + "|".join(rest) + r")(?![\p{L}\p{N}])"


def scan(docs: DataFrame, text: str = "text", found: str = "licenses",
         templates: Mapping[str, str | Sequence[str]] | None = None, least: float = 0.8) -> DataFrame:
    """``docs`` with the licenses each text names: ``license`` and ``score``, the best of each, by name.

    ``templates`` has one or more templates of two words or more for each license, by
    default ``known_templates()``.  A stretch of a text matches if the Dice coefficient
    of their word pairs is ``least`` or more, no other license is closer to it, and the
    numbers of a short notice are all there.  Stretches begin at every word for
    notices, and at every 48th part of the length of longer templates.  A license found
    only within the text of another isn't named.  Null, empty and blank texts have an
    empty list; repeated rows stay; an existing column ``found`` is replaced.
    """
    share, known, marks = least / (2 - least), [], set()
    for name, notices in (known_templates() if templates is None else templates).items():
        for notice in [notices] if isinstance(notices, str) else notices:
            cleaned = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
            row = [f"{a} {b}" for a, b in zip(cleaned, cleaned[1:])]
            pairs = sorted(set(row))
            marks |= signs(pairs, share * len(pairs))
            numbers = [p for p in pairs if any(c.isdigit() for c in p)] if len(pairs) <= NOTICE else []
            known.append((name, len(row), pairs, numbers))

    def listed(pairs: Sequence[str]) -> Column:
        return F.split(F.lit("|".join(pairs)), r"\|")

    table = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(length).alias("length"), listed(pairs).alias("pairs"),
                               F.lit(len(numbers)).alias("n_numbers"), listed(numbers or ["-"]).alias("numbers"))
                      for name, length, pairs, numbers in known))

    def score(part: Column, t: Column) -> Column:
        dice = 2 * F.size(F.array_intersect(part, t["pairs"])) / (F.size(part) + F.size(t["pairs"]))
        return F.when((t["n_numbers"] == 0) | (F.size(F.array_intersect(t["numbers"], part)) == t["n_numbers"]), dice).otherwise(0.0)

    def best(pairs: Column, near: Column, t: Column) -> Column:
        """The closest stretch for template ``t``: score, start and end; null if none matches."""
        step = F.greatest(F.lit(1), F.floor(t["length"] / 48)).cast("int")
        starts = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1, step),
                          lambda i: (step > 1) | F.array_contains(t["pairs"], F.get(pairs, i)))
        lengths = F.sequence(F.ceil(t["length"] * share).cast("int"), F.ceil(t["length"] / share).cast("int"),
                             F.greatest(F.lit(1), F.floor(t["length"] / 12)).cast("int"))

        def at(i: Column, n: Column) -> Column:
            return bound(F.array_distinct(F.slice(pairs, i + 1, n)), lambda part: bound(score(part, t), lambda s: F.when(
                (s >= least) & F.forall(near, lambda o: (o["license"] == t["license"]) | (score(part, o) <= s)),
                F.struct(s.alias("score"), i.alias("start"), (i + n).alias("end")))))

        return F.array_max(F.transform(starts, lambda i: F.array_max(F.transform(lengths, lambda n: at(i, n)))))

    def matches(pairs: Column) -> Column:
        def held(distinct: Column) -> Column:
            return F.filter(table, lambda t: (F.size(distinct) >= share * F.size(t["pairs"])) & (
                F.size(F.array_intersect(t["pairs"], distinct)) >= share * F.size(t["pairs"])))
        return bound(bound(F.array_distinct(pairs), held), lambda near: F.filter(F.transform(near, lambda t: F.struct(
            t["license"].alias("license"), best(pairs, near, t).alias("at"))), lambda m: m["at"].isNotNull()))

    def named(all_found: Column) -> Column:
        outer = F.filter(all_found, lambda m: ~F.exists(all_found, lambda o: (o["license"] != m["license"]) & (
            o["at"]["start"] <= m["at"]["start"]) & (o["at"]["end"] >= m["at"]["end"]) & (
            o["at"]["end"] - o["at"]["start"] > m["at"]["end"] - m["at"]["start"])))
        return bound(outer, lambda rows: F.transform(F.array_sort(F.array_distinct(F.transform(rows, lambda m: m["license"]))),
                     lambda name: F.struct(name.alias("license"), F.array_max(F.transform(F.filter(
                         rows, lambda m: m["license"] == name), lambda m: m["at"]["score"])).alias("score"))))

    may_match = F.rlike(F.lower(text), F.lit(one_of(marks)))
    none = F.array().cast("array<struct<license:string,score:double>>")
    return docs.withColumn(found, F.when(may_match, bound(bound(word_pairs(words(F.col(text))), matches), named)).otherwise(none))
