"""Near-duplicate vectors where lists of neighbours are full of links, against brute force. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from weatherloom.llm.neighbours import near_vectors


def unit(rows):
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def tight_pairs(rng, pairs, size=12, width=64):
    """Pairs of tight groups: within a group vectors are nearly equal, and all of one group link with all of the other."""
    out = []
    for _ in range(pairs):
        centre, aside = unit(rng.standard_normal((2, width)))
        for side in (-1, 1):
            out.append(unit(centre + side * 0.085 * aside + 0.0005 * rng.standard_normal((size, width))))
    return out


@pytest.mark.parametrize("near_copies", [0, 1500])
def test_links_between_tight_groups_are_found(spark, near_copies):
    rng = np.random.default_rng(6)
    parts = tight_pairs(rng, 60) + [unit(rng.standard_normal((300, 64)))]
    if near_copies:
        parts.append(unit(unit(rng.standard_normal((1, 64))) + 0.005 * rng.standard_normal((near_copies, 64))))
    vectors = np.concatenate(parts)
    linked = vectors @ vectors.T >= 0.98
    assert linked[:12, 12:24].all()
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got = sorted(near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect())
    assert [r.n_links for r in got] == (linked.sum(axis=1) - 1).tolist()
    assert [r.component_id for r in got] == linked.argmax(axis=1).tolist()  # here all members of a class are linked


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
