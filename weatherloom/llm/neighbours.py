"""Near-duplicate vectors by NN-descent.

A graph of nearest neighbours starts from groups of vectors on the same side of
random planes.  Then neighbours of a vector are compared with each other, round by
round, as long as that finds links.  Links join vectors to classes.

A list that is full of links may hide others: those with vectors that are further
away than the ones in it.  So such vectors go through another descent, in which their
lists hold only vectors of other classes.  That goes on until it finds nothing more.
Links within a class need no lists, since its members are compared in blocks.

A brute-force audit of one vector from each of many classes then decides whether to
start again.  What it finds missing is added, so every new start has fewer classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.components import connected_components
from weatherloom.session import cut_lineage

#: Neighbours in a list, vectors compared in one group, vectors in a block, and vectors of an audit.
NEIGHBOURS, GROUP, BLOCK, AUDITED = 8, 64, 512, 1000
#: Sets of random planes to start from, and most rounds of descent for each start.
TABLES, ROUNDS = 6, 6


def _units(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of length 1 in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    flat = flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True, initial=1e-300)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def _groups(table: pa.Table, column: str) -> Iterator[np.ndarray]:
    """The rows of each value of ``column``."""
    codes = table[column].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    yield from np.split(order, np.flatnonzero(np.diff(codes[order])) + 1) if len(order) else ()


def _planes(vectors: DataFrame, start: int) -> DataFrame:
    """Rows ``group, id``: the side of random planes that each vector lies on, for each of ``TABLES`` sets.

    Each label has as many planes as its number of vectors calls for.
    """
    sizes = vectors.groupBy("label").agg(F.greatest(F.floor(F.log2(F.count("*") / 16)), F.lit(0)).cast("long").alias("bits"))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            vectors = rows["vector"].combine_chunks()
            lengths = vectors.value_lengths().to_numpy()
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                unit, ids, bits = _units(vectors.take(pa.array(at))), rows["id"].to_numpy()[at], rows["bits"].to_numpy()[at]
                most, labels = int(bits.max()), rows["label"].combine_chunks().take(pa.array(at))
                for k in range(start * TABLES, (start + 1) * TABLES):
                    planes = np.random.default_rng([k, int(size)]).standard_normal((64, unit.shape[1]))[:most]
                    side = (unit @ planes.T > 0) @ (1 << np.arange(most, dtype=np.int64)) & ((1 << bits) - 1)
                    yield pa.RecordBatch.from_arrays([labels, pa.array(np.full(len(at), k, dtype=np.int32)), pa.array(side.astype(np.int64)),
                                                      pa.array(ids)], names=["label", "planes", "side", "id"])

    found = vectors.join(sizes, "label").select("id", "label", "vector", "bits").mapInArrow(
        sides, "label string, planes int, side long, id long")
    return found.select(F.xxhash64("label", "planes", "side").alias("group"), "id")


def _compare(members: DataFrame, vectors: DataFrame, seed: int) -> DataFrame:
    """The closest others of each vector among those of other classes that share a group with it; large groups are cut up at random."""
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("cuts"))
    rows = members.join(sizes.where("cuts > 1"), "group", "left").select(
        "id", F.xxhash64("group", F.pmod(F.xxhash64(F.lit(seed), "id"), F.coalesce("cuts", F.lit(1)))).alias("group"))
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.join(vectors.select("id", "label", "vector", "component"), "id").withColumn("part", F.pmod("group", F.lit(4 * parts)))

    def closest(table: pa.Table) -> pa.Table:
        ids, out = table["id"].to_numpy(), [(np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0),)]
        labels, classes = table["label"].combine_chunks().dictionary_encode().indices.to_numpy(), table["component"].to_numpy()
        vectors = table["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        units = {n: (_units(vectors.take(pa.array(np.flatnonzero(lengths == n)))), np.cumsum(lengths == n) - 1) for n in np.unique(lengths)}
        for at in _groups(table, "group"):
            unit, place = units[lengths[at[0]]]
            at = at[(lengths[at] == lengths[at[0]]) & (labels[at] == labels[at[0]])]
            at = at[np.unique(ids[at], return_index=True)[1]]
            if len(at) < 2:
                continue
            own = unit[place[at]]
            near = own @ own.T
            near[classes[at][:, None] == classes[at][None, :]] = -2
            best = np.argsort(-near, axis=1)[:, :min(NEIGHBOURS, len(at) - 1)]
            one, other = np.repeat(np.arange(len(at)), best.shape[1]), best.ravel()
            outside = near[one, other] > -2
            one, other = one[outside], other[outside]
            out.append((ids[at][one], ids[at][other], near[one, other]))
        return pa.table(dict(zip(("id", "other", "cosine"), map(np.concatenate, zip(*out)))))

    return rows.groupBy("part").applyInArrow(closest, "id long, other long, cosine double")


def _nearest(found: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` closest of each vector, once each."""
    lists = found.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("cosine", "other")), False).alias("near"))
    return lists.select("id", F.explode(F.slice("near", 1, NEIGHBOURS)).alias("n")).select("id", "n.other", "n.cosine")


def _descend(vectors: DataFrame, start: int, least: float) -> DataFrame:
    """Links to vectors of other classes, found from one start: rows ``id, other`` with a cosine of ``least`` or more."""
    graph = cut_lineage(_nearest(_compare(_planes(vectors, start), vectors, start)))
    links = graph.where(F.col("cosine") >= least).count()
    for step in range(ROUNDS):
        both = graph.select(F.col("id").alias("group"), F.col("other").alias("id")).unionAll(
            graph.select(F.col("other").alias("group"), "id")).unionAll(graph.select(F.col("id").alias("group"), "id"))
        graph = cut_lineage(_nearest(graph.unionAll(_compare(both.distinct(), vectors, start * ROUNDS + step))))
        now = graph.where(F.col("cosine") >= least).count()
        if now <= 1.001 * links:
            break
        links = now
    return graph.where(F.col("cosine") >= least).select("id", "other")


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """``id, links``: how many other rows each vector is linked with in its class, by comparing blocks of the class."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pairs = placed.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "vector", "copies", "block",
        F.xxhash64("component", F.least("k", "block"), F.greatest("k", "block")).alias("pair"))
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        vectors, out = table["vector"].combine_chunks(), [(np.zeros(0, dtype=np.int64),) * 2]
        for at in _groups(table, "pair"):
            unit = _units(vectors.take(pa.array(at)))
            one = block[at] == block[at].min()
            other = ~one if (~one).any() else one
            near = unit[one] @ unit[other].T >= least
            if other is one:
                np.fill_diagonal(near, False)
            out.append((ids[at][one], near @ copies[at][other]))
            if other is not one:
                out.append((ids[at][other], copies[at][one] @ near))
        return pa.table(dict(zip(("id", "links"), map(np.concatenate, zip(*out)))))

    counted = pairs.withColumn("part", F.pmod("pair", F.lit(4 * parts))).groupBy("part").applyInArrow(compare, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def audit(vectors: DataFrame, least: float, seed: int) -> tuple[float, DataFrame]:
    """How complete the classes are, by comparing one vector from each of up to ``AUDITED`` classes with all vectors.

    The first result is the mean share of a vector's true links that lie in its class, so
    a class with most of the links counts as much as any other.  The second has ``id,
    other``: a link to each class that should have been joined.
    """
    chosen = vectors.groupBy("component").agg(F.min_by(F.struct("id", "label", "vector", "component"), F.xxhash64(F.lit(seed), "id")).alias("v")) \
        .select("v.*").orderBy(F.xxhash64(F.lit(seed), "id")).limit(AUDITED).toArrow()
    labels, ids, classes = chosen["label"].to_pylist(), chosen["id"].to_numpy(), chosen["component"].to_numpy()
    queries = [_units(chosen["vector"].combine_chunks().slice(i, 1))[0] for i in range(len(ids))]

    def true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = pa.Table.from_batches([batch]), [(np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=bool),)]
            own, vectors = np.array(rows["label"].to_pylist(), dtype=object), rows["vector"].combine_chunks()
            lengths, others, components, copies = vectors.value_lengths().to_numpy(), *(rows[c].to_numpy() for c in ("id", "component", "copies"))
            for key in {(label, len(q)) for label, q in zip(labels, queries)}:
                at = np.flatnonzero((own == key[0]) & (lengths == key[1]))
                which = [i for i, q in enumerate(queries) if (labels[i], len(q)) == key]
                if not len(at):
                    continue
                near = np.stack([queries[i] for i in which]) @ _units(vectors.take(pa.array(at))).T >= least
                near &= ids[which][:, None] != others[at][None, :]
                for i, row in zip(which, near):
                    linked = at[row]
                    held, first, place = np.unique(components[linked], return_index=True, return_inverse=True)
                    found.append((np.full(len(held), ids[i]), others[linked[first]],
                                  np.bincount(place, copies[linked], len(held)).astype(np.int64), held == classes[i]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["id", "other", "links", "inside"])

    links = cut_lineage(vectors.select("id", "label", "vector", "component", "copies").mapInArrow(
        true_links, "id long, other long, links long, inside boolean"))
    shares = links.groupBy("id").agg((F.sum(F.when(F.col("inside"), F.col("links")).otherwise(0)) / F.sum("links")).alias("share"))
    return shares.agg(F.coalesce(F.avg("share"), F.lit(1.0))).first()[0], links.where("not inside").select("id", "other")


def near_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least: float = 0.98, recall: float = 0.99) -> DataFrame:
    """For each row: its key, ``n_links`` (other rows linked with it), ``component_id`` (least key reachable) and ``kept``.

    Rows are linked if their labels are equal and their cosine is ``least`` or more.
    A null label links with nothing, nor does a vector that is null, empty or zero or
    has a null or non-finite component.  Equal vectors of a label are compared once and
    count as rows of their own.  Descent starts again from new planes until an audited
    vector has ``recall`` of its true links on average.  Null keys are allowed and never
    the least.  An empty table gives no rows; other columns are not read.
    """
    plain = table.select(F.col(key).cast("long").alias("key"), F.col(label).cast("string").alias("label"),
                         F.col(vector).alias("vector"))
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = plain.withColumn("id", F.when(F.isnotnull("label") & F.coalesce(fit, F.lit(False)), F.xxhash64("label", "vector")))
    vectors = cut_lineage(rows.where("id is not null").groupBy("id", "label", "vector").agg(
        F.count("*").alias("copies"), F.min("key").alias("least")))
    searched, links, start = vectors.withColumn("component", F.col("id")), None, 0
    while True:
        found = cut_lineage(_descend(searched, start, least))
        links = found if links is None else links.unionAll(found)
        classes = connected_components(links, "id", "other").withColumnRenamed("node", "id")
        placed = cut_lineage(vectors.join(classes, "id", "left").withColumn("component", F.coalesce("component", "id")))
        start += 1
        full = found.groupBy("id").count().where(F.col("count") >= NEIGHBOURS)
        if not full.isEmpty():
            searched = placed.join(full, "id", "left_semi")
            continue
        share, missing = audit(placed, least, start)
        if missing.isEmpty():
            break
        links = links.unionAll(missing)
        if share >= recall:
            classes = connected_components(links, "id", "other").withColumnRenamed("node", "id")
            break
        searched = placed
    counts = cut_lineage(_count_links(vectors.join(classes, "id"), least))
    placed = vectors.join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    firsts = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    result = placed.join(firsts, "component").join(counts, "id", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where("id is null").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return rows.where("id is not null").join(result, "id").select("key", "n_links", "component_id").unionAll(alone) \
        .select(F.col("key").alias(key), "n_links", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
