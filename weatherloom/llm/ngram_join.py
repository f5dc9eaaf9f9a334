"""Near-duplicate documents by an exact Jaccard join on word n-grams.

The join is a sparse matrix product of documents by n-grams, done in blocks:

1. Documents with equal n-gram sets become one row of the matrix.
2. Columns are dealt out by n-gram.  An n-gram that only one row has adds to no
   overlap and goes.  A row that keeps fewer n-grams than its size demands of
   any partner goes too.
3. Rows that share one of their rarest n-grams may be linked; connected groups
   of them are multiplied in blocks of rows of like size.  A block adds up the
   overlap counts, discards pairs below the bound of their sizes and hands on
   only as many links as connect its rows.

No pair of rows ever becomes a row of a table, so a group of thousands of near
copies costs array arithmetic in many small blocks, not a quadratic join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.components import connected_components
from weatherloom.llm.words import mixed, release_memory, slices, windows, word_hashes
from weatherloom.session import cut_lineage

#: Rows of one block of the product, and columns that are multiplied at a time.
BLOCK_ROWS, BLOCK_COLUMNS = 128, 4096
#: N-grams that a task holds before it sends them.
TASK_GRAMS = 2_000_000


def _sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct n-grams of each text, one text after another, and where each starts."""
    hashes, bounds = word_hashes(texts, lower=True)
    grams, whole = windows(hashes, bounds, words)
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < words))
    few = np.zeros(len(short), dtype=np.uint64)
    for i, t in enumerate(short):  # all words of a short text are one n-gram
        h = np.uint64(counts[t])
        for w in hashes[bounds[t]:bounds[t + 1]]:
            h = mixed(np.array([h]) * np.uint64(3) + w)[0]
        few[i] = h
    owner = np.repeat(np.arange(len(counts)), counts)[:len(grams)][whole]
    grams, owner = np.concatenate([grams[whole], few]), np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    grams, starts = grams[order], np.searchsorted(owner[order], np.arange(len(counts) + 1))
    for a, b in zip(starts, starts[1:]):
        grams[a:b].sort()
    first = np.ones(len(grams), dtype=bool)
    first[1:] = grams[1:] != grams[:-1]
    first[starts[:-1][starts[:-1] < len(grams)]] = True
    return grams[first], np.concatenate([[0], np.cumsum(first)])[starts]


def _keys(grams: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A 128-bit key of each set; null for an empty one."""
    return pa.array([xxhash.xxh3_128_digest(grams[a:b]) if b > a else None for a, b in zip(starts, starts[1:])],
                    type=pa.binary())


def ngram_sets(docs: DataFrame, text: str, words: int) -> DataFrame:
    """``docs`` without their text, with ``n_shingles`` (size of the n-gram set) and ``set_key`` (equal for equal sets)."""
    kept = [c for c in docs.columns if c != text]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            grams, starts = _sets(part.column(text), words)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept), pa.array(np.diff(starts)), _keys(grams, starts)],
                names=[*kept, "n_shingles", "set_key"])

    schema = docs.select(*kept).schema.add("n_shingles", "long").add("set_key", "binary")
    return docs.mapInArrow(describe, schema)


def _pieces(table: pa.Table) -> dict[str, np.ndarray]:
    """The sets packed in the rows of ``table``: the position of each one's key among the distinct keys, its size, and the n-grams in a row."""
    def whole(column: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(x.as_buffer() for chunk in table[column].chunks for x in chunk), dtype=kind)

    keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(whole("keys", "V16")), [None, pa.py_buffer(whole("keys", "u1"))])
    known = keys.dictionary_encode()
    out = {"known": known.dictionary, "codes": known.indices.to_numpy(), "n": whole("n", "<i4"), "grams": whole("grams", "<u8")}
    out["owner"] = np.repeat(np.arange(len(keys)), whole("sizes", "<i4"))
    return out | ({"holders": whole("holders", "<i4")} if "holders" in table.schema.names else {})


def _packed(part: np.ndarray, owner: np.ndarray, keys: np.ndarray, n: np.ndarray, values: dict[str, np.ndarray]) -> pa.Table:
    """One row for each value of ``part``, with the sets that have n-grams there; ``owner`` is the set of each n-gram."""
    order = np.lexsort((owner, part))
    part, owner = part[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])) if len(part) else np.zeros(0, dtype=np.int64)
    sets, sizes = owner[first], np.diff(np.append(first, len(part))).astype("<i4")
    edges = np.append(np.flatnonzero(np.concatenate([[True], np.diff(part[first]) != 0])), len(first)) if len(first) else np.zeros(1, dtype=np.int64)
    spans = list(zip(edges.tolist(), edges[1:].tolist()))
    ends = np.append(first, len(part))
    columns = {"part": pa.array(part[first[edges[:-1]]].astype(np.int32))}
    for name, data in (("keys", keys[sets]), ("n", n[sets].astype("<i4")), ("sizes", sizes)):
        columns[name] = pa.array([data[a:b].tobytes() for a, b in spans], type=pa.binary())
    for name, data in values.items():
        data = data[order]
        columns[name] = pa.array([data[ends[a]:ends[b]].tobytes() for a, b in spans], type=pa.binary())
    return pa.table(columns)


def _columns(docs: DataFrame, text: str, words: int, parts: int) -> DataFrame:
    """The matrix cut into ``parts`` ranges of columns: for each task and range, the n-grams of all its sets in one row.

    A task writes equal sets once, so thousands of exact copies send little more than one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written, waiting, held = set(), [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            grams, sizes, keys = (np.concatenate(x) for x in zip(*waiting))
            part = ((grams >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int32)
            yield from _packed(part, np.repeat(np.arange(len(sizes)), sizes), keys, sizes, {"grams": grams}).to_batches()
            del grams, sizes, keys, part
            release_memory()

        for batch in slices(batches, text):
            grams, starts = _sets(batch.column(text), words)
            keys = _keys(grams, starts).to_pylist()
            fresh = np.zeros(len(keys), dtype=bool)
            for i, key in enumerate(keys):
                fresh[i] = key is not None and key not in written
                written.add(key)
            sizes = np.diff(starts)
            waiting.append((grams[np.repeat(fresh, sizes)], sizes[fresh],
                            np.frombuffer(b"".join(k for k, f in zip(keys, fresh) if f), dtype="V16")))
            held += len(waiting[-1][0])
            if held >= TASK_GRAMS:
                yield from packed()
                waiting, held = [], 0
        if waiting:
            yield from packed()

    return docs.select(text).mapInArrow(cut, "part int, keys binary, n binary, sizes binary, grams binary")


def _shared(table: pa.Table, parts: int) -> pa.Table:
    """Of one range of columns, what at least two different sets have, with the number of sets that have it; dealt out by set."""
    release_memory()
    sets = _pieces(table)
    once = np.zeros(len(sets["codes"]), dtype=bool)
    once[np.unique(sets["codes"], return_index=True)[1]] = True  # equal sets count once
    keep = once[sets["owner"]]
    grams, owner = sets["grams"][keep], sets["owner"][keep]
    _, place, counts = np.unique(grams, return_inverse=True, return_counts=True)
    holders = counts[place].astype("<i4")
    keep = holders > 1
    keys = np.frombuffer(sets["known"].buffers()[1], dtype="V16")[:len(sets["known"])][sets["codes"]]
    part = np.ascontiguousarray(keys).view("<u8")[::2] % np.uint64(parts)
    return _packed(part[owner[keep]].astype(np.int32), owner[keep], keys, sets["n"], {"grams": grams[keep], "holders": holders[keep]})


def _gathered(table: pa.Table, percent: int) -> pa.Table:
    """One row for each set that shares as many n-grams as its size demands of any partner, with all that it shares."""
    release_memory()
    sets = _pieces(table)
    codes, (known, first) = sets["codes"][sets["owner"]], np.unique(sets["codes"], return_index=True)
    n = sets["n"][first].astype(np.int64)
    enough = np.bincount(codes, minlength=len(known)) >= -(-n * percent // 100)
    order = np.argsort(codes, kind="stable")
    order = order[enough[codes[order]]]
    offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(known))[enough])]).astype(np.int32))
    return pa.table({"set_key": sets["known"].cast(pa.binary()).filter(pa.array(enough)), "n": pa.array(n[enough]),
                     "grams": pa.ListArray.from_arrays(offsets, pa.array(sets["grams"][order].view(np.int64))),
                     "holders": pa.ListArray.from_arrays(offsets, pa.array(sets["holders"][order].astype(np.int64)))})


def _product(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the rows of one block pair: overlap counts by matrix product, bounded by the rows' sizes."""
    table = table.combine_chunks()
    keys, n = table["set_key"].combine_chunks(), table["n"].to_numpy()
    lists = table["grams"].combine_chunks()
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    _, column, counts = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    used = counts[column] > 1
    column, owner = np.unique(column[used], return_inverse=True)[1], owner[used]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    overlap = np.zeros((len(lists), len(lists)), dtype=np.float64)
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        a, b = np.searchsorted(column, [lo, lo + BLOCK_COLUMNS])
        block = np.zeros((len(lists), BLOCK_COLUMNS), dtype=np.float32)
        block[owner[a:b], column[a:b] - lo] = 1
        overlap += block @ block.T
    linked = 100 * overlap >= percent * (n[:, None] + n[None, :] - overlap)
    one, other, left = [], [], np.ones(len(lists), dtype=bool)
    while left.any():  # a breadth-first tree of each connected set of rows
        reached = [int(np.argmax(left))]
        left[reached[0]] = False
        for row in reached:
            fresh = np.flatnonzero(linked[row] & left)
            left[fresh] = False
            reached += fresh.tolist()
            one += [row] * len(fresh)
            other += fresh.tolist()
    return pa.table({"one": keys.take(pa.array(one, type=pa.int64())),
                     "other": keys.take(pa.array(other, type=pa.int64()))})


def links(docs: DataFrame, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Pairs ``one, other`` of set keys that connect all sets with a Jaccard similarity of ``percent`` or more."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = F.expr(f"(n * {percent} + 99) div 100")
    packed = "part int, keys binary, n binary, sizes binary, grams binary"
    shared = _columns(docs, text, words, parts).groupBy("part").applyInArrow(
        lambda table: _shared(table, parts), f"{packed}, holders binary")
    rows = cut_lineage(shared.groupBy("part").applyInArrow(
        lambda table: _gathered(table, percent), "set_key binary, n long, grams array<long>, holders array<long>"))
    # A partner has one of the n - needed + 1 rarest n-grams; those that nobody shares are the rarest.
    rarest = rows.select("set_key", F.explode(F.slice(
        F.array_sort(F.arrays_zip("holders", "grams")), F.lit(1),
        (F.size("grams") - needed + 1).cast("int"))).alias("rare")).select("set_key", F.col("rare.grams").alias("gram"))
    hubs = rarest.groupBy("gram").agg(F.min("set_key").alias("hub"), F.count("*").alias("rows")).where("rows > 1")
    families = connected_components(rarest.join(hubs, "gram").select("set_key", "hub"), "set_key", "hub")
    # Linked sets differ in size by the threshold at most, so they lie in the same or in neighbouring size bands.
    members = cut_lineage(rows.join(families, rows.set_key == families.node).select(
        "component", "set_key", "n", "grams",
        F.floor(F.log("n") / F.log(F.lit(100 / percent)) + 1e-9).cast("int").alias("band")))
    sizes = members.groupBy("component", "band").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    after = sizes.select("component", (F.col("band") - 1).alias("band"), F.col("blocks").alias("above"))
    before = sizes.select("component", (F.col("band") + 1).alias("band"), F.col("blocks").alias("below"))
    plan = sizes.join(after, ["component", "band"], "left").join(before, ["component", "band"], "left")
    placed = members.join(plan, ["component", "band"]).withColumn("block", F.pmod(F.hash("set_key"), "blocks"))
    own = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.col("band").alias("band"), F.least(k, "block").alias("i"), F.col("band").alias("with"), F.greatest(k, "block").alias("j")))
    up = F.transform(F.sequence(F.lit(0), F.col("above") - 1), lambda k: F.struct(
        F.col("band").alias("band"), F.col("block").alias("i"), (F.col("band") + 1).alias("with"), k.alias("j")))
    down = F.transform(F.sequence(F.lit(0), F.col("below") - 1), lambda k: F.struct(
        (F.col("band") - 1).alias("band"), k.alias("i"), F.col("band").alias("with"), F.col("block").alias("j")))
    none = F.array().cast("array<struct<band:int,i:int,with:int,j:int>>")
    pairs = placed.select("component", "set_key", "n", "grams", F.explode(
        F.concat(own, F.coalesce(up, none), F.coalesce(down, none))).alias("pair"))
    return pairs.groupBy("component", "pair").applyInArrow(
        lambda table: _product(table.select(["set_key", "n", "grams"]), percent), "one binary, other binary")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80, keep: Sequence[str] = ()) -> DataFrame:
    """For each row of ``docs``: its id, ``n_shingles``, ``component_id``, the least id reachable by links, and ``class_key``.

    Words are runs of anything but ASCII white space, with A-Z lowered.  Two
    documents are linked when their sets of distinct ``words``-word sequences have
    a Jaccard similarity of at least ``percent`` / 100.  A text with fewer words is
    one sequence.  A null, empty or blank text has no set and is linked with
    nothing: its component is its own id, its ``class_key`` null.  Repeated rows are
    linked with each other and each gets a row.  Null ids are allowed; they are never
    the least.  An empty table gives no rows; other columns than those of ``keep``,
    which are handed on, are not read.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *keep)
    sets = cut_lineage(ngram_sets(docs, "text", words))
    least = sets.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    classes = connected_components(links(docs, "text", words, percent), "one", "other")
    ids = least.join(classes, least.set_key == classes.node, "left").select(
        "set_key", "least", F.coalesce("component", "set_key").alias("class_key"))
    found = ids.join(ids.groupBy("class_key").agg(F.min("least").alias("component_id")), "class_key") \
        .select("set_key", "component_id", "class_key")
    columns = ["doc_id", "n_shingles", "component_id", "class_key", *keep]
    return sets.where("set_key is not null").join(found, "set_key").select(*columns).unionByName(
        sets.where("set_key is null").withColumn("component_id", F.col("doc_id")).withColumnRenamed("set_key", "class_key")
        .select(*columns)).withColumnRenamed("doc_id", doc_id)


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of ``docs``, with all its columns, for each class of near duplicates: that with the least id.

    Documents without words are in no class and stay.  Rows equal in id and text count as one.
    """
    marked = docs.withColumn("_key", F.xxhash64(doc_id, text))
    found = near_duplicates(marked, doc_id, text, keep=["_key"], **options)
    first = found.where("class_key is not null").groupBy("class_key").agg(
        F.min(F.struct(F.isnull(doc_id), doc_id, "_key")).alias("first")).select("first._key")
    kept = first.unionAll(found.where("class_key is null").select("_key"))
    return marked.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
