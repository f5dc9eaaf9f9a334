"""BPE encoding through a table of distinct words, and decoding through a table of pieces.

Documents are taken in blocks.  Each block sends its distinct words, with their
positions in the block's own list, to the task that owns their hash.  There all
copies of a word meet and it is encoded once.  The ids go back by position, and
each block is put together from its list.  A word that half the corpus uses is
one entry per block, so no word is a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from weatherloom.llm.tokenizer import BLANK, WordEncoder, definition, id_bytes, lists, load, spread
from weatherloom.llm.words import distinct_words, release_memory, slices, text_bytes

#: Bytes of text in a block, and tokens decoded at a time.
BLOCK_BYTES, DECODED_TOKENS = 8 << 20, 1 << 18


def _key(texts: pa.Array) -> bytes:
    """A key of a block's content; reading the same rows again gives the same key."""
    data, starts = text_bytes(texts)
    return xxhash.xxh3_128_digest(np.concatenate([[xxhash.xxh3_64_intdigest(data)], starts.astype(np.uint64)]))


def _pack(**columns: pa.Array) -> bytes:
    """Columns as one compressed value; shuffled as they are, they would take several times the room."""
    batch, sink = pa.RecordBatch.from_arrays([*columns.values()], names=[*columns]), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(value: pa.Scalar) -> pa.Table:
    with pa.ipc.open_stream(value.as_buffer()) as stream:
        return stream.read_all().combine_chunks()


def _by_part(words: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of the word table that owns each of ``words``, ascending, and the words' positions in that order."""
    hashes = (xxhash.xxh3_64_intdigest(w) for w in words.to_numpy(zero_copy_only=False).tolist())
    part = np.fromiter(hashes, dtype=np.uint64, count=len(words)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    return part[order].astype(np.int32), order


def _block_words(docs: DataFrame, text: str, parts: int) -> DataFrame:
    """For each block and part of the word table, the block's distinct words there, in the order of its own list."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slices(batches, text, BLOCK_BYTES):
            words = distinct_words(block.column(text), BLANK)[0]
            part, order = _by_part(words, parts)
            owners, first = np.unique(part, return_index=True)
            words, ends = words.take(pa.array(order)), [*first[1:].tolist(), len(order)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners), pa.array([_key(block.column(text))] * len(owners), type=pa.binary()),
                 pa.array([_pack(words=pa.concat_arrays([words.slice(a, b - a)])) for a, b in zip(first.tolist(), ends)], type=pa.binary())],
                names=["part", "block", "words"])

    return docs.select(text).mapInArrow(collect, "part int, block binary, words binary")


def _packed(docs: DataFrame, text: str) -> DataFrame:
    """Each block as one compressed row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slices(batches, text, BLOCK_BYTES):
            rows = _pack(**dict(zip(block.schema.names, block.columns)))
            yield pa.RecordBatch.from_arrays([pa.array([_key(block.column(text))], type=pa.binary()),
                                              pa.array([rows], type=pa.binary())], names=["block", "rows"])

    return docs.mapInArrow(pack, "block binary, rows binary")


def encode(docs: DataFrame, text: str = "text", ids: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``ids``, without special tokens.

    Ids are little-endian unsigned 32-bit numbers in a row.

    ``tokenizer`` is the path of the word tokenizer's file.  Null and empty texts
    have no ids.  Repeated rows stay, an empty table stays empty, and an existing
    column named ``ids`` is replaced.  Should a block be read anew in another
    shape, its words are encoded on the spot, so results never depend on it.
    """
    spec = definition(tokenizer)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop(ids)
    schema = T.StructType([*docs.schema, T.StructField(ids, T.BinaryType())])

    def encode_part(table: pa.Table) -> pa.Table:
        encoder, out = WordEncoder(spec, most=1 << 40), []  # a part holds each of its words once
        for value in table["words"]:
            found, sizes = encoder.words(_unpack(value)["words"].combine_chunks().to_numpy(zero_copy_only=False).tolist())
            out.append(_pack(ids=lists(found.astype(np.min_scalar_type(int(found.max(initial=0)))), sizes)))
        del encoder
        release_memory()
        return pa.table({"part": table["part"], "block": table["block"], "ids": pa.array(out, type=pa.binary())})

    def assemble(blocks: pa.Table, words: pa.Table) -> pa.Table:
        out, (_, first) = [], np.unique(words["part"].to_numpy(), return_index=True)  # equal blocks send their words once each
        entries = [_unpack(words["ids"][i])["ids"].combine_chunks() for i in first.tolist()]
        found = np.concatenate([np.zeros(0, dtype=np.uint16), *(e.flatten().to_numpy() for e in entries)])
        sizes = np.concatenate([np.zeros(0, dtype=np.int64), *(e.value_lengths().to_numpy() for e in entries)])
        for packed in blocks["rows"]:
            rows = _unpack(packed)
            known, codes, counts = distinct_words(rows[text], BLANK)
            place = np.empty(len(known), dtype=np.int64)
            place[_by_part(known, parts)[1]] = np.arange(len(known))
            if len(known) == len(sizes):
                codes = place[codes]
            else:  # the block was read anew in another shape
                found, sizes = WordEncoder(spec).words(known.to_numpy(zero_copy_only=False).tolist())
            ends = np.cumsum(counts)
            for lo in range(0, len(counts), 1000):
                own = counts[lo:lo + 1000]
                part = spread(found, sizes, codes[ends[lo] - own[0]:ends[lo + len(own) - 1]], own)
                out.append(rows.slice(lo, 1000).append_column(ids, pa.chunked_array([id_bytes(*part)])))
        release_memory()
        return pa.concat_tables(out) if out else to_arrow_schema(schema).empty_table()

    encoded = _block_words(docs, text, parts).groupBy("part").applyInArrow(encode_part, "part int, block binary, ids binary")
    return _packed(docs, text).groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(assemble, schema)


def decode(encoded: DataFrame, ids: str = "ids", text: str = "decoded", tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with the text of its ids in column ``text``: the pieces of the ids, special ones included, with blanks between.

    The table of pieces holds one row per id of the vocabulary and is looked up by
    position.  Tasks get the table (under 1 MB), so none has to load the tokenizer.
    Null ids give an empty text; an id outside the vocabulary is an error.
    """
    known = load(definition(tokenizer))
    pieces = pa.array([known.id_to_token(i) for i in range(known.get_vocab_size())], type=pa.large_string())
    del known
    encoded = encoded.drop(text)
    schema = T.StructType([*encoded.schema, T.StructField(text, T.StringType())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False).astype(np.int64) // 4
            part = np.cumsum(sizes) // DECODED_TOKENS
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)] if len(sizes) else []
            for a, b in zip(edges, edges[1:]):
                rows = batch.slice(a, b - a)
                own = np.frombuffer(b"".join(x.as_buffer() for x in rows.column(ids) if x.is_valid), dtype="<u4")
                found = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes[a:b])])),
                                                      pieces.take(pa.array(own)))
                texts = pc.binary_join(found, pa.scalar(" ", type=pa.large_string()))
                yield pa.RecordBatch.from_arrays([*rows.columns, texts.cast(pa.string())], names=[*rows.schema.names, text])
                del own, found, texts
                release_memory()

    return encoded.mapInArrow(join, schema)
