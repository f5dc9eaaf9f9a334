"""Ready-to-run jobs over a folder of text tables: ``documents``, ``embeddings`` and ``labels``.

Each function takes ``(spark, folder)``, applies one operator of this package to
a whole table and returns one row per row of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.llm import (importance, licenses, line_runs, mixing, neighbours, ngram_join, quality_votes, secret_scan,
                             token_files, word_table)
from weatherloom.session import work_dir
from weatherloom.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of each document: five-word sequences, Jaccard similarity 0.8 or more."""
    return ngram_join.near_duplicates(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return word_table.decode(word_table.encode(docs).drop("text")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of each document in token files written by ascending id and read back."""
    path = work_dir(spark, "token_files")
    token_files.write_token_files(read(spark, folder, "documents"), path)
    found = token_files.read_token_files(spark, path).select(
        "part", "segment", "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return token_files.place_documents(found, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, hard failures and the verdict of the weighted rules for each document."""
    return quality_votes.judge(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 1.5 times all words, with sources weighing 3, 1 and 2 in turn, takes of each document."""
    return mixing.mix(read(spark, folder, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken", "finish")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    rows = secret_scan.scan(read(spark, folder, "documents").select("doc_id", "text")).drop("text")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return rows.select("doc_id", *map(number, ("assign", "access", "hex")), F.sha2(joined(base), 256).alias("base_sha256"),
                       joined(F.col("secrets")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names, with their likeness to the template."""
    return licenses.scan(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and class of each vector: equal label and a cosine of 0.98 or more."""
    return neighbours.near_vectors(read(spark, folder, "embeddings"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many of them other documents share, and the digest of the text without those."""
    rows = line_runs.drop_common_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter of the documents drawn for their likeness to ``benchmark``, by rank, with all documents' weights."""
    rows = importance.resample(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return rows.select("row.doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
