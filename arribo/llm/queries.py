"""Runnable jobs over a folder of corpus tables: ``job(spark, tables_dir)`` -> DataFrame.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ...), ``pages``
(``page_id``, ``url``, ``html``) and ``benchmark`` (``item_id``, ``text``) as
``<name>.parquet``.  Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names; all machines need it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arribo.llm import (
    divergence, histogram_sort, language_id, licences, near_duplicates, piece_lattice, secret_scan, suffix_search,
    text_density, token_codes, web_archive,
)
from arribo.session import configure, new_output_dir

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 24
SEGMENTATIONS = 5


def prepare(spark: SparkSession) -> None:
    """Job settings, with Arrow batches small enough for long texts."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts each document's language; a third of the documents, chosen by a
    checksum of the id, is held out from learning, to measure accuracy on."""
    docs = table(spark, tables_dir, "documents")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    model = language_id.fit(docs.where(third != 1))
    return (docs.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"),
                        language_id.predict(docs, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_token_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents as directly addressable codes, and
    reports each document's place, length and checksum as read back."""
    docs = table(spark, tables_dir, "documents")
    path = new_output_dir(spark, "token-codes")
    token_codes.write(docs, path, tokenizer_file(TOKENIZER))
    return token_codes.read_documents(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges each document by length, repetition, and the divergence of its
    characters and common words from those of its language."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return divergence.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", text_density.extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices among the documents and their lines."""
    return licences.scan(table(spark, tables_dir, "documents"), licences.known_licences(spark))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assigns each document a place in one of 24 shards of equal bytes."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"), F.xxhash64("text").alias("group"))
    return histogram_sort.shard(docs, SHARDS, "size", "group").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark items verbatim, and its longest match."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = suffix_search.search(docs, table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("found.matches", lambda m: m["item_id"])))
    longest = F.array_max(F.transform("found.matches", lambda m: F.struct(
        m["n_words"].alias("n_words"), m["item_id"].alias("item_id"), m["doc_word"].alias("doc_word"))))
    return (docs.select("doc_id", found.alias("found"))
            .select("doc_id", F.col("found.n_words").alias("n_words"),
                    suffix_search.words_hit(F.col("found.spans")).alias("n_hit"), items.alias("items"),
                    longest.alias("longest_match"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "longest_match"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, and which one stays."""
    return near_duplicates.label(table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in each document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = secret_scan.fit(secret_scan.labelled_tokens(docs))
    kinds = [kind for kind, *_ in secret_scan.KINDS]
    known = F.filter("spans", lambda s: s["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (docs.select("doc_id", secret_scan.spans(F.col("text"), ratios).alias("spans"))
            .select("doc_id", *map(count, kinds), F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
                    secret_scan.listed(F.col("spans")).alias("spans")))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments each document into pieces: the ids, number and score of the best
    segmentation, what the next best ones change, and whether decoding it gives
    the text back."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = tokenizer_file(PIECE_MODEL)
    scores = piece_lattice.learn_scores(docs, model)
    found = docs.withColumn("best", piece_lattice.encode("text", model, SEGMENTATIONS, scores))
    return (found.withColumn("decoded", piece_lattice.decode(F.col("best.ids"), model))
            .select("doc_id", F.size("best.ids").cast("long").alias("n_pieces"),
                    "best.ids", "best.score", "best.others", F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all web pages as WARC files and reports each record as found
    again by its URL."""
    pages = table(spark, tables_dir, "pages")
    path = new_output_dir(spark, "web-archive")
    web_archive.write(pages, path)
    return web_archive.lookup(spark, path, pages.select("url")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
