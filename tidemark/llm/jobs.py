"""The corpus jobs: each reads ``<folder>/<table>.parquet``, applies one operator to the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import filter_audit, language, mixing, near_duplicates, packing, personal_data, repeats, token_counts, token_files, top_k, vector_duplicates, web_archive
from tidemark.llm.tokens import tokenizer_file
from tidemark.session import run_folder
from tidemark.sources import read_table


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as ORC and read back each document's span and checksum."""
    path = run_folder(spark, "token_ids")
    token_files.write_token_ids(read_table(spark, folder, "documents", False), tokenizer_file("byte_bpe_50k.json"), path, end_id=2)
    return token_files.document_spans(spark, path)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, similar documents together."""
    docs = read_table(spark, folder, "documents", False)
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1).drop("ids")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and flag those over 4,096."""
    return token_counts.token_counts(read_table(spark, folder, "documents", False), tokenizer_file("piece_bpe_32k.model"))


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from three quarters of the labelled documents and predict that of all."""
    docs = read_table(spark, folder, "documents", False)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = language.fit(docs, F.when(~held_out, F.col("lang")))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn and share 1.5 times all words."""
    mixed = mixing.mix(read_table(spark, folder, "documents", False), weights=[5, 2, 1], share=1.5)
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.size("draws").alias("n_draws"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose two-word shingles overlap by 80% and keep one of each group."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents", False), words=2, percent=80)


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    return top_k.top_k(read_table(spark, folder, "embeddings", False), F.col("vec_id") % 100 == 0)


def find_vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link vectors of a label with cosine 0.93 or more and keep one of each component."""
    return vector_duplicates.vector_duplicates(read_table(spark, folder, "embeddings", False))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and place the personal data and credentials of every document."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents", False).select("doc_id", "text")).drop("text")
    of = lambda kind: F.filter("personal_data", lambda s: s["kind"] == kind)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("personal_data", lambda s: s["kind"] != "secret")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(written(base), 256).alias("base_sha256"), written("personal_data").alias("spans"), counts[4])


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every byte that lies in a 200-byte string which starts anywhere else in the documents."""
    return repeats.remove_repeats(read_table(spark, folder, "documents", False)).drop("kept")


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove per source, in each of their 120 orders, and which good and toxic documents go."""
    labels = read_table(spark, folder, "labels", False)
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    counts = filter_audit.count_failures(read_table(spark, folder, "documents", False), marks)
    return filter_audit.audit(counts, "ABCDE", ["good", "toxic"])


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files with an index of their URLs, then read every record back through it."""
    path = run_folder(spark, "web_archive")
    web_archive.write_archive(read_table(spark, folder, "pages", False), path)
    found = web_archive.read_archive(spark, path, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
