"""Corpus jobs over a folder of tables, each returning a digest of its operator's result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickscope.llm.alignment import align_tokenizers
from clickscope.llm.filter_audit import audit_filters
from clickscope.llm.language_id import identify_languages, train_languages
from clickscope.llm.mixing import mix_sources
from clickscope.llm.near_dup import NearDupParams, near_duplicates
from clickscope.llm.packing import pack_documents
from clickscope.llm.quality import score_quality, train_quality
from clickscope.llm.repeated_text import remove_repeats
from clickscope.llm.token_files import read_token_files, write_token_files
from clickscope.llm.top_k import top_inner_products
from clickscope.llm.toxicity import score_toxicity, train_toxicity
from clickscope.llm.web_archive import read_archive, write_archive
from clickscope.runtime import fresh_dir, table_path
from clickscope.streaming.sources import stream_table

AUDIT_BATCHES = 4
TEXTS_PER_STATE = 2000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """Fold of a document, by which models are trained on some documents and tested on others."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _labelled(spark: SparkSession, tables_dir: str, label: str, learn: Column) -> tuple[DataFrame, DataFrame]:
    """Texts (id, text) and labels (id, label) to learn from."""
    labels = _table(spark, tables_dir, "labels").where(learn).select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
    return _table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text"), labels


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of texts that share 80 % of their two-word shingles, and which one to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"), NearDupParams(shingle_words=2))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back and lists each document's place and checksum."""
    path = fresh_dir(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with its checksum."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_tokens", "step_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones outside fold 0 of 5."""
    held_out = _fold(5) == 0
    model = train_toxicity(*_labelled(spark, tables_dir, "toxic", ~held_out))
    scores = score_toxicity(_table(spark, tables_dir, "documents"), model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from the labelled ones outside fold 2 of 4."""
    held_out = _fold(4) == 2
    model = train_quality(*_labelled(spark, tables_dir, "quality", ~held_out))
    scores = score_quality(_table(spark, tables_dir, "documents"), model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from the documents outside fold 0 of 5 that name theirs."""
    documents, held_out = _table(spark, tables_dir, "documents"), _fold(5) == 0
    model = train_languages(documents.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document enter a mix of the sources at weights 5, 2, 1."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return top_inner_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that begin earlier in the corpus."""
    return remove_repeats(_table(spark, tables_dir, "documents"), as_text=False)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove at each place of all their orders, with the documents arriving in a few batches of files."""
    stored = _table(spark, tables_dir, "documents")
    files = len(stored.inputFiles())
    docs = stream_table(spark, tables_dir, "documents", StructType.fromDDL("doc_id long, text string, source string"),
                        max(1, -(-files // AUDIT_BATCHES)))
    return audit_filters(docs, _table(spark, tables_dir, "labels"), states=max(24, stored.count() // TEXTS_PER_STATE))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut each document, and how common its pairings of their tokens are in the corpus."""
    return align_tokenizers(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as WARC files, reads them back and lists each page's record."""
    path = fresh_dir(spark, "web-archive")
    write_archive(_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
