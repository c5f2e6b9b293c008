"""From raw documents to packed training sequences, each stage written as Parquet for the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.language_id import UNKNOWN, identify_languages, train_languages
from clickscope.llm.mixing import mix_sources
from clickscope.llm.near_dup import near_duplicates
from clickscope.llm.packing import pack_documents
from clickscope.llm.repeated_text import remove_repeats
from clickscope.runtime import fresh_dir, keyed_rows, table_path

# A text is left out if no language is this likely.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language known from the others, or hold no letters.

    Where no document names its language, none is known to judge by, and only
    documents without letters go.
    """
    model = train_languages(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    languages = identify_languages(docs, model, keep=tuple(c for c in docs.columns if c != "doc_id"))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return languages.where(known).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates.

    Rows with the same id, or none, are documents of their own; one without an
    id stays only if its whole group has none.
    """
    rows = keyed_rows(docs, "doc_id", "text", "row_key")
    copies = near_duplicates(rows, id_col="row_key").where("NOT kept").select("row_key")
    return rows.join(copies, "row_key", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; a document of which nothing is left goes."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = remove_repeats(docs, keep=others).where("kept IS NULL OR kept != '' OR n_bytes = 0")
    return cut.withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target shares of words.

    Rows that share an id, or have none, are chosen one by one.
    """
    rows = keyed_rows(docs, "doc_id", "text", "row_key")
    copies = mix_sources(rows, id_col="row_key").select("row_key", "copies").where("copies > 0")
    return rows.join(copies, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir`` and return the packed sequences."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
