"""From raw documents to training sequences, one stage after the other.

Each stage is a function of (spark, docs, data_dir) that calls one operator of
`ordersync.llm`.  Its result is written as Parquet and read again as the next
stage's documents.  All stages but the last return the columns they were given,
whatever their names.  A NULL text counts as an empty one, and a table without
rows stays so.
"""

from __future__ import annotations

import os
from pathlib import PurePath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.llm.neardocs import near_duplicates
from ordersync.llm.packing import pack_documents
from ordersync.llm.quality import score_quality
from ordersync.llm.storage import Scratch
from ordersync.llm.suffixes import drop_repeated_strings


def _held(docs: DataFrame) -> DataFrame:
    """doc_id and text, with the other columns in a struct, where no operator's column can clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("row"))


def _released(held: DataFrame, columns: list[str]) -> DataFrame:
    return held.select(*("text" if c == "text" else F.col("row").getField(c).alias(c) for c in columns))


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learnt from the table `labels`; repeated rows are judged alike."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_quality(_held(docs), labels, keep_text=True)
    return _released(scored.where("predicted = 1"), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Documents without words or without an id stay.  A row that repeats another's
    id and text goes; different texts under one id share its fate."""
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(docs.columns).unionAll(docs.where("doc_id is null"))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without strings of 100 bytes that occur earlier; `n_chars`, if there, follows.  All rows stay."""
    left = _released(drop_repeated_strings(_held(docs)), docs.columns)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 2048; an empty text is its end token alone."""
    return pack_documents(docs, str(PurePath(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_texts),
    ("near-duplicates", one_of_each),
    ("repeated strings", without_repeats),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, data_dir), f"stage{i}")
    return docs
