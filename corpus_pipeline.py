"""From raw documents to token ids, in five stages that each store their result.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return the
columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfuse.llm.bpe import ByteBpe
from eventfuse.llm.jobs import read_table
from eventfuse.llm.language import learn_languages, with_language
from eventfuse.llm.line_duplicates import removed_by_document, without_lines
from eventfuse.llm.mixing import mixed_documents, schedule_mix
from eventfuse.llm.near_duplicates import near_duplicate_classes
from eventfuse.llm.tables import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read like none of the languages their labels name."""
    judged = with_language(docs.withColumn("_doc", F.struct(*docs.columns)).select("_doc"), learn_languages(docs), F.col("_doc.text"))
    return judged.where("language.accepted").select("_doc.*")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier line; a document may become empty."""
    removed = removed_by_document(docs)
    # Inside a struct, the documents' columns cannot clash with the joined ones.
    both = docs.select(F.struct(*docs.columns).alias("doc")).join(removed, F.col("doc.doc_id") == removed["doc_id"], "left")
    text = without_lines(F.col("doc.text"), F.col("removed"))
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return both.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    kept = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document may be taken several times or not at all."""
    return mixed_documents(docs, schedule_mix(docs))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text."""
    bpe = ByteBpe.load(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = docs.select("doc_id", "source", "text", bpe.coder(spark)("text").alias("coded"))
    same = F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    ids = F.col("coded.ids")
    return coded.select("doc_id", "source", F.size(ids).alias("n_tokens"), ids.alias("token_ids"), same.alias("decodes"))


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near duplicates", one_of_each),
    ("mix", weighted_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
