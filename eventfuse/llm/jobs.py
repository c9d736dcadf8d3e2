"""The corpus operators over a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import run_dir
from .bpe import ByteBpe
from .collocations import top_collocations
from .hamming import sign_codes, top_k
from .language import learn_languages, with_language
from .line_duplicates import removed_by_document
from .mixing import schedule_mix
from .near_duplicates import near_duplicate_classes
from .quality import host_rules
from .secrets import KINDS, SHAPES, find_secrets
from .sharding import shard_documents
from .tables import stored
from .token_files import read_token_files, write_token_files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes; copies of a text share a shard."""
    return shard_documents(read_table(spark, data_dir, "documents"), 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text measures, its host's failure rate and whether it is kept."""
    return host_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "source",
        "host_rate",
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by shape, and the spans as `kind:start:end` text."""
    spans = F.col("spans")
    listed = lambda found: F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    shaped: Column = F.filter(spans, lambda s: s["rank"] <= len(SHAPES))
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(of(k) for k in SHAPES),
        F.sha2(listed(shaped).cast("binary"), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        of(KINDS[-1]),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2, 1, ... takes."""
    return schedule_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "finish"
    )


def encode_corpus(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    `ranks` is the path of a rank file; the multilingual one in the folder that the environment
    variable TOKENIZER_DIR names, if left out.
    """
    bpe = ByteBpe.load(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = F.col("coded.ids")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", bpe.coder(spark)("text").alias("coded"))
        .select(
            "doc_id",
            F.size(ids).cast("long").alias("n_tokens"),
            F.sha2(F.array_join(ids.cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(documents.where(~held_out))
    found = with_language(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors by sign bits for every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    coded = stored(vectors.select(F.col("vec_id").alias("id"), sign_codes(F.col("embedding")).alias("code")), "sign-codes")
    return top_k(coded, coded.where(F.col("id") % 100 == 0), 10)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate class; the document that names the class is kept."""
    classes = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def find_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the places of its lines that repeat an earlier line of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    none = F.array().cast("array<int>")
    return (
        documents.select("doc_id")
        .join(removed_by_document(documents), "doc_id", "left")
        .select("doc_id", F.coalesce("removed", none).alias("removed_lines"))
        .withColumn("n_removed", F.size("removed_lines").cast("long"))
    )


def write_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written to flat token files, each ended by id 2, and read back from them.

    `tokenizer` is the path of a byte-level tokenizer file; the English one in the folder that the
    environment variable TOKENIZER_DIR names, if left out.
    """
    coder = Tokenizer.from_file(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), coder, 2, folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return top_collocations(read_table(spark, data_dir, "documents"), 2000)
