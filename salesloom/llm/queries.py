"""Entry points that run the corpus operators with production settings, given a Spark session and a data directory.

Each query reports on whole tables and returns digests in place of long texts.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm import (
    decontamination,
    pieces,
    pii,
    quality,
    sharding,
    simhash,
    suffix_array,
    suffix_tree,
    toxicity,
)
from salesloom.llm.piece_model import PieceModel
from salesloom.llm.tables import read_table

NUM_SHARDS = 16
TOXICITY_THRESHOLD = 0.3
PIECE_MODEL_FILE = "piece_bpe_32k.model"

SURROGATE_KEY_SETTING = "spark.salesloom.surrogateSecret"
# This default key is public, so anyone can recompute its surrogates. Set your own before releasing a corpus.
_PUBLIC_SURROGATE_KEY = "salesloom"


def get_surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_SETTING, _PUBLIC_SURROGATE_KEY)


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the production tokenizer from ``model_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.read(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of similar byte size, co-locating identical texts."""
    manifest = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    )
    annotated = manifest.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
    return annotated.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence that is duplicated in the corpus, and return counts and a digest per document."""
    cleaned = suffix_tree.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items, and highest match scores."""
    items = decontamination.split_items(read_table(spark, data_dir, "benchmark"))
    leak_results = decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), items
    )
    metrics = ("score", "question_overlap", "answer_overlap")
    max_metrics = (
        F.coalesce(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
        for name in metrics
    )
    return leak_results.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_items"), *max_metrics
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and aligned source byte count."""
    output_cols = ("n_tokens", "packed_ids", "decoded", "token_offsets")
    encoded = pieces.encode_documents(
        read_table(spark, data_dir, "documents"), load_piece_model(), output_cols
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("token_offsets", -1) - F.element_at("token_offsets", 1)).alias(
            "n_aligned_bytes"
        ),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the quality labels and return each document's statistics and filtering decision."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "probability")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component.

    Two documents are linked if their fingerprints are within a Hamming distance of 4.
    """
    clustered = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring seen earlier in the corpus, and return counts and a digest per document."""
    cleaned = suffix_array.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    )
    n_spans = F.size("removed_spans").cast("bigint").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of mentions replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.replace_pii(docs, get_surrogate_key(spark))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the labels of the 25% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )
