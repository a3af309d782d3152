"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, replace PII and tokenize.

Each stage takes the session, the previous stage's output and the directory of corpus tables. All stages except the
last return the ``documents`` schema; extra columns are dropped. Empty input produces empty output.
Texts are never truncated, and a null in any other column does not cause a row to be dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm import decontamination, pieces, pii, quality, simhash
from salesloom.llm.frames import lean_staging
from salesloom.llm.queries import load_piece_model, get_surrogate_key
from salesloom.llm.tables import read_table
from salesloom.scratch import Stage, materialise
from salesloom.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (including null and empty texts) or the trained quality classifier."""
    model = quality.train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs.select(DOCUMENT_COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Duplicate rows share a cluster, as do texts with no words."""
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    items = decontamination.split_items(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs.select(DOCUMENT_COLUMNS), items)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts. No rows are dropped."""
    scrubbed = pii.replace_pii(docs.select(DOCUMENT_COLUMNS), get_surrogate_key(spark))
    n_chars = F.when(F.col("n_entities") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return scrubbed.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids with byte offsets, and flag whether decoding reproduces the original text."""
    output_columns = ("n_tokens", "token_ids", "token_offsets", "decoded")
    encoded = pieces.encode_documents(
        docs.select(DOCUMENT_COLUMNS), load_piece_model(), output_columns
    )
    return encoded.withColumn(
        "round_trips", F.col("decoded") == F.coalesce("text", F.lit(""))
    ).drop("decoded")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous one's output as Parquet from shared storage."""
    *upstream_stages, (_, last_stage) = STAGES
    return last_stage(
        spark,
        _run_and_store_stages(spark, upstream_stages, sf_dir, materialise),
        sf_dir,
    )


def _run_and_store_stages(
    spark: SparkSession, stages: list, sf_dir: str, store: Stage
) -> DataFrame:
    """Run ``stages`` and ``store`` the result. A stage's input is deleted as soon as its output is stored."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = stages
    with lean_staging(spark) as stage:
        return store(
            last_stage(
                spark,
                _run_and_store_stages(spark, upstream_stages, sf_dir, stage),
                sf_dir,
            )
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)
