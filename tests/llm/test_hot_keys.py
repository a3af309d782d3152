"""Test that AQE splits a skewed join when one key holds a third of the rows. URLs and email addresses are synthetic."""

import pytest
from pyspark.sql import functions as F

from salesloom.llm import pii
from salesloom.llm.simhash import find_near_duplicates
from salesloom.llm.url_filter import BLOCK, classify_urls

NUM_ROWS = 6000


@pytest.fixture(autouse=True)
def small_tasks(setting):
    """Scale the AQE thresholds down to the test data without forcing skew join optimisation."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")


def _make_skewed_documents(spark, column, pattern):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(NUM_ROWS, numPartitions=8)
    return df.select(
        F.col("id").alias("doc_id"), F.format_string(pattern, skewed_key).alias(column)
    )


def _has_skew_join(df):
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_hot_url_triggers_skew_join(spark):
    pages_df = _make_skewed_documents(spark, "url", "http://a.test/%d")
    classified_df = classify_urls(pages_df, pages_df)
    assert [row.verdict for row in classified_df.collect()] == [BLOCK] * NUM_ROWS
    assert _has_skew_join(classified_df)


def test_hot_fingerprint_triggers_skew_join(spark):
    components_df = find_near_duplicates(
        _make_skewed_documents(spark, "text", "word%d")
    )
    assert sorted(
        row.doc_id for row in components_df.collect() if row.component_id == 0
    ) == list(range(0, NUM_ROWS, 3))
    assert _has_skew_join(components_df)


def test_hot_email_address_triggers_skew_join(spark, monkeypatch):
    skew_join_flags = []
    original_materialise = pii.materialise

    def materialise_spy(df):
        df.collect()
        skew_join_flags.append(_has_skew_join(df))
        return original_materialise(df)

    monkeypatch.setattr(pii, "materialise", materialise_spy)
    scrubbed_rows = pii.replace_pii(
        _make_skewed_documents(spark, "text", "user%d@example.com"), "key"
    ).collect()
    assert (
        len(scrubbed_rows) == NUM_ROWS
        and len({row.text for row in scrubbed_rows}) == 2 * NUM_ROWS // 3 + 1
    )
    assert skew_join_flags == [True]
