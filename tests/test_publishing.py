from collections import Counter

import pytest
from pyspark.sql import functions as F
from salesloom.loads import report_model
from salesloom.operators.frames import create_literal_df
from salesloom.sandbox import new_database
from salesloom.sources.database import PASSWORD_VARIABLE, SETTINGS_PREFIX, Database
from salesloom.sources.tables import VersionedFolder
from tests.tables import sale

SALES = [
    sale("X1", "2026-01-10", "KA", "CN", 1, "9999999999.99"),
    sale("X1 ", "2026-01-10", "KA", "CN", 1, "9999999999.99"),
    sale("x1", "2026-02-10", "KB", "CS", -1, "-0.01"),
]


def test_jdbc_read_partitions_by_string_column(spark):
    codes = [None, "", "it's", "c1", *(f"C{i:05}" for i in range(900))]
    database = new_database(spark)
    df = create_literal_df(spark, [{"code": code} for code in codes[1:]], "code string")
    database.create("accounts", df, {"code": 10})
    database.write(df, "accounts")
    database.execute("INSERT INTO accounts VALUES (NULL)")
    rows = (
        database.read("accounts", split_by="code")
        .select("code", F.spark_partition_id())
        .collect()
    )
    assert sorted((code for code, _ in rows), key=str) == sorted(codes, key=str)
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < len(codes) / 5
    )


def test_password_is_read_from_environment_and_hidden_in_repr(spark, monkeypatch):
    session = spark.newSession()
    assert Database.from_settings(session) is None
    # The URL and password are dummy values; no connection is opened.
    session.conf.set(f"{SETTINGS_PREFIX}.url", "jdbc:mysql://db.invalid/sales")
    monkeypatch.setenv(PASSWORD_VARIABLE, "made-up")
    database = Database.from_settings(session)
    assert database.password == "made-up" and "made-up" not in repr(database)


def test_report_model_refresh_is_atomic(spark, dataset, tmp_path):
    model_dir = str(tmp_path)

    def count_published_rows() -> int:
        return spark.read.parquet(
            f"{VersionedFolder(spark, model_dir).live}/v_sales_enriched"
        ).count()

    assert (
        len(
            report_model.refresh_report_model(
                spark, dataset(stored_sales=SALES), model_dir
            )
        )
        == 9
    )
    failing_data = dataset(stored_sales=SALES[:1])
    failing_data.versions = failing_data.versions.withColumn(
        "plan_year", F.raise_error(F.lit("unreadable")).cast("int")
    )
    with pytest.raises(Exception, match="unreadable"):
        report_model.refresh_report_model(spark, failing_data, model_dir)
    assert count_published_rows() == 3
    report_model.refresh_report_model(spark, dataset(stored_sales=SALES[:2]), model_dir)
    assert count_published_rows() == 2
