"""Warehouse snapshot for the reporting tool: nine tables that are refreshed together."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.concurrency import run_concurrently
from salesloom.model import SalesModel
from salesloom.operators.frames import create_literal_df, union_by_name, sum_by
from salesloom.reports.slicing import get_distinct_brands
from salesloom.reports.views import (
    BUDGET_VS_ACTUAL_VIEW,
    SALES_ENRICHED_VIEW,
    budget_vs_actual,
    sales_enriched,
)
from salesloom.schemas import DIMENSIONS
from salesloom.sources.tables import VersionedFolder

# Foreign key relationships: the dimensions each table references, joined on the dimension's key.
RELATIONSHIPS = {
    SALES_ENRICHED_VIEW: ("dim_calendar", "dim_product", "dim_customer"),
    BUDGET_VS_ACTUAL_VIEW: ("dim_calendar", "dim_product", "dim_territory"),
    "fact_market": ("dim_calendar", "dim_brand", "dim_territory"),
    "dim_product": ("dim_brand",),
    "dim_customer": ("dim_territory",),
}
_RELATIONSHIP_PAIRS = [
    (source, target) for source, targets in RELATIONSHIPS.items() for target in targets
]
_DIMENSION_KEYS = {spec.name: spec.key[0] for spec in DIMENSIONS}


def refresh_report_model(
    spark: SparkSession, model: SalesModel, output_dir: str
) -> dict[str, DataFrame]:
    """Write the nine tables and read them back. They are published together once all writes complete."""
    tables = {
        SALES_ENRICHED_VIEW: sales_enriched(model),
        BUDGET_VS_ACTUAL_VIEW: budget_vs_actual(model),
        "fact_market": model.market,
        "dim_brand": get_distinct_brands(model.products),
        "dim_calendar": model.calendar,
        "dim_product": model.products,
        "dim_customer": model.customers,
        "dim_territory": model.territories,
        "dim_version": model.versions,
    }
    with VersionedFolder(spark, output_dir).replacing() as path:
        write_tasks = (
            partial(df.write.parquet, f"{path}/{name}", "overwrite")
            for name, df in tables.items()
        )
        run_concurrently(spark, *write_tasks)
    return {
        name: spark.read.schema(df.schema).parquet(f"{path}/{name}")
        for name, df in tables.items()
    }


def check_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check referential integrity: count both tables' rows, orphan rows and unreferenced keys per relationship.

    Each table is scanned once and aggregated by key, which avoids skewed joins on hot keys.
    """

    def explode_join_keys(name: str) -> DataFrame:
        key_structs = [
            F.struct(
                F.lit(index).alias("link"),
                F.col(_DIMENSION_KEYS[target]).cast("string").alias("key"),
                F.lit(int(name == source)).alias("naming"),
                F.lit(int(name == target)).alias("holding"),
            )
            for index, (source, target) in enumerate(_RELATIONSHIP_PAIRS)
            if name in (source, target)
        ]
        return tables[name].select(F.inline(F.array(*key_structs)))

    related_tables = dict.fromkeys(
        name for pair in _RELATIONSHIP_PAIRS for name in pair
    )
    key_counts = sum_by(
        union_by_name(map(explode_join_keys, related_tables)),
        ["link", "key"],
        ["naming", "holding"],
    )
    relationship_counts = key_counts.groupBy("link").agg(
        F.sum("naming").alias("from_rows"),
        F.sum("holding").alias("to_rows"),
        F.sum(F.when(F.col("holding") == 0, F.col("naming"))).alias("unmatched_rows"),
        F.sum(F.when(F.col("naming") == 0, F.col("holding"))).alias("unused_keys"),
    )
    records = [
        {"link": index, "from_table": source, "to_table": target}
        for index, (source, target) in enumerate(_RELATIONSHIP_PAIRS)
    ]
    relationships = create_literal_df(
        key_counts.sparkSession, records, "link int, from_table string, to_table string"
    )
    return (
        relationships.join(relationship_counts, "link", "left").drop("link").fillna(0)
    )
