"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesloom.operators.frames import create_literal_df

SYLLABLES = "ba ce di fo gu ha ke lo mi nu pa re si to vu zé ñ".split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).coalesce(2)


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    return table(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id bigint, text string",
    )


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_texts(rng: random.Random) -> list[str | None]:
    """Return null, empty, whitespace-only, short, special-character and very long texts."""
    special_chars = (
        "nul\x00 no\u00a0break \x1cgroup 漢字😀 e\u0301 İI\u2581 \r\n\t\x0b\x0c end"
    )
    return [
        None,
        "",
        " \n\t ",
        "one",
        " two  words ",
        special_chars,
        "x" * 3000,
        "la " * 400,
        random_text(rng, 100_000),
    ]


def find_python_plan_nodes(df: DataFrame) -> list[str]:
    return re.findall(
        r"\w*(?:Python|Pandas|Arrow)\w*",
        df._jdf.queryExecution().executedPlan().toString(),
    )
