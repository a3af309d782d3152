"""Replacing personal data by surrogates, consistently across a corpus. Built-in functions only.

Only the documents that hold an entity are stored and shuffled. The others pass straight through.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.entities import (
    has_entities,
    identity,
    is_given_name,
    build_mention_pattern,
    parse_mention,
)
from salesloom.llm.frames import lean_staging, make_temp_column_name, with_struct_fields
from salesloom.llm.surrogates import derive_keyed_seed, match_formatting, surrogate
from salesloom.scratch import Stage, materialise

MAX_DRAWS = 8

_ENTITY = ["kind", "identity"]


def replace_pii(docs: DataFrame, key: str, max_draws: int = MAX_DRAWS) -> DataFrame:
    """Replace the entities in each ``text`` by surrogates, and add their number as ``n_entities``.

    Every mention of an entity, in any document and spelling, gets the same surrogate, and different entities get
    different ones. A surrogate is never an entity of the corpus, except that known given names are swapped among
    themselves. A collision is drawn again. If a format is so crowded that ``max_draws`` all collide, the entity gets
    a tag such as ``<ipv4-1f3a…>``. The same key and corpus give the same result.

    A text without entities stays as it is, also a null or empty one. Ids play no part, and repeated rows are kept.
    """
    if not key:
        raise ValueError("the key must not be empty")
    row = make_temp_column_name("row")
    pattern = make_temp_column_name("pattern")
    new_mentions = make_temp_column_name("mentions")
    affected = has_entities(F.col("text"))
    with lean_staging(docs.sparkSession) as stage:
        marks = {
            row: F.monotonically_increasing_id(),
            pattern: build_mention_pattern(F.col("text")),
        }
        held = stage(docs.where(affected).withColumns(marks))
        in_order = F.posexplode(F.regexp_extract_all("text", F.col(pattern), 0))
        found = held.select(row, in_order.alias("place", "mention"))
        parsed = with_struct_fields(found, parse_mention(F.col("mention"))).drop(
            "mention"
        )
        mentions = stage(
            parsed.withColumn("identity", identity(F.col("kind"), F.col("value")))
        )
        surrogates = assign_surrogates(
            mentions.select(*_ENTITY).distinct(), key, max_draws, stage
        )

        spelled = F.concat(
            "lead",
            match_formatting(F.col("kind"), F.col("value"), F.col("surrogate")),
            "trail",
        )
        tag = F.format_string(
            "<%s-%s>",
            "kind",
            F.left(derive_keyed_seed(key, *map(F.col, _ENTITY)), F.lit(32)),
        )
        replaced = F.struct(
            "place",
            F.when(F.col("surrogate").isNull(), tag).otherwise(spelled).alias("text"),
        )
        by_row = mentions.join(surrogates, _ENTITY, "left").groupBy(row)
        lists = by_row.agg(
            F.sort_array(F.collect_list(replaced))["text"].alias(new_mentions)
        )

        pieces = F.zip_with(
            F.split("text", F.col(pattern)),
            new_mentions,
            lambda gap, new: F.concat_ws("", gap, new),
        )
        results = {"text": F.array_join(pieces, ""), "n_entities": F.size(new_mentions)}
        scrubbed = materialise(
            held.join(lists, row).withColumns(results).drop(row, pattern, new_mentions)
        )
    return docs.where(~affected).withColumn("n_entities", F.lit(0)).union(scrubbed)


def assign_surrogates(
    entities: DataFrame, key: str, max_draws: int, stage: Stage
) -> DataFrame:
    """Add a ``surrogate`` to distinct entities (kind, identity), leaving out those whose every draw collides.

    In each draw a waiting entity claims one value. It loses to a real entity or an earlier draw's winner of that
    value, and to a claimant with a smaller identity. Values are drawn at random, so none has many claims.
    """
    kind, value = F.col("kind"), F.col("surrogate")
    drawn = surrogate(kind, F.col("identity"), F.col("seed"), key)
    first_claim = (
        F.row_number().over(
            Window.partitionBy(kind, value).orderBy(F.asc_nulls_first("identity"))
        )
        == 1
    )
    wins = first_claim & ~((kind == "surname") & is_given_name(value))

    waiting, winners = entities, []
    real = entities.where(kind != "given_name").select(
        kind, F.col("identity").alias("surrogate")
    )
    for draw in range(max(max_draws, 1)):
        seeded = waiting.withColumn(
            "seed", derive_keyed_seed(key, kind, F.col("identity"), F.lit(str(draw)))
        )
        taken = reduce(
            DataFrame.union, [won.select(kind, value) for won in winners], real
        )
        claims = seeded.select(*_ENTITY, drawn.alias("surrogate")).unionByName(
            taken, allowMissingColumns=True
        )
        judged = stage(
            claims.withColumn("wins", wins).where(F.col("identity").isNotNull())
        )
        winners.append(judged.where("wins").drop("wins"))
        waiting = judged.where("NOT wins").select(*_ENTITY)
        if waiting.isEmpty():
            break
    return reduce(DataFrame.union, winners)
