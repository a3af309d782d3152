"""Detect documents contaminated with benchmark test items.

Items are stored in a BM25 index whose terms are word n-grams. Each document is split into overlapping passages, each
passage is used as a query, and block-max WAND retrieves all items above a score threshold. Each candidate is then
verified by the overlap of its question and answer with the text around the passage. The corpus is not shuffled.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.frames import make_temp_column_name, with_struct_fields
from salesloom.llm.ragged import (
    CharacterLookupTable,
    Ragged,
    lengths_to_bounds,
    find_run_bounds,
    to_python_strings,
)
from salesloom.llm.running_totals import add_running_totals
from salesloom.llm.tasks import Columns, make_text_udf
from salesloom.llm.wand import BlockMaxIndex
from salesloom.scratch import Stage, materialise, staging

# Standard BM25 parameters for term frequency saturation (k1) and length normalisation (b).
_K1, _B = 1.2, 0.75

_LEAKS_SCHEMA = "leaks array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"
_QUESTION_AND_LAST_SENTENCE = r"(?s)\A(.*(?:[.?!:]\s|\n))(?=\s*\S)(.*)"
_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)


class LeakSearchConfig(NamedTuple):
    """Configuration for benchmark leak detection.

    A term is an n-gram of ``term_words`` words. Passages start every ``stride`` terms and span two strides. An item
    is retrieved if a passage reaches ``min_score`` times the BM25 score of a passage taken from the item itself.
    A question or answer counts as leaked if matching terms cover ``min_overlap`` of its words. The item counts as
    leaked if those parts, or one contiguous match, reach ``min_words`` or its full length. An index shard holds up to
    ``index_terms`` terms plus one item; larger benchmarks take one corpus pass per shard, with the same result.
    """

    term_words: int = 3
    stride: int = 64
    min_score: float = 0.2
    min_overlap: float = 0.7
    min_words: int = 12
    index_terms: int = 2_000_000


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question and an answer, using the last sentence or line as the answer."""
    question, answer = (
        F.regexp_extract("text", _QUESTION_AND_LAST_SENTENCE, group) for group in (1, 2)
    )
    question_or_text = F.when(question == "", F.col("text")).otherwise(question)
    return benchmark.select(
        "item_id", question_or_text.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a ``leaks`` array of verified items with scores and overlaps, sorted by id, and a ``contaminated`` flag.

    ``items`` has an integer item_id, a question and an answer. Words are case-insensitive sequences of letters and
    digits. A null or empty question or answer has a null overlap. Items shorter than one term are too short to
    indicate a leak and are ignored, and duplicate items count once. Null and empty texts are never contaminated.
    The result depends only on the text, so duplicate rows get the same result.
    """
    leaks_col = make_temp_column_name("leaks")
    annotated = _add_leaks(docs, items, config, leaks_col)
    return annotated.withColumns(
        {"leaks": F.sort_array(leaks_col), "contaminated": F.size(leaks_col) > 0}
    ).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag as contaminated, leaving the columns unchanged."""
    leaks_col = make_temp_column_name("leaks")
    return (
        _add_leaks(docs, items, config, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _add_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig, leaks_col: str
) -> DataFrame:
    docs = docs.withColumn(leaks_col, F.array().cast(_LEAKS_SCHEMA.partition(" ")[2]))
    with staging(docs.sparkSession) as stage:
        indexed = stage(_compute_bm25_weights(items, config, stage))
        for n_processed, (shard_id,) in enumerate(
            indexed.select("index").distinct().collect()
        ):
            shard = _IndexShard(
                indexed.where(F.col("index") == shard_id).toArrow().sort_by("position")
            )
            leaks = make_text_udf(partial(_LeakDetector, shard, config), _LEAKS_SCHEMA)(
                "text"
            )["leaks"]
            docs = (materialise(docs) if n_processed else docs).withColumn(
                leaks_col, F.concat(leaks_col, leaks)
            )
    return docs


def _compute_bm25_weights(
    items: DataFrame, config: LeakSearchConfig, stage: Stage
) -> DataFrame:
    """Return each item's ordered terms, BM25-weighted ``postings`` and index shard id."""
    tokenize_udf = make_text_udf(
        lambda: partial(_tokenize_items, _WordHasher(), config.term_words),
        "terms array<bigint>, question_words int",
    )
    tokenized = with_struct_fields(
        items.select("item_id", "question", "answer").distinct(),
        tokenize_udf("question", "answer"),
    )
    non_empty = tokenized.select(
        "item_id", "terms", "question_words", F.size("terms").alias("length")
    ).where("length > 0")
    numbered = stage(add_running_totals(non_empty, ["item_id"], "length", stage))
    n_items, mean_length = numbered.agg(F.count("*"), F.avg("length")).first()

    postings = numbered.select("position", "length", F.explode("terms").alias("term"))
    postings = postings.groupBy("position", "length", "term").agg(
        F.count("*").alias("frequency")
    )
    doc_frequencies = postings.groupBy("term").agg(F.count("*").alias("items"))
    idf = F.log1p((n_items - F.col("items") + 0.5) / (F.col("items") + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.col("length") / F.lit(mean_length))
    weight = idf * F.col("frequency") * (_K1 + 1) / (F.col("frequency") + length_norm)
    weighted_postings = (
        postings.join(doc_frequencies, "term")
        .groupBy("position")
        .agg(
            F.collect_list(F.struct("term", weight.alias("weight"))).alias("postings"),
            F.sum(weight).alias("own_score"),
        )
    )
    passage_fraction = F.least(F.lit(1.0), config.stride / F.col("length"))
    return numbered.join(weighted_postings, "position").withColumns(
        {
            "own_score": F.col("own_score") * passage_fraction,
            "index": F.floor(F.col("offset") / config.index_terms),
        }
    )


class _IndexShard:
    """One shard of the BM25 index, with the item metadata needed to verify candidates."""

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].to_pylist()
        self.question_words = items["question_words"].to_numpy()
        self.terms = Ragged.of_lists(items["terms"].combine_chunks())
        postings = items["postings"].combine_chunks()
        item_indices = postings.value_parent_indices().to_numpy()
        terms, weights = (column.to_numpy() for column in postings.flatten().flatten())
        self.index = BlockMaxIndex(
            terms, item_indices, weights / items["own_score"].to_numpy()[item_indices]
        )


class _WordHasher:
    """Split texts into words and hash them. In scripts written without spaces, each character counts as a word."""

    def __init__(self):
        self._roles = CharacterLookupTable(_classify_character)

    def __call__(self, texts: list[str]) -> Ragged:
        characters = Ragged.of_characters(
            [unicodedata.normalize("NFKC", text).casefold() for text in texts]
        )
        char_classes = self._roles(characters.values)
        return characters.tokens(
            char_classes != _SEPARATOR, alone=char_classes == _IDEOGRAPH
        ).hashes()


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR
    return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER


def _tokenize_items(
    hash_words: _WordHasher, term_words: int, questions: pa.Array, answers: pa.Array
) -> Columns:
    parts = hash_words(
        [
            part
            for item in zip(to_python_strings(questions), to_python_strings(answers))
            for part in item
        ]
    )
    hashes, bounds = Ragged(parts.values, parts.bounds[::2]).ngrams(term_words)
    return {
        "terms": Ragged(hashes.view(np.int64), bounds).to_lists(),
        "question_words": parts.lengths[::2],
    }


class _LeakDetector:
    def __init__(self, shard: _IndexShard, config: LeakSearchConfig):
        self._shelf = shard
        self._search = config
        self._read_words = _WordHasher()

    def __call__(self, texts: pa.Array) -> Columns:
        hashes, bounds = self._read_words(to_python_strings(texts)).ngrams(
            self._search.term_words
        )
        terms = Ragged(hashes.view(np.int64), bounds)
        leaks_by_text = [{} for _ in range(len(texts))]
        for text_idx, start, query in self._passages(terms):
            for item_idx, score in self._shelf.index.search(
                query, self._search.min_score
            ):
                overlaps = self._verify(
                    item_idx,
                    terms.values[bounds[text_idx] : bounds[text_idx + 1]],
                    start,
                )
                if (
                    overlaps
                    and score > leaks_by_text[text_idx].get(item_idx, (None, 0))[1]
                ):
                    leaks_by_text[text_idx][item_idx] = (
                        self._shelf.ids[item_idx],
                        score,
                        *overlaps,
                    )
        return {"leaks": [list(leaks.values()) for leaks in leaks_by_text]}

    def _passages(self, terms: Ragged) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the text index, start offset and distinct indexed term ids of each passage that has a WAND pivot.

        Most passages have no pivot in the first WAND step, so that step is vectorised over the whole batch.
        """
        index = self._shelf.index
        stride = self._search.stride
        term_ids = index.find(terms.values)
        hit_positions = np.flatnonzero(term_ids >= 0)
        text_indices = terms.owner_of(hit_positions)
        passage_bounds = lengths_to_bounds(terms.lengths // stride + 1)
        stride_indices = (hit_positions - terms.bounds[text_indices]) // stride
        overlapping_passages = passage_bounds[text_indices] + np.array(
            [stride_indices, np.maximum(stride_indices - 1, 0)]
        )
        passage_ids, term_ids = np.divmod(
            np.unique(overlapping_passages << 32 | term_ids[hit_positions]), 2**32
        )

        queries = Ragged(term_ids, find_run_bounds(passage_ids))
        for row in np.flatnonzero(
            queries.sums(index.term_maxima[term_ids], float) >= self._search.min_score
        ):
            start, end = queries.bounds[row : row + 2]
            text_idx = np.searchsorted(passage_bounds, passage_ids[start], "right") - 1
            yield text_idx, (
                passage_ids[start] - passage_bounds[text_idx]
            ) * stride, term_ids[start:end]

    def _verify(
        self, item_idx: int, text_terms: np.ndarray, start: int
    ) -> list[float | None] | None:
        """Return the question and answer overlaps with the text around the passage, or None if there is no leak."""
        config, shard = self._search, self._shelf
        item_terms = shard.terms.values[
            shard.terms.bounds[item_idx] : shard.terms.bounds[item_idx + 1]
        ]
        context_terms = text_terms[
            max(start - len(item_terms), 0) : start
            + 2 * config.stride
            + len(item_terms)
        ]
        matched = np.isin(item_terms, context_terms)
        covered = np.convolve(matched, np.ones(config.term_words)) > 0
        parts = np.split(covered, [shard.question_words[item_idx]])
        leaked_words = sum(
            len(part) for part in parts if part.sum() >= config.min_overlap * len(part)
        )
        longest_match = (
            np.diff(np.flatnonzero(np.r_[True, ~matched, True])).max()
            + config.term_words
            - 2
        )
        if max(leaked_words, longest_match) < min(config.min_words, len(covered)):
            return None
        return [float(part.mean()) if len(part) else None for part in parts]
