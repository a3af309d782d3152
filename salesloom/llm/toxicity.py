"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on text normalised to undo obfuscation."""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.frames import with_struct_fields
from salesloom.llm.logistic import (
    Calibration,
    fit_calibration,
    sample_labelled_documents,
)
from salesloom.llm.ragged import (
    CharacterLookupTable,
    Ragged,
    lengths_to_bounds,
    concat_ranges,
    to_python_strings,
)
from salesloom.llm.tasks import Columns, map_batches, chunk_texts, make_text_udf
from salesloom.scratch import staging

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 20_000

# Common English insults, with prior weights that training on labels can override.
SEED_LEXICON = dict.fromkeys(
    [
        "bastard",
        "cretin",
        "dumbass",
        "idiot",
        "imbecile",
        "moron",
        "scumbag",
        "shut up",
    ],
    0.8,
)

# Harmless phrases containing a word that is an insult in other contexts.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "idiot savant",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
)

# Maps homoglyphs to the Latin letter they resemble in upper or lower case. Covers Cyrillic, Greek, Armenian, phonetic
# letters and small capitals.
_HOMOGLYPHS = {
    **str.maketrans("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw"),
    **str.maketrans("αβεζικορτχ", "abezikoptx"),
    **str.maketrans("հոսօ", "hnuo"),
    **str.maketrans("ɑɡıɩȷ", "agiij"),
    **str.maketrans("ᴀʙᴄᴅᴇꜰɢʜɪᴊᴋʟᴍɴᴏᴘʀꜱᴛᴜᴠᴡʏᴢ", "abcdefghijklmnoprstuvwyz"),
}
# Leetspeak substitutions: digits and symbols used in place of letters.
_DIGIT_TO_LETTER = str.maketrans("0345789", "oeastbg")
_SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}
# Characters that can represent two letters, e.g. Greek letters whose upper and lower case look different. The
# automaton treats each confusable group as one letter, and the ambiguity is resolved after a term matches.
_AMBIGUOUS_HOMOGLYPHS = {
    "1": "il",
    "ӏ": "il",
    "η": "hn",
    "μ": "mu",
    "ν": "nv",
    "υ": "yu",
}
_CONFUSABLE_GROUPS = ("il1ӏ", "nhvην", "muyμυ")

_SPACE, _INVISIBLE = ord(" "), 0
_COUNTING_CHUNK_BYTES = 2**22

# A word is added to the lexicon if this fraction of its documents is toxic and the log-likelihood ratio is significant.
_MIN_PRECISION = 0.9
_MIN_EVIDENCE = 8.0
# Smoothing pseudo-count: weights are shrunk as if the word had also appeared in this many average documents.
_PRIOR_DOCUMENTS = 5
# Added to the word count, so that a single match in a very short text doesn't give an overconfident score.
_PRIOR_WORDS = 10
# Without labels, one full-weight term per hundred words gives a score of 0.5.
_DEFAULT_CALIBRATION = Calibration(slope=40.0, intercept=-4.0)


class ToxicityModel(NamedTuple):
    """A lexicon of terms weighted from 0 to 1, exception phrases that suppress matches, and the score calibration."""

    lexicon: Mapping[str, float] = SEED_LEXICON
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    calibration: Calibration = _DEFAULT_CALIBRATION


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``n_matches``, ``density`` (match weight per word) and a ``score`` from 0 to 1 that increases with density.

    Terms match whole words, regardless of case, homoglyphs, leetspeak or invisible characters. Matches inside an
    exception phrase are ignored. Texts without matches, including null and empty ones, get the minimum score.
    The score depends only on the text, so duplicate rows get the same score.
    """
    schema = "n_matches bigint, density double, score double"
    return with_struct_fields(
        docs, make_text_udf(lambda: _LexiconMatcher(model), schema)("text")
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Extend ``base_model`` with the words that best predict ``labels.toxic`` in a sample of ``max_rows`` documents.

    At most ``max_terms`` words are added. The score is calibrated on a held-out quarter of the sample, using a
    lexicon trained on the rest. Without labels, the result gives the same scores as ``base_model``.
    """
    seed_lexicon = dict(
        zip(
            _TextNormaliser().phrases(list(base_model.lexicon)),
            base_model.lexicon.values(),
        )
    )
    with staging(docs.sparkSession) as stage:
        sample = stage(sample_labelled_documents(docs, labels, "toxic", max_rows))
        counts = stage(
            map_batches(
                sample,
                _count_document_frequencies,
                "word string, calibrates boolean, documents bigint, toxic bigint",
            )
            .groupBy("word", "calibrates")
            .agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
        )

        def fit_lexicon(row_filter: Column) -> ToxicityModel:
            base_rate = (
                sample.where(row_filter)
                .agg(F.avg(F.col("label").cast("int")))
                .first()[0]
            )
            weights = (
                _compute_word_weights(
                    counts.where(row_filter), base_rate, seed_lexicon, max_terms
                )
                if base_rate
                else {}
            )
            return base_model._replace(
                lexicon={
                    term: weight
                    for term, weight in {**seed_lexicon, **weights}.items()
                    if weight > 0
                }
            )

        holdout = score_toxicity(
            sample.where("calibrates"), fit_lexicon(~F.col("calibrates"))
        )
        scored = holdout.select("draw", "density", "label").toArrow().sort_by("draw")
        calibration = fit_calibration(
            np.sqrt(scored["density"].to_numpy()),
            scored["label"].to_numpy(),
            base_model.calibration,
        )
        return fit_lexicon(F.lit(True))._replace(calibration=calibration)


def _compute_word_weights(
    counts: DataFrame,
    base_rate: float,
    seed_lexicon: Mapping[str, float],
    max_terms: int,
) -> dict[str, float]:
    """Weight each word by its smoothed P(toxic | word), rescaled so that the base rate is 0 and certainty is 1."""
    if base_rate == 1:
        return {}
    n_documents = F.sum("documents")
    n_toxic = F.sum("toxic")
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / (n_documents * expected_rate))
        ).otherwise(0.0)
        for observed, expected_rate in (
            (n_toxic, base_rate),
            (n_documents - n_toxic, 1 - base_rate),
        )
    )
    word_stats = counts.groupBy("word").agg(
        n_documents.alias("documents"),
        n_toxic.alias("toxic"),
        log_likelihood_ratio.alias("evidence"),
    )
    is_seed = F.col("word").isin(list(seed_lexicon))
    precision = F.col("toxic") / F.col("documents")
    candidates = word_stats.where(
        is_seed | (precision >= _MIN_PRECISION) & (F.col("evidence") >= _MIN_EVIDENCE)
    )
    weights = {}
    for row in (
        candidates.orderBy(is_seed.desc(), F.desc("evidence"), "word")
        .limit(len(seed_lexicon) + max_terms)
        .collect()
    ):
        excess = (row.toxic - base_rate * row.documents) / (1 - base_rate)
        weights[row.word] = (
            excess + _PRIOR_DOCUMENTS * seed_lexicon.get(row.word, 0)
        ) / (row.documents + _PRIOR_DOCUMENTS)
    return weights


def _count_document_frequencies(sample: pa.RecordBatch) -> Iterator[Columns]:
    """Count the total and toxic documents that contain each normalised word."""
    normaliser = _TextNormaliser()
    for chunk in chunk_texts(sample["text"], _COUNTING_CHUNK_BYTES):
        rows = sample[chunk]
        words = pa.array(
            [
                set(text.split())
                for text in normaliser.phrases(to_python_strings(rows["text"]))
            ],
            pa.list_(pa.string()),
        )
        exploded = rows.select(["calibrates", "label"]).take(
            pc.list_parent_indices(words)
        )
        by_word = pa.table(exploded.append_column("word", words.flatten())).group_by(
            ["word", "calibrates"], False
        )
        counts = by_word.aggregate([("label", "count"), ("label", "sum")])
        counts = counts.rename_columns(
            {"label_count": "documents", "label_sum": "toxic"}
        )
        yield {name: counts[name].combine_chunks() for name in counts.column_names}


class _TextNormaliser:
    """Normalises texts to plain lower-case words separated by single spaces, with one leading and trailing space."""

    def __init__(self):
        self._table = CharacterLookupTable(_normalise_character)

    def __call__(self, texts: list[str]) -> Ragged:
        casefolded = Ragged.of_characters(
            [f" {unicodedata.normalize('NFKC', text).casefold()} " for text in texts]
        )
        code_points = self._table(casefolded.values)
        code_points, bounds = Ragged(code_points, casefolded.bounds).where(
            code_points != _INVISIBLE
        )

        # Treat symbols as letters only inside a word. At a word boundary they are punctuation.
        is_symbol = np.logical_or.reduce(
            [code_points == ord(symbol) for symbol in _SYMBOL_TO_LETTER]
        )
        _, starts, ends, _ = Ragged(code_points, bounds).tokens(is_symbol)
        at_boundary = (code_points[starts - 1] == _SPACE) | (
            code_points[ends] == _SPACE
        )
        code_points[
            concat_ranges(starts[at_boundary], (ends - starts)[at_boundary])
        ] = _SPACE
        for symbol, letter in _SYMBOL_TO_LETTER.items():
            code_points[code_points == ord(symbol)] = ord(letter)

        normalised = Ragged(code_points, bounds)
        in_word = code_points != _SPACE
        return normalised.where(in_word | np.roll(in_word, 1) | normalised.openings())

    def phrases(self, texts: list[str]) -> list[str]:
        return [
            text.decode("utf-32-le").strip()
            for text in self(texts).to_binary().to_pylist()
        ]


def _normalise_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf":
        return _INVISIBLE
    if category[0] in "LMN" or character in _SYMBOL_TO_LETTER:
        return ord(character.translate(_HOMOGLYPHS).translate(_DIGIT_TO_LETTER))
    return _SPACE


class _LexiconMatcher:
    """Matches lexicon terms and exception phrases with a single automaton. Exceptions have a weight of ``None``."""

    def __init__(self, model: ToxicityModel):
        self._fold = _TextNormaliser()
        self._calibration = model.calibration
        self._automaton = ahocorasick.Automaton()
        weights = {**model.lexicon, **dict.fromkeys(model.exceptions)}
        for phrase, weight in zip(self._fold.phrases(list(weights)), weights.values()):
            if phrase:
                key = _collapse_confusables(f" {phrase} ")
                self._automaton.add_word(
                    key, {**self._automaton.get(key, {}), phrase: weight}
                )
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> Columns:
        normalised = self._fold(to_python_strings(texts))
        # Adjacent texts are separated by two spaces, which no phrase contains, so one pass can search them all.
        candidates = sorted(
            self._search(normalised.values.tobytes().decode("utf-32-le"))
        )
        positions, weights, exception_end = [], [], 0
        for start, is_term, end, weight in candidates:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                positions.append(start)
                weights.append(weight)
        n_matches = np.bincount(
            normalised.owner_of(np.array(positions, int)), minlength=len(texts)
        )
        matches = Ragged(np.array(weights, float), lengths_to_bounds(n_matches))
        n_words = normalised.sums(normalised.values == _SPACE) - 1
        density = matches.sums(matches.values, float) / (n_words + _PRIOR_WORDS)
        return {
            "n_matches": n_matches,
            "density": density,
            "score": self._calibration(np.sqrt(density)),
        }

    def _search(self, text: str) -> Iterator[tuple[int, bool, int, float]]:
        if not len(self._automaton):
            return
        for end, phrases in self._automaton.iter(_collapse_confusables(text)):
            for phrase, weight in phrases.items():
                start = end - len(phrase)
                if all(
                    expected in actual + _AMBIGUOUS_HOMOGLYPHS.get(actual, "")
                    for actual, expected in zip(text[start:end], phrase)
                ):
                    yield start, weight is not None, end, weight or 0.0


def _collapse_confusables(text: str) -> str:
    for canonical, *variants in _CONFUSABLE_GROUPS:
        for variant in variants:
            text = text.replace(variant, canonical)
    return text
