"""URL filtering with a small set of host and path rules and a block list of any size.

The list is summarised in a blocked Bloom filter of bounded size, which is broadcast and probed locally by each task.
Only candidate matches are shuffled, for an exact hash join with the list that removes false positives.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.frames import make_temp_column_name, with_struct_fields
from salesloom.scratch import materialise

ALLOW, BLOCK = "allow", "block"

BITS_PER_URL = 16
MAX_FILTER_BYTES = 64 * 2**20

# A block is one cache line of eight 64-bit words. A URL sets one bit in each word of its block.
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches credentials, a leading "www.", a trailing dot and default ports.
_HOST_NOISE = r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z"
# Matches the percent sign of an encoded %, &, +, /, = or ?. Decoding these would change the URL's meaning.
_ESCAPED_DELIMITER = r"(?i)%(?=2[56BF]|3[DF])"
# Query parameters used only for click tracking.
_TRACKING_PARAMETER = r"^(?:utm_\w+|fbclid|gclid|msclkid)(?:=|\z)"


class UrlRule(NamedTuple):
    """Matches URLs on a lower-case ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = BITS_PER_URL,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add host, path, rule, listed and verdict columns. Both ``pages`` and ``block_list`` need a ``url`` column.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its
    canonical URL is on the block list. A URL that is null or lacks ``://`` has an empty host and path, and is never
    listed. Duplicate rows get the same verdict. If the list is too large for ``max_filter_bytes``, more pages reach
    the join, but the result is unchanged.
    """
    url_col = make_temp_column_name("url")
    listed_col = make_temp_column_name("listed")
    candidate_col = make_temp_column_name("passed")
    blocked_urls = materialise(
        block_list.select(canonicalise_url(F.col("url")).alias(url_col)).distinct()
    ).dropna()
    n_blocks = max(
        min(blocked_urls.count() * bits_per_url // 8, max_filter_bytes) // _BLOCK_BYTES,
        1,
    )
    bloom = BlockedBloomFilter(blocked_urls, url_col, n_blocks)

    probed = bloom.probe(
        pages.withColumn(url_col, canonicalise_url(F.col("url"))),
        url_col,
        candidate_col,
    )
    lookup = blocked_urls.withColumn(listed_col, F.lit(True)).hint("shuffle_hash")
    checked_candidates = probed.where(F.col(candidate_col)).join(
        lookup, url_col, "left"
    )
    all_pages = (
        probed.where(~F.col(candidate_col))
        .withColumn(listed_col, F.lit(False))
        .unionByName(checked_candidates)
    )

    host = extract_host(F.col("url"))
    path = extract_path(F.col("url"))
    is_listed = F.coalesce(listed_col, F.lit(False))
    rule = _match_longest_rule(host, path, rules)
    verdict = F.coalesce(rule["verdict"], F.when(is_listed, BLOCK).otherwise(ALLOW))
    fields = {
        "host": host,
        "path": path,
        "rule": rule["name"],
        "listed": is_listed,
        "verdict": verdict,
    }
    classified = with_struct_fields(
        all_pages, F.struct(*(value.alias(name) for name, value in fields.items()))
    )
    return classified.drop(url_col, listed_col, candidate_col)


class BlockedBloomFilter:
    """A Bloom filter over a column, stored as a table of at most ``blocks`` rows. Each probe reads one row."""

    def __init__(self, members: DataFrame, column: str, blocks: int):
        self._blocks = blocks
        self._number = make_temp_column_name("block")
        self._words = make_temp_column_name("words")
        words = F.array(*(F.bit_or(mask) for mask in self._masks(column)))
        by_block = members.groupBy(self._block_of(column).alias(self._number))
        self._table = materialise(by_block.agg(words.alias(self._words)))

    def probe(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is true for every member and for occasional false positives."""
        joined = df.join(
            F.broadcast(self._table),
            self._block_of(column) == F.col(self._number),
            "left",
        )
        bit_checks = (
            F.col(self._words)[word].bitwiseAND(mask) != 0
            for word, mask in enumerate(self._masks(column))
        )
        might_contain = (
            F.col(column).isNotNull()
            & F.col(self._words).isNotNull()
            & reduce(and_, bit_checks)
        )
        return joined.withColumn(output_col, might_contain).drop(
            self._number, self._words
        )

    def _block_of(self, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self._blocks))

    @staticmethod
    def _masks(column: str) -> list[Column]:
        second_hash = F.xxhash64(F.lit("bits"), column)
        one = F.lit(1).cast("bigint")
        bit_positions = (
            F.shiftright(second_hash, 6 * word).bitwiseAND(63).cast("int")
            for word in range(_WORDS_PER_BLOCK)
        )
        return [
            F.call_function("shiftleft", one, position) for position in bit_positions
        ]


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lower-case its ASCII letters."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalise_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no ``://``.

    The scheme, credentials, ``www.``, default port, redundant slashes, tracking parameters and fragment are dropped.
    Unnecessary percent-encoding is decoded, ``.`` and ``..`` are resolved, and the remaining parameters are sorted.
    """
    host = F.regexp_replace(extract_host(url), _HOST_NOISE, "")
    path = F.aggregate(
        F.split(_unescape(extract_path(url)), "/"), F.lit(""), _resolve_path_segment
    )
    query = F.split(_unescape(_extract_url_part(url, 3)), "&")
    parameters = F.filter(
        query, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
    )
    return F.when(
        url.contains("://"),
        F.concat(host, path, F.lit("?"), F.array_join(F.sort_array(parameters), "&")),
    )


def _unescape(part: Column) -> Column:
    """Percent-decode everything except delimiters. Parts with malformed or non-UTF-8 escapes are left unchanged."""
    protected = F.replace(
        F.regexp_replace(part, _ESCAPED_DELIMITER, "%25"), F.lit("+"), F.lit("%2B")
    )
    decoded = F.try_url_decode(protected)
    return F.when(part.contains("%") & ~decoded.contains("\ufffd"), decoded).otherwise(
        part
    )


def _resolve_path_segment(path: Column, segment: Column) -> Column:
    parent = F.regexp_replace(path, r"/[^/]*+\z", "")
    child = F.concat(path, F.lit("/"), segment)
    return (
        F.when(segment.isin("", "."), path)
        .when(segment == "..", parent)
        .otherwise(child)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, group)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
