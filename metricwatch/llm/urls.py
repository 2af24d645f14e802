"""URL filtering with a small set of host and path rules, and a block list of any size with a blocked Bloom prefilter.

A URL that is null or lacks ``://`` has an empty host and path and no canonical form. It matches no rule or block list
entry, so it is allowed. Such URLs in the block list are ignored, as are duplicate entries. Every input row, including
duplicates, produces one output row. Input columns pass through unless an output column has the same name. Empty
tables and an empty block list are supported.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.corpus import fold_case, evaluate_once, or_empty, row_struct
from metricwatch.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAMETER_PATTERN = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"
_WORDS_PER_BLOCK = 8
_BITS_PER_BLOCK = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


class BlockList:
    """Canonicalized block list URLs and a Bloom filter built from them.

    The filter is a table of 512-bit blocks. A URL sets one bit in each word of one block, so a membership test is a
    single lookup. The filter is capped at ``max_blocks`` (32 MB of bits by default), so it is safe to broadcast: a
    longer list only sends more false positives to the exact join.
    """

    def __init__(
        self, urls_df: DataFrame, bits_per_url: int = 16, max_blocks: int = 1 << 19
    ):
        canonical_df = urls_df.select(
            evaluate_once(canonical_url(F.col("url"))).alias("canonical_url")
        )
        self._urls = materialize(canonical_df.dropna().distinct())
        self._n_blocks = min(
            max_blocks,
            max(1, math.ceil(self._urls.count() * bits_per_url / _BITS_PER_BLOCK)),
        )
        word_aggs = [
            F.bit_or(mask).alias(word_col) for word_col, mask in self._bits().items()
        ]
        self._filter = materialize(
            self._urls.groupBy(self._block().alias("block")).agg(*word_aggs)
        )

    def with_possible_hits(self, df: DataFrame) -> DataFrame:
        """Add ``possible``, the Bloom filter result for ``canonical_url``, without a shuffle. May give false positives."""
        all_bits_set = F.col("canonical_url").isNotNull()
        for word_col, mask in self._bits().items():
            all_bits_set &= F.coalesce(word_col, F.lit(0)).bitwiseAND(mask) != 0
        probed_df = df.withColumn("block", self._block()).join(
            F.broadcast(self._filter), "block", "left"
        )
        return probed_df.select(*df.columns, all_bits_set.alias("possible"))

    def with_hits(self, df: DataFrame) -> DataFrame:
        """Add ``listed``, an exact match flag. Only Bloom filter hits are shuffled; AQE handles skew from hot URLs."""
        probed_df = self.with_possible_hits(df)
        block_list_df = self._urls.withColumn("listed", F.lit(True)).hint(
            "shuffle_hash"
        )
        verified_df = probed_df.filter("possible").join(
            block_list_df, "canonical_url", "left"
        )
        result_df = verified_df.unionByName(
            probed_df.filter(~F.col("possible")), allowMissingColumns=True
        )
        return result_df.select(
            *df.columns, F.col("listed").isNotNull().alias("listed")
        )

    def _block(self) -> Column:
        return F.pmod(F.xxhash64("canonical_url"), F.lit(self._n_blocks))

    @staticmethod
    def _bits() -> dict[str, Column]:
        second_hash = F.xxhash64("canonical_url", F.lit(1))
        bit_positions = [
            F.shiftright(second_hash, 6 * word).bitwiseAND(63).cast("int")
            for word in range(_WORDS_PER_BLOCK)
        ]
        one = F.lit(1).cast("long")
        return {
            f"word_{word}": F.call_function("shiftleft", one, position)
            for word, position in enumerate(bit_positions)
        }


def classify_urls(
    pages_df: DataFrame, block_list: BlockList, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to rows with a ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, URLs on the block list
    are blocked and all others are allowed.
    """
    urls_df = pages_df.select(
        row_struct(), evaluate_once(canonical_url(F.col("url"))).alias("canonical_url")
    )
    url = or_empty("row.url")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    rule_decisions = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([str(rule), rule.verdict])
        )
        for rule in sorted_rules
    ]
    default_decision = F.array(
        F.lit(None), F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    )
    classified_df = (
        block_list.with_hits(urls_df)
        .withColumns(
            {
                "host": extract_host(url),
                "path": F.regexp_extract(url, _URL_PARTS_PATTERN, 2),
            }
        )
        .withColumn("decision", F.coalesce(*rule_decisions, default_decision))
        .withColumns({"rule": F.col("decision")[0], "verdict": F.col("decision")[1]})
    )
    row = F.col("row")
    for name in ("host", "path", "canonical_url", "listed", "rule", "verdict"):
        row = row.withField(name, F.col(name))
    return classified_df.select(row.alias("row")).select("row.*")


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the path, query or fragment, lowercasing ASCII letters."""
    return fold_case(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slashes, tracking parameters and fragment. The path
    is percent-decoded and the query parameters are sorted.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_extract(url, _URL_PARTS_PATTERN, 2)
    decoded_path = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    parameters = F.filter(
        F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(
        F.nullif(host, F.lit("")),
        F.concat_ws("?", F.rtrim(decoded_path, F.lit("/")), query),
    )
