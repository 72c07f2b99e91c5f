"""URL allowlists and blocklists, applied through Bloom filter cascades (Larisch et al., 2017).

A URL's *keys* are the rules that would match it: its host or a parent domain, followed by a prefix
of its path. The first filter contains the rule keys, the second contains the first's false
positives among the corpus keys, the third contains the second's false positives among the rule
keys, and so on until a filter has none. The cascade is then exact for every key of that corpus, at
a few bytes per rule, and pages are evaluated map-side, without a join.
"""

import re
import string
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trendloom.llm.bloom import BloomFilter
from trendloom.llm.steps import make_elementwise_udf, store, store_and_count
from trendloom.llm.texts import ascii_lower

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PERCENT_ESCAPE_PATTERN = re.compile("%([0-9A-Fa-f]{2})")
# Characters that are equivalent to their percent-encoded form (RFC 3986).
_UNRESERVED = frozenset(string.ascii_letters + string.digits + "-._~")
_RANKED_RULE_TYPE = "struct<length: int, host: int, rule: string, blocks: boolean>"
# False positive rate after the first level. A rate of 0.5 would save bits but take many more passes.
_LATER_LEVEL_ERROR_RATE = 0.01


def _hash_keys(keys: pa.Array, level: int) -> np.ndarray:
    """Hash keys with the level as the seed, so later levels resolve earlier collisions."""
    encoded = keys.cast(pa.binary()).to_pylist()
    return np.fromiter(
        map(xxh3_64_intdigest, encoded, repeat(level)), np.uint64, len(keys)
    )


def _build_level(
    keys: DataFrame, n_keys: int, level: int, error_rate: float
) -> BloomFilter:
    def hash_to_int64(key_batch: pa.Array) -> pa.Array:
        return pa.array(_hash_keys(key_batch, level).view(np.int64))

    hashes = keys.select(F.arrow_udf(hash_to_int64, "long")("key").alias("hash"))
    return BloomFilter.build(hashes, n_keys, error_rate)


def _filter_by_bloom(keys: DataFrame, bloom: BloomFilter, level: int) -> DataFrame:
    def filter_batches(batches):
        for batch in batches:
            yield batch.take(bloom.claimed(_hash_keys(batch["key"], level)))

    return keys.mapInArrow(filter_batches, "key string")


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter of members, followed by filters of each previous level's false positives."""

    levels: tuple[BloomFilter, ...]

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. A member matches an odd number of leading levels."""
        is_member = np.zeros(len(keys), bool)
        candidate_indices = np.arange(len(keys))
        for level, bloom in enumerate(self.levels):
            candidate_indices = candidate_indices[
                bloom.claimed(_hash_keys(keys.take(candidate_indices), level))
            ]
            is_member[candidate_indices] = level % 2 == 0
        return is_member

    def members_of(self, keys: Column) -> Column:
        """Filter an array column to the keys that are members."""

        def filter_members(key_lists: pa.Array) -> pa.Array:
            is_member = self.holds(key_lists.values)
            offsets = np.append(0, np.cumsum(is_member))[key_lists.offsets.to_numpy()]
            return pa.ListArray.from_arrays(offsets, key_lists.values.filter(is_member))

        return F.arrow_udf(filter_members, "array<string>")(keys)


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade that is exact for each `key` of `universe`. Members must be distinct.

    The universe is counted and then scanned once. The first level is sized to yield about as many
    false positives as there are members, and only the keys that pass it are shuffled.
    """
    level_keys = members
    n_level_keys = members.count()
    error_rate = min(
        (n_level_keys + 1) / (universe.count() + 1), _LATER_LEVEL_ERROR_RATE
    )
    levels = [_build_level(level_keys, n_level_keys, 0, error_rate)]
    false_positives = (
        _filter_by_bloom(universe, levels[0], 0)
        .distinct()
        .join(members, "key", "left_anti")
    )
    while True:
        previous_keys, (level_keys, n_level_keys) = level_keys, store_and_count(
            false_positives
        )
        if not n_level_keys:
            return BloomCascade(tuple(levels))
        levels.append(
            _build_level(level_keys, n_level_keys, len(levels), _LATER_LEVEL_ERROR_RATE)
        )
        false_positives = _filter_by_bloom(previous_keys, levels[-1], len(levels) - 1)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Return one row per valid rule `key`, with its shape: host label count and path length."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        host.rlike(r"^[^/]+\z")
        & path.rlike(r"^(/|\z)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    shape = F.struct(
        F.size(F.split(host, r"\.")).alias("depth"), F.length(path).alias("length")
    )
    return (
        rules.filter(is_valid)
        .groupBy(F.concat(host, path).alias("key"), shape.alias("shape"))
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
    )


def _candidate_join_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build a page's keys for the given rule shapes only, bounding the key count for long URLs."""
    depths, lengths = (F.lit(list(values)) for values in zip(*shapes))

    def build_key(depth: Column, length: Column) -> Column:
        domain = F.call_function("substring_index", F.col("host"), F.lit("."), -depth)
        return F.concat(domain, F.left("path", length))

    return F.array_distinct(F.zip_with(depths, lengths, build_key))


def _apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Update each page's `best` rule if `rules` contains a match with higher precedence."""
    shapes = rules.select("shape.*").distinct().collect()
    if not shapes:
        return pages
    candidate_keys = _candidate_join_keys(shapes)
    rule_keys = rules.select("key")
    rule_cascade = build_cascade(
        rule_keys, pages.select(F.explode(candidate_keys).alias("key"))
    )
    block_cascade = build_cascade(rules.filter("blocks").select("key"), rule_keys)

    def to_ranked_rule(key: Column) -> Column:
        host_length = F.length(F.substring_index(key, "/", 1))
        is_block_rule = F.array_contains("blocking", key)
        fields = {
            "length": F.length(key),
            "host": host_length,
            "rule": key,
            "blocks": is_block_rule,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return (
        pages.withColumn("fitting", rule_cascade.members_of(candidate_keys))
        .withColumn("blocking", block_cascade.members_of(F.col("fitting")))
        .withColumn(
            "best",
            F.greatest("best", F.array_max(F.transform("fitting", to_ranked_rule))),
        )
        .drop("fitting", "blocking")
    )


def _normalize_percent_encoding(text: str) -> str:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(escape: re.Match) -> str:
        character = chr(int(escape[1], 16))
        return character if character in _UNRESERVED else escape[0].upper()

    return _PERCENT_ESCAPE_PATTERN.sub(normalize_escape, text)


def _normalize_path(path: str) -> str:
    """Return an absolute path with normalized percent-encoding and no empty or dot segments."""
    segments = _normalize_percent_encoding(path).split("/")
    resolved = []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(segment)
    if segments[-1] in ("", ".", ".."):
        resolved.append("")
    return "/" + "/".join(resolved)


def _extract_host_and_path(normalize: bool) -> tuple[Column, Column]:
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    if normalize:
        host = make_elementwise_udf(_normalize_percent_encoding, "string")(
            F.substring_index(host, "@", -1)
        )
        host = F.regexp_replace(host, r"\.?(:[0-9]*)?\z", "")
        path = make_elementwise_udf(_normalize_path, "string")(path)
    return ascii_lower(host).alias("host"), path.alias("path")


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = 5_000_000,
    normalize: bool = False,
) -> DataFrame:
    """Evaluate each page's `url` against rules `(verdict, host, path)`.

    Returns one row per input row: `page_id`, `host`, `path`, the winning `rule` and the `verdict`.
    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest
    rule wins, then the one with the longer host; a rule listed with both verdicts blocks. If no
    rule matches, `rule` is null and the verdict is `default`.

    The host follows the first `://` and is ASCII-lowercased; a null URL or one without `://` has an
    empty host and path. A rule with a null path matches all paths, and one without a host or a
    known verdict is ignored. IDs may be null or duplicated. The pages must not change before the
    result is computed, as the cascades are exact for their keys only. Lists longer than
    `rules_per_pass` are applied in several passes to bound the executor memory used by the filters.

    By default URLs are matched as written, so adding a port bypasses a rule. With `normalize`,
    unreserved characters are percent-decoded, hosts are stripped of userinfo, port and trailing
    dot, `.` and `..` are resolved, repeated slashes are collapsed, and an empty path becomes `/`.
    Rules must be written in that normalized form.
    """
    null_rule = F.lit(None).cast(_RANKED_RULE_TYPE).alias("best")
    evaluated = pages.select("page_id", *_extract_host_and_path(normalize), null_rule)
    valid_rules, n_rules = store_and_count(_prepare_rules(rules))
    n_passes = -(-n_rules // rules_per_pass)
    for pass_index in range(n_passes):
        rule_batch = valid_rules.filter(
            F.pmod(F.xxhash64("key"), n_passes) == pass_index
        )
        evaluated = _apply_rules(
            store(evaluated) if pass_index else evaluated, rule_batch
        )
    is_blocked = F.col("best.blocks")
    verdict = F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return evaluated.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )
