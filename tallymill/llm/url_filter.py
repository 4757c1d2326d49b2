"""URL allow/block filtering with a sort-merge range join, using only DataFrame functions.

Reversing the labels of ``blog.example.org`` gives the key ``org.example.blog.``, so a domain and
its subdomains form a key interval. These intervals are either nested or disjoint. Their endpoints
are sorted together with the URL keys, and a sweep pushes each rule at the start of its interval and
pops it at the end, so the stack holds the matches for each URL. A second sweep does the same for
the paths under each matched rule host. No broadcast is needed, so the rule list can be as large as
the crawl. The sweeps are range-partitioned, so a skewed host is spread across many tasks.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    coalesce,
    col,
    concat,
    explode,
    floor,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    substr,
    translate,
    when,
)

from tallymill.llm.columns import unique_column_name
from tallymill.operators.ordering import add_running_totals
from tallymill.runtime.scratch import release, write_scratch_table

VERDICTS = ("allow", "block")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_PREFIX_END_SENTINEL = b"\xff"
_WORD_BITS = 32


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``host, path, verdict``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule wins, with ties going to the
    longer host and then to ``block``. A null path matches all paths, a rule without a host matches
    nothing, and a verdict other than ``allow`` or ``block`` raises an error. If no rule matches,
    ``rule`` is null and the verdict is ``default``.
    """
    parsed = pages.withColumns(
        {"host": _ascii_lower(_url_part(1)), "path": _url_part(2)}
    )
    keyed_rules = write_scratch_table(_build_rule_keys(rules))
    host_paths = parsed.select("host", "path").distinct()

    host_matches = _find_matching_prefixes(
        host_paths.withColumn("key", _host_key(col("host"))),
        keyed_rules.select("host_key"),
    )
    path_matches = _find_matching_prefixes(
        host_matches.withColumn("key", _path_key(col("key"), col("path"))),
        keyed_rules.select("key"),
    )
    priority = struct(F.length("rule"), F.length("host_key"), "rule", "verdict")
    host_col, path_col, match_col = (
        unique_column_name(parsed, name) for name in ("host", "path", "winner")
    )
    best_rules = (
        path_matches.join(keyed_rules, "key")
        .groupBy("host", "path")
        .agg(F.max(priority))
    )
    best_rules = write_scratch_table(best_rules.toDF(host_col, path_col, match_col))
    release(keyed_rules)

    join_condition = (col("host") == col(host_col)) & (col("path") == col(path_col))
    return (
        parsed.join(best_rules, join_condition, "left")
        .withColumn("rule", col(match_col)["rule"])
        .withColumn("verdict", coalesce(col(match_col)["verdict"], lit(default)))
        .drop(host_col, path_col, match_col)
    )


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).cast("binary")


def _path_key(host_key: Column, path: Column) -> Column:
    """Join host key and path with ``#``. No host contains it, so prefixes never cross hosts."""
    return concat(host_key, lit(b"#"), path.cast("binary"))


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Validate the rules and return one row with join keys per distinct host and path."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    verdict_error = raise_error(
        concat(lit("no valid verdict for the rule "), host, path)
    )
    verdict = when(col("verdict").isin(*VERDICTS), col("verdict")).otherwise(
        verdict_error
    )
    return (
        rules.where(col("host") != "")
        .groupBy(
            _host_key(host).alias("host_key"),
            _path_key(_host_key(host), path).alias("key"),
            concat(host, path).alias("rule"),
        )
        .agg(F.max(verdict).alias("verdict"))
    )


def _find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one row per point and matching prefix, replacing ``key`` with that prefix.

    The intervals open at a key all belong to prefixes of it, so their lengths identify them. The
    stack is a bitset with one bit per length: a push adds the bit and a pop subtracts it. This
    makes the sweep a running total, which can be carried over between range partitions.
    """
    prefixes = prefixes.toDF("key").distinct()
    length = F.length("key")
    word_index = floor(length / _WORD_BITS).cast("int").alias("word")
    bit = F.pow(2, length % _WORD_BITS).cast("long")
    end_key = concat("key", lit(_PREFIX_END_SENTINEL)).alias("key")
    pushes = prefixes.select("key", word_index, bit.alias("change"))
    pops = prefixes.select(end_key, word_index, (-bit).alias("change"))
    events = write_scratch_table(
        pushes.union(pops).unionByName(points, allowMissingColumns=True)
    )

    # Safe to collect: the longest prefix bounds the number of bitset words.
    word_indices = sorted(
        {0, *(row.word for row in events.select("word").dropna().distinct().collect())}
    )
    delta = col("change")
    stack = {
        f"stack_{i}": when(col("word") == i, delta).otherwise(0) for i in word_indices
    }
    is_point = col("word").isNull()
    payload_cols = [name for name in points.columns if name != "key"]
    bitsets = add_running_totals(
        events, [], ["key", is_point, *payload_cols], stack
    ).where(is_point)
    release(events)

    def decode_lengths(i: int) -> Column:
        lengths = sequence(lit(i * _WORD_BITS), lit((i + 1) * _WORD_BITS - 1))
        return F.filter(lengths, lambda n: bit_get(f"stack_{i}", n % _WORD_BITS) == 1)

    matches = bitsets.withColumn(
        "length", explode(concat(*map(decode_lengths, word_indices)))
    )
    return matches.select(*payload_cols, substr("key", lit(1), "length").alias("key"))
