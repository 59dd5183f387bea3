"""Allow or block pages by URL, using rules and a blocklist of any size.

Each URL is expanded into the few lookup keys that a matching rule or blocklist entry could have.
The keys are then looked up in a sorted digest array.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.columns import (
    let,
    generate_temp_column_name,
    with_struct_fields,
    split_words,
)
from wardbook.llm.digest_array import filter_by_membership

VERDICTS = ("allow", "block")

# Entries have the form "<kind> <host><path>", where the kind is a verdict or this marker.
_BLOCKLISTED = "listed"
# Matches a comment, or the sinkhole IP address at the start of a hosts file line.
_NON_ENTRY_PATTERN = r"(?s)(^|\s)#.*|^\s*(0\.0\.0\.0|127\.0\.0\.1|::1?)(?=\s)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_mapped_bytes: int = 128 << 20,
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `rule`, `blocklist_entry` and `verdict`.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased; the path runs
    from there to `?` or `#`. A rule (`host`, `path`, `verdict`) matches its host and all subdomains
    if its path is a prefix of the page's path. The longest matching rule determines the verdict;
    ties go to a blocking rule, then to the last in lexicographic order.

    If no rule matches, a page is blocked if it matches a blocklist `entry` and allowed otherwise.
    An entry is either a domain, which covers its subdomains, or a host and the exact path of one
    page. User info, ports and a trailing dot are ignored when matching against the blocklist.

    Rows are evaluated independently. A URL that is null or lacks `://` has an empty host and path,
    and is allowed. A null rule path is treated as empty; other rules and entries with a null or
    empty value are ignored, and duplicates count once.
    """
    rules = rules.filter(
        F.col("verdict").isin(*VERDICTS) & (F.col("host") != "")
    ).select("verdict", _ascii_lower(F.col("host")), F.coalesce("path", F.lit("")))
    blocklist_rules = blocklist.filter(F.col("entry") != "").select(
        F.lit(_BLOCKLISTED),
        _ascii_lower(F.regexp_extract("entry", "^[^/]*", 0)),
        F.regexp_extract("entry", "(?s)/.*", 0),
    )
    all_rules = rules.union(blocklist_rules).toDF("kind", "host", "path")
    path_length = F.when(F.col("kind") != _BLOCKLISTED, F.length("path"))
    max_depth, path_lengths = all_rules.agg(
        F.max(_host_depth(F.col("host"))), F.collect_set(path_length)
    ).first()
    entries = all_rules.select(
        _entry(F.col("kind"), F.col("host"), F.col("path")).alias("entry")
    )

    entries_col = generate_temp_column_name()
    with_candidates = _with_host_and_path(pages).withColumn(
        entries_col, _candidate_entries(max_depth or 1, path_lengths)
    )
    with_matches = filter_by_membership(
        with_candidates, entries_col, entries, max_mapped_bytes
    )
    return with_struct_fields(with_matches, _resolve_verdict(F.col(entries_col))).drop(
        entries_col
    )


def read_blocklist(spark: SparkSession, path: str) -> DataFrame:
    """Read plain-list or hosts-format text files of any size into an `entry` column.

    Entries are separated by whitespace, and a token starting with `#` begins a comment. Full URLs
    are stripped of their scheme, query and fragment. Blank lines are skipped.
    """
    tokens = split_words(
        F.regexp_replace(F.make_valid_utf8("value"), _NON_ENTRY_PATTERN, " ")
    )
    entries = spark.read.text(path).select(F.explode(tokens).alias("entry"))
    return entries.select(
        F.regexp_replace("entry", r"(?s)^[^/]*://|[?#].*", "").alias("entry")
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.make_valid_utf8("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _host_depth(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _entry(kind: Column, host: Column, path: Column) -> Column:
    return F.concat(kind, F.lit(" "), host, path)


def _candidate_entries(max_depth: int, path_lengths: list[int]) -> Column:
    """Build all entries that could match a page, given the stored host depth and path lengths."""
    host, path = F.col("host"), F.col("path")

    def domain_suffixes(hostname: Column) -> Column:
        levels = F.sequence(F.lit(1), F.least(_host_depth(hostname), F.lit(max_depth)))
        dot = F.lit(".")
        return F.transform(
            levels, lambda n: F.call_function("substring_index", hostname, dot, -n)
        )

    def rule_candidates(verdict: str) -> Column:
        lengths = F.filter(
            F.lit(path_lengths).cast("array<int>"), lambda n: n <= F.length(path)
        )

        def path_prefix_entries(domain: Column) -> Column:
            return F.transform(
                lengths, lambda n: _entry(F.lit(verdict), domain, F.left(path, n))
            )

        return F.flatten(F.transform(domain_suffixes(host), path_prefix_entries))

    def blocklist_candidates(bare_host: Column) -> Column:
        domain_entries = F.transform(
            domain_suffixes(bare_host),
            lambda d: _entry(F.lit(_BLOCKLISTED), d, F.lit("")),
        )
        return F.array_append(
            domain_entries, _entry(F.lit(_BLOCKLISTED), bare_host, path)
        )

    bare_host = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    return F.concat(
        *map(rule_candidates, VERDICTS), let(bare_host, blocklist_candidates)
    )


def _resolve_verdict(entries: Column) -> Column:
    def longest_match(from_blocklist: bool) -> Column:
        matches = F.filter(
            entries, lambda entry: entry.startswith(_BLOCKLISTED) == from_blocklist
        )
        ranked = F.transform(
            matches, lambda entry: F.struct(F.length(entry), entry.alias("entry"))
        )
        return F.split(F.array_max(ranked)["entry"], " ", 2)

    rule_match = longest_match(from_blocklist=False)
    blocklist_match = longest_match(from_blocklist=True)
    fallback = F.when(blocklist_match.isNull(), "allow").otherwise("block")
    return F.struct(
        rule_match[1].alias("rule"),
        blocklist_match[1].alias("blocklist_entry"),
        F.coalesce(rule_match[0], fallback).alias("verdict"),
    )
