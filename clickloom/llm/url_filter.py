"""URL filtering with host and path allowlists and blocklists of any size, using only Spark SQL functions.

Each URL is expanded into *expressions*, each a host suffix combined with a path prefix. A rule matches if and only if
it equals one of them, so matching is an equi-join. The join key is a short SHA-256 digest prefix, and each candidate
match is then verified against the full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.documents import join_annotations, materialize_lookup
from clickloom.llm.expressions import let, lower_ascii, or_empty

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return lower_ascii(F.regexp_extract(or_empty(url), _HOST_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(or_empty(url), _HOST_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Match each row's ``url`` against the rules, adding or replacing ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a prefix
    of the URL's. The longest rule takes precedence, with ties broken by longer host, then block over allow. Hosts are
    compared as written, including any port. Rules with no host or an unknown verdict are ignored, and a null rule
    path matches every path.

    If no rule matches, ``rule`` is null and the verdict is ``default``. This includes an empty rule table and null or
    malformed URLs, whose host and path are empty. All rows are preserved, and duplicates get the same verdict. There
    is no limit on URL length, and empty input produces empty output.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("A digest prefix has 1 to 7 bytes.")
    url_parts = {"host": extract_host("url"), "path": extract_path("url")}
    hashed_rules = materialize_lookup(_hash_rules(rules, prefix_bytes), "url-rules")
    host_paths = pages.select(
        *(value.alias(name) for name, value in url_parts.items())
    ).distinct()
    expressions = _expand_url_expressions(host_paths, hashed_rules).withColumn(
        "prefix", _digest_prefix(F.col("expression"), prefix_bytes)
    )
    # Spark would add an equality predicate to the join key; startswith is evaluated only on prefix matches.
    matches = expressions.join(hashed_rules, "prefix").filter(
        F.startswith("expression", "digest")
    )
    best_matches = matches.groupBy(*url_parts).agg(F.max("precedence").alias("winner"))
    best_matches = materialize_lookup(
        best_matches.select(*url_parts, "winner.rule", "winner.verdict"), "url-verdicts"
    )
    annotated = join_annotations(pages, best_matches, "left", url_parts)
    match_col = annotated.columns[-1]
    result_cols = {
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
    }
    return (
        annotated.drop(*url_parts, *result_cols)
        .withColumns(url_parts | result_cols)
        .drop(match_col)
    )


def _hash_host_path(host: Column, path: Column) -> Column:
    # "?" is a safe delimiter because it cannot appear in a URL's host or path.
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _digest_prefix(digest: Column, prefix_bytes: int) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, prefix_bytes)), 16, 10).cast("long")


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = lower_ascii("host")
    path = or_empty("path")
    verdict = F.col("verdict")
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        (verdict == BLOCK).alias("blocks"),
        rule.alias("rule"),
        verdict,
    )
    hashed = rules.filter((host != "") & verdict.isin(ALLOW, BLOCK)).select(
        _digest_prefix(_hash_host_path(host, path), prefix_bytes).alias("prefix"),
        _hash_host_path(host, path).alias("digest"),
        precedence.alias("precedence"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.struct(
            F.length(path).alias("length"), path.endswith("/").alias("is_folder")
        ).alias("ending"),
    )
    return hashed.distinct()


def _expand_url_expressions(
    host_paths: DataFrame, hashed_rules: DataFrame
) -> DataFrame:
    """Explode each host and path into ``expression`` digests, for the host label counts and path lengths in the rules.

    The collected lists of counts and lengths are bounded by the longest rule, regardless of the number of rules.
    """
    label_counts, folder_lengths, other_lengths = hashed_rules.agg(
        F.collect_set("labels"),
        F.collect_set(F.when(F.col("ending.is_folder"), F.col("ending.length"))),
        F.collect_set(F.when(~F.col("ending.is_folder"), F.col("ending.length"))),
    ).first()
    label_counts, folder_lengths, other_lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in (label_counts, folder_lengths, other_lengths)
    )
    path = F.col("path")

    def get_host_suffixes(labels: Column) -> Column:
        counts = F.filter(label_counts, lambda count: count <= F.size(labels))
        return F.transform(
            counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
        )

    prefix_lengths = F.array_union(
        F.filter(
            folder_lengths, lambda length: F.substr(path, length, F.lit(1)) == "/"
        ),
        F.filter(other_lengths, lambda length: length <= F.length(path)),
    )
    return (
        host_paths.withColumn(
            "suffix", F.explode(let(F.split("host", r"\."), get_host_suffixes))
        )
        .withColumn("length", F.explode(prefix_lengths))
        .select(
            "host",
            "path",
            _hash_host_path(F.col("suffix"), F.left(path, "length")).alias(
                "expression"
            ),
        )
    )
