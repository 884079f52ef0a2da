"""Evaluate URLs against allow/block rules and a domain blocklist, using only Spark SQL.

Each URL is expanded into the few rule keys that could match it: a parent domain, a path prefix and a verdict. A Bloom
filter cascade, built over all candidate keys in the corpus, gives an exact membership test for them. Pages are
therefore neither joined nor shuffled, and skew, such as one host with a third of all pages, adds no cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.bloom_cascade import BloomCascade
from reelrank.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Internal verdict that marks blocklist entries once they are unioned with the rules.
_LISTED = "listed"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_KEY_SHAPES_TYPE = "array<struct<verdict: string, depth: int, length: int>>"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    max_cascade_bytes: int = 2**24,
) -> DataFrame:
    """Return the id, ``host``, ``path``, winning ``rule``, ``verdict`` and ``listed`` flag for each input row.

    A rule ``(verdict, host, path)`` matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest match wins; ties go to ``block``, then to the lexicographically last rule. If no rule matches, ``rule``
    is null and the URL is blocked only if it is ``listed``: on a ``host`` in ``blocked_domains`` or a subdomain of one.

    A URL that is null or has no ``://`` has an empty host and path, and is allowed. Rules and domains without a host
    or a known verdict are ignored, and a null rule path is treated as empty. Duplicates are harmless, and other
    columns are ignored. Lists that exceed ``max_cascade_bytes``, at about 2.5 bytes per entry, fall back to a join
    with the same result.
    """
    entries = rules.select("verdict", "host", "path").filter(
        F.col("verdict").isin(ALLOW, BLOCK)
    )
    if blocked_domains is not None:
        entries = entries.union(
            blocked_domains.select(F.lit(_LISTED), "host", F.lit(""))
        )
    entries = materialize(
        entries.filter("host != ''")
        .fillna("", "path")
        .withColumn("host", _ascii_lower(F.col("host")))
    )
    url = pages[url_column]
    parsed = pages.select(pages[id_column], extract_host(url), extract_path(url)).toDF(
        "id", "host", "path"
    )
    rule_keys = entries.select(
        _build_join_key(*map(F.col, entries.columns)).alias("key")
    )
    url_keys = _candidate_join_keys(entries)
    if cascade := BloomCascade.build(
        rule_keys, parsed.select(F.explode(url_keys).alias("key")), max_cascade_bytes
    ):
        matched = parsed.withColumn("fits", F.filter(url_keys, cascade.contains))
    else:
        candidates = (
            parsed.select("host", "path")
            .distinct()
            .withColumn("key", F.explode(url_keys))
        )
        url_matches = (
            candidates.join(rule_keys, "key", "left_semi")
            .groupBy("host", "path")
            .agg(F.collect_list("key").alias("fits"))
        )
        matched = parsed.join(materialize(url_matches), ["host", "path"], "left")
    best_match = F.array_max(
        F.transform(
            F.filter("fits", lambda key: key["verdict"] != _LISTED), _rule_precedence
        )
    )
    is_listed = F.coalesce(F.array_contains("fits.verdict", _LISTED), F.lit(False))
    verdict = F.coalesce(
        best_match["verdict"], F.when(is_listed, BLOCK).otherwise(ALLOW)
    )
    evaluated = matched.select(
        "id", "host", "path", best_match["rule"], verdict, is_listed
    )
    return evaluated.toDF(id_column, "host", "path", "rule", "verdict", "listed")


def find_hosts_with_keywords(
    pages: DataFrame, keywords: list[str], url_column: str = "url"
) -> DataFrame:
    """Return each distinct ``host`` that contains a keyword delimited by non-letters such as dots, hyphens or digits."""
    hosts = pages.select(extract_host(pages[url_column]).alias("host"))
    return hosts.filter(
        F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(keywords))
    ).distinct()


def _candidate_join_keys(entries: DataFrame) -> Column:
    """Build a URL's candidate keys, one per distinct key shape (verdict, host depth, path length) in ``entries``.

    The number of shapes is bounded by the longest host and path, regardless of the number of entries. The shapes are
    embedded in the query plan as a single literal, so the expression tree stays small even for thousands of them.
    """
    depth = F.size(F.split("host", r"\.")).alias("depth")
    length = F.length("path").alias("length")
    (shapes_json,) = entries.agg(
        F.to_json(F.collect_set(F.struct("verdict", depth, length)))
    ).first()

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["depth"]
        )
        return _build_join_key(
            shape["verdict"], domain, F.substring("path", 1, shape["length"])
        )

    applicable_shapes = F.filter(
        F.from_json(F.lit(shapes_json), _KEY_SHAPES_TYPE),
        lambda shape: shape["length"] <= F.octet_length("path"),
    )
    return F.transform(applicable_shapes, build_key)


def _build_join_key(verdict: Column, host: Column, path: Column) -> Column:
    return F.struct(verdict.alias("verdict"), host.alias("host"), path.alias("path"))


def _rule_precedence(key: Column) -> Column:
    rule = F.concat(key["host"], key["path"])
    return F.struct(
        F.length(rule).alias("length"),
        key["verdict"].alias("verdict"),
        rule.alias("rule"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
