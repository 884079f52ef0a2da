"""Detect credentials and distinguish leaks from examples by the number of owners that publish them.

A value published by many owners is assumed to be copied from documentation. A random-looking value with a single
owner is probably live, however many repositories contain it. Values are hashed before they leave the scanning task.
"""

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.steps import Columns, replace_last_column, row_key
from reelrank.sources.scratch import materialize

# Maps each kind to (pattern, minimum value length). The value is the last capture group, or else the whole match.
SECRET_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
    "prefixed": (
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abpr]-|[sr]k_live_|AIza)[A-Za-z0-9_-]+",
        24,
    ),
    "url_password": (r"://[A-Za-z0-9._-]+:([A-Za-z0-9._~%+=!$-]+)@", 8),
    "opaque": (r"[A-Za-z0-9+/_-]{32,}={0,2}", 32),
}
# These kinds are always reported. The other, less precise kinds are reported only when ownership suggests a leak.
BASE_SECRET_KINDS = ("assign", "access", "hex")
MIN_BITS_PER_CHARACTER = 3.0

_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in SECRET_RULES.items()
}
_ANY_SECRET_PATTERN = "|".join(f"(?:{pattern})" for pattern, _ in SECRET_RULES.values())
_PLACEHOLDER = re.compile(
    "example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx|123456|abcdef",
    re.I,
)
_CANDIDATES_SCHEMA = "candidates array<struct<kind: string, start: bigint, end: bigint, hash: binary, looks_live: boolean>>"


def scan_secrets(
    documents: DataFrame,
    repository: Column,
    owner: Column,
    min_example_owners: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and ``secrets`` of each input row, with secrets sorted by start, then in ``SECRET_RULES`` order.

    Each secret has the ``start`` and ``end`` of the match in code points, its ``kind``, the corpus-wide
    ``n_repositories`` and ``n_owners`` of its value, and a ``verdict``: ``example`` with at least
    ``min_example_owners`` owners; otherwise ``weak`` if it does not look random; otherwise ``live`` with one owner
    and ``shared`` with more.

    Null text is treated as empty. All null owners count as one, as do an owner's null repositories. Duplicate rows
    get the same result and do not affect the counts. Texts are scanned in full, and other columns are ignored.
    """
    findings = _find_secrets(
        documents, repository, owner, min_example_owners, id_column, text_column
    )
    keys = documents.select(row_key(documents, id_column, text_column).alias("key"))
    secrets = F.coalesce("secrets", F.array()).alias("secrets")
    return keys.join(findings, "key", "left").select(
        F.col("key.id").alias(id_column), secrets
    )


def redact_secrets(
    documents: DataFrame,
    repository: Column,
    owner: Column,
    min_example_owners: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace every ``scan_secrets`` finding except examples with ``mask``, preserving all rows and columns.

    Overlapping spans are merged into one mask. Texts without findings, including nulls, are unchanged.
    """
    findings = _find_secrets(
        documents, repository, owner, min_example_owners, id_column, text_column
    )

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text and _mask_spans(text, text_spans, mask)
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    text = documents[text_column]
    leaks = F.filter(findings["secrets"], lambda secret: secret["verdict"] != "example")
    redacted = F.coalesce(
        mask_texts(F.when(findings["secrets"].isNotNull(), text), leaks), text
    ).alias(text_column)
    joined = documents.join(
        findings, row_key(documents, id_column, text_column) == findings["key"], "left"
    )
    return joined.select(
        [
            redacted if name == text_column else documents[f"`{name}`"]
            for name in documents.columns
        ]
    )


def is_likely_live(value: str) -> bool:
    """Return whether a value looks randomly generated: letters and digits, high entropy, and no placeholder text."""
    entropy = -sum(
        n / len(value) * log2(n / len(value)) for n in Counter(value).values()
    )
    has_letters_and_digits = any(map(str.isalpha, value)) and any(
        map(str.isdigit, value)
    )
    return (
        has_letters_and_digits
        and entropy >= MIN_BITS_PER_CHARACTER
        and not _PLACEHOLDER.search(value)
    )


def _find_secrets(
    documents: DataFrame,
    repository: Column,
    owner: Column,
    min_example_owners: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``(key, secrets)`` for the documents with at least one finding."""
    keyed = documents.select(
        row_key(documents, id_column, text_column), repository, owner, text_column
    )
    scanned = replace_last_column(
        keyed.toDF("key", "repository", "owner", "text"), _CANDIDATES_SCHEMA, _scan
    )
    candidates = materialize(
        scanned.select("key", "repository", "owner", F.inline("candidates"))
    )
    # Each stage aggregates map-side and shrinks the next one's input, so a value in every repository is not a hot key.
    per_owner = (
        candidates.select("hash", "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
        .count()
    )
    ownership = per_owner.groupBy("hash").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    verdict = (
        F.when(F.col("n_owners") >= min_example_owners, "example")
        .when(~F.col("looks_live"), "weak")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    classified = candidates.join(materialize(ownership), "hash").withColumn(
        "verdict", verdict
    )
    reported = classified.filter(
        F.col("kind").isin(*BASE_SECRET_KINDS) | F.col("verdict").isin("live", "shared")
    )
    secret = F.struct(
        "kind", "start", "end", "n_repositories", "n_owners", "verdict"
    ).alias("secret")
    ordered = F.sort_array(
        F.collect_set(
            F.struct(
                "start", F.array_position(F.lit([*SECRET_RULES]), F.col("kind")), secret
            )
        )
    )
    return materialize(reported.groupBy("key").agg(ordered["secret"].alias("secrets")))


def _scan(texts: pa.Array) -> Columns:
    """Prefilter the texts with one combined regex, then run the individual patterns only on those that match."""
    match_flags = pc.match_substring_regex(texts, _ANY_SECRET_PATTERN).to_pylist()
    return [
        [
            list(_iter_candidates(texts[i].as_py())) if has_match else []
            for i, has_match in enumerate(match_flags)
        ]
    ]


def _iter_candidates(text: str) -> Iterator[tuple[str, int, int, bytes, bool]]:
    """Yield candidate secrets, skipping matches of non-base kinds that earlier candidates fully cover."""
    covered = bytearray(len(text))
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            value, (start, end) = match[pattern.groups], match.span()
            if len(value) >= min_length and (
                kind in BASE_SECRET_KINDS or 0 in covered[start:end]
            ):
                covered[start:end] = b"\x01" * (end - start)
                yield kind, start, end, sha256(value.encode()).digest()[
                    :16
                ], is_likely_live(value)


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], mask
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
