"""Jobs that run each corpus operator on a full table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import pieces
from reelrank.llm.backoff import compute_backoff_scores
from reelrank.llm.decontamination import benchmark_matches
from reelrank.llm.html_text import extract_text
from reelrank.llm.language import fit_language_model
from reelrank.llm.minhash import MinHash
from reelrank.llm.near_duplicates import cluster_near_duplicates
from reelrank.llm.quality import resample
from reelrank.llm.secret_scan import BASE_SECRET_KINDS, scan_secrets
from reelrank.llm.tables import read_corpus_table
from reelrank.llm.url_filter import find_hosts_with_keywords, evaluate_url_rules

TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = """
VALUES ('allow', 'org', '/'),
       ('block', 'example.org', '/es/'),
       ('block', 'example.org', '/en/1'),
       ('allow', 'com', '/fr/'),
       ('block', 'com', '/de/') AS rules(verdict, host, path)
"""
# Keywords that put a host on the blocklist: adult content, gambling, drug spam and advertising.
BLOCKED_HOST_WORDS = (
    "adult ads bets betting casino escort pills poker porn spam viagra xxx".split()
)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigram sets are at least 80% similar, and keep the first of each cluster."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase benchmark items, and list the matching item ids."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_matches(*tables).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("bigint").alias("n_items"),
        _join_numbers(F.col("matches.item_id"), ",").alias("item_ids"),
        F.coalesce(F.array_max("matches.overlap"), F.lit(0.0)).alias("overlap"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the labelled high-quality examples, and sample a training set."""
    return resample(
        read_corpus_table(spark, data_dir, "documents"), good_examples(spark, data_dir)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every web page."""
    texts = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts by kind and by verdict (live, shared, weak or example).

    Spans are formatted as ``kind:start:end``. ``base_sha256`` hashes the spans of ``BASE_SECRET_KINDS``, which are
    reported regardless of owner.
    """

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(field: str, value: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    return scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), *repository_and_owner()
    ).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in BASE_SECRET_KINDS),
        F.sha2(
            format_spans(
                F.filter(
                    "secrets", lambda secret: secret["kind"].isin(*BASE_SECRET_KINDS)
                )
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            count_secrets("verdict", verdict)
            for verdict in ("live", "shared", "weak", "example")
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a leave-one-out trigram language model."""
    return compute_backoff_scores(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A 20% ``held_out`` split is excluded from training to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = fit_language_model(documents.filter(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report the token count and digests of the token ids and decoded text."""
    model_path = model_path or default_tokenizer_path()
    encoded = pieces.encode(read_corpus_table(spark, data_dir, "documents"), model_path)
    summary = {
        "n_tokens": F.size("ids").cast("bigint"),
        "ids_sha256": F.sha2(_join_numbers(F.col("ids"), " "), 256),
    }
    decoded = pieces.decode(
        encoded.withColumns(summary), model_path, keep=["doc_id", *summary]
    )
    return decoded.select(
        "doc_id", *summary, F.sha2("decoded", 256).alias("decoded_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by ``URL_RULES``, falling back to a keyword-based host blocklist if none matches."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return evaluate_url_rules(
        pages, spark.sql(URL_RULES), find_hosts_with_keywords(pages, BLOCKED_HOST_WORDS)
    )


def good_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter("quality = 1")


def repository_and_owner() -> tuple[Column, Column]:
    """Return the repository (``source``) and owner columns. The owner precedes any slash, as in ``owner/name``."""
    return F.col("source"), F.substring_index("source", "/", 1)


def default_tokenizer_path() -> str:
    """Return the tokenizer model's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_MODEL_FILE}, or pass the model's path"
        )
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_MODEL_FILE}"


def _join_numbers(numbers: Column, separator: str) -> Column:
    return F.array_join(numbers.cast("array<string>"), separator)
