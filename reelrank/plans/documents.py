"""Jobs that apply the text operators to long documents instead of titles."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.scoring import score_sort_keys
from reelrank.operators.features import tfidf
from reelrank.operators.index import TextIndex
from reelrank.operators.requests import with_query_key
from reelrank.operators.retrieval import MAX_HITS, Matcher
from reelrank.operators.skew import salted_fan_out_join, top_k_per_group
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import read_table


def document_search(
    spark: SparkSession, data_dir: str, size: int = MAX_HITS
) -> DataFrame:
    """Return the top ``size`` documents by BM25 score for each passage in ``benchmark``."""
    passages_df = with_query_key(read_table(spark, data_dir, "benchmark"), "text").drop(
        "text"
    )
    index, queries_df = run_concurrently(
        spark, lambda: _index(spark, data_dir), lambda: materialize(passages_df)
    )
    hits_df = materialize(Matcher.of(index, queries_df).top_hits(size))
    return salted_fan_out_join(
        queries_df, hits_df, "query_key", asker_id="item_id"
    ).select("item_id", "doc_id", "rank", "bm25_score")


def document_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` terms by TF-IDF weight for each document."""
    keywords_df = top_k_per_group(
        tfidf(_index(spark, data_dir)), ["doc_id"], score_sort_keys("tfidf", "term"), n
    )
    return keywords_df.select("doc_id", "term", "rank", "tf", "tfidf")


def _index(spark: SparkSession, data_dir: str) -> TextIndex:
    return TextIndex.of(
        read_table(spark, data_dir, "documents"), key="doc_id", text="text"
    )
