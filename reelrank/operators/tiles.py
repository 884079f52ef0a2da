"""Cogroup search probes and their documents into groups of bounded size.

Both sides are keyed by an ``anchor`` or a ``shelf`` (a shard of the long documents). An anchor with many documents,
or an anchor or shelf with many probes, is split into *cells* by salting that side. A *tile* is the group that a task
loads at once: many small cells, or a single large one.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelrank.operators.skew import find_hot_keys
from reelrank.session import task_count
from reelrank.sources.scratch import ship_package

# Once a key has one probe salt per core, its cells grow to this multiple of ``probes_per_cell`` before more are added.
_MAX_SKEW_FACTOR = 16


@dataclass(frozen=True)
class TilingConfig:
    """Settings for partitioning scoring across tasks. They affect speed and memory use, never results."""

    short_query_terms: int = 12
    short_document_terms: int = 32
    documents_per_cell: int = 65_536
    postings_per_cell: int = 4_000_000
    probes_per_cell: int = 2048

    def shelves_for(self, n_postings: int, n_tasks: int) -> int:
        """Return the number of shards needed to stay within ``postings_per_cell``.

        More are added to use idle tasks, as long as each shard is large enough to justify a task. A probe may be
        sent to every shard, so ``n_postings`` counts only the postings of long documents.
        """
        min_shards = n_postings / self.postings_per_cell
        return math.ceil(max(1, min_shards, min(n_tasks, 16 * min_shards)))

    def apply(
        self,
        documents: DataFrame,
        probes: DataFrame,
        n_postings: int,
        score_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``score_fn`` on the documents and probes of each tile.

        Rows on both sides have either an ``anchor`` with its document frequency ``df``, or a ``shelf``. These columns
        are replaced by ``cell`` before scoring. Documents with the same ``kind`` share a cell. ``n_postings`` is the
        size of the whole index.
        """
        ship_package(probes.sparkSession)
        n_tasks = task_count(probes.sparkSession, n_postings)
        join_key = F.coalesce("anchor", F.concat(F.lit("#"), "shelf"))
        hot_keys = find_hot_keys(
            probes.withColumn("place", join_key), "place", self.probes_per_cell
        )
        # Limit the probe salts: documents are replicated to each one, and both counts grow with the input.
        n_cores = probes.sparkSession.sparkContext.defaultParallelism
        probe_salts_expr = f"least(nvl(n_salts, 1), greatest({n_cores}, ceil(n_salts / {_MAX_SKEW_FACTOR})))"
        n_shared_tiles = max(
            4 * n_tasks, math.ceil(n_postings / self.documents_per_cell)
        )

        def group_by_tile(
            rows: DataFrame, document_salt_expr: str, probe_salt_expr: str
        ) -> GroupedData:
            return (
                rows.withColumn("place", join_key)
                .join(hot_keys, "place", "left")
                .selectExpr(
                    "*",
                    f"nvl(ceil(df / {self.documents_per_cell}), 1) as document_salts",
                )
                .selectExpr("*", f"{probe_salts_expr} as probe_salts")
                .selectExpr(
                    "*",
                    f"{document_salt_expr} as document_salt",
                    f"{probe_salt_expr} as probe_salt",
                )
                .selectExpr(
                    *(
                        name
                        for name in rows.columns
                        if name not in ("anchor", "df", "shelf")
                    ),
                    "concat_ws(' ', place, document_salt, probe_salt) as cell",
                    f"nvl(shelf, pmod(hash(anchor), {n_shared_tiles})) + probe_salt * document_salts + document_salt as turn",
                    "if(shelf is null and document_salts * probe_salts = 1, string(turn), cell) as tile",
                    f"int(turn % {n_tasks}) as task",
                )
                .repartitionById(n_tasks, "task")
                .groupBy("task", "tile")
            )

        document_tiles = group_by_tile(
            documents,
            _hash_salt_expr("document_salts", "kind"),
            _explode_salts_expr("probe_salts"),
        )
        probe_tiles = group_by_tile(
            probes,
            _explode_salts_expr("document_salts"),
            _hash_salt_expr("probe_salts", "probe_key"),
        )
        return document_tiles.cogroup(probe_tiles).applyInArrow(score_fn, schema)


def _hash_salt_expr(n_salts_col: str, hash_col: str) -> str:
    return f"pmod(xxhash64({hash_col}), {n_salts_col})"


def _explode_salts_expr(n_salts_col: str) -> str:
    return f"explode(sequence(0L, {n_salts_col} - 1))"
