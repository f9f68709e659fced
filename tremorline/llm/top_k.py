"""Exact top-k maximum inner product search with pivot-based pruning (Micó, Oncina and Vidal, 1994).

Distances from each candidate to a set of pivots are precomputed. They give an upper bound on each score, and candidates
are scored in descending order of that bound until it falls below the current k-th best score. A query first searches
one block of its own cell (the candidates that share its nearest pivot). The k-th score there becomes its pruning
threshold, and it is routed only to cells whose upper bound meets that threshold. Pruning depends on the data: it works
best on clustered vectors and barely helps when they are spread uniformly over many dimensions.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tremorline.llm.arrays import list_array, padded_matrix
from tremorline.llm.corpus import read_embeddings
from tremorline.llm.pivots import (
    MAX_SQUARED_NORM,
    NO_THRESHOLD,
    CellStats,
    PivotTable,
    pivot_distances,
    select_farthest_pivots,
)
from tremorline.llm.steps import one_step, settle

NUM_PIVOTS = 32
# Sample size for pivot selection. The choice of pivots affects only performance, not the result.
PIVOT_SAMPLE_ROWS = 1024
# Approximate maximum number of queries, and of candidates, per task.
BLOCK_ROWS = 8192
_MATCH_COLUMNS = ("serial", "query_id", "match_id", "score")


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to the integer floor(scale * x).

    Returns null if the vector is null, has a null or non-finite component, or its norm does not fit in 64 bits.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x)))


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return (
        df.select(col(key).cast("bigint"), col(vector).cast("array<bigint>"))
        .toDF("id", "vector")
        .dropna()
    )


def _with_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add a row id (``serial``), pivot ``distances``, the squared norm (``square``) and nearest pivot (``cell``)."""

    def compute_metrics(vectors: pa.Array) -> pa.Array:
        matrix = padded_matrix(vectors, pivots.shape[1])
        distances = pivot_distances(matrix, pivots)
        metrics = {
            "distances": list_array(
                distances.ravel(), np.full(len(matrix), len(pivots))
            ),
            "square": np.square(matrix, dtype=np.float64).sum(axis=1),
            "cell": distances.argmin(axis=1).astype(np.int32),
        }
        return pa.record_batch(metrics).to_struct_array()

    metrics = arrow_udf(
        compute_metrics, "struct<distances array<float>, square double, cell int>"
    )("vector")
    row_id = monotonically_increasing_id().alias("serial")
    return settle(
        df.withColumn("measures", metrics).select(row_id, "id", "vector", "measures.*")
    )


def _compute_cell_stats(df: DataFrame, num_pivots: int) -> CellStats:
    stats = CellStats(
        np.zeros(num_pivots, np.int64),
        np.zeros(num_pivots),
        *np.zeros((2, num_pivots, num_pivots)),
    )
    dist_df = df.select(
        "cell", "square", posexplode("distances").alias("pivot", "distance")
    )
    # Safe to collect: at most one row per pair of pivots.
    stats_df = dist_df.groupBy("cell", "pivot").agg(
        count("*"), F.max("square"), F.min("distance"), F.max("distance")
    )
    for (
        cell,
        pivot,
        size,
        max_squared_norm,
        min_distance,
        max_distance,
    ) in stats_df.collect():
        stats.sizes[cell], stats.squares[cell] = size, max_squared_norm
        stats.low[cell, pivot], stats.high[cell, pivot] = min_distance, max_distance
    return stats


def _candidate_cells(stats: CellStats) -> Column:
    """Return the cells whose score upper bound meets the query's threshold (``bar``)."""

    def prune_cells(
        squared_norms: pa.Array, distances: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        mask = (
            stats.score_bounds(squared_norms.to_numpy(), padded_matrix(distances))
            >= thresholds.to_numpy()[:, None]
        )
        return list_array(np.nonzero(mask)[1].astype(np.int32), mask.sum(axis=1))

    return arrow_udf(prune_cells, "array<int>")("square", "distances", "bar")


def _search_blocks(probes_df: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Cogroup queries with candidate blocks and return up to k matches scoring at least ``bar`` per query and block."""

    def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        matches = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
        if len(queries) and len(block):
            block = block.sort_by("id")
            table = PivotTable(
                padded_matrix(block["vector"]), padded_matrix(block["distances"])
            )
            ids = block["id"].to_numpy()
            dim = table.vectors.shape[1]
            query_matrices = padded_matrix(queries["vector"], dim)[
                :, :dim
            ], padded_matrix(queries["distances"])
            query_metadata = (
                queries[name].to_numpy() for name in ("serial", "id", "bar")
            )
            for query, distances, row_id, query_id, threshold in zip(
                *query_matrices, *query_metadata
            ):
                indices, scores, _ = table.search(
                    query, distances, k, ids != query_id, threshold
                )
                matches.append(
                    np.broadcast_arrays(row_id, query_id, ids[indices], scores)
                )
        return pa.table(dict(zip(_MATCH_COLUMNS, np.hstack(matches))))

    left, right = (
        df.groupBy("cell", "block", "query_block") for df in (probes_df, candidates)
    )
    return left.cogroup(right).applyInArrow(
        search_block, ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    )


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(F.hash("serial"), num_blocks)


def _explode_blocks(num_blocks: Column) -> Column:
    return explode(sequence(lit(0), num_blocks - 1))


@dataclass(frozen=True)
class PivotIndex:
    """Materialized index of all candidates and their pivot distances, reusable across searches."""

    pivots: np.ndarray
    table: DataFrame
    cells: CellStats
    block_rows: int

    @one_step
    def visits(
        self, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "vector"
    ) -> DataFrame:
        """Return each query with a lower bound on its k-th best score (``bar``) and the ``cells`` to probe."""
        query_df = _with_pivot_distances(
            _select_valid_vectors(queries, key, vector), self.pivots
        )
        initial_df = self._meet(
            query_df.withColumn("bar", lit(NO_THRESHOLD)), k, first_block_only=True
        )
        bounds_df = initial_df.groupBy("serial").agg(
            when(count("*") == k, F.min("score")).alias("bar")
        )
        joined_df = query_df.join(bounds_df, "serial", "left").withColumn(
            "bar", coalesce("bar", lit(NO_THRESHOLD))
        )
        return joined_df.withColumn("cells", _candidate_cells(self.cells))

    def search(
        self, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "vector"
    ) -> DataFrame:
        """Return the top k matches for each query. See ``top_inner_products`` for details."""
        if k < 1:
            raise ValueError("k must be positive.")
        probes_df = (
            self.visits(queries, k, key, vector)
            .withColumn("cell", explode("cells"))
            .drop("cells")
        )
        rank = row_number().over(
            Window.partitionBy("serial").orderBy(desc("score"), "match_id")
        )
        ranked_df = self._meet(probes_df, k).select(
            "query_id", rank.alias("rank"), "match_id", "score"
        )
        return ranked_df.filter(col("rank") <= k)

    def _meet(
        self, probes_df: DataFrame, k: int, first_block_only: bool = False
    ) -> DataFrame:
        """Within each ``cell``, run every query block against every candidate block, or only against the first."""
        query_counts = dict(probes_df.groupBy("cell").count().collect())
        query_blocks = self._blocks(
            query_counts.get(cell, 0) for cell in range(len(self.pivots))
        )
        blocks = self._blocks(self.cells.sizes)
        block_limit = lit(1) if first_block_only else blocks
        index_df = self.table.filter(col("cell").isin(list(query_counts))).withColumn(
            "block", _hash_to_block(blocks)
        )
        return _search_blocks(
            probes_df.withColumn(
                "query_block", _hash_to_block(query_blocks)
            ).withColumn("block", _explode_blocks(block_limit)),
            index_df.filter(col("block") < block_limit).withColumn(
                "query_block", _explode_blocks(query_blocks)
            ),
            k,
        )

    def _blocks(self, cell_sizes: Iterable[int]) -> Column:
        """Return the number of blocks in a row's ``cell``, given the row count of each cell."""
        return lit([max(1, math.ceil(size / self.block_rows)) for size in cell_sizes])[
            col("cell")
        ]


def build_index(
    candidates: DataFrame,
    key: str = "vec_id",
    vector: str = "vector",
    pivot_count: int = NUM_PIVOTS,
    block_rows: int = BLOCK_ROWS,
    sample_rows: int = PIVOT_SAMPLE_ROWS,
) -> PivotIndex:
    """Select pivots from a sample of ``sample_rows`` candidates and materialize every candidate's pivot distances."""
    valid_df = _select_valid_vectors(candidates, key, vector)
    sample = valid_df.orderBy(xxhash64("id")).limit(sample_rows).toArrow()["vector"]
    pivots = select_farthest_pivots(padded_matrix(sample), pivot_count)
    index_df = _with_pivot_distances(valid_df, pivots)
    return PivotIndex(
        pivots, index_df, _compute_cell_stats(index_df, len(pivots)), block_rows
    )


@one_step
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    pivot_count: int = NUM_PIVOTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top k matches, excluding its own id: ``query_id``, 1-based ``rank``, ``match_id``, ``score``.

    Ids must be integers, and vectors must be in the format produced by ``quantize``. Ties go to the smaller id. Rows
    with a null id or vector are dropped, shorter vectors are zero-padded, and duplicate rows count separately, both as
    queries and as candidates. Pairs whose norms could overflow a 64-bit score are skipped, and a query with no
    candidates returns no rows.

    Neither side is broadcast. Skewed cells are split into blocks, each of which emits up to k rows per query.
    """
    return build_index(candidates, key, vector, pivot_count, block_rows).search(
        queries, k, key, vector
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for every vector whose id is divisible by 50."""
    vectors_df = read_embeddings(spark, data_dir).select(
        "vec_id", quantize("embedding").alias("vector")
    )
    matches_df = top_inner_products(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5
    )
    return matches_df.withColumnRenamed("match_id", "vec_id")


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
