"""Exact maximum inner product search (MIPS) over quantized embeddings.

Vectors are randomly partitioned into shards and queries into blocks, both of bounded size, so duplicate vectors do
not cause skew. Each task searches one shard for one block of queries using `sorted_lists`, and the per-shard results
are merged into a global top k. Blocks are processed in small batches (waves), and each wave's shuffle files are
freed before the next, which bounds the number of copies of the vectors on disk. No data is collected or
broadcast.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.llm.frames import materialize
from bateia.llm.sorted_lists import SortedLists
from bateia.llm.tasks import ship_library
from bateia.operators.ranking import top_k_per_group

SCALE = 256
# Number of vector components per shard or query block (16 MB of task memory).
BLOCK_COMPONENTS = 2**21
BLOCKS_PER_WAVE = 2
_MIN_WIDTH = 64
_MIN_SHARD_SIZE = 1_000
_HITS_SCHEMA = "query_id long, query long, vec_id long, score long, order string"


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    scale: float = SCALE,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `k` highest-scoring vectors per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Each component x is quantized to floor(`scale` * x), and the score is
    the inner product of those integers. Ties go to the smaller id. A query never matches a vector with the same id.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors are
    zero-padded. Duplicate vectors are ranked separately, while queries are deduplicated. Scores that overflow 64 bits
    are ranked exactly but returned as null. Other columns are not read. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_library(spark)
    queries = _add_row_ids(_filter_valid_vectors(queries, scale).distinct())
    vectors = _add_row_ids(_filter_valid_vectors(vectors, scale))
    (num_queries, query_dim), (num_vectors, vector_dim) = _shape(queries), _shape(
        vectors
    )
    rows_per_block = max(1, block_components // max(query_dim, vector_dim, _MIN_WIDTH))
    num_blocks = max(1, math.ceil(num_queries / rows_per_block))
    # Split small tables into more shards than memory requires, to keep every core busy.
    min_shards = min(
        2 * spark.sparkContext.defaultParallelism, num_vectors // _MIN_SHARD_SIZE
    )
    num_shards = max(1, math.ceil(num_vectors / rows_per_block), min_shards)

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard.sort_by("vec_id"), k, scale)

    wave_results = []
    for first_block in range(0, num_blocks, BLOCKS_PER_WAVE):
        wave_size = min(BLOCKS_PER_WAVE, num_blocks - first_block)
        block_idx = _hash_partition_id(num_blocks) - first_block
        num_partitions = num_shards * wave_size
        wave_queries = queries.filter(block_idx.between(0, wave_size - 1))
        wave_queries = wave_queries.withColumn(
            "cell",
            F.explode(
                F.sequence(block_idx * num_shards, (block_idx + 1) * num_shards - 1)
            ),
        )
        wave_vectors = vectors.withColumn(
            "cell",
            F.explode(
                F.sequence(
                    _hash_partition_id(num_shards),
                    F.lit(num_partitions - 1),
                    F.lit(num_shards),
                )
            ),
        )
        # Run one task per (block, shard) cell. AQE would size partitions by bytes rather than by compute cost.
        wave_queries, wave_vectors = (
            df.repartitionById(num_partitions, "cell").groupBy("cell")
            for df in (wave_queries, wave_vectors)
        )
        hits = wave_queries.cogroup(wave_vectors).applyInArrow(search, _HITS_SCHEMA)
        top_hits = top_k_per_group(
            hits,
            ["query"],
            [F.desc("score"), F.desc("order"), F.asc("vec_id")],
            k,
            "rank",
        )
        score = F.when(F.col("order").isNull(), F.col("score")).alias("score")
        wave_results.append(
            materialize(top_hits.select("query_id", "rank", "vec_id", score))
        )
    return reduce(DataFrame.union, wave_results)


def _filter_valid_vectors(df: DataFrame, scale: float) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < math.inf
    )
    return df.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_finite
    )


def _add_row_ids(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("row", F.monotonically_increasing_id()))


def _shape(df: DataFrame) -> tuple[int, int]:
    count, max_dim = df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, max_dim or 0


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("row"), F.lit(num_partitions)).cast("int")


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, scale: float
) -> pa.Table:
    vector_ids = shard["vec_id"].to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    results = [(np.zeros(0, np.int64),) * 3]
    if len(vector_ids) and len(query_ids):
        dim = max(
            1,
            *(
                pc.max(pc.list_value_length(table["embedding"])).as_py()
                for table in (query_block, shard)
            ),
        )
        index = SortedLists(_quantise(shard["embedding"], dim, scale))
        self_match_ranges = np.searchsorted(vector_ids, query_ids), np.searchsorted(
            vector_ids, query_ids, "right"
        )
        results += index.search(
            _quantise(query_block["embedding"], dim, scale), k, self_match_ranges
        )
    query_idx, vector_idx, scores = map(np.concatenate, zip(*results))
    hits = {
        "query_id": query_ids[query_idx],
        "query": query_block["row"].to_numpy()[query_idx],
        "vec_id": vector_ids[vector_idx],
    }
    return pa.table(hits | _encode_sortable_scores(scores))


def _quantise(embeddings: pa.ChunkedArray, dim: int, scale: float) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < pc.list_value_length(embeddings).to_numpy()[:, None]] = (
        pc.list_flatten(embeddings)
    )
    return np.floor(scale * matrix)


def _encode_sortable_scores(scores: np.ndarray) -> dict[str, pa.Array]:
    """Clamp scores to int64. Scores at the limit also get an order-preserving string sort key in `order`."""
    if scores.dtype != object:
        return {
            "score": pa.array(scores.astype(np.int64)),
            "order": pa.nulls(len(scores), pa.string()),
        }
    # The product of two doubles is below 2 ** 2048, so every biased sum is positive and has 526 hex digits.
    limit, bias = 2**63 - 1, 2**2101
    clamped = [max(-limit, min(int(score), limit)) for score in scores]
    sort_keys = [
        f"{int(score) + bias:x}" if abs(score) >= limit else None for score in scores
    ]
    return {
        "score": pa.array(clamped, pa.int64()),
        "order": pa.array(sort_keys, pa.string()),
    }
