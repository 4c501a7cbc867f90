"""Exact top-k search by inner product in three phases.

Vectors are split into a few segments of components, each of which gives
every candidate a partial score. Blocks of queries meet blocks of candidates:

1. Each block lists the best partial scores of each segment. The full scores
   of what is listed give, over all blocks, a cutoff for each query that its
   k-th best score can't be below.
2. Only entries with some partial score of at least the cutoff divided by the
   number of segments can reach it; those are collected.
3. Their full scores are worked out, and the best k are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.session import run_dir
from lapse.sources.sinks import read_table, write_table

SEGMENTS = 4
#: Queries and candidates in a block, and candidates scored at once.
QUERY_BLOCK, BLOCK, TILE = 1024, 8192, 1024


def _as_blocks(width: int):
    """One row with the ids, vectors and cutoffs of a group."""

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        matrix = np.zeros((len(group), width))
        vectors = group["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
        parts = (group["id"].to_numpy(), matrix, group["cutoff"].to_numpy())
        return pa.table({"block": group["block"][:1], **{n: pa.array([x.tobytes()], pa.binary()) for n, x in zip(("ids", "vectors", "cutoffs"), parts)}})

    return pack


def _best(query: np.ndarray, item: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each query, ties to the smaller item."""
    order = np.lexsort((item, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    order = order[rank < k]
    return query[order], item[order], score[order]


def _search(width: int, k: int, final: bool):
    edges = np.linspace(0, width, SEGMENTS + 1).astype(int)

    def entries(queries, vectors, cutoffs, own) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = [queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(edges[:-1], edges[1:])]
        if final:
            wanted = np.logical_or.reduce([p >= cutoffs[:, None] / SEGMENTS for p in parts])
        else:
            wanted, n = np.zeros(parts[0].shape, dtype=bool), min(k + 1, len(vectors))
            for p in parts:
                np.put_along_axis(wanted, np.argpartition(-p, n - 1, axis=1)[:, :n], True, axis=1)
        wanted[own] = False
        query, item = np.nonzero(wanted)
        score = sum(p[query, item] for p in parts)
        enough = score >= cutoffs[query]
        return query[enough], item[enough], score[enough]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                read = lambda name, kind: np.frombuffer(batch[name][row].as_buffer(), dtype=kind)
                query_ids, ids = read("query_ids", np.int64), read("ids", np.int64)
                queries, vectors = (read(n, np.float64).reshape(-1, width) for n in ("query_vectors", "vectors"))
                cutoffs, held = read("cutoffs", np.float64), (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
                for start in range(0, len(ids), TILE):
                    some = ids[start : start + TILE]
                    asked = np.flatnonzero(np.isin(query_ids, some))
                    row_no, column = np.nonzero(query_ids[asked, None] == some)
                    query, item, score = entries(queries, vectors[start : start + TILE], cutoffs, (asked[row_no], column))
                    held = _best(*(np.concatenate(x) for x in zip(held, (query, item + start, score))), k)
                columns = [query_ids[held[0]], ids[held[1]], held[2].astype(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["query_id", "id", "score"])

    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows of ``vectors`` with the highest
    inner product for each row of ``queries``, its own id left out.

    Components are first turned into the integers floor(scale * x), so scores
    are whole numbers, exact up to 2**53. Ties go to the smaller id. Vectors
    that are null or hold null or non-finite components take no part, nor do
    rows without an id; a shorter vector counts as filled up with zeros. Rows
    that repeat an id are candidates each; of queries, one counts. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "vector-search")

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        df = df.where("id is not null and vector is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
        return df.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))

    vectors = write_table(usable(vectors), f"{folder}/vectors")
    queries = write_table(usable(queries).dropDuplicates(["id"]), f"{folder}/queries")
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_queries, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(1, width or 0, query_width or 0)
    n_blocks, n_query_blocks = n // BLOCK + 1, n_queries // QUERY_BLOCK + 1
    block_schema = "block long, ids binary, vectors binary, cutoffs binary"

    def blocks(df: DataFrame, number: int) -> DataFrame:
        return df.withColumn("block", F.expr(f"pmod(xxhash64(id), {number})")).groupBy("block").applyInArrow(_as_blocks(width), block_schema)

    candidates = write_table(blocks(vectors.withColumn("cutoff", F.lit(0.0)), n_blocks), f"{folder}/blocks").select("block", "ids", "vectors")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))

    def search(queries: DataFrame, final: bool) -> DataFrame:
        # Every query block goes to every candidate block, which stays in one place.
        asked = blocks(queries, n_query_blocks).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), "cutoffs", every_block.alias("block"))
        # Spark judges the copies by the size of what they are made from, and would broadcast them.
        pairs = asked.join(candidates.hint("merge"), "block")
        return pairs.mapInArrow(_search(width, k, final), "query_id long, id long, score long")

    lowest = F.lit(float("-inf"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    listed = search(queries.withColumn("cutoff", lowest), False).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    cutoffs = listed.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("cutoff"))
    bounded = write_table(queries.join(cutoffs, "id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest)), f"{folder}/cutoffs")
    found = search(bounded, True).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
