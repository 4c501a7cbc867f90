"""Drop lines that repeat across many documents.

Lines are known by the hash of their trimmed, lower-cased text. Spark counts
the documents of each hash; the hashes found in enough documents then go into
shards, each a minimal perfect hash over arrays of fingerprints, counts and
last holders. Documents look their lines up in those arrays while they are
read, so neither lines nor texts are shuffled.

The arrays grow with the number of repeated lines. Shards of up to
``round_bytes`` in total are sent to the tasks at a time; when there are more,
the documents go through further rounds, each with the next shards.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.hashing import line_hashes, slices
from lapse.llm.perfect_hash import PerfectHash, hash_bits
from lapse.session import run_dir
from lapse.sources.sinks import read_table, write_table

#: Repeated lines per shard.
SHARD_LINES = 200_000
NO_ID = np.iinfo(np.int64).min


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _long_lines(min_chars: int):
    """(line, id) once per document for each distinct long line."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _ids(batch["id"])
            for first, data, offsets in slices(batch["text"]):
                hashes, chars, lines = line_hashes(data, offsets)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(lines))[chars >= min_chars]
                hashes = hashes[chars >= min_chars]
                order = np.lexsort((hashes, doc))
                keep = order[(np.diff(doc[order], prepend=-1) != 0) | (np.diff(hashes[order], prepend=0) != 0)]
                yield pa.record_batch([pa.array(hashes[keep].view(np.int64)), pa.array(ids[first + doc[keep]])], names=["line", "id"])

    return read


def _build_shard(group: pa.Table) -> pa.Table:
    """The arrays of one shard, in the slots of its perfect hash."""
    lines = group["line"].to_numpy().view(np.uint64)
    bits = hash_bits(lines)
    order = np.argsort(PerfectHash(*bits).slots(lines))
    arrays = (lines[order], group["docs"].to_numpy()[order].astype(np.uint32), group["last"].to_numpy()[order])
    return pa.table({"shard": group["shard"][:1], "arrays": pa.array([pickle.dumps((bits, *arrays))], pa.binary())})


def _drop_lines(shards, n_shards: int, min_docs: int, min_chars: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = {shard: pickle.loads(arrays) for shard, arrays in shards.value.items()}
        held = {shard: (PerfectHash(*bits), *arrays) for shard, (bits, *arrays) in loaded.items()}
        for batch in batches:
            ids = _ids(batch["__id"])
            texts, n_lines, n_dropped = batch["__text"].to_pylist(), [], []
            for first, data, offsets in slices(batch["__text"]):
                hashes, chars, lines = line_hashes(data, offsets)
                owner = ids[first + np.repeat(np.arange(len(offsets) - 1), np.diff(lines))]
                gone = np.zeros(len(hashes), dtype=bool)
                shard_of = (hashes >> np.uint64(32)) % np.uint64(n_shards)
                for shard, (index, fingerprints, docs, last) in held.items():
                    mine = np.flatnonzero((shard_of == shard) & (chars >= min_chars))
                    slots = index.slots(hashes[mine])
                    found = (slots >= 0) & (fingerprints[slots] == hashes[mine])
                    gone[mine] = found & (docs[slots] >= min_docs) & (last[slots] != owner[mine])
                dropped = np.add.reduceat(gone.astype(np.int64), lines[:-1])
                for k in np.flatnonzero(dropped):
                    pieces = texts[first + k].split("\n")
                    texts[first + k] = "\n".join(x for x, out in zip(pieces, gone[lines[k] : lines[k + 1]]) if not out)
                n_lines.append(np.diff(lines))
                n_dropped.append(dropped)
            join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
            new = {
                "__text": pa.array(texts, pa.string()),
                "__lines": batch["__lines"].fill_null(pa.array(join(n_lines))) if batch["__lines"].null_count else batch["__lines"],
                "__dropped": pa.array(batch["__dropped"].to_numpy() + join(n_dropped)),
            }
            yield pa.record_batch([new.get(c, batch[c]) for c in batch.schema.names], names=batch.schema.names)

    return drop


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 5, min_chars: int = 40, round_bytes: int = 64 << 20
) -> DataFrame:
    """``docs`` without its repeated lines, with the columns n_lines and n_dropped.

    Lines end at \\n. Two lines are the same when they are equal after ASCII
    white space is stripped from both ends and A-Z lower-cased. A line of at
    least ``min_chars`` characters that occurs in at least ``min_docs``
    documents stays only in the document with the largest id. n_lines counts
    lines before the drop; a null or empty text has one empty line and stays
    as it is. Rows without an id never are the ones that keep a line. Columns
    of ``docs`` named n_lines or n_dropped are replaced.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "repeated-lines")
    lines = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(_long_lines(min_chars), "line long, id long")
    repeated = lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("id").alias("last")).where(F.col("docs") >= min_docs)
    repeated = write_table(repeated, f"{folder}/lines")
    n_shards = max(1, -(-repeated.count() // SHARD_LINES))
    shard = F.expr(f"cast(shiftrightunsigned(line, 32) % {n_shards} as int)")
    shards = repeated.withColumn("shard", shard).groupBy("shard").applyInArrow(_build_shard, "shard int, arrays binary")
    shards = write_table(shards, f"{folder}/shards")

    rounds, room = [[]], round_bytes
    for row in shards.select("shard", F.length("arrays").alias("size")).orderBy("shard").collect():
        if row["size"] > room and rounds[-1]:
            rounds.append([])
            room = round_bytes
        rounds[-1].append(row["shard"])
        room -= row["size"]

    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    work = docs.select(*(F.col(c) for c in names if c != text_col), F.col(id_col).cast("long").alias("__id"), F.col(text_col).alias("__text"))
    work = work.withColumns({"__lines": F.lit(None).cast("long"), "__dropped": F.lit(0).cast("long")})
    for step, wanted in enumerate(rounds):
        if step:
            work = write_table(work, f"{folder}/round-{step}")
        arrays = {r["shard"]: bytes(r["arrays"]) for r in shards.where(F.col("shard").isin(wanted)).collect()}
        work = work.mapInArrow(_drop_lines(spark.sparkContext.broadcast(arrays), n_shards, min_docs, min_chars), work.schema)
    return work.select(*(F.col("__text").alias(c) if c == text_col else F.col(c) for c in names), F.col("__lines").alias("n_lines"), F.col("__dropped").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and the hash of the text that is left, for every document."""
    kept = drop_repeated_lines(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
