"""Compress vectors to short codes by codebooks of their parts.

A vector is cut into equal parts, and each part is replaced by the index of
the nearest entry of its position's codebook. The codebooks are refined in
rounds over all rows: every entry moves to the mean of the parts it is nearest
to.

Vectors are stored once in chunks. Within a chunk, the parts of each position
lie in Hilbert order in flat blocks, each with its bounding box and its sum.
The distances from a box to the entries leave a short list of entries that
can be nearest to any part in it. A block with one listed entry is added to it
by its sum; the parts of others are compared with the listed entries, in
integers. Only the codebooks, of a fixed size, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.arrays import summed_array
from lapse.llm.hilbert import grid, hilbert_positions
from lapse.llm.vectors import finite_vectors, whole_vectors, widest
from lapse.session import run_dir
from lapse.sources.sinks import read_table, write_table

#: Vectors in a chunk, and parts in a block.
CHUNK, BLOCK = 16384, 64
#: Copies of each label's total, so that the rows of one label meet it in many tasks.
LABEL_COPIES = 32


def _sorted_chunk(vectors: np.ndarray, parts: int) -> dict[str, np.ndarray]:
    """The parts of each position in Hilbert order, where they came from, and
    the box and sum of each block."""
    cut = vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    starts = np.arange(0, len(vectors), BLOCK)
    order, dims = np.empty(cut.shape[:2], dtype=np.int32), min(cut.shape[2], 16)
    for p, rows in enumerate(cut):
        cells = grid(rows[:, :dims], rows[:, :dims].min(axis=0), rows[:, :dims].max(axis=0) + 1, 60 // dims)
        order[p] = np.argsort(hilbert_positions(cells, 60 // dims), kind="stable")
    values = np.take_along_axis(cut, order[:, :, None], axis=1)
    boxes = [f.reduceat(values, starts, axis=1) for f in (np.minimum, np.maximum, np.add)]
    small = np.int32 if abs(values).max() < 1 << 31 else np.int64
    return {"parts": values.astype(small), "came_from": order, "low": boxes[0], "high": boxes[1], "sum": boxes[2]}


def _chunks(parts: int, width: int, scale: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def chunk(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            vectors = whole_vectors(table["vector"].chunk(0), width, scale)
            packed = _sorted_chunk(vectors, parts)
            lists = {c: pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table[c].chunk(0)) for c in ("id", "label")}
            binary = {n: pa.array([x.tobytes()], pa.binary()) for n, x in packed.items()}
            return pa.RecordBatch.from_pydict({**lists, "item_bytes": pa.array([packed["parts"].itemsize], pa.int32()), **binary})

        for batch in batches:
            held, rows = [*held, batch], rows + batch.num_rows
            while rows >= CHUNK:
                table = pa.Table.from_batches(held)
                yield chunk(table.slice(0, CHUNK))
                held, rows = table.slice(CHUNK).to_batches(), rows - CHUNK
        if rows:
            yield chunk(pa.Table.from_batches(held))

    return pack


class _Chunk:
    """A stored chunk, compared with codebooks position by position."""

    def __init__(self, batch: pa.RecordBatch, row: int, parts: int):
        read = lambda name, kind: np.frombuffer(batch[name][row].as_buffer(), dtype=kind)
        self.came_from = read("came_from", np.int32).reshape(parts, -1)
        self.rows = self.came_from.shape[1]
        self.values = read("parts", f"i{batch['item_bytes'][row].as_py()}").reshape(parts, self.rows, -1)
        self.low, self.high, self.sum = (read(n, np.int64).reshape(parts, -1, self.values.shape[2]) for n in ("low", "high", "sum"))

    def shortlists(self, p: int, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each block, the entries that can be nearest, ascending, and their number."""
        low, high = self.low[p][:, None], self.high[p][:, None]
        nearest = (np.maximum(np.maximum(low - book, book - high), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(abs(book - low), abs(book - high)) ** 2).sum(axis=2)
        listed = nearest <= farthest.min(axis=1, keepdims=True)
        return np.argsort(~listed, axis=1, kind="stable"), listed.sum(axis=1)

    def compare(self, p: int, book: np.ndarray, blocks: np.ndarray, listed: np.ndarray, number: np.ndarray):
        """(row in order, nearest entry, squared distance) of the parts of ``blocks``."""
        at = blocks[:, None] * BLOCK + np.arange(BLOCK)
        values = self.values[p][np.minimum(at, self.rows - 1)].astype(np.int64)
        entry, distance = np.zeros(at.shape, dtype=np.int64), np.full(at.shape, np.iinfo(np.int64).max)
        for k in range(number.max(initial=0)):
            some = np.flatnonzero(number > k)
            tried = listed[some, k][:, None]
            now = ((values[some] - book[tried]) ** 2).sum(axis=2)
            closer = now < distance[some]
            entry[some], distance[some] = np.where(closer, tried, entry[some]), np.where(closer, now, distance[some])
        real = at < self.rows
        return at[real], entry[real], distance[real]


def _add_to_entries(books: np.ndarray):
    parts, entries, dims = books.shape

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        total = total.reshape(parts, entries, dims + 1)
        for row in range(batch.num_rows):
            chunk = _Chunk(batch, row, parts)
            sizes = np.minimum(BLOCK, chunk.rows - np.arange(0, chunk.rows, BLOCK))
            for p, book in enumerate(books):
                listed, number = chunk.shortlists(p, book)
                one = number == 1
                np.add.at(total[p], listed[one, 0], np.column_stack([chunk.sum[p][one], sizes[one]]))
                several = np.flatnonzero(~one)
                at, entry, _ = chunk.compare(p, book, several, listed[several], number[several])
                np.add.at(total[p], entry, np.column_stack([chunk.values[p][at], np.ones(len(at), dtype=np.int64)]))

    return add


def _codes(books: np.ndarray):
    parts = len(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _Chunk(batch, row, parts)
                codes, error = np.zeros((chunk.rows, parts), dtype=np.uint8), np.zeros(chunk.rows, dtype=np.int64)
                for p, book in enumerate(books):
                    listed, number = chunk.shortlists(p, book)
                    at, entry, distance = chunk.compare(p, book, np.arange(len(number)), listed, number)
                    codes[chunk.came_from[p][at], p] = entry
                    error[chunk.came_from[p][at]] += distance
                text = codes.tobytes().hex()
                step = 2 * parts
                code = pa.array([text[k : k + step] for k in range(0, len(text), step)], pa.string())
                yield pa.record_batch([batch["id"][row].values, batch["label"][row].values, code, pa.array(error)], names=["id", "label", "code", "error"])

    return encode


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """(table with the id, the label, ``code`` and ``error`` of every vector, codebooks).

    Components first become the integers floor(scale * x). The codebooks start
    as the parts of the vectors with the smallest ids, at most 256 ``entries``.
    In each round every part goes to the nearest entry of its position, ties
    to the lower index, and entries become the floor of the mean of their
    parts; those without parts stay. ``code`` has two hex digits per part,
    ``error`` is the sum of squared distances, exact below 2**63. The codebooks
    are an integer array by position, entry and component.

    Vectors that are null or hold null or non-finite components are left out.
    Rows that repeat an id or lack one (they sort last) count each. A shorter
    vector counts as filled up with zeros, as does a width that ``parts``
    doesn't divide. With fewer vectors than ``entries``, the codebooks have
    one entry each; without vectors, the table and the codebooks are empty.
    Other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    spark, label_type = vectors.sparkSession, vectors.schema[label_col].dataType.simpleString()
    folder = run_dir(spark, "vector-codes")
    rows = finite_vectors(vectors, id_col, label_col, vector_col)
    width = -(-widest(rows) // parts) * parts
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    first = pa.array([r["vector"] for r in first], pa.list_(pa.float64()))
    books = whole_vectors(first, width, scale).reshape(len(first), parts, width // parts).transpose(1, 0, 2)

    binary = ", ".join(f"{c} binary" for c in ("parts", "came_from", "low", "high", "sum"))
    chunks = rows.mapInArrow(_chunks(parts, width, scale), f"id array<long>, label array<{label_type}>, item_bytes int, {binary}")
    chunks = write_table(chunks, f"{folder}/chunks")
    for _ in range(rounds):
        if books.size:
            total = summed_array(chunks.drop("id", "label"), _add_to_entries(books), books[..., 0].size * (books.shape[2] + 1))
            total = total.reshape(*books.shape[:2], -1)
            books = np.where(total[..., -1:] > 0, total[..., :-1] // np.maximum(total[..., -1:], 1), books)
    codes = chunks.mapInArrow(_codes(books), f"id long, label {label_type}, code string, error long")
    return write_table(codes, f"{folder}/codes"), books


def with_group_totals(df: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows with an equal ``group``, nulls together.

    Sums are made before rows move, and each is copied under several numbers,
    so that the rows of a large group aren't sent to one task.
    """
    sums = df.groupBy(F.col(group).alias("__group")).agg(F.sum(value).alias(total))
    sums = sums.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(LABEL_COPIES - 1))))
    rows = df.withColumn("__at", F.pmod(F.xxhash64(*df.columns), F.lit(LABEL_COPIES)).cast("int"))
    same = F.col(group).eqNullSafe(F.col("__group")) & (F.col("__at") == F.col("__copy"))
    return rows.join(sums, same).drop("__group", "__copy", "__at")


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of its label."""
    codes, books = compress_vectors(read_table(spark, sf_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_group_totals(codes, "label", "error", "label_error").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
