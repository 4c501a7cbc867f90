"""Hard negatives: rows of other labels that score nearly as high as a positive.

Candidates are stored once in blocks along a Hilbert curve, each with the
smallest and greatest value of every component. Interval arithmetic on these
bounds every inner product of an anchor with a block. An anchor reads a block
only if the bounds meet one of the score windows it has to fill:

1. For the positives the window is open; a block of rows that all qualify and
   are enough to fill it raises its lower end.
2. The positives' scores set the windows of the negatives.

Anchors are handled in sets, and only the blocks that some anchor of a set
needs are sent to it, a few at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.llm.hilbert import grid, hilbert_positions
from lapse.llm.vectors import finite_vectors, whole_vectors, widest
from lapse.session import run_dir
from lapse.sources.sinks import write_table

#: Candidates in a block, blocks sent together, anchors in a set and anchors scored at once.
BLOCK, RUN, SET, TILE = 2048, 16, 16384, 256
#: Bounds of so many blocks are compared with a set at once.
BOUNDS = 4096
#: The curve runs along so many main directions of a sample of rows. They only
#: shape the blocks; results don't depend on them.
DIRECTIONS, BITS, SAMPLE = 12, 5, 4096

BOUNDED = "number long, rows long, first_label long, last_label long, smallest binary, greatest binary"
PACKED = f"{BOUNDED}, ids binary, labels binary, vectors binary, lows binary, highs binary"


def _binary_rows(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as bytes."""
    data = np.ascontiguousarray(matrix, dtype=np.float64)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * (8 * data.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _placing(sample: np.ndarray, width: int, scale: int):
    """Add each row's place on a curve along the main directions of a sample."""
    centre = sample.mean(axis=0) if len(sample) else np.zeros(width)
    _, _, directions = np.linalg.svd(sample - centre, full_matrices=False)
    axes = directions[:DIRECTIONS].T
    low, high = ((sample - centre) @ axes).min(axis=0, initial=0), ((sample - centre) @ axes).max(axis=0, initial=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_vectors(batch["vector"], width, scale).astype(np.float64)
            at = hilbert_positions(grid((whole - centre) @ axes, low, high, BITS), BITS) if axes.size else np.zeros(len(whole), np.int64)
            yield pa.record_batch([batch["id"], batch["label"], _binary_rows(whole), pa.array(at)], names=["id", "label", "vector", "place"])

    return place


def _packing(size: int, width: int):
    """Rows in order, ``size`` at a time, as one row of matrices with their bounds."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, rows = TaskContext.get().partitionId() << 32, [], 0

        def packed(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
            vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), dtype=np.float64).reshape(-1, width)
            lows, highs = (table[c].chunk(0).flatten().to_numpy() for c in ("lows", "highs"))
            numbers = [pa.array([x], pa.int64()) for x in (number, len(table), labels.min(), labels.max())]
            matrices = (vectors.min(axis=0), vectors.max(axis=0), ids, labels, vectors, lows, highs)
            return pa.record_batch([*numbers, *(pa.array([m.tobytes()], pa.binary()) for m in matrices)], names=[c.split()[0] for c in PACKED.split(", ")])

        for batch in batches:
            held, rows = [*held, batch], rows + batch.num_rows
            while rows >= size:
                table = pa.Table.from_batches(held)
                yield packed(table.slice(0, size))
                held, rows, number = table.slice(size).to_batches(), rows - size, number + 1
        if rows:
            yield packed(pa.Table.from_batches(held))

    return pack


def _matrices(table: pa.Table, row: int, width: int) -> dict[str, np.ndarray]:
    """The ids, labels, vectors and score windows of a packed row."""
    read = lambda name, kind: np.frombuffer(table[name][row].as_py(), dtype=kind)
    ids = read("ids", np.int64)
    windows = {n: read(n, np.float64).reshape(len(ids), -1) for n in ("lows", "highs")}
    return {"ids": ids, "labels": read("labels", np.int64), "vectors": read("vectors", np.float64).reshape(-1, width), **windows}


def _bounds(table: pa.Table) -> dict[str, np.ndarray]:
    """The row counts, label ranges and component ranges of packed rows."""
    numbers = {n: table[n].to_numpy() for n in ("rows", "first_label", "last_label")}
    return numbers | {n: np.frombuffer(b"".join(table[n].to_pylist()), dtype=np.float64).reshape(len(table), -1) for n in ("smallest", "greatest")}


def blocks_to_read(asked: dict, bounds: dict, same_label: bool, k: int) -> np.ndarray:
    """Which anchors (rows) have to read which blocks (columns).

    ``bounds`` has the number of rows, the smallest and greatest components and
    the smallest and greatest label of each block.
    """
    middle, half = (bounds["greatest"] + bounds["smallest"]) / 2, (bounds["greatest"] - bounds["smallest"]) / 2
    centre, reach = asked["vectors"] @ middle.T, abs(asked["vectors"]) @ half.T
    least, most = centre - reach, centre + reach
    label, first, last = asked["labels"][:, None], bounds["first_label"], bounds["last_label"]
    inside, only = (first <= label) & (label <= last), (first == label) & (last == label)
    possible, sure = (inside, only) if same_label else (~only, ~inside)
    sure = sure & (bounds["rows"] > k)  # one of them may be the anchor itself
    needed = np.zeros(least.shape, dtype=bool)
    for low, high in zip(asked["lows"].T[:, :, None], asked["highs"].T[:, :, None]):
        filled = np.where(sure & (least >= low) & (most <= high), least, -np.inf).max(axis=1, keepdims=True, initial=-np.inf)
        needed |= possible & (most >= np.maximum(low, filled)) & (least <= high)
    return needed


def _choosing(width: int, same_label: bool, k: int):
    """The numbers of the blocks that some anchor of a set has to read."""

    def choose(asked: pa.Table, blocks: pa.Table) -> pa.Table:
        chosen = np.zeros(len(blocks), dtype=bool)
        anchors, bounds = _matrices(asked, 0, width), _bounds(blocks)
        for start in range(0, len(anchors["ids"]), TILE):
            chosen |= blocks_to_read({n: m[start : start + TILE] for n, m in anchors.items()}, bounds, same_label, k).any(axis=0)
        return blocks.select(["set", "number"]).filter(pa.array(chosen))

    return choose


def _best(key: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each key, ties to the smaller id."""
    order = np.lexsort((ids, -scores, key))
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    order = order[rank < k]
    return key[order], ids[order], scores[order]


def _scoring(width: int, same_label: bool, k: int):
    def fill(asked: dict, blocks: list[tuple[dict, dict]]) -> tuple[np.ndarray, ...]:
        """(anchor times windows plus window, id, score) of the best in each window."""
        n, windows = asked["lows"].shape
        held, lows = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)), asked["lows"].copy()
        for block, bounds in blocks:
            who = np.flatnonzero(blocks_to_read(asked | {"lows": lows}, bounds, same_label, k)[:, 0])
            scores = asked["vectors"][who] @ block["vectors"].T
            fits = (asked["labels"][who, None] == block["labels"]) == same_label
            fits &= asked["ids"][who, None] != block["ids"]
            found = [held]
            for w in range(windows):
                inside = np.where(fits & (scores >= lows[who, w, None]) & (scores <= asked["highs"][who, w, None]), scores, -np.inf)
                cut = np.partition(inside, -k, axis=1)[:, -k, None] if inside.shape[1] > k else -np.inf
                row, column = np.nonzero((inside >= cut) & (inside > -np.inf))
                found.append((who[row] * windows + w, block["ids"][column], inside[row, column]))
            held = _best(*(np.concatenate(x) for x in zip(*found)), k)
            # A full window only takes scores from its last one on.
            full = np.flatnonzero(np.bincount(held[0], minlength=n * windows) == k)
            lows.reshape(-1)[full] = held[2][np.searchsorted(held[0], full, side="right") - 1]
        return held

    def score(asked: pa.Table, table: pa.Table) -> pa.Table:
        anchors, out = _matrices(asked, 0, width), []
        blocks = [(_matrices(table, row, width), _bounds(table.slice(row, 1))) for row in range(len(table))]
        windows = anchors["lows"].shape[1]
        for start in range(0, len(anchors["ids"]), TILE):
            key, ids, scores = fill({n: m[start : start + TILE] for n, m in anchors.items()}, blocks)
            out.append((anchors["ids"][start + key // windows], key % windows, ids, scores.astype(np.int64)))
        return pa.table(dict(zip(("anchor_id", "window", "id", "score"), (np.concatenate(x) for x in zip(*out)))))

    return score


def _together(sets: DataFrame, blocks: DataFrame, part: str, work, schema: str) -> DataFrame:
    """What ``work`` makes of each set and the blocks that share its ``part``."""
    names = [c.split()[0] for c in schema.split(", ")]

    def both(asked: pa.Table, table: pa.Table) -> pa.Table:
        if len(asked) and len(table):
            return work(asked, table).select(names)
        return pa.table({n: pa.array([], pa.int64()) for n in names})

    return sets.groupBy("set", part).cogroup(blocks.groupBy("set", part)).applyInArrow(both, schema)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, lowest_percent: int = 30, highest_percent: int = 90,
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product after every component has become the integer
    floor(scale * x), exact below 2**53. The positives of each row of
    ``anchors`` are the ``positives`` best rows of ``vectors`` with its label;
    for each of them come the ``negatives`` best rows of another label that
    score from ``lowest_percent`` to ``highest_percent`` of the positive. Ties
    go to the smaller id, and there are fewer where there aren't enough.

    Labels are whole numbers. Rows with a null id or label, or a vector that is
    null or holds null or non-finite components, take no part. A shorter vector
    counts as filled up with zeros. Rows with the anchor's own id are left out;
    rows that repeat another id count each, and of anchors that do, one counts.
    An anchor without positives, or a positive without negatives, has no row.
    Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "hard-negatives")
    usable = lambda df: finite_vectors(df, id_col, label_col, vector_col).withColumn("label", F.col("label").cast("long")).where("id is not null and label is not null")
    candidates, asked = usable(vectors), usable(anchors).dropDuplicates(["id"])
    width = max(widest(candidates), widest(asked))
    sample = candidates.orderBy(F.xxhash64("id", "vector")).limit(SAMPLE).select("vector").collect()
    sample = whole_vectors(pa.array([r["vector"] for r in sample], pa.list_(pa.float64())), width, scale).astype(np.float64)
    place = _placing(sample, width, scale)

    def placed(df: DataFrame) -> DataFrame:
        return df.mapInArrow(place, "id long, label long, vector binary, place long")

    def packed(rows: DataFrame, size: int, name: str) -> DataFrame:
        rows = rows.sortWithinPartitions("place", "id").select("id", "label", "vector", "lows", "highs")
        return write_table(rows.mapInArrow(_packing(size, width), PACKED), f"{folder}/{name}")

    none = F.array().cast("array<double>")
    along = placed(candidates).withColumns({"lows": none, "highs": none}).repartitionByRange("place", "id")
    blocks = packed(along, BLOCK, "blocks")
    asked = write_table(placed(asked), f"{folder}/anchors")
    n_sets, n_groups = asked.count() // SET + 1, blocks.count() // BOUNDS + 1

    def search(rows: DataFrame, same_label: bool, k: int, name: str) -> DataFrame:
        """(anchor_id, window, id, score, rank) of the best ``k`` in each score window."""
        sets = packed(rows.repartitionByRange(n_sets, "place", "id"), SET, f"{name}-sets").withColumnRenamed("number", "set")
        numbers = [r["set"] for r in sets.select("set").collect()]
        if not numbers:
            return spark.createDataFrame([], "anchor_id long, window long, id long, score long, rank int")
        bounds = blocks.select(*(c.split()[0] for c in BOUNDED.split(", ")), F.explode(F.lit(numbers).cast("array<long>")).alias("set"))
        bounds = bounds.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(n_groups)).cast("int"))
        groups = sets.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
        chosen = _together(groups, bounds, "group", _choosing(width, same_label, k), "set long, number long")
        chosen = write_table(chosen.withColumn("run", F.floor(F.col("number") / RUN)), f"{folder}/{name}-blocks")
        runs = spark.read.parquet(f"{folder}/{name}-blocks").select("set", "run").distinct()
        found = _together(sets.join(runs, "set"), blocks.join(chosen, "number"), "run", _scoring(width, same_label, k), "anchor_id long, window long, id long, score long")
        best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
        return write_table(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), f"{folder}/{name}")

    whole = {"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))}
    best = search(asked.withColumns(whole), True, positives, "positives")
    # The window of each positive in turn; one that is missing gets a window that nothing meets.
    score_of = [F.max(F.when(F.col("rank") == r, F.col("score"))) for r in range(1, positives + 1)]
    lows = F.array(*(F.coalesce(F.ceil(s * lowest_percent / 100).cast("double"), F.lit(float("inf"))) for s in score_of))
    highs = F.array(*(F.coalesce(F.floor(s * highest_percent / 100).cast("double"), F.lit(float("-inf"))) for s in score_of))
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(lows.alias("lows"), highs.alias("highs"))
    hard = search(asked.join(windows, "id"), False, negatives, "negatives").select(
        "anchor_id", (F.col("window") + 1).alias("positive"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    best = best.select("anchor_id", F.col("rank").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return best.join(hard, ["anchor_id", "positive"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
