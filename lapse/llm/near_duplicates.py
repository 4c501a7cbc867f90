"""Groups of near-duplicate documents by exact Jaccard similarity of shingles.

The join finds every pair of different shingle sets that is similar enough,
up to pairs that are already in one group:

1. A fixed-size table of hashed counts orders shingles from rare to frequent.
   Two similar sets share one of the first shingles in that order, so only
   those go into index lists.
2. Relations between sets skip most of the lists. First, every set of a list
   is compared with one hub set. A list whose sets are then all in one group
   is skipped as a whole. In the others only sets of different groups are
   paired, and the overlaps with the hub bound the overlap of the pair, so
   that most pairs are settled without reading their sets.
3. Index entries carry the shingle's position in its set. If a shingle is the
   first that two sets share, they share no more than what follows it in
   either, so each list skips the pairs for which that is too little.

Equal sets are one set from the start, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.arrays import summed_array
from lapse.llm.components import connected_components
from lapse.llm.hashing import mix, shingle_sets
from lapse.session import run_dir
from lapse.sources.sinks import read_table, write_table

#: Length of the table of hashed shingle counts, as a power of two.
COUNT_BITS = 18
#: Slots of the filter for documents whose sets are read again.
FILTER_SLOTS = 1 << 20
#: Index entries per bucket, and shingles in so many sets as to need several buckets.
BUCKET_ENTRIES = 500_000
SALTS = 64
#: Index entries that a task holds before it packs them; packing takes several copies.
HELD_ENTRIES = 250_000
PAIR = ("a", "b", "size_a", "size_b")


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit key of a shingle set; equal sets have equal keys."""
    return int(mix(np.array([hashes.sum(dtype=np.uint64) + np.uint64(len(hashes))], dtype=np.uint64)).view(np.int64)[0])


def _profile(words: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_key(s)) for s in shingle_sets(batch["text"], words)]
            sizes, keys = (np.array(x, dtype=np.int64) for x in (zip(*sets) if sets else ((), ())))
            yield pa.record_batch([batch["id"], pa.array(sizes), pa.array(keys)], names=["id", "size", "key"])

    return profile


def _count_shingles(words: int):
    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        held, n = [], 0
        for s in shingle_sets(batch["text"], words):
            held.append(s)
            n += len(s)
            if n > 1_000_000:
                total += np.bincount((np.concatenate(held) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
                held, n = [], 0
        if n:
            total += np.bincount((np.concatenate(held) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))

    return count


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """0 for hashed counts within the noise of their mean, then one more per doubling."""
    mean = counts.mean()
    return np.log2(1 + np.maximum(0, counts - mean) / max(4.0, 4 * np.sqrt(mean))).astype(np.uint8)


def _index(words: int, num: int, den: int, levels: np.ndarray, hot_level: int, buckets: int):
    """Index entries of each distinct set a task meets, packed by bucket."""

    def flush(shingles, keys, sizes, positions):
        shingles, positions = np.concatenate(shingles), np.concatenate(positions)
        lengths = sizes[:, 1]
        keys, sizes = np.repeat(keys, lengths), np.repeat(sizes[:, 0], lengths).astype(np.uint32)
        hot = levels[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] >= hot_level
        bucket = (shingles % np.uint64(buckets)).astype(np.int64)
        # A frequent shingle's entries are spread by set; negative buckets mark them.
        bucket[hot] = -1 - (keys[hot] % SALTS)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=bucket[order[0]] - 1))
        parts = np.split(order, cuts[1:])
        short = (shingles // np.uint64(buckets)).astype(np.uint32)
        home = (shingles % np.uint64(buckets)).astype(np.uint32)
        yield pa.record_batch(
            [pa.array(bucket[order[cuts]], pa.int64())]
            + [pa.array([x[p].tobytes() for p in parts], pa.binary()) for x in (short, keys, sizes, positions)]
            + [pa.array([home[p].tobytes() if bucket[p[0]] < 0 else b"" for p in parts], pa.binary())],
            names=["bucket", "shingles", "keys", "sizes", "positions", "homes"],
        )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, n = set(), ([], [], [], []), 0
        for batch in batches:
            for s in shingle_sets(batch["text"], words):
                if not len(s) or (key := set_key(s)) in seen:
                    continue
                seen.add(key)
                size = len(s)
                probe = size - -(-num * size // den) + 1
                level = levels[(s >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                if level.any():
                    s = s[np.argsort(level, kind="stable")]
                # A copy, as a slice would keep the whole set in memory.
                for x, y in zip(held, (s[:probe].copy(), key, (size, probe), np.arange(probe, dtype=np.uint32))):
                    x.append(y)
                n += probe
                if n >= HELD_ENTRIES:
                    yield from flush(held[0], np.array(held[1]), np.array(held[2]), held[3])
                    held, n = ([], [], [], []), 0
        if n:
            yield from flush(held[0], np.array(held[1]), np.array(held[2]), held[3])

    return index


def _shared_lists(num: int, den: int):
    """Entries of shingles that more than one set of the bucket holds, and one
    of them early enough to be the smaller set of a similar pair."""

    def shared_lists(group: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), dtype=kind)
        bucket = group["bucket"][0].as_py()
        shingles, keys = read("shingles", np.uint32), read("keys", np.int64)
        sizes, positions = (read(name, np.uint32).astype(np.int64) for name in ("sizes", "positions"))
        order = np.lexsort((keys, shingles))
        new_list = np.diff(shingles[order].astype(np.int64), prepend=-1) != 0
        order = order[new_list | (np.diff(keys[order], prepend=0) != 0)]
        if bucket >= 0:
            early = (num + den) * (sizes - positions) >= 2 * num * sizes
            starts = np.flatnonzero(np.diff(shingles[order].astype(np.int64), prepend=-1))
            lengths = np.diff(np.append(starts, len(order)))
            order = order[np.repeat((lengths > 1) & np.logical_or.reduceat(early[order], starts), lengths)]
            homes = np.full(len(order), bucket, dtype=np.int64)
        else:
            homes = read("homes", np.uint32)[order].astype(np.int64)
        lists = (homes << 32) | shingles[order].astype(np.int64)
        return pa.table({"list": lists, "key": keys[order], "size": sizes[order], "position": positions[order]})

    return shared_lists


def bin_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of a set's hashes fall into each of about a sixth as many bins.

    The sum of the smaller counts of two sets is at least what they share.
    """
    bins = 1 << max(0, (len(hashes) // 4).bit_length() - 1)
    while (counts := np.bincount((hashes & np.uint64(bins - 1)).astype(np.int64), minlength=bins)).max(initial=0) > 255:
        bins *= 2
    return counts.astype(np.uint8)


def _at_most_shared(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    a, b = (x.reshape(-1, n).sum(axis=0, dtype=np.int64) for x in (a, b))
    return int(np.minimum(a, b).sum())


def _read_sets(words: int, packed):
    """(id, hashes) with ``packed`` applied to each document's set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = [packed(s).tobytes() for s in shingle_sets(part["text"], words)]
                yield pa.record_batch([part["id"], pa.array(sets, pa.binary())], names=["id", "hashes"])

    return read


def _overlaps(kind: type, shared):
    """Add ``shared`` of the two sets of each pair, read as arrays of ``kind``."""

    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["hashes_a"], batch["hashes_b"])
            found = [shared(np.frombuffer(x.as_buffer(), kind), np.frombuffer(y.as_buffer(), kind)) for x, y in pairs]
            columns = [*(batch[c] for c in PAIR), pa.array(found, pa.int64())]
            yield pa.record_batch(columns, names=[*PAIR, "shared"])

    return overlaps


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: tuple[int, int] = (3, 4)) -> DataFrame:
    """(id, n_shingles, component_id) per row of ``docs``.

    Documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles (A-Z lower-cased, split at ASCII white space) is
    at least ``threshold``, given as a fraction. component_id is the smallest
    id that links lead to. Texts that are null or have no word have an empty
    set and stay alone. Repeated rows each get a row; rows without an id are
    kept, with a null component. Other columns of ``docs`` are ignored.
    """
    num, den = threshold
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    profile = write_table(docs.mapInArrow(_profile(words), "id long, size long, key long"), f"{folder}/profile")
    filled = profile.where("size > 0 and id is not null")
    sets = write_table(filled.groupBy("key", "size").agg(F.min("id").alias("id")), f"{folder}/sets")
    n_entries = (sets.agg(F.sum("size")).first()[0] or 0) * (den - num) // den
    levels = frequency_levels(summed_array(docs, _count_shingles(words), 1 << COUNT_BITS))
    buckets = max(1, n_entries // BUCKET_ENTRIES)
    hot_level = max(1, int(np.log2(1 + BUCKET_ENTRIES / 10)))
    entries = docs.where("id is not null").mapInArrow(
        _index(words, num, den, levels, hot_level, buckets),
        "bucket long, shingles binary, keys binary, sizes binary, positions binary, homes binary",
    )
    lists = entries.groupBy("bucket").applyInArrow(_shared_lists(num, den), "list long, key long, size long, position long")
    lists = write_table(lists.join(sets, ["key", "size"]).select("list", "id", "size", "position"), f"{folder}/lists")

    similar = f"{num + den} * shared >= {num} * (size_a + size_b)"
    may_be_similar = (
        f"{den} * least(size_a, size_b) >= {num} * greatest(size_a, size_b)"
        f" and {num + den} * least(size_a - position_a, size_b - position_b) >= {num} * (size_a + size_b)"
    )

    hubs = lists.groupBy("list").agg(F.min(F.struct("id", "size", "position")).alias("hub"))
    starred = lists.join(hubs, "list").where("id <> hub.id").selectExpr(
        "hub.id a", "id b", "hub.size size_a", "size size_b", "hub.position position_a", "position position_b"
    )
    # Each set is compared with the hub that it shares most lists with.
    pairs = starred.where(may_be_similar).groupBy(*PAIR).count()
    pairs = pairs.groupBy("b", "size_b").agg(F.max(F.struct("count", "a", "size_a")).alias("hub")).select("hub.a", "b", "hub.size_a", "size_b")
    pairs = write_table(pairs, f"{folder}/hub_pairs")
    tested = _compare(pairs, docs, words, similar, f"{folder}/hub_overlaps")
    links = tested.where(similar).select("a", "b")
    groups = connected_components(links)

    grouped = lists.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    unsettled = (
        grouped.groupBy("list", "root").count()
        .groupBy("list").agg(F.max(F.struct("count", "root"))["root"].alias("main"), F.count("*").alias("roots"))
        .where("roots > 1")
    )
    known = tested.select(F.col("a").alias("hub"), F.col("b").alias("id"), "shared")
    unsettled = write_table(
        grouped.join(unsettled, "list").join(hubs.select("list", F.col("hub.id").alias("hub")), "list").join(known, ["hub", "id"], "left"),
        f"{folder}/unsettled",
    )
    side = lambda s: [F.col("list"), *(F.col(c).alias(f"{c}_{s}") for c in ("id", "size", "position", "root", "shared"))]
    crossed = (
        unsettled.where("root <> main").select(*side("a"), "main").join(unsettled.select(*side("b")), "list")
        .where("root_a <> root_b and (root_b = main or id_a < id_b)").where(may_be_similar)
        # At most, two sets share what both share with the hub and all that one of them doesn't.
        .where(
            "shared_a is null or shared_b is null or "
            f"{num + den} * (least(shared_a, shared_b) + least(size_a - shared_a, size_b - shared_b)) >= {num} * (size_a + size_b)"
        )
    )
    rest = crossed.selectExpr(
        "least(id_a, id_b) a", "greatest(id_a, id_b) b",
        "if(id_a < id_b, size_a, size_b) size_a", "if(id_a < id_b, size_b, size_a) size_b",
    ).distinct()
    rest = write_table(rest.join(pairs.select("a", "b"), ["a", "b"], "left_anti"), f"{folder}/other_pairs")
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(_compare(rest, docs, words, similar, f"{folder}/other_overlaps").where(similar).select("a", "b")))

    roots = sets.join(groups.withColumnRenamed("node", "id"), "id", "left").select("key", "size", F.coalesce("root", "id").alias("root"))
    return profile.join(roots, ["key", "size"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")
    )


def _compare(pairs: DataFrame, docs: DataFrame, words: int, similar: str, folder: str) -> DataFrame:
    """Those of ``pairs`` that may be similar, with the number of shingles they share.

    Pairs are first held against each other by bin counts, which are a small
    part of the sets and rule out most pairs that aren't similar.
    """

    def joined(pairs: DataFrame, packed, kind: type, shared) -> DataFrame:
        sets = _sets_of(pairs, docs, words, packed)
        one = sets.select(F.col("id").alias("a"), F.col("hashes").alias("hashes_a"))
        two = sets.select(F.col("id").alias("b"), F.col("hashes").alias("hashes_b"))
        return pairs.join(one, "a").join(two, "b").mapInArrow(_overlaps(kind, shared), "a long, b long, size_a long, size_b long, shared long")

    close = write_table(joined(pairs, bin_counts, np.uint8, _at_most_shared).where(similar).select(*PAIR), f"{folder}/close")
    return write_table(joined(close, np.asarray, np.uint64, _shared), f"{folder}/shared")


def _sets_of(pairs: DataFrame, docs: DataFrame, words: int, packed) -> DataFrame:
    """(id, hashes) of at least the documents named in ``pairs``.

    Their ids, hashed to a fixed number of slots, are small enough to send to
    every task, so texts are filtered where they are read.
    """
    slot = F.expr(f"pmod(xxhash64(id), {FILTER_SLOTS})").alias("slot")
    ids = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    slots = F.broadcast(ids.select(slot).distinct())
    wanted = docs.select("*", slot).join(slots, "slot", "left_semi").select("id", "text")
    return wanted.mapInArrow(_read_sets(words, packed), "id long, hashes binary")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five words, similarity 0.75."""
    return similar_groups(read_table(spark, sf_dir, "documents"))
