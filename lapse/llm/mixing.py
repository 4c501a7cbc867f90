"""Mix sources of documents to target weights, in blocks of words.

The words of each source are laid end to end and cut into blocks of one
length. A source's slots in the mix are spread over the output shards by a
multinomial draw, each slot is sent to a block by a pseudorandom permutation
of the source's block numbers, and slots meet documents in a join by block
number. A block is used again only when all of its source are used, so
nothing is taken more than once more often than anything else of its source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.hashing import mix, slices, word_spans
from lapse.session import run_dir
from lapse.sources.sinks import ROW_KEY, read_table, with_row_keys, write_table

WEIGHTS = (5.0, 2.0, 1.0)
#: Documents per run of offsets, and slots per output shard.
RUN_DOCS = 50_000
SHARD_SLOTS = 100_000


def source_targets(sizes: dict, share: float, weights: tuple[float, ...], most: float) -> dict:
    """Words to take from each source.

    Sources by code point, null last, have the ``weights`` in turn and divide
    ``share`` times all words by them. None gets more than ``most`` times its
    size; what it can't take goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets, left, open_sources = {}, share * sum(sizes.values()), order
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        part = {s: left * weight[s] / total for s in open_sources}
        full = [s for s in open_sources if part[s] > most * sizes[s]]
        if not full:
            return targets | part
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def permuted(index: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1, applied to ``index``.

    Four Feistel rounds permute the next power of four; numbers that fall
    outside go through again until they are below n.
    """
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for step in range(4):
            left, right = right, left ^ (mix(right + np.uint64((seed * 4 + step) * 0x9E3779B97F4A7C15 % (1 << 64))) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.diff(word_spans(data, offsets)[2]) for _, data, offsets in slices(batch["text"])]
        sizes = pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())
        yield pa.record_batch([batch["id"], batch["key"], batch["source"], sizes], names=["id", "key", "source", "size"])


def _shard_counts(shards: int, seed: int):
    """For each source, how many of its slots each shard holds."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, blocks, slots in zip(*(batch[c].to_pylist() for c in ("source_no", "blocks", "slots"))):
                counts = np.random.default_rng([seed, source]).multinomial(slots, np.full(shards, 1 / shards))
                firsts = np.cumsum(counts) - counts
                columns = [np.full(shards, source), np.full(shards, blocks), np.arange(shards), firsts, counts]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["source_no", "blocks", "shard", "first", "count"])

    return draw


def _slot_blocks(seed: int):
    """The block behind each slot, and how often the source was used before."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, blocks, shard, first, count in zip(*(c.to_pylist() for c in batch.columns)):
                for start in range(first, first + count, 100_000):
                    slots = np.arange(start, min(start + 100_000, first + count))
                    columns = [np.full(len(slots), source), permuted(slots % blocks, blocks, seed + source), slots // blocks, np.full(len(slots), shard), slots]
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["source_no", "block", "epoch", "shard", "slot"])

    return spread


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    share: float = 1.5, weights: tuple[float, ...] = WEIGHTS, most: float = 2.0, block_words: int = 64, seed: int = 1,
    key_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the spans that the mix takes.

    Documents: id, key, source, size (words between ASCII white space), source_no,
    source_size, target, offset. Spans: source_no, offset (which name the
    document), id, key, start and n_words (in the document), epoch (0 for the first
    use), shard and slot (its place in the mix). A source takes its target to
    within half a block. Null and empty texts have size 0 and no spans.
    Repeated rows count each; key is the value of ``key_col``, a whole number
    that tells them apart, or else the id. Equal input and seed give equal results.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "mixing")
    sized = docs.select(F.col(id_col).cast("long").alias("id"), F.col(key_col or id_col).cast("long").alias("key"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    sized = write_table(sized.mapInArrow(_word_counts, "id long, key long, source string, size long"), f"{folder}/sizes")

    totals = {r["source"]: (r["size"], r["docs"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()}
    targets = source_targets({s: size for s, (size, _) in totals.items()}, share, weights, most)
    rows = []
    for number, (source, target) in enumerate(sorted(targets.items(), key=lambda x: (x[0] is None, x[0] or ""))):
        size = totals[source][0]
        blocks = -(-size // block_words)
        slots = min(int(most * blocks), round(target * blocks / size)) if size else 0
        rows.append((number, source, size, float(target), blocks, slots))
    sources = spark.createDataFrame(rows, "source_no long, source string, source_size long, target double, blocks long, slots long")

    # Offsets of the documents in their source: running sums in runs of bounded size, and over the runs.
    runs = sum(n for _, n in totals.values()) // RUN_DOCS + 1
    sized = sized.withColumn("run", F.expr(f"pmod(xxhash64(coalesce(id, key)), {runs})"))
    before = sized.groupBy("source", "run").agg(F.sum("size").alias("n")).select(
        "source", "run", (F.sum("n").over(Window.partitionBy("source").orderBy("run")) - F.col("n")).alias("before")
    )
    inside = F.sum("size").over(Window.partitionBy("source", "run").orderBy("id", "size", "key").rowsBetween(Window.unboundedPreceding, -1))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    sized = sized.withColumn("inside", F.coalesce(inside, F.lit(0)))
    sized = sized.join(F.broadcast(sources.drop("blocks", "slots")), same(sized, sources)).drop(sources["source"])
    before = before.join(F.broadcast(sources.select("source_no", "source")), same(before, sources)).select("source_no", "run", "before")
    placed = sized.join(before, ["source_no", "run"]).withColumn("offset", F.col("inside") + F.col("before")).drop("inside", "before", "run")
    placed = write_table(placed, f"{folder}/documents")

    shards = sum(r[-1] for r in rows) // SHARD_SLOTS + 1
    slots = (
        sources.where("slots > 0").select("source_no", "blocks", "slots")
        .mapInArrow(_shard_counts(shards, seed), "source_no long, blocks long, shard long, first long, count long")
        .where("count > 0").repartition("source_no", "shard")
        .mapInArrow(_slot_blocks(seed), "source_no long, block long, epoch long, shard long, slot long")
    )
    covered = placed.where("size > 0").select(
        "source_no", "offset", "id", "key", "size", F.explode(F.expr(f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})")).alias("block")
    )
    start, end = f"greatest(block * {block_words}, offset)", f"least((block + 1) * {block_words}, offset + size)"
    # The slots come from a few rows but grow with the corpus, so they are never broadcast.
    spans = covered.join(slots.hint("merge"), ["source_no", "block"]).selectExpr(
        "source_no", "offset", "id", "key", f"{start} - offset start", f"{end} - {start} n_words", "epoch", "shard", "slot"
    )
    return placed, spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by the words of its spans, as they stand in the text."""
    for batch in batches:
        spans, texts = batch["__spans"].to_pylist(), []
        for k, data, offsets in ((i, *x[1:]) for i in range(batch.num_rows) for x in slices(batch["__text"].slice(i, 1))):
            starts, ends, _ = word_spans(data, offsets)
            merged: list[list[int]] = []
            for span in sorted(spans[k], key=lambda s: s["start"]):
                if merged and merged[-1][1] == span["start"]:
                    merged[-1][1] += span["n_words"]
                else:
                    merged.append([span["start"], span["start"] + span["n_words"]])
            if merged == [[0, len(starts)]]:
                texts.append(data.tobytes().decode())
            else:
                texts.append("\n".join(data[starts[a] : ends[b - 1]].tobytes().decode() for a, b in merged))
        columns = [pa.array(texts, pa.string()) if c == "__text" else batch[c] for c in batch.schema.names]
        yield pa.record_batch(columns, names=batch.schema.names)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document has a row for each use of its source, with the words taken
    then: the whole text as it is, or the runs taken from it, a line each.
    Documents of which nothing is taken have none. Each row is a document of its
    own, also without an id or with the id of another.
    """
    names = docs.columns
    docs = with_row_keys(docs, "mixing")
    _, spans = mix_sources(docs, id_col, text_col, key_col=ROW_KEY, **options)
    taken = spans.groupBy("key", "epoch").agg(F.collect_list(F.struct("start", "n_words")).alias("__spans")).drop("epoch")
    joined = docs.withColumnRenamed(text_col, "__text").join(taken.withColumnRenamed("key", ROW_KEY), ROW_KEY)
    cut = joined.mapInArrow(_cut, joined.schema)
    return cut.select(*(F.col("__text").alias(c) if c == text_col else F.col(c) for c in names))


def documents_in_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's target."""
    docs, spans = mix_sources(read_table(spark, sf_dir, "documents"))
    taken = spans.groupBy("source_no", "offset").agg(F.sum("n_words").alias("taken"))
    joined = docs.join(taken, ["source_no", "offset"], "left")
    return joined.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).alias("taken")
    )
