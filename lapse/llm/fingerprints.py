"""Fingerprints of documents from what follows their common words.

A spot is a content word behind a common word; it and the next content words
form a chain, whose hash is a signature of the text. Boilerplate such as menus
has few common words and so few spots. Every eighth content word, by hash, is
a spot as well, so that texts without common words have signatures too. The
fingerprint is the set of all signatures of a text. All of it is built from
Spark's own functions.

The search for similar documents compares only sets that share one of their
rarest signatures and lie in the same or neighbouring ranges of length, as
others can't be similar enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.session import run_dir
from lapse.sources.sinks import read_table, write_table

#: Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that it was for on are with as be at by this from or an a "
    "der die und das den zu von mit sich des auf ist im nicht ein eine als auch "
    "le la les de et en un une du est pour que qui dans par sur pas au avec "
    "el los las y del se por con para su al lo como más"
)
#: Hex digits of a signature.
DIGITS = 8
#: Most ranges of ids that documents are sorted in.
RANGES = 4096


def fingerprint(text: Column) -> Column:
    """The sorted distinct signatures of a text, as one string of hex digits.

    Texts are split at everything but letters and digits. A text without any
    has its own hash as the one signature; null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    common = lambda word: word.isin(*COMMON_WORDS.split())
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    behind = F.zip_with(words, F.concat(F.array(F.lit("")), words), lambda w, before: F.struct(w.alias("word"), before.alias("before")))
    content = F.filter(behind, lambda x: x["word"].isNotNull() & ~common(x["word"]))

    def signatures(content: Column) -> Column:
        word = lambda k: F.get(content, k)["word"]
        chain = lambda x, k: F.shiftrightunsigned(F.xxhash64(x["word"], word(k + 1), word(k + 2)), 33)
        spot = lambda x: common(x["before"]) | (F.pmod(F.xxhash64(x["word"]), F.lit(8)) == 0)
        return F.transform(content, lambda x, k: F.when(spot(x), chain(x, k)))

    # An array of one element binds a value that would otherwise be worked out for each use.
    found = F.element_at(F.transform(F.array(content), signatures), 1)
    found = F.array_sort(F.array_distinct(F.array_compact(found)))
    digits = lambda number: F.lpad(F.hex(number), DIGITS, "0")
    whole = digits(F.shiftrightunsigned(F.xxhash64(text), 33))
    return F.element_at(F.filter(F.array(F.array_join(F.transform(found, digits), ""), whole), lambda s: s != ""), 1)


def signatures_of(fingerprint: Column) -> Column:
    """The signatures that a fingerprint holds, as an array."""
    # Bytes, unlike characters, are reached without reading what is before them.
    cut = lambda data: F.transform(
        F.sequence(F.lit(1), F.length(data), F.lit(DIGITS)), lambda at: F.substring(data, at, DIGITS).cast("string")
    )
    return F.element_at(F.transform(F.array(fingerprint.cast("binary")), cut), 1)


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of the signatures behind two fingerprints."""

    def jaccard(pair: Column) -> Column:
        shared = F.array(F.size(F.array_intersect(pair["a"], pair["b"])))
        return F.element_at(F.transform(shared, lambda n: n / (F.size(pair["a"]) + F.size(pair["b"]) - n)), 1)

    pair = F.struct(signatures_of(a).alias("a"), signatures_of(b).alias("b"))
    return F.when(a == b, 1.0).otherwise(F.element_at(F.transform(F.array(pair), jaccard), 1))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: tuple[int, int] = (3, 4)) -> DataFrame:
    """Pairs (a, b, likeness) of documents whose likeness is at least ``threshold``, a fraction.

    Of the documents with one fingerprint, the one with the smallest id is
    paired with each of the others, and stands for them in all other pairs.
    Rows without an id can't be named in a pair and are left out.
    """
    num, den = threshold
    folder = run_dir(docs.sparkSession, "fingerprints")
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint")).where("id is not null")
    prints = write_table(prints, f"{folder}/prints")
    sets = prints.groupBy("fingerprint").agg(F.min("id").alias("id")).withColumn("key", F.monotonically_increasing_id())
    sets = write_table(sets.withColumn("size", F.expr(f"length(fingerprint) div {DIGITS}")), f"{folder}/sets")

    # Similar sets share one of the first signatures, by rising frequency, of this many.
    first = f"cast(size - ({num} * size + {den - 1}) div {den} + 1 as int)"
    held = sets.select("key", "size", F.explode(signatures_of(F.col("fingerprint"))).alias("signature"))
    held = held.join(held.groupBy("signature").agg(F.count("*").alias("n")), "signature")
    held = held.groupBy("key", "size").agg(F.array_sort(F.collect_list(F.struct("n", "signature"))).alias("held"))
    # A range of lengths is a little wider than similar sets can differ.
    width = max(0.1, 1.000001 * math.log(den / num))
    held = held.select("key", "size", F.expr(f"cast(floor(ln(size) / {width}) as int)").alias("range"), F.posexplode(F.expr(f"slice(held, 1, {first})")))
    held = write_table(held.where("col.n > 1").select("key", "size", "range", F.col("pos").alias("position"), "col.signature"), f"{folder}/index")

    side = lambda s: [F.col(c).alias(f"{c}_{s}") for c in ("key", "size", "position")]
    shorter = held.select("signature", F.explode(F.expr("array(range, range + 1)")).alias("range"), *side("a"))
    pairs = (
        shorter.join(held.select("signature", "range", *side("b")), ["signature", "range"])
        .where("size_a < size_b or size_a = size_b and key_a < key_b")
        .where(f"{den} * size_a >= {num} * size_b")
        # If this is the first signature that both hold, they share no more than what follows it.
        .where(f"{num + den} * least(size_a - position_a, size_b - position_b) >= {num} * (size_a + size_b)")
        .select("key_a", "key_b").distinct()
    )
    of = lambda s: sets.select(*(F.col(c).alias(f"{c}_{s}") for c in ("key", "id", "fingerprint")))
    near = pairs.join(of("a"), "key_a").join(of("b"), "key_b").select(
        F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"), likeness(F.col("fingerprint_a"), F.col("fingerprint_b")).alias("likeness")
    )
    copies = prints.join(sets.select("fingerprint", F.col("id").alias("a")), "fingerprint").where("id <> a")
    copies = copies.select("a", F.col("id").alias("b"), F.lit(1.0).alias("likeness")).distinct()
    return near.where(F.col("likeness") >= num / den).unionByName(copies)


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text, fingerprint) with the text and fingerprint of the next
    row by descending id; the row after the last is the first.

    Rows are sorted within ranges of ids. The first row of each range also
    goes to the range before it, where it stands last.
    """
    low, high, n = docs.agg(F.min("id"), F.max("id"), F.count("*")).first()
    ranges = min(RANGES, n // 200 + 1)
    width = ((high or 0) - (low or 0)) // ranges + 1
    docs = docs.withColumn("range", F.coalesce(F.expr(f"(id - {low or 0}L) div {width}L"), F.lit(-1)))
    firsts = docs.groupBy("range").agg(F.max("id").alias("first"))
    order = Window.orderBy("range")
    top = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select(
        F.col("range").alias("own"), "first", F.coalesce(F.lead("range").over(order), F.first("range").over(top)).alias("to")
    )
    is_first = (docs["range"] == firsts["own"]) & docs["id"].eqNullSafe(firsts["first"])
    place = lambda r, copy: F.struct(r.alias("range"), F.lit(copy).alias("copy"))
    placed = docs.join(F.broadcast(firsts), is_first, "left").withColumn(
        "place", F.explode(F.when(F.col("own").isNull(), F.array(place(F.col("range"), False))).otherwise(F.array(place(F.col("range"), False), place(F.col("to"), True))))
    )
    by_id = Window.partitionBy("place.range").orderBy("place.copy", F.desc("id"), "text")
    placed = placed.select(
        "id", "text", "fingerprint", "place", F.lead("text").over(by_id).alias("next_text"), F.lead("fingerprint").over(by_id).alias("next_fingerprint")
    )
    return placed.where("not place.copy").drop("place")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How fingerprints hold when the second half of a text is replaced.

    Each document's last half is replaced by the start of the next document.
    Its fingerprint should stay near that of the edited text, and far from
    that of the next document.
    """
    docs = read_table(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"))))
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    half = "cast(n_chars div 2 as int)"
    docs = docs.withColumn("edited", F.expr(f"concat(substring(text, 1, cast(n_chars as int) - {half}), substring(next_text, 1, {half}))"))
    docs = docs.select(
        "id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "next_fingerprint", fingerprint(F.col("edited")).alias("edited_fingerprint")
    )
    return docs.select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
