"""Quality scores of documents, learnt without labels.

Simple heuristics each call a text good or bad, or abstain. They overlap and
err, so expectation-maximisation over the counts of their vote patterns
estimates how often each is right. The resulting probabilities then label a
sample of documents, on which a linear model over hashed letter triples is
trained; that model scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lapse.llm.arrays import summed_array
from lapse.llm.hashing import LOWER, byte_runs, slices, span_hashes, word_hashes, word_spans
from lapse.sources.sinks import read_table

#: Length of the table of hashed word counts, as a power of two.
COUNT_BITS = 20
#: Function words are so many times as frequent in the corpus as the rarer words of
#: the same text. That holds in every language, however small its part of the corpus.
FUNCTION_WORD = 8
#: Documents below this quality are dropped: rather a bad text too many than a good one lost.
AT_LEAST = 0.2
#: Buckets of hashed letter triples; one more feature counts words that follow themselves.
FEATURES = 1 << 14
#: Bytes added to a text's length, so that short texts stay near the base rate.
SHORT = 100.0
N_LABELLERS = 6
#: The thresholds of the heuristics are such that at most this share of good text is called bad.
RARELY = 0.001

_SYMBOL, _UPPER, _LETTER, _END = (np.zeros(256, dtype=np.int64) for _ in range(4))
_SYMBOL[[ord(c) for c in "#$%&*|!<>=~^_{}[]\\+@"]] = 1
_UPPER[65:91] = 1
_LETTER[65:91] = _LETTER[97:123] = 1
_END[[ord(c) for c in ".?!:;,"]] = 1


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _count_words(batch: pa.RecordBatch, total: np.ndarray) -> None:
    for _, data, offsets in slices(batch["text"]):
        np.add.at(total, _slots(word_hashes(data, offsets)[0]), 1)


def function_word_shares(counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Share of function words in each text, from how often the corpus has each of its words.

    A text whose rarer words are hardly known to the corpus can't be judged if
    it seems to have few; its share is at least 0.2, which is neither good nor bad.
    """
    n_words = np.diff(first)
    if not len(counts):
        return np.zeros(len(n_words))
    ordered = counts[np.lexsort((counts, np.repeat(np.arange(len(n_words)), n_words)))]
    rarer = ordered[np.minimum(first[:-1] + n_words // 4, len(counts) - 1)]
    shares = _sums(counts >= FUNCTION_WORD * np.repeat(rarer, n_words), first) / np.maximum(n_words, 1)
    return np.where(rarer < FUNCTION_WORD, np.maximum(shares, 0.2), shares)


def votes(data: np.ndarray, offsets: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """One row per text, one column per labeller: 2 good, 1 bad, 0 no opinion.

    ``word_counts`` are the hashed counts of the corpus's words.
    """
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(LOWER[data], starts, ends)
    n_words, n_bytes = np.diff(first), np.diff(offsets)
    again = np.append(False, words[1:] == words[:-1]) if len(words) else np.zeros(0, bool)
    again[first[:-1][n_words > 0]] = False
    share = lambda part, whole: part / np.maximum(whole, 1)
    shares = [  # (share, bad from, good up to); a share that speaks for a text is taken negative
        (share(_sums(_SYMBOL[data], offsets), n_words), 0.25, 0.05),
        (share(_sums(_UPPER[data], offsets), _sums(_LETTER[data], offsets)), 0.4, 0.2),
        (share(_sums(again, first), n_words), 0.3, 0.05),
        (-function_word_shares(word_counts[_slots(words)], first), -0.1, -0.3),
        (share(_sums(_SYMBOL[data[ends - 1]], first), n_words), 0.2, 0.05),
        (-share(_sums(_END[data], offsets), n_words), -0.02, -0.05),
    ]
    out = np.stack([np.where(x >= bad, 1, np.where(x <= good, 2, 0)) for x, bad, good in shares], axis=1)
    out[(n_words < 5) | (n_bytes == 0)] = 0
    return out


def labeller_accuracies(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Share of each class of texts, and how often each labeller calls its texts bad.

    ``patterns`` are distinct rows of votes and ``counts`` their documents.
    Class 0 is good text. Bad text has a class for each labeller, as each knows
    only some kinds of it; the start values say so, and the votes settle the
    rest, such as labellers that know the same kind or err on good text.
    """
    n = patterns.shape[1]
    shares = np.array([0.8, *[0.2 / n] * n])
    flagged = np.vstack([np.full(n, RARELY), 0.2 + 0.6 * np.eye(n)])
    for _ in range(steps):
        weights = _class_chances(patterns, shares, flagged) * counts[:, None]
        shares = (weights.sum(axis=0) + 0.1) / (counts.sum() + 0.1 * (n + 1))
        flagged = (weights.T @ (patterns == 1) + 0.05) / (weights.T @ (patterns > 0) + 0.5)
        flagged[0] = np.minimum(flagged[0], RARELY)
    return shares, flagged


def _class_chances(patterns: np.ndarray, shares: np.ndarray, flagged: np.ndarray) -> np.ndarray:
    logs = np.log(shares) + (patterns == 1) @ np.log(flagged.T) + (patterns == 2) @ np.log1p(-flagged.T)
    chances = np.exp(logs - logs.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def posterior(patterns: np.ndarray, shares: np.ndarray, flagged: np.ndarray) -> np.ndarray:
    """Probability that a text with these votes is good."""
    return _class_chances(patterns, shares, flagged)[:, 0]


def _vote_codes(word_counts: np.ndarray):
    def vote_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch["text"]):
                codes, counts = np.unique(votes(data, offsets, word_counts) @ 3 ** np.arange(N_LABELLERS), return_counts=True)
                yield pa.record_batch([pa.array(codes), pa.array(counts)], names=["votes", "docs"])

    return vote_codes


def _triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter triple at each byte, and the share of each text's words that
    follow themselves."""
    code = byte_runs(data, offsets)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(LOWER[data], starts, ends)
    again = np.append(False, words[1:] == words[:-1]) if len(words) else np.zeros(0, bool)
    again[first[:-1][np.diff(first) > 0]] = False
    return ((code * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64), _sums(again, first) / (np.diff(first) + 3)


def _examples(word_counts: np.ndarray):
    """Feature numbers and shares of sampled texts, with their votes."""

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch["text"]):
                codes, repeats = _triples(data, offsets)
                pattern = votes(data, offsets, word_counts) @ 3 ** np.arange(N_LABELLERS)
                for k in np.flatnonzero(np.diff(offsets)):
                    numbers, counts = np.unique(codes[offsets[k] : offsets[k + 1]], return_counts=True)
                    shares = np.append(counts / (offsets[k + 1] - offsets[k] + SHORT), repeats[k])
                    row = (pattern[k], np.append(numbers, FEATURES).astype(np.int32).tobytes(), shares.astype(np.float32).tobytes())
                    yield pa.record_batch([pa.array([x]) for x in row], names=["votes", "numbers", "shares"])

    return examples


def fit_linear(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 150, decay: float = 0.01) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows with labels between 0 and 1."""
    numbers = np.concatenate([x for x, _ in examples])
    values = np.concatenate([x for _, x in examples]).astype(np.float64)
    rows = np.repeat(np.arange(len(examples)), [len(x) for x, _ in examples])
    scale = np.sqrt(np.bincount(numbers, values**2, FEATURES + 1) / len(examples)) + 1e-4
    scale[FEATURES] /= 8  # one feature against thousands: let it count for more
    values = values / scale[numbers]
    weights, bias = np.zeros(FEATURES + 1), 0.0
    first, second = np.zeros(FEATURES + 2), np.zeros(FEATURES + 2)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(np.bincount(rows, weights[numbers] * values, len(examples)) + bias))) - labels
        slope = np.append(np.bincount(numbers, error[rows] * values, FEATURES + 1) / len(examples) + decay * weights, error.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights / scale, float(bias)


def _score(weights: np.ndarray, bias: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, names = [np.zeros(0)], [*batch.schema.names, "__score"]
            for _, data, offsets in slices(batch["__text"]):
                codes, repeats = _triples(data, offsets)
                logit = _sums(weights[codes], offsets) / (np.diff(offsets) + SHORT) + weights[FEATURES] * repeats + bias
                chance = 1 / (1 + np.exp(-logit))
                found.append(np.where(np.diff(offsets) > 0, chance, 0.0))
            columns = [pa.array(np.concatenate(found)) if c == "__score" else batch[c] for c in names]
            yield pa.record_batch(columns, names=names)

    return score


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "quality", sample: int = 5_000) -> DataFrame:
    """``docs`` with the column ``name``, the probability of being a good text.

    The heuristics vote on all documents; the linear model is trained on about
    ``sample`` of them at most, chosen by a hash of the id and the text. Null and empty
    texts have quality 0. A column of ``docs`` of that name is replaced;
    repeated rows are scored each.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    word_counts = summed_array(plain.select("text"), _count_words, 1 << COUNT_BITS).astype(np.float32)
    counted = plain.select("text").mapInArrow(_vote_codes(word_counts), "votes long, docs long").groupBy("votes").agg(F.sum("docs").alias("docs")).collect()
    codes, counts = (np.array([r[c] for r in counted], dtype=np.int64) for c in ("votes", "docs"))
    decode = lambda codes: codes[:, None] // 3 ** np.arange(N_LABELLERS) % 3
    shares, flagged = labeller_accuracies(decode(codes), counts)

    # Hashes are spread evenly over 64 bits, so their lowest share is a sample of any size.
    share = min(1.0, sample / max(1, int(counts.sum())))
    chosen = plain.where(F.xxhash64("id", "text") <= F.lit(int(share * (2**64 - 1)) - 2**63 if share < 1 else 2**63 - 1))
    rows = chosen.select("text").mapInArrow(_examples(word_counts), "votes long, numbers binary, shares binary").collect()
    weights, bias = np.zeros(FEATURES + 1), 0.0
    if rows:
        labels = posterior(decode(np.array([r["votes"] for r in rows])), shares, flagged)
        weights, bias = fit_linear([(np.frombuffer(r["numbers"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in rows], labels)

    names = [c for c in docs.columns if c != name]
    work = docs.select(*names, F.col(text_col).alias("__text"))
    schema = StructType([*work.schema, StructField("__score", DoubleType())])
    return work.mapInArrow(_score(weights, bias), schema).select(*names, F.col("__score").alias(name))


def good_documents(docs: DataFrame, at_least: float = AT_LEAST, **options) -> DataFrame:
    """The rows of ``docs`` whose quality is at least ``at_least``."""
    return score_quality(docs, name="__quality", **options).where(F.col("__quality") >= at_least).select(docs.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to keep."""
    scored = score_quality(read_table(spark, sf_dir, "documents"))
    return scored.select("doc_id", "quality", (F.col("quality") >= AT_LEAST).alias("keep"))
