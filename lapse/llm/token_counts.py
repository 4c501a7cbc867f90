"""Token counts of documents that stay current while the documents change.

A text is cut into leaves at spaces between two word characters, where the
tokenizer starts anew whatever stands before. A segment tree over the leaves
holds their token counts and sums. After an edit only the leaves it touches,
and those whose border it may have moved, are encoded again, and the sums
above them are brought up to date. What is encoded again is cut into leaves anew.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from lapse.sources.sinks import read_table

#: How the byte-level vocabulary splits text before it is encoded.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Least characters in a leaf.
LEAF = 512
_BORDER = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
#: E-mail addresses and telephone numbers, and what replaces them.
PERSONAL = re.compile(r"[\w.+-]{1,64}@[\w-]{1,64}(?:\.[\w-]{1,64})+|\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3}[ .-]?\d{3,4}")
REPLACEMENT = "[removed]"

Edit = tuple[int, int, str]


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level encoding from the content of a file of ranks."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def _leaves(text: str) -> list[int]:
    """Where the leaves of a text start; each has at least LEAF characters, if the text has."""
    starts = [0]
    while (found := _BORDER.search(text, starts[-1] + LEAF)) and found.start() + LEAF <= len(text):
        starts.append(found.start())
    return starts


def _sums_over(counts: np.ndarray) -> np.ndarray:
    """A segment tree: node 1 is the root, and node k the sum of nodes 2k and 2k + 1."""
    size = 1 << (len(counts) - 1).bit_length()
    sums = np.zeros(2 * size, dtype=np.int64)
    sums[size : size + len(counts)] = counts
    while size > 1:
        sums[size // 2 : size] = sums[size : 2 * size].reshape(-1, 2).sum(axis=1)
        size //= 2
    return sums


class TokenTree:
    """Leaf borders of a text, and a segment tree of their token counts."""

    def __init__(self, starts: np.ndarray, sums: np.ndarray):
        self.starts, self.sums = starts, sums

    @classmethod
    def build(cls, text: str, count) -> TokenTree:
        starts = _leaves(text)
        counts = [count(text[a:b]) for a, b in zip(starts, [*starts[1:], len(text)])]
        return cls(np.array(starts, dtype=np.int64), _sums_over(np.array(counts)))

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def _stretches(self, n_chars: int, edits: list[Edit]) -> list[tuple[int, int, list[Edit]]]:
        """Runs of leaves [first, last) to encode again, with the edits in each."""
        runs: list[tuple[int, int, list[Edit]]] = []
        ends = [*self.starts[1:].tolist(), n_chars]
        for edit in edits:
            start, length, _ = edit
            # A border depends on the characters on both sides of it.
            first = max(0, int(np.searchsorted(self.starts, start - 2, side="right")) - 1)
            last = int(np.searchsorted(self.starts, start + length + 1, side="right"))
            held = [edit]
            if runs and first < runs[-1][1]:
                first, before, earlier = runs.pop()
                last, held = max(before, last), [*earlier, edit]
            # What becomes shorter than a leaf joins the next one.
            change = sum(len(new) - length for _, length, new in held)
            while last < len(ends) and ends[last - 1] - self.starts[first] + change < LEAF:
                last += 1
            runs.append((first, last, held))
        return runs

    def edit(self, text: str, edits: list[Edit], count) -> tuple[str, int]:
        """Apply (start, length, replacement), given in order and apart, to the
        text that the tree stands for. Returns the new text and the number of
        characters encoded again.

        What is encoded again is cut into leaves anew, so leaves stay short
        however much a text grows.
        """
        old_starts, counts = self.starts, self.sums[len(self.sums) // 2 :][: len(self.starts)]
        parts, starts, sizes, changed = [], [], [], []
        done = at = encoded = n_leaves = 0  # leaves and characters of the old text, then of the new one
        moved = 0

        def keep(upto: int) -> None:
            nonlocal n_leaves
            starts.append(old_starts[done:upto] + moved)
            sizes.append(counts[done:upto])
            n_leaves += upto - done

        for first, last, held in self._stretches(len(text), edits):
            begin = int(old_starts[first])
            end = len(text) if last == len(old_starts) else int(old_starts[last])
            keep(first)
            parts.append(text[at:begin])
            pieces, at = [], begin
            for start, length, new in held:
                pieces += [text[at:start], new]
                at = start + length
            stretch = "".join([*pieces, text[at:end]])
            cuts = _leaves(stretch)
            starts.append(np.array(cuts, dtype=np.int64) + begin + moved)
            sizes.append(np.array([count(stretch[a:b]) for a, b in zip(cuts, [*cuts[1:], len(stretch)])], dtype=np.int64))
            changed += range(n_leaves, n_leaves + len(cuts))
            n_leaves += len(cuts)
            parts.append(stretch)
            encoded += len(stretch)
            moved += len(stretch) - (end - begin)
            done, at = last, end
        keep(len(old_starts))
        self.starts, sizes = np.concatenate(starts), np.concatenate(sizes)
        self._set(sizes, changed, len(old_starts))
        return "".join([*parts, text[at:]]), encoded

    def _set(self, counts: np.ndarray, changed: list[int], n_before: int) -> None:
        """Bring the sums up to date: above changed leaves only, unless leaves have moved."""
        if len(counts) != n_before:
            self.sums = _sums_over(counts)
            return
        size = len(self.sums) // 2
        self.sums[size : size + len(counts)] = counts
        nodes = {(size + leaf) // 2 for leaf in changed}
        while nodes - {0}:
            for node in nodes:
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
            nodes = {node // 2 for node in nodes}

    def pack(self) -> bytes:
        return np.concatenate([[len(self.starts)], self.starts, self.sums]).astype("<i8").tobytes()

    @classmethod
    def unpack(cls, data: bytes) -> TokenTree:
        numbers = np.frombuffer(data, dtype="<i8").copy()
        return cls(numbers[1 : 1 + numbers[0]], numbers[1 + numbers[0] :])


def _count(encoding: tiktoken.Encoding):
    return lambda text: len(encoding.encode_ordinary(text)) if text else 0


def count_tokens(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with n_tokens and token_tree, from which later edits are counted.

    A null text has no tokens. Columns of ``docs`` with these names are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _count(load_encoding(ranks))
        for batch in batches:
            trees = [TokenTree.build(text or "", count) for text in batch["__text"].to_pylist()]
            new = [pa.array([t.total for t in trees], pa.int64()), pa.array([t.pack() for t in trees], pa.binary())]
            yield pa.record_batch([*batch.columns, *new], names=[*batch.schema.names, "__tokens", "__tree"])

    names = [c for c in docs.columns if c not in ("n_tokens", "token_tree")]
    work = docs.select(*names, F.col(text_col).alias("__text"))
    schema = StructType([*work.schema, StructField("__tokens", LongType()), StructField("__tree", BinaryType())])
    return work.mapInArrow(run, schema).select(*names, F.col("__tokens").alias("n_tokens"), F.col("__tree").alias("token_tree"))


def redactions(text: str) -> list[Edit]:
    """Edits that take e-mail addresses and telephone numbers out of a text."""
    return [(m.start(), m.end() - m.start(), REPLACEMENT) for m in PERSONAL.finditer(text)] if "@" in text or "+" in text else []


def apply_edits(docs: DataFrame, ranks: bytes, find_edits=redactions, text_col: str = "text") -> DataFrame:
    """``docs``, counted by count_tokens, after the edits that ``find_edits`` gives for each text.

    The text, n_tokens and token_tree are brought up to date; n_edits and
    n_encoded (characters encoded again) are added or replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _count(load_encoding(ranks))
        for batch in batches:
            texts, totals, trees = (batch[c].to_pylist() for c in ("__text", "__tokens", "__tree"))
            edits, encoded = [find_edits(t) if t else [] for t in texts], [0] * len(texts)
            for k in (k for k, found in enumerate(edits) if found):
                tree = TokenTree.unpack(trees[k])
                texts[k], encoded[k] = tree.edit(texts[k], edits[k], count)
                totals[k], trees[k] = tree.total, tree.pack()
            new = {"__text": pa.array(texts, pa.string()), "__tokens": pa.array(totals, pa.int64()), "__tree": pa.array(trees, pa.binary())}
            new |= {"__edits": pa.array([len(e) for e in edits], pa.int64()), "__encoded": pa.array(encoded, pa.int64())}
            columns = [*batch.schema.names, "__edits", "__encoded"]
            yield pa.record_batch([new[c] if c in new else batch[c] for c in columns], names=columns)

    changed = {text_col: "__text", "n_tokens": "__tokens", "token_tree": "__tree", "n_edits": "__edits", "n_encoded": "__encoded"}
    names = [c for c in docs.columns if c not in changed]
    work = docs.select(*names, *(F.col(c).alias(changed[c]) for c in (text_col, "n_tokens", "token_tree")))
    schema = StructType([*work.schema, StructField("__edits", LongType()), StructField("__encoded", LongType())])
    return work.mapInArrow(run, schema).select(*names, *(F.col(new).alias(c) for c, new in changed.items()))


def token_counts_after_redaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document before and after personal data is taken out."""
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    counted = count_tokens(read_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    edited = apply_edits(counted.withColumn("n_tokens_before", F.col("n_tokens")), ranks)
    return edited.select("doc_id", "n_tokens_before", "n_tokens", "n_edits", "n_encoded")
