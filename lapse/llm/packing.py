"""Pack token sequences of documents into sequences of one length.

Documents are tokenised where they are read, and cut where they are longer
than a sequence. The pieces are dealt at random into groups of bounded size.
Each group is packed on its own, longest piece first, each into the first
sequence with room for it; a tournament tree over the room left in the
sequences finds that one in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapse.sources.sinks import read_table

#: Bytes of text per group, and the most sequences that a group can open.
GROUP_BYTES = 8 << 20
GROUP_SEQUENCES = 1 << 32
#: Words whose tokens a task remembers.
KNOWN_WORDS = 400_000
#: Punctuation that can end a word; special tokens end with a sign that isn't among it.
MARKS = b"!\"#$%&'()*+,-./:;<=?@[\\]^_`{|}~"


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if
    it is printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + k for k, b in enumerate(others)}


class WordTokenizer:
    """Token ids of texts, for tokenizers that lower-case and end words at
    white space, so that a word has the same ids wherever it stands."""

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        # Marks behind a letter are tokens of their own.
        tails = {w: len(stem) for w in new if w[-1] in MARKS and (stem := w.rstrip(MARKS)) and (97 <= stem[-1] <= 122 or stem[-1] > 127 and stem.decode()[-1].isalpha())}
        parts = {part for w, n in tails.items() for part in (w[:n], w[n:])}
        stems = [w for w in {*parts, *(w for w in new if w not in tails)} if w not in self.known]
        ids, ends = [], []
        for word in stems:
            text = word.decode()
            # A word of letters that normalising leaves alone needs only the last step of the tokenizer.
            if text.isalpha() and (word.isascii() or (text == text.lower() and is_normalized("NFC", text))):
                ids += [t.id for t in self.model.tokenize(word.decode("latin-1").translate(self.letters))]
            else:
                ids += self.tokenizer.encode(text, add_special_tokens=False).ids
            ends.append(4 * len(ids))
        whole = np.array(ids, dtype="<u4").tobytes()
        self.known.update(zip(stems, (whole[a:b] for a, b in zip([0, *ends], ends))))
        for word, n in tails.items():
            self.known[word] = self.known[word[:n]] + self.known[word[n:]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [(text or "").encode().lower().split() for text in texts]
        self._learn({w for text in words for w in text})
        return [b"".join([self.known[w] for w in text]) for text in words]


@lru_cache(maxsize=1)
def _word_tokenizer(description: str) -> WordTokenizer:
    """A tokenizer that keeps the words it knows from task to task."""
    return WordTokenizer(description)


def _tokenise(description: str, end_id: int, length: int):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _word_tokenizer(description), np.uint32(end_id).tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                part = batch.slice(first, 100)
                rows = []
                for doc, ids in zip(part["id"].to_pylist(), tokenizer.encode(part["text"].to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    rows += [(doc, s, min(length, n - s), n, ids[4 * s : 4 * (s + length)]) for s in range(0, n, length)]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["id", "start", "length", "doc_tokens", "ids"])

    return tokenise


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset in the bin of each item; no item is longer than ``capacity``.

    Equal lengths are taken in the order given.
    """
    leaves = 1 << max(0, (len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # room[1] is the root; room[leaves + b] is what bin b has left
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def _pack(capacity: int):
    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        sequence = group["group"].to_numpy() * GROUP_SEQUENCES + bins
        return group.drop_columns("group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of tokenised documents, each with its place in a sequence.

    ``tokenizer`` is the JSON text of a word tokenizer. Every row of ``docs``
    gets its token ids followed by ``end_id``; a null or empty text has only
    that. Returns id, start (of the piece in its document), length, doc_tokens,
    ids (little-endian unsigned 32-bit integers), sequence_id and offset.
    Sequences hold at most ``length`` tokens, without gaps. Repeated rows are
    packed each; other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = docs.mapInArrow(_tokenise(tokenizer, end_id, length), "id long, start long, length long, doc_tokens long, ids binary")
    group = F.expr(f"pmod(xxhash64(id, start, doc_tokens), {size // GROUP_BYTES + 1})").alias("group")
    packed = pieces.select("*", group).groupBy("group").applyInArrow(
        _pack(length), "id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("id", id_col)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its sequence, and a checksum of its ids."""
    packed = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
