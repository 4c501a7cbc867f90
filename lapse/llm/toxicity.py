"""Toxic texts by a lexicon learnt from labels, misspelled terms included.

1. Words that toxic examples use in many more surroundings than clean ones
   form the lexicon. Surroundings are counted instead of texts, so that copies
   of one text teach nothing new.
2. The lexicon is kept as a trie. Walking it together with the Levenshtein
   automata of its terms gives one automaton that accepts every term with a
   few wrong, missing or extra letters. Its states are worked out when a text
   first needs them, and all words of a batch take their steps together.
3. The words around a find tell abuse from quotation: quotation marks on both
   sides, or words that surround such terms in clean examples.
4. A logistic model over what a text has of both gives its score.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lapse.session import run_dir
from lapse.sources.sinks import read_table, write_table

#: Labelled texts that the model is learnt from, and terms in its lexicon, at most.
EXAMPLES, LEXICON = 20_000, 500
#: How much likelier than a clean example a toxic one uses a term, at least (natural logarithm).
STRONG = 2.0
#: Letters from which one and two edits are allowed.
ONE_EDIT, TWO_EDITS = 5, 9
#: Words on each side of a find that tell its use.
AROUND = 4
QUOTES = frozenset('"“”„«»‹›「」『』')
TOXIC_FROM = 0.3
#: Characters looked at together; a longer text is looked at alone.
SLICE_CHARS = 1 << 18


class Model(NamedTuple):
    terms: tuple[str, ...]
    strengths: np.ndarray
    everyday: frozenset[str]
    surroundings: dict[str, float]
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are part of words: letters, the marks on them, and digits, which may stand for letters."""
    return np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)])


def edits_allowed(term: str) -> int:
    return (len(term) >= ONE_EDIT) + (len(term) >= TWO_EDITS)


class FuzzyLexicon:
    """Accepts the words that are at most a few edits away from a term."""

    def __init__(self, terms: tuple[str, ...]):
        self.children: list[dict[int, int]] = [{}]
        self.term_at: dict[int, int] = {}
        self.reach = [0]
        letters = sorted({c for t in terms for c in t})
        self.classes = np.zeros(0x110000, dtype=np.int16)
        self.classes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        for number, term in enumerate(terms):
            node, reach = 0, edits_allowed(term)
            self.reach[0] = max(self.reach[0], reach)
            for c in term:
                kind = int(self.classes[ord(c)])
                if kind not in self.children[node]:
                    self.children[node][kind] = len(self.children)
                    self.children.append({})
                    self.reach.append(0)
                node = self.children[node][kind]
                self.reach[node] = max(self.reach[node], reach)
            self.term_at[node] = number
        self.edits = [edits_allowed(t) for t in terms]
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps = np.full((64, len(letters) + 1), -1, dtype=np.int32)
        self.found: list[tuple[int, int]] = []
        self._number({})  # state 0: no term can follow
        self.start = self._number({0: 0})

    def _number(self, places: dict[int, int]) -> int:
        """The state of being at trie nodes after so many edits."""
        queue = list(places)
        while queue:  # letters of a term that the word lacks
            node = queue.pop()
            for child in self.children[node].values():
                if places[node] < min(self.reach[child], places.get(child, 9) - 1):
                    places[child] = places[node] + 1
                    queue.append(child)
        state = frozenset(places.items())
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            ends = [(edits, self.term_at[n]) for n, edits in state if n in self.term_at and edits <= self.edits[self.term_at[n]]]
            self.found.append(min(ends, default=(-1, -1)))
            if len(self.states) > len(self.steps):
                self.steps = np.vstack([self.steps, np.full_like(self.steps, -1)])
        return self.numbers[state]

    def _step(self, state: int, kind: int) -> int:
        places: dict[int, int] = {}
        for node, edits in self.states[state]:
            for letter, child in self.children[node].items():
                now = edits + (letter != kind)
                if now <= min(self.reach[child], places.get(child, 9) - 1):
                    places[child] = now
            if edits + 1 <= min(self.reach[node], places.get(node, 9) - 1):
                places[node] = edits + 1
        return self._number(places)

    def match(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, term, edits) of the words [start, end) that are accepted."""
        at, state, word = starts.copy(), np.full(len(starts), self.start), np.arange(len(starts))
        last = np.zeros(len(starts), dtype=np.int64)
        while len(word):
            kind = self.classes[points[at]]
            following = self.steps[state, kind]
            for pair in np.unique((state * self.steps.shape[1] + kind)[following < 0]):
                s, k = divmod(int(pair), self.steps.shape[1])
                number = self._step(s, k)
                self.steps[s, k] = number
            state, at = self.steps[state, kind].astype(np.int64), at + 1
            ended = at == ends[word]
            last[word[ended]] = state[ended]
            on = ~ended & (state > 0)
            at, state, word = at[on], state[on], word[on]
        edits, term = np.array(self.found, dtype=np.int64)[last].T
        word = np.flatnonzero(term >= 0)
        return word, term[word], edits[word]


@lru_cache(maxsize=2)
def _lexicon(terms: tuple[str, ...]) -> FuzzyLexicon:
    """The lexicon of ``terms``, kept by a worker from batch to batch."""
    return FuzzyLexicon(terms)


def finds(texts: pa.Array, terms: tuple[str, ...]) -> Iterator[tuple[int, str, int, int, list[str], bool]]:
    """(text, word, term, edits, words around it, whether in quotation marks)."""
    texts = [(t or "").lower() for t in texts.to_pylist()]
    first = 0
    while first < len(texts) and terms:
        last, chars = first + 1, len(texts[first])
        while last < len(texts) and chars + len(texts[last]) < SLICE_CHARS:
            last, chars = last + 1, chars + len(texts[last])
        whole = "\n".join(texts[first:last])
        points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        borders = np.diff(_letters()[points].astype(np.int8), prepend=0, append=0)
        starts, ends = np.flatnonzero(borders > 0), np.flatnonzero(borders < 0)
        text_ends = np.cumsum([len(t) + 1 for t in texts[first:last]])
        words, terms_found, edits = _lexicon(terms).match(points, starts, ends)
        owners = np.searchsorted(text_ends, starts[words], side="right")
        bounds = np.searchsorted(starts, np.concatenate([[0], text_ends]))
        for word, term, edit, owner in zip(words.tolist(), terms_found.tolist(), edits.tolist(), owners.tolist()):
            low, high = max(word - AROUND, bounds[owner]), min(word + AROUND + 1, bounds[owner + 1])
            near = [whole[starts[k] : ends[k]] for k in range(low, high) if k != word]
            before, after = whole[starts[low] : starts[word]], whole[ends[word] : ends[high - 1]]
            # A mark may also stand right before the first or after the last word.
            before, after = whole[max(0, starts[low] - 1) : starts[low]] + before, after + whole[ends[high - 1] : ends[high - 1] + 1]
            yield first + owner, whole[starts[word] : ends[word]], term, edit, near, not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)
        first = last


def _evidence(texts: pa.Array, model: Model) -> np.ndarray:
    """Per text, how much abuse and how much quotation of abuse it holds."""
    total = np.zeros((len(texts), 2))
    for text, word, term, edits, near, quoted in finds(texts, model.terms):
        if word not in model.everyday:
            reported = quoted or sum(model.surroundings.get(w, 0.0) for w in near) < 0
            total[text, int(reported)] += model.strengths[term] / (1 + 2 * edits)
    return np.log1p(total)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights and, last, the constant of a logistic model, by Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, penalty = np.zeros(x.shape[1]), np.array([ridge] * features.shape[1] + [1e-3])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - labels) + penalty * weights
        weights = weights - np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + np.diag(penalty), slope)
    return weights


def _log_ratio(toxic: str, clean: str, n_toxic: int, n_clean: int) -> F.Column:
    """How much likelier ``toxic`` is than ``clean``, less its uncertainty."""
    ratio = F.log((F.col(toxic) + 0.5) * (n_clean + 1) / ((F.col(clean) + 0.5) * (n_toxic + 1)))
    return ratio - F.sqrt(1 / (F.col(toxic) + 0.5) + 1 / (F.col(clean) + 0.5))


def learn_toxicity(examples: DataFrame) -> Model:
    """A model from a table of at most about EXAMPLES rows (text, toxic 0 or 1).

    Rows without a label count for nothing; without toxic examples, the
    lexicon is empty and every text gets the same low score.
    """
    spark, folder = examples.sparkSession, run_dir(examples.sparkSession, "toxicity")
    examples = write_table(examples.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null"), f"{folder}/examples")
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    pairs = examples.select("toxic", words.alias("words")).select("toxic", F.explode(F.arrays_zip("words", F.concat(F.array(F.lit("")), F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0)))).alias("before"))).alias("w"))
    pairs = pairs.groupBy("w.words", "w.before").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("clean"))
    counted = pairs.groupBy(F.col("words").alias("word")).agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("clean") == 0).alias("clean"))
    counted = write_table(counted.where("word is not null"), f"{folder}/words")
    n_toxic, n_clean = (x or 0 for x in counted.agg(F.sum("toxic"), F.sum("clean")).first())

    rated = counted.withColumn("strength", _log_ratio("toxic", "clean", n_toxic, n_clean))
    # Among so many words, less evidence than this is found by chance.
    share, n = n_toxic / max(1, n_toxic + n_clean), F.col("toxic") + F.col("clean")
    evidence = F.col("toxic") * F.log(F.col("toxic") / n / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / (1 - share))).otherwise(0) if n_toxic else F.lit(0.0)
    certain = (F.col("toxic") > 0) & (F.col("strength") > STRONG) & (F.length("word") > 2) & (evidence > float(np.log(max(1, counted.count()))))
    lexicon = rated.where(certain).orderBy(F.desc("strength"), "word").limit(LEXICON).collect()
    terms, strengths = tuple(r["word"] for r in lexicon), np.array([r["strength"] for r in lexicon])

    def lookalikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = {word for _, word, _, edits, _, _ in finds(batch["word"], terms) if edits}
            yield pa.record_batch([pa.array(sorted(alike), pa.string())], names=["word"])

    # Words of clean text that happen to resemble a term are no misspellings.
    everyday = rated.where("clean > 0 and strength < 0").select("word").mapInArrow(lookalikes, "word string").collect()
    model = Model(terms, strengths, frozenset(r["word"] for r in everyday), {}, np.zeros(3))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_pylist()
            near = [(labels[text], w) for text, word, _, _, near, _ in finds(batch["text"], terms) if word not in model.everyday for w in {*near}]
            yield pa.record_batch([pa.array([t for t, _ in near], pa.int32()), pa.array([w for _, w in near], pa.string())], names=["toxic", "word"])

    near = examples.mapInArrow(around, "toxic int, word string").groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
    near = write_table(near, f"{folder}/around")
    n_toxic, n_clean = (x or 0 for x in near.agg(F.sum("toxic"), F.sum("clean")).first())
    surroundings = near.where((F.col("clean") > 2) & (_log_ratio("clean", "toxic", n_clean, n_toxic) > 0)).select("word", -_log_ratio("clean", "toxic", n_clean, n_toxic)).collect()
    model = model._replace(surroundings={r[0]: r[1] for r in surroundings})

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            abuse, quoted = _evidence(batch["text"], model).T
            yield pa.record_batch([batch["toxic"], pa.array(abuse), pa.array(quoted)], names=["toxic", "abuse", "quoted"])

    rows = np.array([tuple(r) for r in examples.mapInArrow(evidence, "toxic int, abuse double, quoted double").collect()]).reshape(-1, 3)
    return model._replace(weights=fit_logistic(rows[:, 1:], rows[:, 0]) if len(rows) else np.array([0.0, 0.0, -5.0]))


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``name``, the probability of being toxic.

    Null and empty texts are scored as texts without any find. A column of
    ``docs`` of that name is replaced; repeated rows are scored each.
    """
    names = [c for c in docs.columns if c != name]
    work = docs.select(*names, F.col(text_col).alias("__text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _evidence(batch["__text"], model) @ model.weights[:-1] + model.weights[-1]
            yield pa.record_batch([*batch.columns, pa.array(1 / (1 + np.exp(-total)))], names=[*batch.schema.names, "__score"])

    schema = StructType([*work.schema, StructField("__score", DoubleType())])
    return work.mapInArrow(score, schema).select(*names, F.col("__score").alias(name))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents outside a held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
    # The examples are those with the smallest hashes: a fixed number, so safe to broadcast.
    labels = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(EXAMPLES)
    model = learn_toxicity(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    scored = score_toxicity(docs.select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
