"""Toxic documents: a learned lexicon matched with tolerance for misspelling, weighed by context."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspread.llm.filtering import keep_rows

# Labelled rows that the lexicon and the weights are learned from, at most.
SAMPLE_ROWS = 12_000
# A lexicon entry is in this many toxic texts and in nearly no others; a stem also begins so many words.
MIN_TEXTS, MIN_SHARE, STEM_WORDS = 5, 0.9, 4
STEM_LENGTHS = range(4, 9)
# Words of at least this length may be one edit away from an entry.
FUZZY_LENGTH = 5
# Words before a hit that make it a report of what someone said, and how far back they count.
REPORTING = {"said", "says", "wrote", "called", "quote", "quoted", "dit", "écrit", "appelé", "sagte", "schrieb", "nannte", "dijo", "escribió", "llamó"}
REACH = 6
MARKS = "\"“”«»„"
QUOTES = re.compile(f"[{MARKS}]")

_ASCII_BREAKS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")

FEATURES = ("exact", "close", "quoted")
# Weights before any label is seen: a constant, then the features.
PRIOR = np.array([-4.0, 5.0, 1.5, -1.0])


def words_of(text: str) -> list[str]:
    return text.encode("utf-8", "ignore").translate(_ASCII_BREAKS).decode().split(" ")


class Lexicon:
    """A trie of words and stems, walked together with a Levenshtein automaton of distance 1.

    A state is the set of trie nodes reachable with the letters read so far,
    each with the edits it took; the steps between states are worked out when
    first needed and kept.  Most words lead to the empty state within a few
    letters.
    """

    def __init__(self, words: list[str], stems: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.word: set[int] = set()
        self.stem: set[int] = set()
        for terms, ends in ((words, self.word), (stems, self.stem)):
            for term in terms:
                node = 0
                for letter in term:
                    if letter not in self.next[node]:
                        self.next[node][letter] = len(self.next)
                        self.next.append({})
                    node = self.next[node][letter]
                ends.add(node)
        self.states: list[dict[int, int]] = []
        self.number: dict[tuple, int] = {}
        self.steps: list[dict[str, int]] = []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of a state; a letter of the lexicon may be missing from the text."""
        for node, edits in list(nodes.items()):
            if edits == 0:
                for child in self.next[node].values():
                    nodes.setdefault(child, 1)
        key = tuple(sorted(nodes.items()))
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(nodes)
            self.steps.append({})
        return self.number[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.states[state].items():
            children = self.next[node]
            if letter in children:
                after[children[letter]] = min(edits, after.get(children[letter], 1))
            if edits == 0:
                after.setdefault(node, 1)
                for child in children.values():
                    after.setdefault(child, 1)
        return self._state(after)

    def match(self, word: str) -> str | None:
        """`exact` for a lexicon word or one that begins with a stem, `close` for one edit, else None."""
        state = self.start
        for letter in word:
            known = self.steps[state].get(letter)
            if known is None:
                known = self.steps[state][letter] = self._step(state, letter)
            state = known
            nodes = self.states[state]
            if not nodes:
                return None
            if self.stem and any(edits == 0 and node in self.stem for node, edits in nodes.items()):
                return "exact"
        ends = [edits for node, edits in self.states[state].items() if node in self.word]
        if not ends or min(ends) and len(word) < FUZZY_LENGTH:
            return None
        return "close" if min(ends) else "exact"


@dataclass
class Model:
    """What is learned: lexicon entries, words of harmless texts that are close to one, and the weights."""

    words: list[str]
    stems: list[str]
    harmless: set[str] = field(default_factory=set)
    weights: np.ndarray = field(default_factory=lambda: PRIOR)


class Scorer:
    def __init__(self, model: Model) -> None:
        self.model, self.lexicon = model, Lexicon(model.words, model.stems)
        self.known: dict[str, str | None] = {}

    def _match(self, word: str) -> str | None:
        if word not in self.known:
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[word] = None if word in self.model.harmless else self.lexicon.match(word)
        return self.known[word]

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Logarithms of the numbers of exact and close hits, and the share of hits that are quoted."""
        text = (text or "").lower()
        hits = {w: kind for w in set(words_of(text)) if w and (kind := self._match(w))}
        if not hits:
            return 0.0, 0.0, 0.0
        found, quoted, before, marks, at = Counter(), 0, [], 0, 0
        last = max(map(text.rfind, MARKS))
        for word in _WORD.finditer(text):
            kind = hits.get(word.group())
            if kind:
                marks += len(QUOTES.findall(text, at, word.start()))
                at = word.start()
                found[kind] += 1
                # Within an open quotation mark that is closed later, or after a reporting word.
                quoted += marks % 2 == 1 and last >= word.end() or bool(REPORTING.intersection(before))
            before = [*before[1 - REACH :], word.group()]
        return float(np.log1p(found["exact"])), float(np.log1p(found["close"])), quoted / found.total()

    def score(self, text: str | None) -> float:
        return float(_sigmoid(self.model.weights[0] + self.model.weights[1:] @ np.array(self.features(text))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(toxic, text) -> for each word, the numbers of toxic and of other texts that have it."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts[toxic].update(set(words_of((text or "").lower())) - {""})
    words = list(counts[0].keys() | counts[1].keys())
    columns = [pa.array(words, pa.string()), *[pa.array([counts[k][w] for w in words], pa.int64()) for k in (1, 0)]]
    yield pa.RecordBatch.from_arrays(columns, ["word", "toxic", "other"])


def _learn_terms(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Words, and beginnings of many different words, that mark toxic texts.

    The words include the forms that begin with a stem, since only whole words
    are matched with an edit.  All stand in the sample, whose size is bounded.
    """
    counts = sample.mapInArrow(_word_counts, "word string, toxic long, other long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    typical = (F.col("toxic") >= MIN_TEXTS) & (F.col("toxic") >= MIN_SHARE * (F.col("toxic") + F.col("other")))
    stems = counts.select("*", F.explode(F.array(*map(F.lit, STEM_LENGTHS))).alias("length")).where(F.length("word") > F.col("length"))
    stems = stems.groupBy(F.expr("left(word, length)").alias("word")).agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.sum((F.col("toxic") > 0).cast("int")).alias("words")
    )
    stems = [r.word for r in stems.where(typical & (F.col("words") >= STEM_WORDS)).collect()]
    words = [r.word for r in counts.where(typical).collect()]
    covered = set(stems)
    shortest = [s for s in stems if not any(s[:k] in covered for k in range(min(STEM_LENGTHS), len(s)))]
    begins = F.lit(False)
    for length in STEM_LENGTHS:
        begins |= F.expr(f"left(word, {length})").isin([x for x in shortest if len(x) == length])
    forms = [r.word for r in counts.where(begins & (F.col("toxic") > 0)).collect()]
    return sorted({*words, *forms}), sorted(shortest)


def _close_words(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            words = {w for text in batch.column(1).to_pylist() for w in words_of((text or "").lower())}
            yield pa.RecordBatch.from_arrays([pa.array([w for w in words if scorer._match(w) == "close"], pa.string())], ["word"])

    return run


def _featured(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            rows = [scorer.features(t) for t in batch.column(1).to_pylist()]
            columns = [pa.array([r[k] for r in rows], pa.float64()) for k in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["toxic", *FEATURES])

    return run


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards the prior weights."""
    x, weights = np.column_stack((np.ones(len(x)), x)), PRIOR.copy()
    for _ in range(25):
        p = _sigmoid(x @ weights)
        gradient = x.T @ (p - y) + (weights - PRIOR)
        weights = weights - np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(weights)), gradient)
    return weights


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> Model:
    """Learn a model from `labels` (id, toxic 0 or 1) of these documents.

    At most `SAMPLE_ROWS` labels are used, chosen by a hash of the id.  Without
    labelled documents the lexicon is empty and every score is low.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col(id_column).isNotNull()).select(id_column, F.col("toxic").cast("long").alias("toxic"))
    chosen = chosen.groupBy(id_column).agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64(id_column), id_column).limit(SAMPLE_ROWS)
    # The sample's size is bounded by the limit above.
    sample = docs.select(id_column, "text").join(F.broadcast(chosen), id_column).select("toxic", "text").persist()
    model = Model(*_learn_terms(sample))
    harmless = sample.where("toxic = 0").mapInArrow(_close_words(model), "word string").distinct()
    model.harmless = {r.word for r in harmless.collect()}
    rows = sample.mapInArrow(_featured(model), "toxic long, exact double, close double, quoted double").collect()
    sample.unpersist()
    if rows:
        table = np.array(rows, dtype=float)
        model.weights = _fit(table[:, 1:], table[:, 0])
    return model


def score(docs: DataFrame, model: Model, id_column: str = "doc_id") -> DataFrame:
    """(id, score) for every row: the likelihood, 0 to 1, that the text is toxic.

    Only the text counts.  Null and empty texts have no hits, and the lowest
    score of a text without context.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            scores = pa.array([scorer.score(t) for t in batch.column(1).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["id", "score"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    return source.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id", folds: int = 5) -> Column:
    """Rows of the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == 0, F.lit(False))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The documents that score below `threshold`, all columns as they were."""

    def judge() -> Callable[[pa.Array], list[bool]]:
        scorer = Scorer(model)
        return lambda texts: [scorer.score(t) < threshold for t in texts.to_pylist()]

    return keep_rows(docs, judge)
