"""Toxicity: misspelled terms of a learned lexicon, weighed by their context.

Terms that labelled toxic documents use far more than others form a lexicon,
kept as a trie. A Levenshtein automaton for one edit runs along the trie, so
one walk over a word tells the terms it may be a misspelling of. The states
of that walk are worked out when first needed and then kept, which leaves a
dictionary look-up for each letter of later words.

The words around a hit tell quotation from abuse: hits in quotation marks or
after verbs of saying are summed apart from others, and so are hits beside a
word of address. A logistic model over these sums gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folhacheck.llm.shared import if_small, sample_of, saved

TOKEN = re.compile(r"[^\W\d_]+|[\"“”„«»!?]")
WORD = r"[\p{L}]+"
QUOTES = frozenset("\"“”„«»")
#: Verbs of saying, and words of address, in the languages that the lexicon is used for.
SAYING = frozenset("said says wrote writes called calls quoted quote dit écrit appelé sagte schrieb nannte dijo escribió llamó".split())
ADDRESS = frozenset("you your yourself tu toi vous du dich ihr tú usted ustedes".split())
WINDOW = 6
#: Shorter terms must match to the letter.
SHORTEST_MISSPELLED = 5
#: The walk forgets its states beyond this many, which bounds its memory.
MOST_STATES = 100_000
#: What a misspelled term counts for beside an exact one. Few labelled texts misspell, so this is set, not learned.
MISSPELLED = 0.7
FEATURES = ("direct", "quoted", "addressed", "rate")


class FuzzyLexicon:
    """Finds the lexicon term that a word equals or is one edit away from."""

    def __init__(self, weights: dict[str, float], ordinary: set[str] | None = None) -> None:
        """``weights`` by term; ``ordinary`` words are never misspelled terms."""
        self.weights, self.ordinary = weights, ordinary or set()
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in weights:
            node = 0
            for ch in term:
                if ch not in self.children[node]:
                    self.children[node][ch] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][ch]
            self.term[node] = term
        self._forget()

    def _forget(self) -> None:
        """Begin with the empty state (number 0) and the start (1); a state is a sorted tuple of 2 * node + edits."""
        self.states: list[tuple[int, ...]] = [(), self._closed({0: 0})]
        self.numbers = {state: i for i, state in enumerate(self.states)}
        self.after: list[dict[str, int]] = [{}, {}]

    def _closed(self, nodes: dict[int, int]) -> tuple[int, ...]:
        """Add the nodes reached by leaving out a letter of the term."""
        for node, edits in list(nodes.items()):
            if edits == 0:
                for child in self.children[node].values():
                    nodes.setdefault(child, 1)
        return tuple(sorted(2 * node + edits for node, edits in nodes.items()))

    def _step(self, number: int, ch: str) -> int:
        nodes: dict[int, int] = {}
        for node, edits in (divmod(x, 2) for x in self.states[number]):
            same = self.children[node].get(ch)
            if same is not None:
                nodes[same] = min(edits, nodes.get(same, 1))
            if edits == 0:
                nodes.setdefault(node, 1)  # a letter too many
                for child in self.children[node].values():
                    nodes.setdefault(child, 1)  # another letter
        state = self._closed(nodes)
        new = self.numbers.get(state)
        if new is None:
            new = self.numbers[state] = len(self.states)
            self.states.append(state)
            self.after.append({})
        self.after[number][ch] = new
        return new

    def find(self, word: str) -> tuple[str, int] | None:
        """(term, edits) of the nearest term, the heaviest on ties; None if no term is within one edit."""
        if len(self.states) > MOST_STATES:
            self._forget()
        number, after = 1, self.after
        for ch in word:
            new = after[number].get(ch)
            number = self._step(number, ch) if new is None else new
            if not number:
                return None
        hits = [(x % 2, -self.weights[t], t) for x in self.states[number] if (t := self.term[x // 2])
                and (x % 2 == 0 or len(t) >= SHORTEST_MISSPELLED)]
        if not hits or min(hits)[0] and word in self.ordinary:
            return None
        return min(hits)[2], min(hits)[0]

    def features(self, text: str | None) -> list[float]:
        """``FEATURES`` of a whole text: term weights summed by kind of hit, and the sum for each hundred words."""
        tokens = TOKEN.findall((text or "").lower())
        direct = quoted = addressed = 0.0
        for i, token in enumerate(tokens):
            if (hit := self.find(token)) is not None:
                before, after = tokens[max(0, i - WINDOW):i], tokens[i + 1:i + 1 + WINDOW]
                weight = self.weights[hit[0]] * (MISSPELLED if hit[1] else 1.0)
                if not SAYING.isdisjoint(before) or not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after):
                    quoted += weight
                else:
                    direct += weight
                addressed += weight * (not ADDRESS.isdisjoint(before) or not ADDRESS.isdisjoint(after))
        return [float(np.log1p(x)) for x in (direct, quoted, addressed, 100 * direct / (len(tokens) or 1))]


class ToxicityModel:
    """A lexicon with the logistic weights of its features; the last weight is the constant."""

    def __init__(self, fuzzy: FuzzyLexicon, weights: np.ndarray) -> None:
        self.fuzzy, self.weights = fuzzy, weights

    def score(self, texts: pd.Series) -> np.ndarray:
        x = np.array([[*self.fuzzy.features(t), 1.0] for t in texts]).reshape(-1, len(FEATURES) + 1)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def counted_terms(labelled: DataFrame) -> tuple[DataFrame, float, float]:
    """In how many toxic (``a``) and other (``b``) texts each word occurs, and the numbers of those texts.

    ``labelled`` holds (text, toxic). Of copies and near copies, told by the
    least hash of their three-word windows, one is counted: else all words of
    a much copied toxic text would pass for terms.
    """
    split = labelled.select("toxic", F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)).alias("w"))
    windows = F.transform(F.sequence(F.lit(0), F.greatest(F.size("w") - 3, F.lit(0))), lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(3)]))
    texts = saved(split.groupBy(F.array_min(windows).alias("copy")).agg(F.max(F.struct("toxic", "w")).alias("t")).select("t.*"), "toxicity-words")
    words = texts.select("toxic", F.explode(F.array_distinct("w")).alias("term"))
    bad, n = texts.agg(F.sum("toxic"), F.count("*")).first()
    counts = words.groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    return saved(counts, "toxicity-terms"), float(bad or 0), float(n - (bad or 0))


def toxic_terms(counts: DataFrame, bad: float, good: float, size: int = 3000, least: float = 20.0) -> dict[str, float]:
    """The terms that mark toxic texts, with their log odds.

    A term is taken if its texts are toxic more often than others and the G
    statistic of that is at least ``least``; of more than ``size`` terms the
    strongest are.
    """
    if not bad or not good:
        return {}
    share = bad / (bad + good)
    n = F.col("a") + F.col("b")
    part = lambda k, expected: F.when(k > 0, k * F.log(k / (n * expected))).otherwise(0.0)
    g = 2 * (part(F.col("a"), share) + part(F.col("b"), 1 - share))
    odds = F.log((F.col("a") + 0.5) / (bad + 1)) - F.log((F.col("b") + 0.5) / (good + 1))
    found = counts.filter((F.col("a") > share * n) & (F.length("term") > 2)).select("term", odds.alias("odds"), g.alias("g")).filter(
        (F.col("g") >= least) & (F.col("odds") > 1.5))
    return {r["term"]: r["odds"] for r in found.orderBy(F.desc("g"), "term").limit(size).collect()}


def ordinary_words(counts: DataFrame, lexicon: dict[str, float], least: int = 3, size: int = 100_000) -> set[str]:
    """Words that look like a misspelled term but occur in ``least`` or more texts that aren't toxic; the ``size`` commonest."""
    fuzzy = FuzzyLexicon(lexicon)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[(fuzzy.find(t) or ("", 0))[1] > 0 for t in batch["term"]]]

    found = counts.filter(F.col("b") >= least).select("term", "b").mapInPandas(near, "term string, b long")
    return {r["term"] for r in found.orderBy(F.desc("b"), "term").limit(size).collect()}


def fit_logistic(x: np.ndarray, y: np.ndarray, decay: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) / len(y) - decay * w
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + decay * np.eye(len(w))
        move = np.linalg.solve(curve, slope)
        w += move / max(1.0, float(np.abs(move).max()) / 5)
        if np.abs(move).max() < 1e-8:
            break
    return w


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample: int = 10_000) -> ToxicityModel:
    """Learn lexicon and weights from labelled documents.

    ``labels`` holds (``key``, ``label``) with 1 for toxic. About ``sample``
    documents of each label are used, the bound on what is joined, read and
    fitted. Null labels are ignored; texts may be null. With one label only,
    every text scores at the constant.
    """
    chosen = saved(sample_of(labels.select(F.col(key).alias("of"), F.col(label).cast("int").alias("toxic")).distinct(), "of", "toxic", sample), "toxicity-labels")
    rows = saved(docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
                 .join(if_small(chosen), F.col("key") == F.col("of")).select("text", "toxic"), "toxicity-sample")
    counts, bad, good = counted_terms(rows)
    lexicon = toxic_terms(counts, bad, good)
    fuzzy = FuzzyLexicon(lexicon, ordinary_words(counts, lexicon))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([fuzzy.features(t) for t in batch["text"]], columns=FEATURES).assign(toxic=batch["toxic"].to_numpy())

    kinds = ", ".join(f"{c} double" for c in FEATURES)
    data = rows.mapInPandas(measure, f"{kinds}, toxic int").toPandas().sort_values([*FEATURES, "toxic"])
    if data.empty:
        return ToxicityModel(fuzzy, np.zeros(len(FEATURES) + 1))
    x = np.column_stack([data[list(FEATURES)].to_numpy(), np.ones(len(data))])
    return ToxicityModel(fuzzy, fit_logistic(x, data["toxic"].to_numpy(float)))


def scored(model: ToxicityModel, text: Column) -> Column:
    """Column function: how likely a whole text is toxic, 0 to 1; null and empty texts get the constant's score."""
    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(text)
