"""Severity of abuse in texts, by cumulative-link ordinal regression.

One weight per feature is shared by all grades; grades differ only in ordered
thresholds: P(grade >= k) = sigmoid(sum of weights - threshold k).  Features
are the words of a text and their first four and five letters, so that other
endings of a known word count too.  Only features that go along with abuse far
beyond chance get a weight, which is never negative.  A text's features are
scaled to length one, so that a single insult counts in a text of any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import saved

# Labelled documents that the model is fitted to; they bound what the driver holds.
SAMPLE = 20_000
LETTERS = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)
# Standard deviations above the expected number of abusive documents.
EVIDENCE = 4.5


def features(text: str | None) -> set[str]:
    """The different words of a text in lower case, and their beginnings, marked with ``*``."""
    found = set(LETTERS.findall((text or "").lower()))
    return found | {w[:n] + "*" for n in PREFIXES for w in found if len(w) >= n}


@dataclass
class Model:
    """Weights by feature, and the rising thresholds of grades 1, 2, ..."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: np.ndarray = field(default_factory=lambda: np.array([np.inf]))

    def at_least(self, text: str | None) -> np.ndarray:
        """The probability of each grade from 1 on, or a higher one."""
        found = [self.weights[f] for f in features(text) if f in self.weights]
        evidence = sum(found) / np.sqrt(max(1, len(found)))
        return 1 / (1 + np.exp(np.clip(self.thresholds - evidence, -500, 500)))


def fit_weights(row: np.ndarray, feature: np.ndarray, grade: np.ndarray, size: int,
                steps: int = 500, rate: float = 0.1, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of highest penalised likelihood.

    Document ``row[i]`` has ``feature[i]`` (both from 0); ``grade`` holds the
    grade of every document.
    """
    top = int(grade.max())
    state = np.concatenate([np.zeros(size), np.arange(top, dtype=float)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    scale = 1 / np.sqrt(np.maximum(1, np.bincount(row, minlength=len(grade))))
    for step in range(1, steps + 1):
        weights, limits = state[:size], state[size:]
        evidence = np.bincount(row, weights[feature], len(grade)) * scale
        reach = 1 / (1 + np.exp(np.clip(limits[None, :] - evidence[:, None], -500, 500)))
        reach = np.hstack([np.ones((len(grade), 1)), reach, np.zeros((len(grade), 1))])
        slope = reach * (1 - reach)
        docs = np.arange(len(grade))
        likely = np.maximum(reach[docs, grade] - reach[docs, grade + 1], 1e-9)
        up, down = slope[docs, grade] / likely, slope[docs, grade + 1] / likely
        by_limit = np.bincount(grade, up, top + 2) - np.bincount(grade + 1, down, top + 2)
        grown = np.concatenate([-np.bincount(feature, ((up - down) * scale)[row], size), by_limit[1:top + 1]]) / len(grade)
        grown[:size] += penalty * weights
        mean, square = 0.9 * mean + 0.1 * grown, 0.999 * square + 0.001 * grown ** 2
        state = state - rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        state[:size] = np.maximum(state[:size], 0)
        state[size:] = np.maximum.accumulate(state[size:])
    return state[:size], state[size:]


def by_amount(abusive: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Grades for texts that are only labelled abusive (1) or not (0).

    ``found`` counts the features of abuse in each text; abusive texts with
    more than their average get grade 2.
    """
    return abusive + (abusive == 1) * (found > found[abusive == 1].mean())


def fit(documents: DataFrame, grades: DataFrame, sample: int = SAMPLE) -> Model:
    """A model fitted to the documents (doc_id, text) that ``grades`` (doc_id, grade: 0, 1, ...) covers.

    At most ``sample`` of them are used, chosen by a hash of their id.  Null
    grades are ignored.  Grades of 0 and 1 only are refined by how much abuse
    there is.  Without any abusive document, the model finds none.
    """
    chosen = (grades.where("grade is not null and doc_id is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(features(t)) for t in batch["text"]]
            yield pd.DataFrame({"row": batch["row"], "grade": batch["grade"], "feature": found}).explode("feature").dropna()

    # The sample is bounded, so it is sent to the documents.
    texts = saved(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select("text", "grade", F.monotonically_increasing_id().alias("row")), "labelled")
    number, abusive, top = texts.agg(F.count("*"), F.count_if(F.col("grade") > 0), F.max("grade")).first()
    if not abusive or abusive == number:
        return Model()
    share = abusive / number
    spread_out = saved(texts.mapInPandas(spread, "row long, grade int, feature string"), "features")
    beyond = (F.col("abusive") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    strong = (spread_out.groupBy("feature").agg(F.count("*").alias("n"), F.count_if(F.col("grade") > 0).alias("abusive"))
              .where(beyond >= EVIDENCE).select("feature"))
    names = sorted(r.feature for r in strong.collect())
    if not names:
        return Model()
    numbered = spread_out.sparkSession.createDataFrame(list(enumerate(names)), "number int, feature string")
    pairs = spread_out.join(F.broadcast(numbered), "feature").select("row", "number").toArrow()
    docs = texts.select("row", "grade").orderBy("row").toArrow()
    place = np.searchsorted(docs["row"].to_numpy(), pairs["row"].to_numpy())
    grade = docs["grade"].to_numpy()
    if top == 1:
        grade = by_amount(grade, np.bincount(place, minlength=len(grade)))
    weights, thresholds = fit_weights(place, pairs["number"].to_numpy(), grade, len(names))
    return Model({n: float(w) for n, w in zip(names, weights)}, thresholds)


def with_severity(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``severity``, the expected grade, and ``toxic``, whether any abuse is more likely than not.

    Whole texts are read.  Null and empty texts have no evidence of abuse.
    All other columns and all rows are kept; columns of these names are
    replaced.
    """
    @F.pandas_udf("severity double, toxic boolean")
    def score(texts: pd.Series) -> pd.DataFrame:
        reach = [model.at_least(t) for t in texts]
        return pd.DataFrame({"severity": [float(r.sum()) for r in reach], "toxic": [bool(r[0] >= 0.5) for r in reach]})

    kept = [c for c in documents.columns if c not in ("severity", "toxic")]
    return documents.select(*kept, score("text").alias("_score")).select(*kept, "_score.*")
