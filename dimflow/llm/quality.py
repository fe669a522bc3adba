"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is labelled good or bad.  A line's own features (how much of it is
words, symbols, capitals or repeats) and those of the lines before and after it speak for
each label, and neighbouring labels support each other.  Forward-backward gives each line's
probability of being good; their mean, weighted by line length, becomes the document's score
through a logistic curve.

Training knows labels of whole documents only.  Every line of a good document is good.  In a
bad one, a first pass finds the lines that look bad, at least the worst one, and the field
is trained on those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.labels import labelled_sample
from dimflow.llm.logistic import curve, fit_curve

SAMPLE = 3_000            # labelled documents to train on, at most
SAMPLE_CHARACTERS = 200_000  # longer documents are not trained on (they are scored)

_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SYMBOLS = b"|*#%&$!@^~<>{}[]_=+\\/"
FEATURES = ["bias", "words", "upper", "digits", "symbols", "pipes", "distinct", "adjacent_repeats", "short_words",
            "word_length", "ends_sentence", "empty"]


def line_features(line: str) -> tuple[float, ...]:
    """Shares between 0 and about 1 that describe one line, in the order of ``FEATURES``."""
    words = line.split()
    if not words:
        return (1.0,) + (0.0,) * 10 + (1.0,)
    raw = line.encode("utf-8", "replace")
    size, n = len(raw), len(words)

    def share(chars: bytes) -> float:
        return 1.0 - len(raw.translate(None, chars)) / size

    return (1.0, min(np.log1p(n) / 6, 1.5), share(_UPPER), share(_DIGITS), share(_SYMBOLS), share(b"|"),
            len(set(words)) / n, sum(map(eq, words, words[1:])) / n, sum(len(w) < 4 for w in words) / n,
            min(len(line) / n / 10, 3.0), float(words[-1][-1] in ".!?"), 0.0)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line joined with its neighbours', and each line's length (at least 1).

    A null or empty text is one empty line.
    """
    lines = (text or "").split("\n")
    own = np.array([line_features(line) for line in lines], np.float64)
    edge = np.zeros((1, own.shape[1]))
    x = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])
    return x, np.array([max(len(line), 1) for line in lines], np.float64)


def marginals(evidence: np.ndarray, starts: np.ndarray, moves: np.ndarray):
    """Forward-backward over many chains at once.

    ``evidence`` holds each line's log-score for (bad, good); chain ``i`` covers the rows from
    ``starts[i]`` to ``starts[i + 1]``.  Returns each line's probabilities and the expected
    number of moves between labels.  Chains run side by side, longest first, so a step only
    touches the chains that are that long.
    """
    length = np.diff(starts)
    order = np.argsort(-length, kind="stable")
    first, length = starts[:-1][order], length[order]
    ahead, back = evidence.copy(), np.zeros_like(evidence)
    longest = int(length[0]) if len(length) else 0
    alive = np.searchsorted(-length, -np.arange(1, longest + 1), side="right")
    for t in range(1, longest):
        at = first[:alive[t]] + t
        ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + moves[None], axis=1)
    for t in range(longest - 1, 0, -1):
        at = first[:alive[t]] + t
        back[at - 1] = np.logaddexp.reduce(moves[None] + (evidence[at] + back[at])[:, None, :], axis=2)
    both = ahead + back
    norm = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(evidence), bool)
    inner[starts[:-1]] = False
    at = np.flatnonzero(inner)
    pair = ahead[at - 1][:, :, None] + moves[None] + (evidence[at] + back[at])[:, None, :] - norm[at, None, None]
    return np.exp(both - norm[:, None]), np.exp(pair).sum(axis=0)


@dataclass
class QualityModel:
    weights: np.ndarray   # per line feature, for the label good
    moves: np.ndarray     # log-scores of moving between labels (bad, good)
    curve: np.ndarray     # from the length-weighted share of good lines to a probability

    def shares(self, texts) -> np.ndarray:
        """Length-weighted mean probability that the lines of each text are good."""
        parts = [text_features(t) for t in texts]
        if not parts:
            return np.zeros(0)
        x, size = np.vstack([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        starts = np.concatenate(([0], np.cumsum([len(p[1]) for p in parts])))
        return _shares(self, x, size, starts)

    def score(self, texts) -> np.ndarray:
        return curve(self.shares(texts)[:, None], self.curve)


def _shares(model: QualityModel, x, size, starts) -> np.ndarray:
    good = marginals(_evidence(x, model.weights), starts, model.moves)[0][:, 1]
    return np.add.reduceat(good * size, starts[:-1]) / np.add.reduceat(size, starts[:-1])


def _evidence(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.column_stack([np.zeros(len(x)), x @ weights])


def train(texts, labels, steps: int = 200, ridge: float = 1e-3) -> QualityModel:
    """Train on whole texts with document labels (1 good, 0 bad).

    Without an example of each label there is nothing to tell apart, and every text scores 0.5.
    """
    width = 3 * len(FEATURES)
    y = np.asarray(labels, np.float64)
    if not len(y) or y.min() == y.max():
        return QualityModel(np.zeros(width), np.zeros((2, 2)), np.zeros(2))
    parts = [text_features(t) for t in texts]
    x, size = np.vstack([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    count = np.array([len(p[1]) for p in parts])
    starts = np.concatenate(([0], np.cumsum(count)))
    weigh = np.repeat(np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum()) / count, count)  # labels weigh the same

    document = np.repeat(y, count)
    own = x[:, :len(FEATURES)]
    alone = curve(own, fit_curve(own, document, weigh * len(y)))
    worst = alone <= np.repeat(np.minimum.reduceat(alone, starts[:-1]), count)
    line = np.where((document == 0) & ((alone < 0.5) | worst), 0, 1)

    inner = np.ones(len(x), bool)
    inner[starts[:-1]] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(2 * line[at - 1] + line[at], minlength=4).reshape(2, 2)
    params = np.zeros(width + 4)
    speed, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):  # Adam on the penalised log-likelihood per line
        weights, moves = params[:width], params[width:].reshape(2, 2)
        good, moved = marginals(_evidence(x, weights), starts, moves)
        slope = np.concatenate([x.T @ (good[:, 1] - line), (moved - seen).ravel()]) / len(x) + ridge * params
        speed = 0.9 * speed + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        params = params - 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    model = QualityModel(params[:width], params[width:].reshape(2, 2), np.zeros(2))
    model.curve = fit_curve(_shares(model, x, size, starts)[:, None], y)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> QualityModel:
    """Fit on a sample of ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``label``: 1 good, 0 bad)."""
    known = labels.where("doc_id is not null and label in (0, 1)")
    sample = labelled_sample(docs.where(F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_CHARACTERS), known,
                             most).select("text", "label").toPandas()
    return train(sample["text"], sample["label"].astype(float))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "quality") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 (replaced if it exists); higher is better.

    Null and empty texts are scored as one empty line.
    """
    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.score(texts[at:at + 500]) for at in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score, probability(F.col(text)))
