"""Toxicity scores from two class-conditional Kneser-Ney language models.

Both models predict the next byte of a text (A-Z lower-cased) from the bytes before it.
The highest order keeps counts per class; every lower order is shared by the classes, so an
expression that is rare in one class falls back on the same smoothed estimate in both and
says nothing, while one that a class uses often and the other never stands out.

A text is compared by length-normalised log-likelihoods: the mean difference per byte over
the whole text, and over its most toxic passage, so a few abusive words in a long text still
count.  A logistic curve turns the two into a probability.

Every gram is counted by itself.  The scores are a stored table in order of grams that grows with the
labelled text.  Texts are scored in parts of bounded size, long ones piece by piece.  A task keeps the
scores that it has looked up, within a fixed size, and searches the table only for new grams, so
neither the driver nor a task ever holds the whole table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.common import open_folder, stored
from dimflow.llm.labels import labelled_sample
from dimflow.llm.logistic import curve, fit_curve
from dimflow.session import new_folder

ORDER = 4            # bytes per gram, the predicted one included (7 at most)
PASSAGE = 12         # bytes of the passages compared
DISCOUNT = 0.75
SAMPLE = 20_000      # labelled documents that set the logistic curve, at most
_PART_BYTES = 2_000_000  # text whose grams are counted or looked up together
_KEPT_GRAMS = 2_000_000  # scores that a task keeps, at 16 bytes each
_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def gram_codes(text: str | None, order: int = ORDER) -> np.ndarray:
    """One integer per byte of the text: that byte with the ``order - 1`` before it.

    Runs of blanks count as one.  The text is framed by blanks, so its first words have the same context
    as any other.
    """
    return np.concatenate(list(_pieces(text, order)))


def _pieces(text: str | None, order: int) -> Iterator[np.ndarray]:
    """:func:`gram_codes` of a text, some words at a time."""
    raw, at, before = (text or "").encode("utf-8", "replace"), 0, b" " * order
    while True:
        blank = _BLANK.search(raw, at + _PART_BYTES)
        end = blank.start() if blank else len(raw)
        words = b" ".join(raw[at:end].lower().split())
        if words or not at:
            piece = before + words + b" "
            b = np.frombuffer(piece, np.uint8).astype(np.uint64)
            codes = b[order - 1:].copy()
            for back in range(1, order):
                codes |= b[order - 1 - back:len(b) - back] << np.uint64(8 * back)
            yield codes[1:]
            before = piece[-order:]
        if end == len(raw):
            return
        at = end


def parts(texts: Iterable[str | None], order: int = ORDER) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Gram codes of the texts in turn with the text's number; a long text is spread over several parts."""
    part, size = [], 0
    for number, text in enumerate(texts):
        for codes in _pieces(text, order):
            part.append((number, codes))
            size += len(codes)
            if size >= _PART_BYTES:
                yield part
                part, size = [], 0
    if part:
        yield part


@dataclass
class ToxicityModel:
    folder: str           # the table of gram scores
    weights: np.ndarray   # logistic curve over the features of a text
    order: int = ORDER

    def __post_init__(self) -> None:
        self.known = np.empty(0, np.uint64), np.empty(0)

    def look_up(self, codes: np.ndarray) -> np.ndarray:
        """Log-likelihood difference of each of some distinct grams.

        A gram that was never seen has that of an unseen byte after its context, or 0 if that is new too.
        """
        known, values = self.known
        at = np.searchsorted(known, codes)
        new = np.append(known, 0)[at] != codes
        new |= at == len(known)
        out = np.append(values, 0.0)[at]
        if new.any():
            out[new] = self._search(codes[new])
            if len(known) + new.sum() > _KEPT_GRAMS:
                known, values = known[:0], values[:0]
            known, values = np.concatenate((known, codes[new])), np.concatenate((values, out[new]))
            order = np.argsort(known)
            self.known = known[order], values[order]
        return out

    def _search(self, codes: np.ndarray) -> np.ndarray:
        """Look grams up in the stored table, reading only the row groups that can hold them or their contexts."""
        by_code = np.argsort(codes)
        wanted, out = codes[by_code].astype(np.int64), np.zeros(len(codes))
        exact = np.zeros(len(codes), bool)
        system, folder = open_folder(self.folder)
        for file in system.get_file_info(arrow_fs.FileSelector(folder)):
            if not file.path.endswith(".parquet"):
                continue
            with system.open_input_file(file.path) as source:
                table = pq.ParquetFile(source)
                ends = [table.metadata.row_group(g).column(0).statistics for g in range(table.num_row_groups)]
                groups = [g for g, e in enumerate(ends) if e is None or not e.has_min_max or np.diff(np.searchsorted(
                    wanted, (e.min >> 8 << 8, (e.max >> 8) + 1 << 8)))[0]]
                for rows in table.iter_batches(1 << 18, row_groups=groups) if groups else ():
                    held, gram, context = (rows.column(c).to_numpy() for c in ("code", "gram", "context"))
                    # Grams of one context are neighbours in the table.
                    a, b = np.searchsorted(wanted, (held[0] >> 8 << 8, (held[-1] >> 8) + 1 << 8))
                    some = wanted[a:b]
                    after = np.searchsorted(held, some)
                    for at in (np.maximum(after - 1, 0), np.minimum(after, len(held) - 1)):
                        same = (held[at] >> 8 == some >> 8) & ~exact[a:b]
                        out[a:b][same] = context[at[same]]
                    same = held[at] == some
                    out[a:b][same] = gram[at[same]]
                    exact[a:b] |= same
        found = np.empty(len(codes))
        found[by_code] = out
        return found

    def measure(self, texts: Iterable[str | None]) -> np.ndarray:
        """Mean log-likelihood difference per byte of each text and of its most toxic passage."""
        whole, size, most = [], [], []
        last = np.empty(0)  # the differences before this piece that a passage can still take in
        for part in parts(texts, self.order):
            at, codes = pd.factorize(np.concatenate([piece for _, piece in part]))
            diffs = np.split(self.look_up(codes)[at], np.cumsum([len(piece) for _, piece in part])[:-1])
            for (number, _), diff in zip(part, diffs):
                if number == len(whole):
                    whole.append(0.0), size.append(0), most.append(-np.inf)
                    last = diff[:0]
                whole[number] += diff.sum()
                size[number] += len(diff)
                total = np.concatenate(([0.0], np.cumsum(np.concatenate((last, diff)))))
                if len(total) > PASSAGE:
                    most[number] = max(most[number], (total[PASSAGE:] - total[:-PASSAGE]).max())
                last = np.concatenate((last, diff))[1 - PASSAGE:]
        whole, size, most = np.array(whole), np.array(size), np.array(most)
        short = np.where(size < PASSAGE, whole, most)
        return np.column_stack((whole / size, short / PASSAGE)) if len(size) else np.empty((0, 2))

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        return curve(self.measure(texts), self.weights)


def estimate(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Kneser-Ney estimates per gram, as log-likelihood differences toxic minus ordinary.

    ``counts`` are distinct grams (``code``) with their count in each class (``toxic``, ``ordinary``).
    Returns ``code``, ``gram`` and ``context``, the difference for an unseen byte after the gram's
    context.  Lower orders count the distinct grams that end alike, over both classes together.
    """
    def ending(k: int):
        return F.col("code").bitwiseAND(F.lit((1 << 8 * k) - 1))

    context = Window.partitionBy(F.shiftright("code", 8))  # at most 256 grams each
    levels, seen = [], counts
    for k in range(order - 1, 0, -1):
        seen = stored(seen.groupBy(ending(k).alias("code")).agg(F.count("*").alias("n")), "gram_endings")
        levels.append((k, seen))
    # Shared lower orders: probability of the last byte given ever shorter contexts.
    shared = None
    for k, kinds in [*reversed(levels), (order, counts)]:
        rows = (kinds.withColumn("base", F.lit(1 / 256)) if shared is None else
                kinds.withColumn("ending", ending(k - 1)).join(shared, "ending").drop("ending"))
        if k < order:
            p = ((F.col("n") - DISCOUNT + DISCOUNT * F.count("*").over(context) * F.col("base"))
                 / F.sum("n").over(context))
            shared = rows.select(F.col("code").alias("ending"), p.alias("base"))

    def of_class(n: str):
        total, types = F.sum(n).over(context), F.sum((F.col(n) > 0).cast("int")).over(context)
        left = F.when(total > 0, DISCOUNT * types / total).otherwise(1.0)
        return F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) / F.greatest(total, F.lit(1)) + left * F.col("base"), left

    (p, p_left), (q, q_left) = of_class("toxic"), of_class("ordinary")
    return rows.select("code", F.log(p / q).alias("gram"), F.log(p_left / q_left).alias("context"))


def gram_counts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """Counts of every gram in ``texts`` (``text``, ``label`` 0 or 1) per class: ``code, toxic, ordinary``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, aside), group in batch.groupby(["label", "aside"]):
                for part in parts(group["text"], order):
                    at, codes = pd.factorize(np.concatenate([piece for _, piece in part]))
                    n = np.bincount(at)
                    yield pd.DataFrame({"code": codes.astype(np.int64), "toxic": n * int(label),
                                        "ordinary": n * (1 - int(label)), "aside": aside})

    aside = F.col("aside") if "aside" in texts.columns else F.lit(False)
    counts = texts.select("text", "label", aside.alias("aside")).mapInPandas(
        run, "code long, toxic long, ordinary long, aside boolean")
    return counts.groupBy("code").agg(
        *[F.sum(c).alias(c) for c in ("toxic", "ordinary")],
        *[F.sum(F.when(~F.col("aside"), F.col(c)).otherwise(0)).alias(f"other_{c}") for c in ("toxic", "ordinary")])


def store_scores(counts: DataFrame, order: int = ORDER) -> str:
    """Write the estimates in order of grams; returns their folder."""
    folder = new_folder(counts.sparkSession, "gram_scores")
    scores = estimate(counts, order).repartitionByRange("code").sortWithinPartitions("code")
    scores.write.option("parquet.block.size", 1 << 20).parquet(folder)  # small row groups, so that few are read
    return folder


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) by ``labels`` (``doc_id``, ``label`` 0 or 1, null: unknown).

    A sample of at most ``most`` labelled documents sets the logistic curve, by language models that
    count all the others.  The final language models count every labelled document.  Without labels
    every text scores 0.5.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
    share = max(4, -(-known.count() // most))  # one in so many labelled rows goes to the sample
    known = known.withColumn("aside", F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    # The hint keeps one plan at every size: labels grow with the corpus, so they are not broadcast while they are few.
    labelled = docs.select("doc_id", "text").join(known.hint("shuffle_hash"), "doc_id")
    counts = stored(gram_counts(labelled), "gram_counts")
    others = counts.select("code", F.col("other_toxic").alias("toxic"), F.col("other_ordinary").alias("ordinary"))
    model = ToxicityModel(store_scores(others.where("toxic + ordinary > 0")), np.zeros(3))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = shared.value.measure(batch["text"])
            yield pd.DataFrame({"whole": x[:, 0], "passage": x[:, 1], "label": batch["label"].astype(int)})

    sample = labelled_sample(docs, known.where("aside"), most).mapInPandas(
        run, "whole double, passage double, label int").toPandas()
    model = ToxicityModel(store_scores(counts), np.zeros(3))
    if sample["label"].nunique() > 1:
        model.weights = fit_curve(sample[["whole", "passage"]].to_numpy(), sample["label"].to_numpy(float))
    elif not counts.isEmpty():  # too few examples to set a curve: the sign of the difference decides
        model.weights = np.array([0.0, 10.0, -10.0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 (replaced if it exists); higher is likelier toxic.

    Null and empty texts are scored as a single blank.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts))

    return docs.withColumn(score, probability(F.col(text)))
