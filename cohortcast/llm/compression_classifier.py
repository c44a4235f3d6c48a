"""Score text quality by how well known good and bad texts help compress it.

Two Zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad. A text that shrinks more with the good dictionary
resembles the good texts. The difference of both sizes, relative to the text
and to the compressed sizes, is calibrated to a probability by a logistic
curve fitted on labelled texts that neither dictionary has seen.

The fit reads a bounded sample of labelled texts; scoring reads every text in
full and moves no rows between tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.texts import map_texts

#: Texts of each class that the dictionaries are built from. Longer ones than the
#: builder can use are cut into pieces, of which as many are drawn.
DICTIONARY_TEXTS, PIECE_CHARS = 500, 1 << 16
#: Texts of each class that calibrate the score.
CALIBRATION_TEXTS = 4000
DICTIONARY_BYTES = 1 << 16
LEVEL = 3


@dataclass(frozen=True)
class Classifier:
    """Dictionaries of bad and good text, and the logistic curve over
    :func:`size_features`. Without dictionaries every text scores ``prior``."""

    prior: float
    dictionaries: tuple[bytes, bytes] | None = None
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None

    def score(self, sizes: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(sizes), self.prior)
        return _logistic(((size_features(sizes) - self.centre) / self.scale) @ self.weights)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_curve(x: np.ndarray, truth: np.ndarray, weight: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression weights of the columns of ``x``.

    Newton's steps are halved until they lower the loss: where classes are
    nearly separable, full steps can run away from the optimum.
    """

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((weight * (np.logaddexp(0, z) - truth * z)).sum() + ridge / 2 * w @ w)

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = _logistic(x @ w)
        slope = x.T @ (weight * (truth - p)) - ridge * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        now = loss(w)
        while loss(w + step) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        if np.abs(step).max() <= 1e-9:
            break
        w = w + step
    return w


def size_features(sizes: np.ndarray) -> np.ndarray:
    """From plain size and sizes with the bad and good dictionary: the
    normalised difference, and what its meaning depends on (how far the text
    shrinks at all, and its length)."""
    plain, bad, good = (sizes.astype(float) + 8).T
    gain, rest = (bad - good) / plain, good / plain
    return np.stack([np.ones(len(plain)), gain, (bad - good) / (bad + good), rest, rest**2, np.log(plain), gain * np.log(plain)], 1)


def build_dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to
    train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES]


def _with_sizes(docs: DataFrame, dictionaries: tuple[bytes, bytes], text: str, carry: list[str] | None, fields: str, finish) -> DataFrame:
    compressors: list[zstandard.ZstdCompressor] = []

    def measure(part: pa.RecordBatch) -> dict[str, pa.Array]:
        if not compressors:
            known = [zstandard.ZstdCompressionDict(d) for d in dictionaries]
            compressors.extend(zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_dict_id=False) for d in known)
        bad, good = compressors
        texts = part.column(text).fill_null("").cast(pa.binary()).to_pylist()
        sizes = [(len(t), len(bad.compress(t)), len(good.compress(t))) for t in texts]
        return finish(np.array(sizes, dtype=np.int64).reshape(-1, 3))

    return map_texts(docs, measure, fields, text, carry)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> Classifier:
    """Learn from the documents that ``labels`` marks 1 (good) or 0 (bad).

    Other labels, null ids and ids without a document are ignored. Where one
    class has fewer than two texts, the classifier scores every text with the
    share of good labels (one half without any).
    """
    spark = docs.sparkSession
    marked = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc"), F.col(label).cast("int").alias("good")
    )
    totals = {r.good: r.n for r in marked.groupBy("good").agg(F.count("*").alias("n")).collect()}
    prior = totals.get(1, 0) / sum(totals.values()) if totals else 0.5
    if min(totals.get(0, 0), totals.get(1, 0)) < 2:
        return Classifier(prior)
    chosen = []
    for good in (0, 1):
        first = min(DICTIONARY_TEXTS, totals[good] // 2)
        order = F.xxhash64(F.lit("sample"), "doc")
        rows = marked.where(F.col("good") == good).select("doc", "good", order.alias("at")).orderBy("at", "doc")
        chosen += [(r.doc, good, i < first) for i, r in enumerate(rows.limit(first + CALIBRATION_TEXTS).collect())]
    sample = spark.createDataFrame(chosen, f"doc {dict(marked.dtypes)['doc']}, good int, builds boolean")
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).join(F.broadcast(sample), "doc")
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PIECE_CHARS))
    pieces = texts.where("builds").select("good", "doc", "text", F.explode(starts).alias("start"))
    drawn = Window.partitionBy("good").orderBy(F.xxhash64(F.lit("piece"), "doc", "start"), "doc", "start", "text")
    pieces = pieces.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= DICTIONARY_TEXTS)
    building = pieces.select("good", F.substring("text", F.col("start"), F.lit(PIECE_CHARS)).alias("text"), "doc").collect()
    known = {g: [r.text.encode() for r in sorted(building, key=lambda r: (str(r.doc), r.text or "")) if r.good == g and r.text] for g in (0, 1)}
    if not known[0] or not known[1]:
        return Classifier(prior)
    dictionaries = (build_dictionary(known[0]), build_dictionary(known[1]))
    columns = lambda sizes: {"sizes": pa.array(sizes.tolist(), pa.list_(pa.int64()))}
    measured = _with_sizes(texts.where("NOT builds"), dictionaries, "text", ["good", "doc"], "sizes ARRAY<BIGINT>", columns).collect()
    measured.sort(key=lambda r: (str(r.doc), r.sizes))
    truth = np.array([r.good for r in measured], dtype=float)
    if not 0 < truth.sum() < len(truth):
        return Classifier(prior)
    # Classes count as often as they occur among all labels.
    counts = np.array([(1 - truth).sum(), truth.sum()])
    weight = (np.array([1 - prior, prior]) / counts)[truth.astype(int)] * len(truth)
    features = size_features(np.array([r.sizes for r in measured]))
    centre, scale = features.mean(0), features.std(0) + 1e-9
    centre[0], scale[0] = 0, 1
    x = (features - centre) / scale
    return Classifier(prior, dictionaries, centre, scale, fit_curve(x, truth, weight))


def with_quality(docs: DataFrame, classifier: Classifier, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add ``score``: the probability that a text is good, from 0 to 1.

    Null counts as empty; an empty text gets the score that its sizes give.
    ``carry`` names the columns to keep (all by default); an input column
    called ``score`` is replaced.
    """
    empty = (b" " * 8, b" " * 8)
    finish = lambda sizes: {"score": pa.array(classifier.score(sizes), pa.float64())}
    return _with_sizes(docs, classifier.dictionaries or empty, text, carry, "score DOUBLE", finish)


def quality_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document; a fifth of the ids, by checksum, is held out from
    learning so that accuracy can be measured on it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = with_quality(docs, fit(docs, labels.where(~held_out)), carry=["doc_id"])
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that score ``threshold`` or more."""
    packed = docs.select(F.struct("*").alias("document"), "text")
    kept = with_quality(packed, fit(docs, labels), carry=["document"]).where(F.col("score") >= threshold)
    return kept.select(*(F.col("document").getField(c).alias(c) for c in docs.columns))
