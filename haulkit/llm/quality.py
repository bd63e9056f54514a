"""Quality scores by attention over the passages of a document.

Labels exist for whole documents, though often a few passages decide. Each text
is therefore a bag of passages: every passage is encoded by how it is written
(letter case, digits, punctuation, word lengths, repetition), a gated attention
learns from the document labels which passages count, and the weighted sum of
the encodings is scored. Texts are read to their end. Neither language, source nor
id reaches the model.

Training takes a bounded sample of labelled documents, as its parameters say, and
runs in numpy; the scores are computed on the executors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.llm.words import SPACED_FOLDED, blocks_of_texts

PASSAGE_WORDS = 64
#: Bytes counted one by one: ASCII punctuation. All others fall into the classes after these.
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
UPPER, LOWER, DIGIT, SPACE, BREAK, CONTROL, OTHER = range(len(PUNCTUATION), len(PUNCTUATION) + 7)
CLASSES = OTHER + 1


def _class_of(b: int) -> int:
    if b in PUNCTUATION:
        return PUNCTUATION.index(b)
    if b >= 128:
        return OTHER
    c = chr(b)
    return UPPER if c.isupper() else LOWER if c.islower() else DIGIT if c.isdigit() else BREAK if c == "\n" else SPACE if c.isspace() else CONTROL


_CLASSES = bytes(_class_of(b) for b in range(256))
N_FEATURES = CLASSES + 6


def encode(column: pa.Array):
    """Passages of each text: a matrix with a row for each passage, and the first
    row of each text. A text without words is one empty passage."""
    rows, begins, done = [], [], 0
    for _, _, data, offsets in blocks_of_texts(column):
        starts, ends = SPACED_FOLDED.edges(data, offsets)
        words = SPACED_FOLDED.hashes(data, starts, ends)
        at = np.searchsorted(starts, offsets)
        counts = np.maximum(1, -(-np.diff(at) // PASSAGE_WORDS))
        first = np.cumsum(counts) - counts
        n = int(counts.sum())
        text = np.repeat(np.arange(len(counts)), counts)
        head = at[text] + PASSAGE_WORDS * (np.arange(n) - first[text])  # first word of each passage
        tail = np.minimum(head + PASSAGE_WORDS, at[text + 1])
        size = (tail - head).astype(np.float64)
        # A passage reaches up to the first word of the next one, or to the end of its text.
        begin = np.where(np.arange(n) == first[text], offsets[text], np.append(starts, len(data))[np.minimum(head, len(starts))])
        passage = np.repeat(np.arange(n), np.diff(np.append(begin, len(data))))
        kinds = np.frombuffer(data.tobytes().translate(_CLASSES), np.uint8)
        x = np.bincount(passage * CLASSES + kinds, minlength=n * CLASSES).reshape(n, CLASSES).astype(np.float64)
        length = np.maximum(1, x.sum(1))
        x = np.sqrt(x / length[:, None])
        owner = np.repeat(np.arange(n), tail - head)
        per = np.maximum(1, size)
        again = np.append(False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))
        order = np.lexsort((words, owner))
        known = np.append(False, (words[order][1:] == words[order][:-1]) & (owner[order][1:] == owner[order][:-1]))
        letters = np.bincount(owner, ends - starts, n) / per
        own = np.stack([
            np.log1p(size), np.log1p(letters), np.bincount(owner, again, n) / per,
            np.bincount(owner[order], known, n) / per, np.bincount(owner, (ends - starts) > 20, n) / per, size == 0], 1)
        rows.append(np.hstack([x, own]).astype(np.float32))
        begins.append(first + done)
        done += n
    if not rows:
        return np.empty((0, N_FEATURES), np.float32), np.empty(0, np.int64)
    return np.concatenate(rows), np.concatenate(begins)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Encoder, gated attention and scorer; trained by Adam on the log loss."""

    def __init__(self, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)
        self.p = {"W": draw(N_FEATURES, hidden), "b": np.zeros(hidden), "V": draw(hidden, hidden), "U": draw(hidden, hidden),
                  "w": draw(hidden), "c": draw(hidden), "d": np.zeros(1)}

    def _forward(self, x, begins):
        p = self.p
        h = np.tanh((x - self.mean) / self.scale @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        sizes = np.diff(np.append(begins, len(x)))
        score = (t * g) @ p["w"]
        score = np.exp(score - np.repeat(np.maximum.reduceat(score, begins), sizes))
        a = score / np.repeat(np.add.reduceat(score, begins), sizes)
        z = np.add.reduceat(a[:, None] * h, begins)
        return h, t, g, a, z, sizes, _sigmoid(z @ p["c"] + p["d"])

    def score(self, x: np.ndarray, begins: np.ndarray) -> np.ndarray:
        return self._forward(x, begins)[-1] if len(begins) else np.empty(0)

    def fit(self, x, begins, labels, steps: int = 250, rate: float = 0.02, decay: float = 1e-4) -> "AttentionModel":
        self.mean, self.scale = x.mean(0), x.std(0) + 0.02
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        v = (x - self.mean) / self.scale
        for step in range(1, steps + 1):
            p = self.p
            h, t, g, a, z, sizes, y = self._forward(x, begins)
            dy = (y - labels) / len(labels)
            dz = np.repeat(dy[:, None] * p["c"], sizes, 0)
            da = (dz * h).sum(1)
            ds = a * (da - np.repeat(np.add.reduceat(a * da, begins), sizes))
            dt, dg = ds[:, None] * p["w"] * g * (1 - t * t), ds[:, None] * p["w"] * t * g * (1 - g)
            dh = (a[:, None] * dz + dt @ p["V"].T + dg @ p["U"].T) * (1 - h * h)
            grads = {"W": v.T @ dh, "b": dh.sum(0), "V": h.T @ dt, "U": h.T @ dg, "w": (t * g).T @ ds, "c": z.T @ dy, "d": dy.sum(keepdims=True)}
            for k, grad in grads.items():
                grad = grad + decay * p[k]
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.99 * second[k] + 0.01 * grad * grad
                p[k] = p[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


def _encoded(batches):
    for batch in batches:
        x, begins = encode(batch.column("text"))
        cuts = np.append(begins, len(x))
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
            names=["label", "passages"])


def train(docs: DataFrame, labels: DataFrame, most: int = 4000) -> AttentionModel:
    """A model of ``labels`` (``doc_id``, ``quality`` 0 or 1) from at most ``most``
    labelled documents, drawn by a hash of their id.

    Ids with contradicting labels take the more frequent one, ties good. Without any labelled
    document the untrained model returns, which rates all texts alike.
    """
    known = (labels.filter("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg((F.avg("quality") >= 0.5).cast("double").alias("label")))
    present = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    # ``most`` bounds the broadcast side.
    drawn = present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
              .dropDuplicates(["doc_id"]).select("label", "text").mapInArrow(_encoded, "label double, passages binary").toArrow())
    model = AttentionModel()
    if not sample.num_rows:
        model.p["c"][:] = 0
        return model
    bags = [np.frombuffer(x.as_buffer(), np.float32).reshape(-1, N_FEATURES) for x in sample["passages"]]
    begins = np.cumsum([0, *map(len, bags)])[:-1]
    return model.fit(np.concatenate(bags).astype(np.float64), begins, sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1 (higher is better; replaces a
    column of that name). Null and empty texts are scored as one empty passage."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(*encode(texts)), pa.float64())

    # Only the texts go to Python, and only the scores come back.
    kept = [c for c in docs.columns if c.lower() != "quality_score"]
    return docs.select(*kept, F.arrow_udf(score, "double")(F.col("text").cast("string")).alias("quality_score"))
