"""Document quality by attention-based multiple-instance learning.

Labels exist for documents, while what spoils one may be a single part. Each
document is therefore a bag of passages. Every passage is encoded from its
character and word patterns; a gated attention network, learned from document
labels alone, weighs the passages; and the weighted sum is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.textblocks import NOT_SPACE, TextBlock, map_texts, mix64, word_keys, words

PASSAGE_WORDS = 64
#: Labelled documents the classifier is fitted on at most, taken in the order of a hash of their ids.
TRAINING_DOCUMENTS = 6000
HIDDEN, GATES = 24, 12
EPOCHS, BATCH, LEARNING_RATE = 25, 64, 0.01
CLASSES = 8
FEATURES = CLASSES * CLASSES + 6


def _character_classes() -> np.ndarray:
    """Lower case, capital, digit, space, line feed, sentence mark, other sign, non-ASCII."""
    kinds = np.full(256, 6, np.uint8)
    kinds[0x61:0x7B], kinds[0x41:0x5B], kinds[0x30:0x3A], kinds[0x80:] = 0, 1, 2, 7
    kinds[[0x20, 0x09, 0x0D]], kinds[0x0A], kinds[list(b".,;:'\"()?-")] = 3, 4, 5
    return kinds


_KIND = _character_classes()


def encode(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """A feature row for each passage of `PASSAGE_WORDS` words, and the text it belongs to.

    Every text has at least one passage; that of an empty text is all zeros.
    """
    found = words(block, NOT_SPACE)
    per_doc = found.per_doc(block.n)
    within = np.arange(len(found.starts)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    opens = found.starts[(within > 0) & (within % PASSAGE_WORDS == 0)]
    # An empty text starts where the next one does, so starts are sorted together with their texts.
    doc = np.concatenate([np.arange(block.n), np.searchsorted(block.offsets, opens, "right") - 1])
    starts = np.concatenate([block.offsets[:-1], opens])
    order = np.lexsort((starts, doc))
    doc, starts = doc[order], starts[order]
    n, sizes = len(starts), np.diff(np.append(starts, len(block.data)))
    passage = np.repeat(np.arange(n), sizes)
    kinds = _KIND[block.data].astype(np.int64)
    pairs = np.bincount(passage[1:] * CLASSES**2 + kinds[:-1] * CLASSES + kinds[1:], minlength=n * CLASSES**2)
    out = np.zeros((n, FEATURES), np.float32)
    out[:, : CLASSES**2] = pairs.reshape(n, -1) / np.maximum(sizes, 1)[:, None]
    if len(found.starts):
        keys, of = word_keys(block.data, found), passage[found.starts]
        count = np.maximum(np.bincount(of, minlength=n), 1)
        once = np.unique(keys ^ mix64(of.astype(np.uint64)), return_index=True)[1]
        again = (keys[1:] == keys[:-1]) & (of[1:] == of[:-1])
        seen_in_doc = np.ones(len(keys), bool)
        seen_in_doc[np.unique(keys ^ mix64(found.doc.astype(np.uint64)), return_index=True)[1]] = False
        out[:, -6] = np.bincount(of, minlength=n) / PASSAGE_WORDS
        out[:, -5] = np.bincount(of[once], minlength=n) / count
        out[:, -4] = np.bincount(of[1:][again], minlength=n) / count
        out[:, -3] = np.bincount(of, found.ends - found.starts, n) / count / 10
        out[:, -2] = np.bincount(of[seen_in_doc], minlength=n) / count
        out[:, -1] = np.log1p(per_doc[doc]) / 8
    return out, doc


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the classifier."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the bags whose passages start at the rows `first`, with what training needs."""
        w = self.weights
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        x = np.clip((x - w["mean"]) / w["scale"], -8, 8)
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, s = np.tanh(h @ w["signal"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = (t * s) @ w["attend"]
        e = np.exp(e - np.maximum.reduceat(e, first)[bag])
        a = e / np.add.reduceat(e, first)[bag]
        z = np.add.reduceat(a[:, None] * h, first, axis=0)
        y = 1 / (1 + np.exp(-np.clip(z @ w["classify"] + w["bias"], -30, 30)))
        return {"bag": bag, "x": x, "h": h, "t": t, "s": s, "a": a, "z": z, "score": y}

    def gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy, for every weight that is learned."""
        w, f = self.weights, self.forward(x, first)
        d_out = (f["score"] - labels) / len(labels)
        d_z = np.outer(d_out, w["classify"])[f["bag"]]
        d_a = np.sum(f["h"] * d_z, axis=1)
        d_e = f["a"] * (d_a - np.add.reduceat(f["a"] * d_a, first)[f["bag"]])
        d_g = np.outer(d_e, w["attend"])
        d_t, d_s = d_g * f["s"] * (1 - f["t"] ** 2), d_g * f["t"] * f["s"] * (1 - f["s"])
        d_h = f["a"][:, None] * d_z + d_t @ w["signal"].T + d_s @ w["gate"].T
        d_x = d_h * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ d_x,
            "shift": d_x.sum(axis=0),
            "signal": f["h"].T @ d_t,
            "gate": f["h"].T @ d_s,
            "attend": (f["t"] * f["s"]).T @ d_e,
            "classify": f["z"].T @ d_out,
            "bias": d_out.sum(),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> AttentionModel:
    """Learn a model from bags of encoded passages and their 0/1 labels, with Adam."""
    rng = np.random.default_rng(seed)
    rows = np.concatenate(bags) if bags else np.zeros((1, FEATURES), np.float32)
    start = {
        "encode": rng.normal(0, FEATURES**-0.5, (FEATURES, HIDDEN)),
        "shift": np.zeros(HIDDEN),
        "signal": rng.normal(0, HIDDEN**-0.5, (HIDDEN, GATES)),
        "gate": rng.normal(0, HIDDEN**-0.5, (HIDDEN, GATES)),
        "attend": rng.normal(0, GATES**-0.5, GATES),
        "classify": np.zeros(HIDDEN),
        "bias": np.zeros(()),
    }
    model = AttentionModel(start | {"mean": rows.mean(axis=0), "scale": rows.std(axis=0) + 1e-3})
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in start.items()}
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(bags))
        for at in range(0, len(bags), BATCH):
            some = order[at : at + BATCH]
            sizes = np.array([len(bags[i]) for i in some])
            found = model.gradients(np.concatenate([bags[i] for i in some]), np.cumsum(sizes) - sizes, labels[some])
            step += 1
            for k, g in found.items():
                m, v = moments[k]
                m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
                moments[k] = m, v
                model.weights[k] = model.weights[k] - LEARNING_RATE * (m / (1 - 0.9**step)) / (
                    np.sqrt(v / (1 - 0.999**step)) + 1e-8
                )
    return model


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    most: int = TRAINING_DOCUMENTS,
) -> AttentionModel:
    """Fit on at most `most` of the labelled documents; rows without a label or a text are left out."""
    chosen = (
        labels.filter(F.col(label_col).isNotNull())
        .select(id_col, F.col(label_col).cast("double").alias("_label"))
        .orderBy(F.xxhash64(id_col), "_label")
        .limit(most)
    )
    # The chosen labels are bounded by `most`, so they may be broadcast.
    sample = docs.select(id_col, text_col).filter(F.col(text_col).isNotNull()).join(F.broadcast(chosen), id_col)

    def compute(block: TextBlock) -> list:
        rows, doc = encode(block)
        first = np.searchsorted(doc, np.arange(block.n + 1))
        return [[rows[a:b].astype(np.float16).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]]

    encoded = map_texts(sample, compute, "_rows binary", id_col, text_col, carry=["_label"])
    table = encoded.orderBy(id_col).toArrow()
    bags = [
        np.frombuffer(rows, np.float16).reshape(-1, FEATURES).astype(np.float32)
        for rows in table.column("_rows").to_pylist()
    ]
    return fit(bags, table.column("_label").to_numpy())


def score(
    docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each row's `score` from 0 to 1, higher for better texts, read from its whole text alone.

    Null and empty texts are scored as one blank passage.
    """

    def compute(block: TextBlock) -> list:
        rows, doc = encode(block)
        return [model.forward(rows, np.searchsorted(doc, np.arange(block.n)))["score"]]

    return map_texts(docs, compute, "score double", id_col, text_col)
