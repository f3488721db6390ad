"""Language identification with a byte-level convolutional network.

A text is cut into windows of WINDOW bytes (the last one zero-padded).  Each
byte is embedded, filters of several widths run over the window, each
filter's largest response is kept, and a softmax over the languages follows.
A text's probabilities are the mean over all of its windows, weighted by
their length.

The network is small, so it is trained in numpy on the Spark driver, on a
sample whose size has a fixed bound (languages x texts per language x window).
Everything else runs over all texts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 4, 6)  # bytes; filters move by STEP
STEP = 2
FILTERS = 8  # of each width
EMBEDDING = 6
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Parameters, and the languages in the order of the softmax."""

    languages: list[str]
    embedding: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray  # max width * EMBEDDING x filters; narrow filters end in zeros
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @staticmethod
    def fresh(languages: list[str], seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        n = FILTERS * len(WIDTHS)
        filters = rng.normal(0, 0.3, (max(WIDTHS) * EMBEDDING, n)) * _reach()
        return ByteNetwork(
            languages,
            rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            filters.astype(np.float32),
            np.zeros(n, np.float32),
            rng.normal(0, 0.1, (n, len(languages))).astype(np.float32),
            np.zeros(len(languages), np.float32),
        )

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """The embedded bytes under the widest filter at each of its places."""
        padded = np.zeros((len(windows), windows.shape[1] + max(WIDTHS) - STEP), np.uint8)
        padded[:, : windows.shape[1]] = windows
        embedded = self.embedding[padded].reshape(len(windows), -1)
        places = np.lib.stride_tricks.sliding_window_view(embedded, max(WIDTHS) * EMBEDDING, axis=1)
        return places[:, :: STEP * EMBEDDING].reshape(-1, max(WIDTHS) * EMBEDDING)

    def pooled(self, windows: np.ndarray, patches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each window, and its place."""
        responses = (patches @ self.filters).reshape(len(windows), -1, self.filters.shape[1])
        best = responses.argmax(axis=1)
        return np.take_along_axis(responses, best[:, None], 1)[:, 0] + self.filter_bias, best

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window of bytes."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), 512):  # the responses of a block stay in the processor's cache
            block = windows[i : i + 512]
            responses = (self.patches(block) @ self.filters).reshape(len(block), -1, self.filters.shape[1])
            hidden = np.maximum(responses.max(axis=1) + self.filter_bias, 0)
            out[i : i + 512] = _softmax(hidden @ self.output + self.output_bias)
        return out


def _reach() -> np.ndarray:
    """1 where a filter has a weight, 0 beyond its width."""
    places = np.arange(max(WIDTHS) * EMBEDDING)[:, None]
    return (places < np.repeat(WIDTHS, FILTERS)[None] * EMBEDDING).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], epochs: int = 12, seed: int = 7) -> ByteNetwork:
    """Fit the network to byte strings of at most WINDOW bytes and their languages (Adam)."""
    languages = sorted(set(labels))
    net = ByteNetwork.fresh(languages, seed)
    windows = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(windows, texts, strict=True):
        row[: len(text)] = np.frombuffer(text[:WINDOW], np.uint8)
    target = np.array([languages.index(x) for x in labels])
    share = 1 / np.bincount(target, minlength=len(languages))
    weight = (share / share.mean())[target].astype(np.float32)

    names = ("embedding", "filters", "filter_bias", "output", "output_bias")
    first = {k: np.zeros_like(getattr(net, k)) for k in names}
    second = {k: np.zeros_like(getattr(net, k)) for k in names}
    reach, rng, step = _reach(), np.random.default_rng(seed), 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), 64):
            rows = order[i : i + 64]
            x, n = windows[rows], len(rows)
            patches = net.patches(x)
            raw, best = net.pooled(x, patches)
            hidden = np.maximum(raw, 0)
            error = _softmax(hidden @ net.output + net.output_bias)
            error[np.arange(n), target[rows]] -= 1
            error *= weight[rows][:, None] / n
            back = (error @ net.output.T) * (raw > 0)
            # Only the patch with the largest response passes the gradient on.
            places = patches.reshape(n, -1, patches.shape[1])
            chosen = places[np.arange(n)[:, None], best]  # n x filters x patch
            to_patch = back[:, :, None] * net.filters.T[None]
            grads = {
                "filters": np.einsum("nf,nfp->pf", back, chosen) * reach,
                "filter_bias": back.sum(0),
                "output": hidden.T @ error,
                "output_bias": error.sum(0),
                "embedding": np.zeros_like(net.embedding),
            }
            at = best[:, :, None] * STEP + np.arange(max(WIDTHS))
            inside = np.minimum(at, WINDOW - 1)
            byte = np.where(at < WINDOW, x[np.arange(n)[:, None, None], inside], 0)
            np.add.at(grads["embedding"], byte.ravel(), to_patch.reshape(-1, EMBEDDING))
            step += 1
            for k in names:
                first[k] = 0.9 * first[k] + 0.1 * grads[k]
                second[k] = 0.999 * second[k] + 0.001 * grads[k] ** 2
                scale = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                setattr(net, k, (getattr(net, k) - scale * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32))
    return net


def fit(docs: DataFrame, learn: Column, per_language: int = 500) -> ByteNetwork | None:
    """Train on rows of ``docs`` (doc_id, text, lang) where ``learn`` holds.

    About ``per_language`` texts of each language are drawn by a hash of their
    doc_id, with one WINDOW-byte piece of each from a place that the hash also
    sets.  That bounds what reaches the driver.  None without a labelled text.
    """
    labelled = docs.where(learn & F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    wanted = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < wanted[F.col("lang")] * 1_000_000
    room = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("place")), room) + 1
    # Sorted, so that the same rows give the same network.
    sample = labelled.where(drawn).select("doc_id", "lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("piece"))
    rows = sample.orderBy("doc_id", "piece", "lang").collect()
    return train([r.piece.encode()[:WINDOW] for r in rows], [r.lang for r in rows])


def _classified(net: ByteNetwork, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Language number and probability for each text of a batch, from all its windows."""
    column = batch.column("text")
    texts = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // WINDOW), 1)
    row = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[row] + nth * WINDOW
    lengths = np.minimum(offsets[row + 1] - starts, WINDOW)
    total = np.zeros((len(sizes), len(net.languages)))
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    for i in range(0, len(row), 16384):
        at, n = starts[i : i + 16384], lengths[i : i + 16384]
        windows = padded[at[:, None] + np.arange(WINDOW)]
        windows[np.arange(WINDOW) >= n[:, None]] = 0
        np.add.at(total, row[i : i + 16384], net.probabilities(windows) * n[:, None])
    total /= np.maximum(sizes, 1)[:, None]
    best = total.argmax(axis=1)
    return best, np.clip(total[np.arange(len(best)), best], 0, 1)


def has_letter(text: str) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or have no letter get ``und`` and score 0, as do all
    texts where there is no network.  Columns already called lang_pred or score
    are replaced.  Only the text is looked at.
    """
    kept = docs.drop("lang_pred", "score")
    if net is None:
        return kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _classified(net, batch)
            columns = [batch.column(i) for i in range(batch.num_columns)]
            columns += [pa.array(np.array(net.languages, object)[best], pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    schema = kept.limit(0).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    for field in schema:
        field.nullable = True
    return kept.mapInArrow(classify, schema).withColumns(
        {
            "score": F.when(has_letter("text"), F.col("score")).otherwise(0.0),
            "lang_pred": F.when(has_letter("text"), F.col("lang_pred")).otherwise(UNDETERMINED),
        }
    )
