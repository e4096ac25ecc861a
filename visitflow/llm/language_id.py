"""Language of a text, by a small convolutional network over its bytes.

A text is read in windows of a fixed length. In each, filters of several widths look for byte
sequences, the best match of every filter is kept, and a softmax turns these into chances of each
language. The windows' chances, weighted by the letters they hold, add up to the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.llm import text

#: Bytes of a window.
WINDOW = 128
#: Labelled texts of each language to learn from, and windows of each, at most.
TEXTS_PER_LANGUAGE, WINDOWS_PER_TEXT = 1_000, 4
#: Widths of the filters in bytes, filters of each, and numbers that stand for one byte.
WIDTHS, FILTERS, CODE = (2, 3, 4, 5), 16, 8
#: Language of a text without letters.
UNDETERMINED = "und"

_WIDEST = max(WIDTHS)
_AT_ONCE = 512
_LETTERS = np.zeros(256, np.float32)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1


@dataclass
class Network:
    codes: np.ndarray  # 256 x CODE
    filters: np.ndarray  # _WIDEST * CODE x all filters; narrow filters end in zeros
    lift: np.ndarray  # one number per filter, added to its matches
    out: np.ndarray  # filters x languages
    bias: np.ndarray
    languages: list[str]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """The codes of every run of _WIDEST bytes, side by side; a window continues with zeros."""
        padded = np.pad(windows, ((0, 0), (0, _WIDEST - 1)))
        coded = self.codes[padded]
        rows, size = windows.shape
        a, b, c = coded.strides
        return np.lib.stride_tricks.as_strided(coded, (rows, size, _WIDEST * CODE), (a, b, c)).reshape(rows * size, -1)

    def matches(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's best match in each window, and where it is."""
        found = (self._patches(windows) @ self.filters).reshape(*windows.shape, -1)
        at = found.argmax(axis=1)
        return np.maximum(np.take_along_axis(found, at[:, None], axis=1)[:, 0] + self.lift, 0), at

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """The chance of each language for each window."""
        parts = []
        for i in range(0, len(windows), _AT_ONCE):
            part = windows[i : i + _AT_ONCE]
            best = (self._patches(part) @ self.filters).reshape(*part.shape, -1).max(axis=1)
            parts.append(softmax(np.maximum(best + self.lift, 0) @ self.out + self.bias))
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12, rate: float = 0.004, batch: int = 128, seed: int = 0) -> Network:
    """Fit a network to windows (rows of bytes) and the numbers of their languages, by Adam."""
    random = np.random.default_rng(seed)
    every = FILTERS * len(WIDTHS)
    used = np.repeat(np.arange(_WIDEST)[:, None] < np.repeat(WIDTHS, FILTERS), CODE, axis=0).astype(np.float32)
    net = Network(
        random.normal(0, 0.5, (256, CODE)).astype(np.float32),
        random.normal(0, 0.2, (_WIDEST * CODE, every)).astype(np.float32) * used,
        np.zeros(every, np.float32),
        random.normal(0, 0.1, (every, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
        languages,
    )
    weights = [net.codes, net.filters, net.lift, net.out, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for i in range(0, len(order), batch):
            part, truth = windows[order[i : i + batch]], labels[order[i : i + batch]]
            rows = np.arange(len(part))
            best, at = net.matches(part)
            miss = softmax(best @ net.out + net.bias)
            miss[rows, truth] -= 1
            miss /= len(part)
            back = miss @ net.out.T * (best > 0)
            # only the bytes of the best match count
            seen = np.pad(part, ((0, 0), (0, _WIDEST - 1)))[rows[:, None, None], at[:, :, None] + np.arange(_WIDEST)]
            coded = net.codes[seen].reshape(len(part), every, -1)
            to_filters = np.einsum("rf,rfc->cf", back, coded, optimize=True) * used
            to_seen = (back[:, :, None] * net.filters.T).reshape(-1, CODE)
            to_codes = np.stack([np.bincount(seen.ravel(), to_seen[:, c], 256) for c in range(CODE)], axis=1)
            step += 1
            for w, g, m, v in zip(weights, (to_codes, to_filters, back.sum(axis=0), best.T @ miss, miss.sum(axis=0)), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def cut(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts, in lower case and filled up with zeros, and each text's first one with the end."""
    data, offsets = text.utf8(column)
    number = -(-np.diff(offsets) // WINDOW)
    first = np.concatenate([[0], np.cumsum(number)])
    out = np.zeros(int(first[-1]) * WINDOW, np.uint8)
    shift = np.repeat(first[:-1] * WINDOW - offsets[:-1], np.diff(offsets))
    out[np.arange(len(data)) + shift] = text.LOWER[data]
    return out.reshape(-1, WINDOW), first


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id") -> Network:
    """Learn the languages in `docs` from a sample of windows.

    At most TEXTS_PER_LANGUAGE texts of each language take part, chosen by a hash of their id, with up to
    WINDOWS_PER_TEXT windows spread over each. Rows without a language or without text teach nothing.
    """
    body = F.col(text_column).cast("binary")
    gap = F.floor(F.octet_length(body) / WINDOWS_PER_TEXT).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS_PER_TEXT - 1)), lambda k: F.substring(body, k * gap + 1, F.lit(WINDOW)))
    known = docs.filter(F.col(language_column).isNotNull() & (F.octet_length(text_column) > 0)).select(
        F.col(language_column).cast("string").alias("language"), F.xxhash64(id_column).alias("draw"), pieces.alias("windows")
    )
    order = Window.partitionBy("language").orderBy("draw", "windows")
    sample = known.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= TEXTS_PER_LANGUAGE)
    found = sample.select("language", "place", F.explode("windows").alias("window")).distinct().orderBy("language", "place", "window").toArrow()
    names = found["language"].to_pylist()
    languages = sorted(set(names)) or [UNDETERMINED]
    number = {name: i for i, name in enumerate(languages)}
    windows, _ = cut(found["window"].combine_chunks())
    return train_network(windows, np.array([number[n] for n in names], np.int64), languages)


def has_letter(column: str) -> Column:
    """Whether a text has a letter of any alphabet; null texts have none."""
    return F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: Network, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row: the likeliest language of the whole text, and its chance.

    Texts that are null or have no letter get `und` and 0. Repeated rows are judged each by itself.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, size=1 << 20):
                total = np.zeros((part.num_rows, len(model.languages)))
                weight = np.zeros(part.num_rows)
                windows, first = cut(part.column("text"))
                owner = np.repeat(np.arange(part.num_rows), np.diff(first))
                for i in range(0, len(windows), 8192):
                    some, mine = windows[i : i + 8192], owner[i : i + 8192]
                    letters = _LETTERS[some].sum(axis=1)
                    np.add.at(total, mine, model.chances(some) * letters[:, None])
                    np.add.at(weight, mine, letters)
                chance = total / np.maximum(weight, 1)[:, None]
                best = chance.argmax(axis=1)
                known = part.column("has_letter").to_numpy(zero_copy_only=False) & (weight > 0)
                names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
                score = np.where(known, np.minimum(chance[np.arange(len(best)), best], 1), 0)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(score)], names=[id_column, "lang_pred", "score"])

    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), has_letter(text_column).alias("has_letter"))
    return chosen.mapInArrow(judge, f"{id_column} long, lang_pred string, score double")


def training_part(id_column: str) -> Column:
    """True for the three quarters of the ids that languages may be learnt from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 != 2, F.lit(True))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.filter(training_part("doc_id")).select("doc_id", "text", "lang"))
    return with_language(docs, model).select("doc_id", (~training_part("doc_id")).alias("held_out"), "lang_pred", "score")
