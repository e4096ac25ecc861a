"""Language-model scores by deleted interpolation of word pairs, words and a uniform estimate.

Counting and scoring deal documents to chunks of some megabytes. A chunk asks for the counts of its
distinct words and pairs, in sorted order and split by ranges of their hashes. Each range adds up the
counts of all chunks, and answers every chunk in the order of its question. No table of all n-grams
is ever in one place, and a frequent word costs one entry per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import text
from visitflow.llm.staging import staged

#: Text per chunk and per range of hashes, about.
CHUNK_BYTES = 8 << 20
#: Documents whose crc32 has this remainder by 7 teach nothing; the next ones teach the weights.
TEST, FOLD, PARTS = 2, 3, 7

_END = np.uint64(0x5DEECE66D)
_QUESTION = "bucket long, chunk long, part int, keys binary, counts binary"
_ANSWER = "chunk long, bucket long, tokens long, fold_tokens long, types long, counts binary, deleted binary"
_SCORE = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
#: Steps per factor of two when estimates are grouped to learn the weights.
_STEPS = 4


def _planes(values: np.ndarray) -> bytes:
    """64-bit values with bytes of equal weight side by side, so that they compress."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(planes: bytes | pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _packed(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _unpacked(packed: bytes) -> np.ndarray:
    return np.cumsum(_values(packed).view(np.uint64), dtype=np.uint64)


def _tokens(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's words with an end after each document: (document, word keys, pair keys).

    The end of the document before also opens the next one. Pairs have odd keys, words even ones.
    """
    hashes, first = text.tokens(*text.utf8(chunk["text"]))
    words = np.insert(hashes, first[1:], _END)
    owner = np.repeat(np.arange(chunk.num_rows), np.diff(first) + 1)
    pairs = text.combine(np.insert(words, 0, _END), 2)
    return owner, words & ~np.uint64(1), pairs | np.uint64(1)


def _ask(chunk: pa.Table, bits: int) -> pa.Table:
    _, words, pairs = _tokens(chunk)
    keys, counts = np.unique(np.concatenate([words, pairs]), return_counts=True)
    edges = np.searchsorted(keys >> np.uint64(64 - bits) if bits else keys * np.uint64(0), np.arange((1 << bits) + 1, dtype=np.uint64))
    rows = [(b, _packed(keys[i:j]), _planes(counts[i:j].astype(np.int64))) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if j > i]
    bucket, packed, times = zip(*rows, strict=True)
    same = [chunk[c][:1].combine_chunks().take(pa.array([0] * len(rows))) for c in ("chunk", "part")]
    return pa.table([pa.array(bucket, pa.int64()), *same, pa.array(packed), pa.array(times)], names=["bucket", "chunk", "part", "keys", "counts"])


def _answer(questions: pa.Table) -> pa.Table:
    parts = questions["part"].to_numpy()
    keys = [_unpacked(k) for k in questions["keys"].to_pylist()]
    counts = [_values(c) for c in questions["counts"].to_pylist()]
    known = np.unique(np.concatenate(keys))
    total, fold = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
    places = [np.searchsorted(known, k) for k in keys]
    for part, place, count in zip(parts, places, counts, strict=True):
        if part != TEST:
            total[place] += count
        if part == FOLD:
            fold[place] += count
    words = (known & np.uint64(1)) == 0
    facts = np.zeros((len(parts), 3), np.int64)
    facts[0] = total[words].sum(), fold[words].sum(), np.count_nonzero(total[words])
    return pa.table({
        "chunk": questions["chunk"], "bucket": questions["bucket"], "tokens": facts[:, 0].copy(), "fold_tokens": facts[:, 1].copy(), "types": facts[:, 2].copy(),
        "counts": pa.array([_planes(total[p]) for p in places], pa.binary()),
        "deleted": pa.array([_planes((total - fold)[p]) if part == FOLD else None for part, p in zip(parts, places, strict=True)], pa.binary()),
    })


def _estimates(chunk: pa.Table, answers: pa.Table, column: str, tokens: int) -> tuple[np.ndarray, ...]:
    """Per token: document, count, share among all words, share after the word before, frequency group of that word."""
    owner, words, pairs = _tokens(chunk)
    # Sorted in place and then searched: the places that np.unique returns take several times the memory.
    keys = np.concatenate([words, pairs])
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    found = np.empty(len(keys), np.int64)
    at = 0
    for row in np.argsort(answers["bucket"].to_numpy()):
        values = _values(answers[column][int(row)].as_buffer())
        found[at : at + len(values)] = values
        at += len(values)
    count = found[np.searchsorted(keys, words)].astype(float)
    del words
    pair = found[np.searchsorted(keys, pairs)].astype(float)
    del pairs, keys, found
    ends = count[-1:]  # the last token is an end
    context = np.concatenate([ends, count[:-1]])
    group = np.where(context > 0, np.log2(np.maximum(context, 1)).astype(int) + 1, 0)
    return owner, count, count / max(tokens, 1), pair / np.maximum(context, 1), group


def _grouped(chunk: pa.Table, answers: pa.Table, tokens: int) -> pa.Table:
    """How many held-out tokens have about the same estimates."""
    shape = ["context", "word", "pair", "times"]
    if not chunk.num_rows:
        return pa.table([pa.array([], pa.int64())] * 4, names=shape)
    _, _, word, pair, group = _estimates(chunk, answers, "deleted", tokens)
    logs = [np.where(x > 0, np.rint(-np.log2(np.maximum(x, 1e-300)) * _STEPS), -1).astype(np.int64) for x in (word, pair)]
    kinds, times = np.unique((group * 4096 + logs[0] + 1) * 4096 + logs[1] + 1, return_counts=True)
    return pa.table([pa.array(c) for c in (kinds // 4096**2, kinds // 4096 % 4096 - 1, kinds % 4096 - 1, times)], names=shape)


def learn_weights(kinds: np.ndarray, types: int, rounds: int = 50) -> np.ndarray:
    """Expectation-maximisation of the mixture weights (uniform, word, pair) for each frequency group.

    `kinds` has rows (group, word, pair, times) with estimates as steps of their logarithm, -1 for none.
    A group gets 1 token's worth of even weights beforehand, which also covers groups never seen.
    """
    weights = np.full((66, 3), 1 / 3)
    if not len(kinds):
        return weights
    group, times = kinds[:, 0], kinds[:, 3].astype(float)
    shares = np.stack([np.full(len(kinds), 1 / (types + 1)), *(np.where(kinds[:, c] < 0, 0, 2.0 ** (-kinds[:, c] / _STEPS)) for c in (1, 2))], axis=1)
    for _ in range(rounds):
        mixed = shares * weights[group]
        mixed *= (times / mixed.sum(axis=1))[:, None]
        expected = np.stack([np.bincount(group, mixed[:, c], len(weights)) for c in range(3)], axis=1) + 1 / 3
        weights = expected / expected.sum(axis=1, keepdims=True)
    return weights


def _scored(chunk: pa.Table, answers: pa.Table, tokens: int, types: int, weights: np.ndarray) -> pa.Table:
    names = [c.split()[0] for c in _SCORE.split(", ")]
    if not chunk.num_rows:
        return pa.table([pa.array([], k) for k in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())], names=names)
    owner, count, word, pair, group = _estimates(chunk, answers, "counts", tokens)
    word *= weights[group, 1]
    pair *= weights[group, 2]
    chance = weights[group, 0] / (types + 1) + word + pair
    del word, pair, group
    add = lambda x: np.bincount(owner, x, chunk.num_rows)
    return pa.table([
        chunk["doc_id"], pa.array(chunk["part"].to_numpy() == TEST), pa.array(np.bincount(owner, minlength=chunk.num_rows)),
        pa.array(add(count > 0).astype(np.int64)), pa.array(np.full(chunk.num_rows, tokens)),
        pa.array(add(np.log10((count + 1) / (tokens + types + 1)))), pa.array(add(np.log10(chance))),
    ], names=names)


def scores(docs: DataFrame) -> DataFrame:
    """Score every document by a model learnt from those whose crc32 of the id isn't 2 modulo 7.

    Tokens are words in lower case and one end per document. `base_score` is the log10 probability
    under single words with one added to each count, `score` that of the interpolated model. A null
    or empty text is its end alone. Rows without an id are scored and learnt from; repeated rows too.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.crc32(F.col("doc_id").cast("string")) % PARTS, F.lit(0)).cast("int").alias("part"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # chunks hold documents of one part only
    per_part = -(-size // (CHUNK_BYTES * PARTS)) or 1
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(per_part)) * PARTS + F.col("part"))
    bits = max(0, (size // CHUNK_BYTES).bit_length())
    questions = rows.groupBy("chunk").applyInArrow(lambda c: _ask(c, bits), _QUESTION)
    answers = staged(questions.groupBy("bucket").applyInArrow(_answer, _ANSWER), "counts")
    tokens, fold_tokens, types = (int(x or 0) for x in answers.agg(F.sum("tokens"), F.sum("fold_tokens"), F.sum("types")).first())

    fold = rows.filter(F.col("part") == FOLD).groupBy("chunk").cogroup(answers.filter("deleted IS NOT NULL").groupBy("chunk"))
    kinds = fold.applyInArrow(lambda c, a: _grouped(c, a, tokens - fold_tokens), "context long, word long, pair long, times long")
    # at most one row per step of the logarithms
    kinds = kinds.groupBy("context", "word", "pair").agg(F.sum("times").alias("times")).toArrow()
    weights = learn_weights(np.stack([kinds[c].to_numpy() for c in ("context", "word", "pair", "times")], axis=1), types)
    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(lambda c, a: _scored(c, a, tokens, types, weights), _SCORE)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return scores(spark.read.parquet(f"{sf_dir}/documents.parquet"))
