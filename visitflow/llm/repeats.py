"""Repeated passages: every string of a given length that starts in more than one place.

1. Anchors. Of all runs of bytes inside a window of `length`, the one with the least hash is its
   anchor. Equal windows have equal anchors, so only windows whose anchor occurs twice can repeat.
2. The texts around such anchors are dealt to tasks by anchor. Each task transforms them in shards,
   merges the transforms, and reads repeated windows off the intervals of equal prefixes.
3. Where too many texts share an anchor for one task, their windows are hashed and counted instead.
4. Documents collect their repeated windows, and lose the bytes that these cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.llm import bwt, text
from visitflow.llm.staging import staged, unused

LENGTH = 200
#: Bytes of an anchor. Longer ones are rarer by chance, but leave windows fewer to choose from.
ANCHOR = 64
#: The merge compares a window in so many symbols.
SYMBOLS = 4
#: Stretches of text that one task merges at a time, and that one shard holds. Anchors with more
#: different stretches have their windows counted.
TASK_STRETCHES, SHARD_STRETCHES = 4_096, 1_024

#: Text searched for anchors at a time. Places in it must fit into the low bits of a hash.
BLOCK = 1 << 20

_STRETCH = "row long, start long, windows int, anchor long, content long"
_AT = np.uint64((1 << 24) - 1)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: (text, start, windows, anchor hash, content hash)."""
    sizes = np.diff(offsets)
    anchors = text.grams(data, ANCHOR)
    if not (sizes >= length).any():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    # the hash decides, and the place breaks ties: the leftmost wins
    least = (anchors & ~_AT) | np.arange(len(anchors), dtype=np.uint64)
    width, span = length - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    whole = np.zeros(len(data) + 1, np.int64)
    fits = sizes >= length
    np.add.at(whole, offsets[:-1][fits], 1)
    np.add.at(whole, offsets[1:][fits] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(whole)[: len(least)])
    at = (least[starts] & _AT).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    windows = np.diff(np.append(first, len(starts)))
    begin, at = starts[first], at[first]
    owner = np.searchsorted(offsets, begin, side="right") - 1
    return owner, begin - offsets[owner], windows, anchors[at], text.spans_hash(data, begin, begin + windows + length - 1)


def _row() -> Column:
    """Tells rows apart, also those that share an id. Rows with equal ids and texts lose the same passages."""
    return F.xxhash64("doc_id", "text")


def _cut(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, size=BLOCK):
                ids = part.column("row").to_numpy()
                data, offsets = text.utf8(part.column("text"))
                # a longer text is read in overlapping parts
                for low in range(0, max(len(data), 1), BLOCK):
                    high = min(len(data), low + BLOCK + length - 1)
                    owner, start, windows, anchor, content = stretches(data[low:high], np.clip(offsets - low, 0, high - low), length)
                    start = start + np.maximum(0, low - offsets[:-1])[owner]
                    columns = [pa.array(ids[owner]), pa.array(start), pa.array(windows.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _STRETCH.split(", ")])

    return docs.filter(F.octet_length("text") >= length).select(_row().alias("row"), "text").mapInArrow(cut, _STRETCH)


def _merged(group: pa.Table, length: int) -> pa.Table:
    """Which windows of a task's stretches repeat, as runs (anchor, content, low, high)."""
    shards, places = [], []
    times, windows = group["times"].to_numpy(), group["windows"].to_numpy()
    for at in range(0, group.num_rows, SHARD_STRETCHES):
        data, offsets = text.utf8(group["body"].slice(at, SHARD_STRETCHES))
        shard = bwt.transform(data, offsets, length // SYMBOLS)
        row = np.searchsorted(offsets, shard.place, side="right") - 1
        places.append((at + row, shard.place - offsets[row]))
        shards.append(shard)
    source, interval = bwt.merge(shards, SYMBOLS)
    order = np.argsort(source, kind="stable")
    row, window = (np.concatenate(p) for p in zip(*places, strict=True))
    interval = interval[order]
    real = window < windows[row]
    row, window, interval = row[real], window[real], interval[real]
    repeated = np.bincount(interval, times[row])[interval] > 1
    key = np.sort(row[repeated] * 2 * length + window[repeated])
    first = np.flatnonzero(np.concatenate([[True], np.diff(key) != 1])) if len(key) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(key)) - 1 if len(key) else first
    found = key[first] // (2 * length)
    return pa.table({
        "anchor": group["anchor"].take(pa.array(found)), "content": group["content"].take(pa.array(found)),
        "low": pa.array((key[first] % (2 * length)).astype(np.int32)), "high": pa.array((key[last] % (2 * length)).astype(np.int32)),
    })


def _windows(bodies: DataFrame, length: int) -> DataFrame:
    """Every window of the stretches in `bodies`: (anchor, content, times, window, hash)."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "body", BLOCK):
                data, offsets = text.utf8(part.column("body"))
                windows = part.column("windows").to_numpy()
                row = np.repeat(np.arange(part.num_rows), windows)
                window = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
                same = [part.column(name).take(pa.array(row)) for name in ("anchor", "content", "times")]
                hashes = text.grams(data, length)[offsets[row] + window]
                yield pa.RecordBatch.from_arrays([*same, pa.array(window.astype(np.int32)), pa.array(hashes.view(np.int64))], names=["anchor", "content", "times", "window", "hash"])

    return bodies.mapInArrow(number, "anchor long, content long, times long, window int, hash long")


def _counted(bodies: DataFrame, length: int) -> DataFrame:
    """(anchor, content, runs) for anchors whose stretches no single task can hold."""
    windows = _windows(bodies, length)
    common = windows.groupBy("anchor", "hash").agg(F.sum("times").alias("n")).filter("n > 1")
    repeated = windows.join(common, ["anchor", "hash"], "left_semi").groupBy("anchor", "content").agg(F.sort_array(F.collect_set("window")).alias("w"))
    # neighbouring windows form one run
    lows = F.filter("w", lambda x, i: ~F.get("w", i - 1).eqNullSafe(x - 1))
    highs = F.filter("w", lambda x, i: ~F.get("w", i + 1).eqNullSafe(x + 1))
    return repeated.select("anchor", "content", F.zip_with(lows, highs, lambda a, b: F.struct(a.alias("low"), b.alias("high"))).alias("runs"))


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, runs): for each document with any, where windows start that also start elsewhere.

    `row` is what `_row` gives; `runs` lists structs of first byte and end of the covered bytes, which
    can overlap.
    """
    found = _cut(docs, length)
    common = found.groupBy("anchor").count().filter("count > 1").select("anchor")
    found = staged(found.join(common, "anchor", "left_semi"), "stretches")
    contents = found.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(F.struct("row", "start", "windows")).alias("at"))
    mixed = contents.groupBy("anchor").count().filter("count > 1")
    mixed = staged(contents.join(mixed, "anchor").select("anchor", "content", "times", "at.*", (F.col("count") > TASK_STRETCHES).alias("crowded")), "contents")
    shape = "anchor long, content long, times long, windows int, body binary"

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                rows = []
                for body, parts in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("parts").to_pylist(), strict=True):
                    rows += [(p["anchor"], p["content"], p["times"], p["windows"], body[p["start"] : p["start"] + p["windows"] + length - 1] + b"\0") for p in parts]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["anchor", "content", "times", "windows", "body"])

    def bodies(some: DataFrame) -> DataFrame:
        wanted = some.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "anchor", "content", "times")).alias("parts"))
        return docs.select(_row().alias("row"), "text").join(wanted, "row").select("text", "parts").mapInArrow(take, shape)

    tasks = -(-mixed.count() // TASK_STRETCHES) or 1
    runs = bodies(mixed.filter("NOT crowded")).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks))).applyInArrow(lambda g: _merged(g, length), "anchor long, content long, low int, high int")
    partly = runs.groupBy("anchor", "content").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    if not mixed.filter("crowded").isEmpty():
        partly = partly.union(_counted(staged(bodies(mixed.filter("crowded")), "crowded"), length))
    whole = F.array(F.struct(F.lit(0).alias("low"), (F.col("windows") - 1).alias("high")))
    known = staged(mixed.select("anchor", "content").join(partly, ["anchor", "content"], "left"), "runs").withColumn("compared", F.lit(True))
    spans = found.join(known, ["anchor", "content"], "left").withColumn("runs", F.when(F.col("compared"), F.col("runs")).otherwise(whole))
    return (
        spans.select("row", "start", F.explode("runs").alias("r"))
        .select("row", (F.col("start") + F.col("r.low")).alias("low"), (F.col("start") + F.col("r.high") + length).alias("high"))
        .groupBy("row")
        .agg(F.collect_set(F.struct("low", "high")).alias("runs"))  # rows that repeat have their runs in common
    )


def _kept(size: int, runs: list[dict] | None) -> list[tuple[int, int]]:
    """The gaps between removed runs, as (begin, end), with empty ones at the sides."""
    out, at = [], 0
    for run in sorted(runs or (), key=lambda r: r["low"]):
        if run["low"] > at or not out:
            out.append((at, run["low"]))
        at = max(at, run["high"])
    return [*out, (at, size)]


def _rewritten(docs: DataFrame, length: int, fields: list[T.StructField], row: Callable[[bytes | None, list[tuple[int, int]]], tuple]) -> DataFrame:
    """Add columns made by `row` from each text's bytes and the parts that stay."""
    row_name, runs_name = unused(docs, "run_row"), unused(docs, "runs")
    runs = repeated_runs(docs, length).select(F.col("row").alias(row_name), F.col("runs").alias(runs_name))
    joined = docs.withColumn(row_name, _row()).join(runs, row_name, "left").drop(row_name)
    shape = T.StructType([f for f in joined.schema.fields if f.name != runs_name] + fields)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                bodies = part.column("text").cast(pa.binary()).to_pylist()
                made = [row(body, _kept(len(body or b""), runs)) for body, runs in zip(bodies, part.column(runs_name).to_pylist(), strict=True)]
                kept = [name for name in part.schema.names if name != runs_name]
                new = [pa.array(c) for c in zip(*made, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), *new], names=[*kept, *(f.name for f in fields)])

    return joined.mapInArrow(rewrite, shape)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove from every text the bytes covered by strings of `length` bytes that start elsewhere too.

    All copies go, also those in rows that repeat or share an id. A character that loses some of its
    bytes goes as a whole. Null texts and all other columns stay as they are.
    """

    def row(body: bytes | None, kept: list[tuple[int, int]]) -> tuple:
        return (None if body is None else b"".join(body[a:b] for a, b in kept).decode(errors="ignore"),)

    names, kept = docs.columns, unused(docs, "kept_text")
    return _rewritten(docs, length, [T.StructField(kept, T.StringType())], row).drop("text").withColumnRenamed(kept, "text").select(names)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the removal of repeated passages of 200 bytes leaves of each document."""

    def row(body: bytes | None, kept: list[tuple[int, int]]) -> tuple:
        size = len(body or b"")
        left = sum(b - a for a, b in kept)
        return size, size - left, len(kept) - 1, hashlib.sha256(b"".join((body or b"")[a:b] for a, b in kept)).hexdigest()

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    fields = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept_sha256", T.StringType())]
    return _rewritten(docs, LENGTH, fields, row).drop("text")
