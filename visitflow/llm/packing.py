"""Best-fit packing of documents into training sequences.

Works in bulk-synchronous rounds over documents and gaps in order of size. Items of one size are
interchangeable, so a round takes a whole size at a time: the documents of that size sweep to the
smallest gaps that hold them, ranks decide which document gets which gap, and the gaps shrink.
The sweep only needs the number of documents per size, at most one count per token of a sequence.
Ranking the documents and sending them to their gaps runs on the cluster.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.llm import text
from visitflow.llm.encoding import encoder
from visitflow.llm.staging import staged

SEQUENCE_TOKENS = 2_048
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, folder: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode every document, close it with id 0, and cut only those longer than `size` ids.

    Cuts leave full pieces at the end of a document; its first piece may be shorter. A null or
    empty text is one piece that holds the closing id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder).encode
        for batch in batches:
            for part in text.slices(batch):
                rows: list[tuple] = []
                for doc_id, body in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = encode(body or "") + bytes(4)
                    total = len(ids) // 4
                    end = total % size or min(size, total)
                    start = piece = 0
                    while start < total:
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                        start, end, piece = end, end + size, piece + 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def sweep(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Match sizes to gaps, largest first, each to the smallest gap that holds it.

    Returns runs (length, first_rank, last_rank, first_sequence, per_sequence, offset): the ranks of
    one length that go, `per_sequence` at a time, to consecutive sequences from `offset` on.
    """
    gaps: list[int] = []  # sizes of open gaps, ascending
    open_runs: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, number of sequences)
    runs, sequences = [], 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in open_runs:
                insort(gaps, gap)
            open_runs.setdefault(gap, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = open_runs[gap].pop()
                if not open_runs[gap]:
                    del open_runs[gap], gaps[at]
            else:
                gap, first = size, sequences
                number = -(-left // (size // length))
                sequences += number
            each = gap // length  # once begun, the same gap stays the best fit
            full, rest = divmod(left, each)
            if number <= full:
                full, rest = number, 0
            if full:
                runs.append((length, rank, rank + full * each - 1, first, each, size - gap))
                leave(gap - each * length, first, full)
            if rest:
                runs.append((length, rank + full * each, rank + full * each + rest - 1, first + full, rest, size - gap))
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + (rest > 0), number - full - (rest > 0))
            rank += full * each + rest
            left -= full * each + rest
    return runs


def pack(items: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `size`.

    All other columns pass unchanged; rows that repeat are placed each by itself.
    """
    spark = items.sparkSession
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # a common length is ranked in several lanes, each numbered on from the lane before
    dealt = items.withColumn("lane", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lanes)))
    lane_sizes = dealt.groupBy("length", "lane").count()
    counts = {r["length"]: r["n"] for r in lane_sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = spark.createDataFrame(sweep(counts, size), "length long, low long, high long, first long, each long, begin long")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1))
    starts = lane_sizes.select("length", "lane", F.coalesce(before, F.lit(0)).alias("lane_start"))
    order = Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("rank", F.row_number().over(order) - 1).join(starts, ["length", "lane"])
    place = F.col("lane_start") + F.col("rank")
    turn = place - F.col("low")
    return (
        # a sweep leaves a few runs per length, whatever the number of rows
        ranked.join(F.broadcast(runs), (ranked["length"] == runs["length"]) & place.between(F.col("low"), F.col("high")))
        .select(
            *[ranked[c] for c in items.columns],
            (F.col("first") + F.floor(turn / F.col("each"))).alias("sequence_id"),
            (F.col("begin") + turn % F.col("each") * ranked["length"]).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(staged(pieces(docs, os.environ["TOKENIZER_DIR"]), "pieces"))
