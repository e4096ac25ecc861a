"""Near-duplicate documents by MinHash with one permutation.

One hash per shingle is dealt to bins, and each bin keeps its smallest value. Empty bins borrow from
others by optimal densification. Bands of bins put similar documents into common buckets. Inside a
bucket, documents are first compared with its ends only, so candidates form stars and their number
stays proportional to the bucket. Buckets that then still hold several components are settled by an
exact search on the rarest shingles. Every candidate is confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import text
from visitflow.llm.components import components
from visitflow.llm.staging import staged

BINS = 128
#: With 32 bands of 4 bins, a pair at 80 % similarity has no common bucket once in 20 million cases.
BAND_ROWS = 4
#: Rounds of stars from other ends. They only leave less to the exact search, which finds all that they miss.
MOST_ROUNDS = 6
#: Stars that link no more than this share of their candidates are the last; more rounds would only read the same buckets again.
LEAST_YIELD = 0.01
#: Up to so many documents in a bucket, the first stars compare all pairs.
STAR_SIZE = 3

_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text with fewer words is one shingle."""
    hashes, first = text.tokens(*text.utf8(column))
    runs = text.combine(hashes, words)
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin >= words:
            found = np.sort(runs[begin : end - words + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield text.combine(hashes[begin:end], end - begin) if end > begin else hashes[:0]


def densify(bins: np.ndarray) -> np.ndarray:
    """Fill each empty bin from a bin drawn by a hash of its number, redrawn until one is filled."""
    filled = bins != _EMPTY
    out = bins.copy()
    rows, columns = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 1
    while len(rows):
        drawn = (text.mix(columns.astype(np.uint64) + np.uint64(attempt * 1_000_003)) % np.uint64(BINS)).astype(np.int64)
        found = filled[rows, drawn]
        out[rows[found], columns[found]] = bins[rows[found], drawn[found]]
        rows, columns = rows[~found], columns[~found]
        attempt += 1
    return out


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash, set_check, bands): equal sets have equal hashes."""
    shape = "doc_id long, n_shingles long, set_hash long, set_check long, bands array<long>"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(64 - BINS.bit_length() + 1)
        for batch in batches:
            for part in text.slices(batch):
                bins = np.full((part.num_rows, BINS), _EMPTY)
                facts = np.zeros((part.num_rows, 3), np.uint64)
                for row, found in enumerate(shingle_sets(part.column("text"), words)):
                    if len(found):
                        number = found >> shift
                        least = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
                        bins[row, number[least].astype(np.int64)] = found[least]
                        facts[row] = len(found), found.sum(), text.mix(found).sum()
                bands = densify(bins).reshape(part.num_rows, -1, BAND_ROWS)
                keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
                for k in range(BAND_ROWS):
                    keys = text.mix(keys * np.uint64(31) + bands[:, :, k])
                keys = pa.array(keys.view(np.int64).ravel())
                ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * bands.shape[1])
                values = [pa.array(facts[:, k].copy().view(np.int64)) for k in range(3)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *values, pa.ListArray.from_arrays(ends, keys)], names=["doc_id", "n_shingles", "set_hash", "set_check", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL").mapInArrow(sign, shape)


def _sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full shingle sets (id, shingles) of the documents in `ids`."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                found = pa.array([s.view(np.int64) for s in shingle_sets(part.column("text"), words)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("id"), found], names=["id", "shingles"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
    return chosen.dropDuplicates(["id"]).mapInArrow(measure, "id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(right, "b").join(left, "a").filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def _with_components(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add the component that each `id` belongs to so far; an id without links is its own."""
    if labels is None:
        return rows.withColumn("component", F.col("id"))
    return rows.join(labels, "id", "left").withColumn("component", F.coalesce("component_id", "id")).drop("component_id")


def _mixed(buckets: DataFrame, labels: DataFrame | None, turn: int = 1) -> DataFrame:
    """The rows of buckets that hold several components, with their component and the bucket's two ends.

    Components only grow, so all other buckets are settled for good, and the first turn compares all
    pairs of small buckets. Each turn draws other ends.
    """
    now = _with_components(buckets.filter(F.col("size") > STAR_SIZE) if turn else buckets, labels)
    place = F.struct((F.xxhash64("id", F.lit(turn)) if turn else F.col("id")).alias("order"), "component", "id", "n")
    ends = now.groupBy("key").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.min("component").alias("c0"), F.max("component").alias("c1"))
    return now.join(ends.filter("c0 < c1").drop("c0", "c1"), "key")


def _by_rare_shingles(chosen: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from different components of `chosen`, with all that are similar enough among them.

    Each set is ordered from its rarest shingle to its most common one. What two sets have in common
    starts at their first common shingle, so they can only be similar if enough of both is left from
    there on. Boilerplate that many sets share comes last and makes no pairs by itself. Shingles are
    matched together with a class of set sizes, so sets of unsuitable sizes don't meet either.
    """
    rows = sets.join(chosen, "id").select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("times")).filter("times > 1")
    shared = rows.join(counts, "shingle").groupBy("id", "component", "n").agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("shared"))
    places = shared.select("id", "component", "n", F.size("shared").alias("m"), F.posexplode("shared").alias("at", "s"))
    # `rest`: the shingles from this one to the end of the order
    places = places.select("id", "component", "n", (F.col("m") - F.col("at")).alias("rest"), "s.shingle")
    places = staged(places.filter(100 * F.col("rest") >= percent * F.col("n")), "rare-shingles")

    def size_class(n: Column) -> Column:
        return F.floor(F.log(n) * 25).cast("int")

    small = places.filter((100 + percent) * F.col("rest") >= 2 * percent * F.col("n"))
    largest = (100 + percent) * F.col("rest") / percent - F.col("n") + 0.5
    small = small.withColumn("class", F.explode(F.sequence(size_class(F.col("n")), size_class(largest)))).alias("x")
    large = places.withColumn("class", size_class(F.col("n"))).alias("y")
    fits = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.n") + F.col("y.n"))
    ordered = F.struct("x.n", "x.id") < F.struct("y.n", "y.id")
    pairs = small.join(large, ["shingle", "class"]).filter(fits & ordered & (F.col("x.component") != F.col("y.component")))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `words`-word shingles have `percent` or more of their union in common.

    Returns per document: doc_id, n_shingles, component_id (the smallest id it is linked with over any
    number of links, itself included) and kept (whether it is that smallest one). Documents without
    words are linked with nothing. Rows without an id are left out; repeated rows stay.
    """
    signed = staged(signatures(docs, words), "signatures")
    filled = signed.filter("n_shingles > 0")
    groups = filled.groupBy("set_hash", "set_check").agg(F.min("doc_id").alias("class_id"))
    members = staged(
        signed.select("doc_id", "n_shingles", "set_hash", "set_check")
        .join(groups, ["set_hash", "set_check"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id")),
        "classes",
    )
    first = members.filter("doc_id = class_id").select("doc_id").distinct()
    keys = filled.join(first, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("size")).filter("low < high").select("key", "size")
    buckets = staged(keys.join(shared, "key"), "buckets")

    sets = staged(_sets(docs, buckets.select("id").distinct(), words), "shingles")

    tested = labels = None
    for turn in range(MOST_ROUNDS):
        now = _mixed(buckets, labels, turn)
        if turn:
            now = staged(now, "mixed")
            buckets = now.select("key", "id", "n", "size")
        pairs = (
            now.select("id", "n", "component", F.explode(F.array("low", "high")).alias("end"))
            .filter("component <> end.component")
            .filter(100 * F.least("n", "end.n") >= percent * F.greatest("n", "end.n"))
            .select(F.least("id", "end.id").alias("a"), F.greatest("id", "end.id").alias("b"))
            .distinct()
        )
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = staged(pairs, "candidates")
        tested = pairs if tested is None else tested.union(pairs)
        new = staged(_confirmed(pairs, sets, percent), "links")
        found = new.count()
        if found:
            labels = components(new, labels)
        if found <= LEAST_YIELD * pairs.count():
            break

    unsettled = staged(_with_components(buckets.filter(F.col("size") > STAR_SIZE).select("id").distinct(), labels), "unsettled")
    if not unsettled.isEmpty():
        new = staged(_confirmed(staged(_by_rare_shingles(unsettled, sets, percent), "candidates"), sets, percent), "links")
        if not new.isEmpty():
            labels = components(new, labels)
    if labels is None:
        joined = members.withColumn("component_id", F.col("class_id"))
    else:
        joined = members.join(labels, members["class_id"] == labels["id"], "left").withColumn("component_id", F.coalesce("component_id", "class_id"))
    return joined.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4)
