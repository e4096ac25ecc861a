"""Read a landing folder of booking CSV exports.

Listing uses the Hadoop ``FileSystem`` of the folder (so it works on HDFS, S3A
and local paths alike) and sees every file, including zero-byte files and
names starting with '_' or '.', which Spark's file sources skip.  Only file
metadata reaches the driver.

Rows come from one multi-line CSV scan of all requested files:

* every field is read as text into a fixed number of positional columns, and
  the first record of each file is its header; cells are then bound to the
  required columns by normalised header name, so files with reordered,
  padded or upper-case headers mix freely in one scan;
* ``multiLine`` keeps quoted line breaks inside their field; it also keeps a
  file in one input split, so ``monotonically_increasing_id`` numbers its
  records consecutively and ``row_pos`` follows without any shuffle;
* a field missing from a short line reads as null; ``n_fields`` counts the
  separators outside quotes in the line as written, so a line that only has
  empty fields too many is known as long;
* Spark's file sources skip names starting with '_' or '.'; such files are
  read through copies with visible names (see :func:`visible_copies`).

Files whose header has more names than the scan has columns are scanned again, two columns
wider at first and then at twice the width, until every header fits.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.text import null_if_token, strip_space
from visitflow.operators.files import REQUIRED_COLUMNS, is_root_csv
from visitflow.session import bounded_broadcast, scratch_dir, staged

MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("filename", T.StringType(), False),
    T.StructField("folder", T.StringType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
])

# Positional columns of a scan; booking exports carry 4 to 6.
DEFAULT_SCAN_COLUMNS = 16
# Those of the first scan of a folder.  A record of another length costs the reader far
# more than one that fits, and most exports carry the required columns alone.
FIRST_SCAN_COLUMNS = len(REQUIRED_COLUMNS)
# A cell text no export writes, used as the CSV null marker so that the null
# handling stays under our control (see ``visitflow.functions.text.NULL_TOKENS``).
_NO_NULL_MARKER = "\u0000"
# The line as written, for every record that does not fill the scan's columns.
_LINE = "_line"
_GLOB_CHARS = re.compile(r"([\\\[\]{}*?])")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root`` (root and sub-folders): path, filename, folder, size, mtime.

    ``path`` is relative to ``root``; ``folder`` is '' for the root, else the
    sub-folder's relative path.
    """
    root = root.rstrip("/")
    root_path, fs = _hadoop_path(spark, root)
    # Folder by folder: a recursive listing also looks up owners, rights and block places of every file.
    entries, folders = [], [("", root_path)]
    while folders:
        folder, path = folders.pop()
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            rel = f"{folder}/{name}" if folder else name
            if st.isDirectory():
                folders.append((rel, st.getPath()))
                continue
            changed = _dt.datetime.fromtimestamp(st.getModificationTime() / 1000, tz=_dt.timezone.utc)
            entries.append((rel, name, folder, int(st.getLen()), changed.replace(tzinfo=None)))
    return spark.createDataFrame(entries, MANIFEST_SCHEMA)


def glob_escape(path: str) -> str:
    """Escape Hadoop glob characters so a literal file name is read as itself."""
    return _GLOB_CHARS.sub(r"\\\1", path)


def is_hidden(name: str) -> bool:
    """Whether Spark's file sources skip a file of this name."""
    return name.startswith(("_", "."))


def visible_copies(spark: SparkSession, root: str, filenames: list[str], folder: str) -> None:
    """Copy root-level files with hidden names to the new ``folder``, an 'x' before each name."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in filenames:
        source, fs = _hadoop_path(spark, f"{root.rstrip('/')}/{name}")
        target, target_fs = _hadoop_path(spark, f"{folder}/x{name}")
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, source, target_fs, target, False, conf)


def _count_fields(line: F.Column) -> F.Column:
    """Fields of a CSV line: the separators outside quotes, plus one."""
    # Doubled quotes go first, so that every quoted field then holds two quotes.
    bare = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), r'(^[\r\n]*|,)"[^"]*+"', "$1")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


@dataclass(frozen=True)
class LandingScan:
    """Headers and rows of the scanned files.

    ``headers``: ``(filename, header, header_names, header_width, too_wide)``,
    one row per file that has a first line.  ``rows``: ``(path, row_pos,
    appointment_id, clinic_id, patient_id, created_at, n_fields)``, one row per
    data line, with cells bound by header name and null tokens kept as text.
    """

    headers: DataFrame
    rows: DataFrame


def scan_records(
    spark: SparkSession, root: str, filenames: list[str], scan_columns: int = DEFAULT_SCAN_COLUMNS
) -> DataFrame:
    """Positional CSV records of root-level files: ``(filename, rec, c0.., n_fields)``.

    ``rec`` increases by one per record within a file, the header being the
    file's smallest ``rec``.  Stage the result (see :func:`stage`) before
    using it more than once, so the CSV text is parsed a single time.
    """
    root = root.rstrip("/")
    shown = scratch_dir(spark, "shown") if any(map(is_hidden, filenames)) else ""
    visible_copies(spark, root, [name for name in filenames if is_hidden(name)], shown)
    cols = [f"c{i}" for i in range(scan_columns)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    if not filenames:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("filename", T.StringType()), T.StructField("rec", T.LongType())]
            + list(schema.fields) + [T.StructField("n_fields", T.IntegerType())]
        ))
    raw = (
        spark.read.schema(schema.add(_LINE, T.StringType()))
        .option("columnNameOfCorruptRecord", _LINE)
        .option("header", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .csv([glob_escape(f"{shown}/x{name}" if is_hidden(name) else f"{root}/{name}") for name in filenames])
    )
    # The file name as Spark reports it is URL-encoded except for '+'; few names need decoding.
    coded = F.col("_metadata.file_name")
    name = F.when(coded.contains("%"), F.url_decode(F.replace(coded, F.lit("+"), F.lit("%2B")))).otherwise(coded)
    if shown:
        copied = F.col("_metadata.file_path").contains(f"/{shown.rsplit('/', 1)[-1]}/")
        name = F.when(copied, F.substr(name, F.lit(2))).otherwise(name)
    # A record that fills the scan exactly has no line kept.
    n_fields = F.coalesce(_count_fields(F.col(_LINE)), F.lit(scan_columns))
    return raw.select(
        name.alias("filename"),
        F.monotonically_increasing_id().alias("rec"),
        *cols,
        n_fields.cast("int").alias("n_fields"),
    )


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to the new folder ``path`` and read it back.

    Used to cut lineage at the expensive steps: a lost executor then costs a
    re-read of parquet, not a re-parse of the landing files.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bind_records(
    records: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df, file_bound: int | None = None
) -> LandingScan:
    """Split staged positional records into per-file headers and name-bound rows.

    ``keep`` stores the headers, as finding them reads all records.  ``file_bound``, when
    known, bounds the number of files and spares another reading to count them.
    """
    cols = [c for c in records.columns if re.fullmatch(r"c[0-9]+", c)]
    k = len(cols)
    first = records.groupBy("filename").agg(F.min("rec").alias("header_rec"))
    # Numbers of records are unique in a scan, and quicker to look up than names.
    header_cells = records.join(bounded_broadcast(first.select("header_rec"), known_rows=file_bound), F.col("rec") == F.col("header_rec"))
    names = F.slice(F.array(*[F.coalesce(F.col(c), F.lit("")) for c in cols]), 1, F.col("n_fields"))
    headers = header_cells.select(
        "filename",
        "header_rec",
        names.alias("raw_names"),
        (F.col("n_fields") > k).alias("too_wide"),
    ).select(
        "filename",
        "header_rec",
        F.array_join("raw_names", ",").alias("header"),
        F.transform("raw_names", lambda x: F.lower(strip_space(x))).alias("header_names"),
        "too_wide",
    ).withColumn("header_width", F.size("header_names"))
    headers = keep(headers)

    positions = headers.select(
        "filename", "header_rec",
        *[F.array_position("header_names", c).cast("int").alias(f"pos_{c}") for c in REQUIRED_COLUMNS],
    )
    joined = records.join(bounded_broadcast(positions), "filename").where(F.col("rec") > F.col("header_rec"))

    rows = joined.select(
        F.col("filename").alias("path"),
        (F.col("rec") - F.col("header_rec")).alias("row_pos"),
        # position 0 (name absent) gives null
        *[F.get(F.array(*cols), F.col(f"pos_{c}") - 1).alias(c) for c in REQUIRED_COLUMNS],
        "n_fields",
    )
    return LandingScan(headers=headers.drop("header_rec"), rows=rows)


def scan_landing(
    spark: SparkSession, root: str, filenames: list[str], keep: Callable[[DataFrame, str], DataFrame]
) -> LandingScan:
    """Headers and rows of root-level files, whatever the number of their columns.

    ``keep`` stores the parsed records of one scan under a name.  Only the
    names of files that are too wide for a scan return to the driver.
    """
    width, headers, rows = FIRST_SCAN_COLUMNS, None, None
    while True:
        records = keep(scan_records(spark, root, filenames, width), f"records-{width}")
        scan = bind_records(records, lambda df, name=f"headers-{width}": keep(df, name), len(filenames))
        filenames = [r["filename"] for r in scan.headers.where("too_wide").select("filename").collect()]
        fitting = scan.headers.where(~F.col("too_wide"))
        found = scan.rows
        if filenames:
            found = found.join(fitting.select(F.col("filename").alias("path")), "path", "left_semi")
        headers = fitting if headers is None else headers.union(fitting)
        rows = found if rows is None else rows.union(found)
        if not filenames:
            return LandingScan(headers=headers, rows=rows)
        width = width * 2 if width > FIRST_SCAN_COLUMNS else width + 2


def read_landing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of the readable root-level CSV files: ``(filename, row_pos, 4 cells)``.

    A file is readable when it has bytes, all required columns, and no line
    with more fields than its header.  Null tokens become null, all other
    cells stay as written.
    """
    files = list_landing_folder(spark, root).where(is_root_csv() & (F.col("size_bytes") > 0))
    names = [r["filename"] for r in files.select("filename").collect()]
    scan = scan_landing(spark, root, names, staged)
    headers = scan.headers.where(F.size(F.array_except(F.array(*map(F.lit, REQUIRED_COLUMNS)), F.col("header_names"))) == 0)
    widest = scan.rows.groupBy("path").agg(F.max("n_fields").alias("widest"))
    readable = widest.join(headers, F.col("path") == F.col("filename")).where(F.col("widest") <= F.col("header_width")).select("path")
    return scan.rows.join(bounded_broadcast(readable, known_rows=len(names)), "path", "left_semi").select(
        F.col("path").alias("filename"), "row_pos", *[null_if_token(F.col(c)).alias(c) for c in REQUIRED_COLUMNS]
    )


__all__ = [
    "DEFAULT_SCAN_COLUMNS",
    "LandingScan",
    "bind_records",
    "glob_escape",
    "is_hidden",
    "list_landing_folder",
    "read_landing_rows",
    "scan_landing",
    "scan_records",
    "stage",
    "visible_copies",
]
