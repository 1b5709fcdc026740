"""CSV export and import that keep awkward text intact.

Writing: a header row, fields quoted when they hold the delimiter, a quote or
a line break, quotes doubled, white space kept (Spark trims it by default),
null as an empty unquoted field and the empty string as ``""``. Arrays are
turned into text first (CSV has no array type).

Reading: a declared schema (never inferred), ``multiLine`` so quoted line
breaks stay inside their field, doubled quotes, no trimming, and a null
marker that cannot occur in data so that ``""`` reads as the empty string.
Records that do not fit the schema are kept apart in a corrupt-record column
instead of failing or silently turning into nulls.

A multi-line CSV file is read by one task, so a large export should arrive as
many files, as :func:`write_csv` leaves it; convert it to Parquet once at ingest
and work from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COL = "_corrupt_record"
ROWS_PER_FILE = 10_000
# A null marker that no text can hold, so "" and an empty unquoted field differ.
_NULL_MARKER = "\u0000\u0001<null>\u0001\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes files of ``ROWS_PER_FILE`` rows at most, as each is read by one task."""
    (df.write.mode(mode)
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').option("lineSep", "\n")
     .option("encoding", "UTF-8").option("maxRecordsPerFile", ROWS_PER_FILE)
     .csv(path))


def reader(spark: SparkSession, schema: T.StructType, keep_corrupt: bool = True):
    fields = list(schema.fields)
    if keep_corrupt:
        fields.append(T.StructField(CORRUPT_COL, T.StringType()))
    return (spark.read.schema(T.StructType(fields))
            .option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _NULL_MARKER).option("emptyValue", "")
            .option("encoding", "UTF-8")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COL))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)``: records that fit ``schema``, and the raw text of those that do not."""
    raw = reader(spark, schema).csv(path)
    rows = raw.where(F.col(CORRUPT_COL).isNull()).drop(CORRUPT_COL)
    # Spark refuses scans that read only the corrupt-record column, so the
    # rejects keep the (partly parsed) schema columns beside the raw record.
    rejects = raw.where(F.col(CORRUPT_COL).isNotNull())
    return rows, rejects


def read_strict(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All records of a CSV export; the job fails on one that does not fit ``schema``."""
    raw = reader(spark, schema).csv(path)
    misfit = F.raise_error(F.concat(F.lit("record does not fit the schema: "), F.col(CORRUPT_COL)))
    # In a filter, as Spark leaves out columns that nothing reads.
    return raw.where(F.when(F.col(CORRUPT_COL).isNull(), True).otherwise(misfit.cast("boolean"))).drop(CORRUPT_COL)


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, table_path: str,
               rejects_path: str) -> tuple[DataFrame, int]:
    """Read a CSV export with a declared schema and store it as Parquet.

    Records that do not fit the schema are written to ``rejects_path`` and
    counted. Returns the stored table (read back) and the number of rejects.
    """
    rows, rejects = read_csv(spark, path, schema)
    rows.write.mode("errorifexists").parquet(table_path)
    rejects.write.mode("errorifexists").parquet(rejects_path)
    n_rejects = spark.read.parquet(rejects_path).count()
    return spark.read.parquet(table_path), n_rejects


def list_literal(items: str | Column) -> Column:
    """Array of strings as a single-quoted list literal, e.g. ``['a', 'b']``."""
    col = F.col(items) if isinstance(items, str) else items
    quoted = F.transform(col, lambda x: F.concat(
        F.lit("'"), F.regexp_replace(F.regexp_replace(x, r"\\", r"\\\\"), "'", r"\\'"), F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def number_in_file_order(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Add a dense 0-based ``id_col`` in file order (file path, then position in the file).

    A multi-line CSV file is read by one task, so within a file the
    monotonically increasing id follows the record order. Files are ranked by
    path (a table with one row per file), and positions come from the
    bucketed ranking with one bucket per file, so no global sort is needed.
    The tagged records are materialized once (a checkpoint in the session's
    checkpoint folder) because a monotonically increasing id is only stable
    for one reading of the files; every later step reads that copy.
    """
    from pyspark.sql import Window

    from labelkit.operators import ranking
    from labelkit.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    tagged = (df.withColumn("_file", F.col("_metadata.file_path"))
              .withColumn("_seq", F.monotonically_increasing_id()).checkpoint())
    files = tagged.select("_file").distinct()
    # One row per input file.
    ranked_files = files.select("_file", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("_file"))
                                .alias("_file_idx")).checkpoint()
    # One row per input file: broadcast below a million files, else a shuffle join.
    right = F.broadcast(ranked_files) if ranked_files.count() <= 1_000_000 else ranked_files
    tagged = tagged.join(right, "_file")
    placed = ranking.positions(tagged, [F.col("_file_idx"), F.col("_seq")], F.col("_file_idx"), name=id_col)
    return placed.drop("_file", "_seq", "_file_idx")
