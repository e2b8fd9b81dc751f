"""CSV extracts: typed, text and multi-line readers, a writer and the ASCII cleaner.

The readers bind columns by position (the header line is skipped, its names
ignored) and fail fast on malformed values or ragged rows. The writer and
the multi-line reader round-trip every cell exactly: outer spaces, commas,
double quotes, CR and LF survive, and NULL stays distinct from the empty
string (NULL is written as a bare empty field, the empty string as ``""``).

Multi-line CSV cannot be split between tasks, so only the review extract is
read that way; everything else reads line by line and splits freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.functions.columns import strip_non_ascii

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


# The CSV parser hands a bare empty field over as the configured null text and
# a quoted empty field as the empty text. Setting the null text to a marker no
# extract contains keeps the two apart: the marker reads as NULL, "" as ''.
_NULL_MARKER = "\u0000"


# Charsets Spark's CSV reader accepts without the legacy switch.
STANDARD_CHARSETS = ("iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32", "utf-8")


def _allow_charset(spark: SparkSession, encoding: str) -> None:
    """Extracts in other charsets (such as windows-1252) need Java's wider charset list.

    ISO-8859-1 is no substitute for windows-1252: bytes 0x80-0x9F differ
    (0x80 is the euro sign). Turning the switch on only widens what readers
    accept.
    """
    if encoding.lower() not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def _reader(spark: SparkSession, schema: StructType, encoding: str, multiline: bool):
    _allow_charset(spark, encoding)
    return (
        spark.read.schema(schema)
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )


def csv_read_typed(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8") -> DataFrame:
    """Headed CSV into declared types by column position; bad values or extra fields fail the read.

    An unquoted empty field reads as NULL, a quoted empty field as ''.
    """
    return _reader(spark, schema, encoding, multiline=False).csv(path)


def text_schema(columns: list[str] | tuple[str, ...]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def csv_read_text(spark: SparkSession, path: str, columns, encoding: str = "UTF-8") -> DataFrame:
    """Headed CSV landed as all-text columns, to be typed by the import job."""
    return csv_read_typed(spark, path, text_schema(columns), encoding)


def csv_read_multiline(spark: SparkSession, path: str, columns, encoding: str = "UTF-8") -> DataFrame:
    """Headed CSV whose quoted fields may hold commas, quotes and line breaks.

    A bare empty field reads as NULL and a quoted empty field as ''.
    """
    return _reader(spark, text_schema(columns), encoding, multiline=True).csv(path)


# The review extract marks NULL with this text; every other empty cell means ''.
REVIEW_NULL_TEXT = "\\N"


def csv_read_reviews(spark: SparkSession, path: str, columns, encoding: str = "UTF-8") -> DataFrame:
    """The review extract: multi-line text where empty cells (quoted or not) are '' and only \\N is NULL."""
    raw = csv_read_multiline(spark, path, columns, encoding)
    return raw.select(
        *[
            F.when(F.col(c) == F.lit(REVIEW_NULL_TEXT), F.lit(None).cast("string"))
            .otherwise(F.coalesce(F.col(c), F.lit("")))
            .alias(c)
            for c in columns
        ]
    )


def csv_write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8 CSV with a header; quotes only where needed, inner quotes doubled.

    NULL is written as a bare empty field and the empty string as ``""``.
    Timestamps are written with microseconds, decimals with their scale.
    Output is a folder of part files, one per task.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampNTZFormat", WRITE_TIMESTAMP_FORMAT)
        .option("timestampFormat", WRITE_TIMESTAMP_FORMAT)
        .csv(path)
    )


def clean_ascii(df: DataFrame) -> DataFrame:
    """Apply the non-ASCII strip to every string column, keeping every row."""
    return df.select(
        *[
            strip_non_ascii(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# -- Reference SQL (DuckDB dialect) ------------------------------------------------------
# What the review extract jobs must read back: the raw rows unchanged, or cleaned.

CSV_ROUND_TRIP_REVIEWS_SQL = "SELECT * FROM order_reviews"
CLEAN_REVIEW_FILE_SQL = (
    "SELECT "
    + ", ".join(
        f"regexp_replace({c}, '[^\\x00-\\x7F]+', '', 'g') AS {c}"
        for c in (
            "review_id",
            "order_id",
            "review_score",
            "review_comment_title",
            "review_comment_message",
            "review_creation_date",
            "review_answer_timestamp",
        )
    )
    + " FROM order_reviews"
)
