"""CSV exchange of stored tables with other tools, without loss.

The files follow the common convention: a header line, commas, text with
special characters in double quotes, quotes inside it doubled. Null is an empty
field and the empty text a quoted one. Line breaks inside text are kept, so a
file can only be read as a whole; an export therefore consists of many files of
limited length, which are read side by side. The files are compressed with gzip,
which CSV readers open as they are: the plain text is about nine times as long.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchlab import schemas

ROWS_PER_FILE = 200_000
# Numbers of seconds keep six decimals, and the offset names the instant.
CONVENTION = {"header": True, "quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n", "encoding": "UTF-8", "timeZone": "UTC",
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(table: DataFrame, out_dir: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``table`` as CSV files of at most ``rows_per_file`` rows each into the new folder ``out_dir``."""
    table.write.mode("errorifexists").options(**CONVENTION, maxRecordsPerFile=rows_per_file, compression="gzip").csv(out_dir)


def import_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The rows of exported table ``name`` under its declared schema.

    Columns are matched by the header's names: other orders are fine, unknown
    columns are left out and missing ones null. All files of one export share a
    header; one that differs stops the read instead of landing in wrong columns.
    A value that doesn't fit its column's type stops the read, too.
    """
    declared = {f.name: f for f in schemas.TABLES[name].fields}
    header = spark.read.options(**CONVENTION, multiLine=True).csv(path).columns
    layout = StructType([declared.get(c, StructField(c, StringType())) for c in header])
    # The reader gives null for whatever equals its null text, quoted or not. A quoted
    # empty text is therefore read as a marker that no text can hold, and then emptied.
    marker = uuid.uuid4().hex
    rows = spark.read.schema(layout).options(**CONVENTION, multiLine=True, emptyValue=marker, enforceSchema=False, mode="FAILFAST").csv(path)
    return rows.select(*[
        F.lit(None).cast(f.dataType).alias(c) if c not in header
        else F.when(F.col(c) != marker, F.col(c)).when(F.col(c).isNotNull(), "").alias(c) if f.dataType == StringType() else F.col(c)
        for c, f in declared.items()])
