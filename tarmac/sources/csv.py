"""CSV input and report folders.

Flight reports often arrive as one CSV with a header.  Reading it with a
declared schema avoids the extra inference pass over the whole file; with
``infer=True`` Spark infers types instead.  Column names are matched
case-insensitively and returned in lower case, so ``DEP_DELAY`` and
``dep_delay`` are the same column.

Reports are written as a folder of CSV part files with a header line,
replacing earlier output, and read back by combining every ``part-*`` file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.sources.schemas import FLIGHT_RECORDS


# Text keeps its surrounding spaces, and quotes inside it are doubled.
_EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def read_flights_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = FLIGHT_RECORDS,
    infer: bool = False,
    null_value: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read flight reports from CSV with a header line.

    With ``infer=True`` column types are inferred from the data; otherwise
    ``schema`` is applied by column name (any order in the file, names
    compared case-insensitively), and columns the file lacks come back NULL.
    Empty fields are NULL unless ``null_value`` names another NULL marker,
    in which case empty quoted fields stay empty text.  Text keeps its
    surrounding spaces; quotes inside it are doubled.  A field that its type
    can't hold is NULL.  ``multi_line`` allows line breaks inside quoted text,
    at the price that one task reads each file whole; leave it off for large
    files without such text, which are then split between tasks.
    """
    reader = spark.read.options(**_EXACT_TEXT, header=True, inferSchema=infer, multiLine=multi_line)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    raw = reader.csv(path)
    lowered = raw.toDF(*[c.strip().lower() for c in raw.columns])
    if infer or schema is None:
        return lowered
    present = set(lowered.columns)
    return lowered.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def new_null_marker() -> str:
    """A text that stands for NULL in no file, for readers that tell NULL from
    empty text by naming another marker."""
    return uuid.uuid4().hex


def write_csv_report(report: DataFrame, path: str, order=None) -> int:
    """Write a (small) report as one sorted CSV file with a header, replacing
    earlier output, and return the row count read back from the folder."""
    # Reports are small aggregates: one partition, sorted in place, gives
    # one ordered file without a range-partitioning pass.
    out = report.coalesce(1)
    out = out.sortWithinPartitions(*order) if order else out
    out.write.mode("overwrite").options(**_EXACT_TEXT).option("header", True).csv(path)
    return read_csv_report(report.sparkSession, path, report.schema).count()


def read_csv_report(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All ``part-*`` CSV files of a written report as one table, repeats kept.

    A missing folder raises an error; parts holding only a header add no rows.
    Reports write NULL as nothing and empty text as quotes; naming another
    NULL marker, one that no text holds, keeps the two apart.  Text may hold
    line breaks, so a part is read by one task; reports are small.
    """
    return (
        spark.read.schema(schema)
        .options(**_EXACT_TEXT, header=True, multiLine=True, nullValue=new_null_marker())
        .option("pathGlobFilter", "part-*")
        .csv(folder)
    )
