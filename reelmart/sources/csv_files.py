"""CSV exports that round-trip losslessly through spreadsheets and other CSV readers.

An export is a folder of UTF-8 part files. Each has a header, and sorting the files by name gives
the row order. Only fields containing a comma, a double quote or a line break are quoted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelmart.operators.numbering import with_row_numbers
from reelmart.sources.paths import Folder, child_path, list_names
from reelmart.sources.text_files import read_lines

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The writer quotes a first field that starts with the comment character ('#' by default). Setting
# it to a character that is always quoted disables this behavior.
_NO_COMMENTS = '"'


def csv_path(folder: Folder, name: str) -> str:
    """Return the path of the export ``name``."""
    return child_path(folder, f"{name}.csv")


def write_csv(df: DataFrame, folder: Folder, name: str) -> str:
    """Write ``df`` as CSV in row order, overwriting any existing export, and return the path."""
    path = csv_path(folder, name)
    # A record with a single empty field would be a blank line, which writers and readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    writer = df.write.options(**_DIALECT, comment=_NO_COMMENTS)
    writer.csv(path, mode="overwrite", nullValue=empty_value, emptyValue=empty_value)
    return path


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an export's data records, with all columns as strings and empty fields as null."""
    schema = StructType([StructField(column, StringType()) for column in columns])
    return spark.read.schema(schema).options(**_DIALECT, multiLine=True).csv(path)


def read_head(
    spark: SparkSession, path: str, columns: Sequence[str], n: int
) -> list[Row]:
    """Return the first ``n`` data records of an export, reading only the part files needed."""
    head: list[Row] = []
    for part_file in list_names(spark, path, "part-"):
        if len(head) >= n:
            break
        head += read_csv(spark, child_path(path, part_file), columns).take(
            n - len(head)
        )
    return head


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as one unparsed ``record`` per row, with the header at ``position`` 0."""
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("line_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A line ends a record if the file's cumulative quote count is even at the end of that line.
    preceding_quotes = F.coalesce(F.sum("quotes").over(preceding_window), F.lit(0))
    records = (
        read_lines(spark, path, line_end="\n")
        .withColumn("quotes", F.expr("""regexp_count(raw_line, '"')"""))
        .withColumn("ends_record", (preceding_quotes + F.col("quotes")) % 2 == 0)
        .withColumn("record_no", F.count_if("ends_record").over(preceding_window))
        .groupBy("file_name", "record_no")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(line_order, raw_line))).raw_line AS lines"
            )
        )
        .select("file_name", "record_no", F.array_join("lines", "\n").alias("record"))
    )
    in_first_file = F.col("file_name") == list_names(spark, path, "part-")[0]
    with_single_header = records.filter((F.col("record_no") > 0) | in_first_file)
    numbered = with_row_numbers(
        with_single_header, "position", ["file_name", "record_no"], first=0
    )
    return numbered.select("position", "record")
