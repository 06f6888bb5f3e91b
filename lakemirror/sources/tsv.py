"""TSV files sorted in byte order, so external systems can compare them line by line without sorting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from lakemirror.functions.scalars import escape_tsv_field
from lakemirror.storage.files import Location

NULL_FIELD = "\\N"


def write_tsv(df: DataFrame, folder: Location) -> None:
    """Write `df` as TSV to a new folder. Reading the files in name order yields the lines in byte order."""
    fields = (
        coalesce(
            (
                escape_tsv_field(col(name))
                if dtype == "string"
                else col(name).cast("string")
            ),
            lit(NULL_FIELD),
        )
        for name, dtype in df.dtypes
    )
    lines_df = df.select(concat_ws("\t", *fields).alias("line"))
    lines_df.orderBy("line").write.text(folder.path, compression="none", lineSep="\n")


def read_lines(folder: Location) -> DataFrame:
    return folder.spark.read.schema("line string").text(folder.path, lineSep="\n")
