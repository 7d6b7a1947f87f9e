"""File sinks: one text line per record, and CSV with any field and row
delimiters.  Output is always a folder of part files written in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.sources.files import NULL_FIELD

WRITE_MODES = {"overwrite": "overwrite", "fail": "errorifexists", "append": "append"}


def write_text(df: DataFrame, path: str, column: str = "line", mode: str = "fail") -> None:
    """Write ``column`` as one line per record to the folder ``path``.

    ``mode="overwrite"`` replaces the folder, ``mode="fail"`` refuses when it
    exists (Spark raises before writing anything).
    """
    df.select(F.col(column).cast("string")).write.mode(WRITE_MODES[mode]).text(path)


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields as top-level columns (``info.name`` -> ``name``
    when unique, else ``info_name``)."""
    cols = []
    leaf_names: list[str] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            for sub in field.dataType.fields:
                leaf_names.append(sub.name)
        else:
            leaf_names.append(field.name)
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            for sub in field.dataType.fields:
                name = sub.name if leaf_names.count(sub.name) == 1 else f"{field.name}{sep}{sub.name}"
                cols.append(F.col(f"`{field.name}`.`{sub.name}`").alias(name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, sep: str = ",", line_sep: str = "\n", header: bool = False,
              mode: str = "fail") -> None:
    """CSV with a (possibly multi-character) field delimiter and a chosen row
    delimiter; nested structs are flattened first, nulls are empty fields."""
    (flatten(df).write.mode(WRITE_MODES[mode])
     .csv(path, sep=sep, lineSep=line_sep, header=header, nullValue="", ignoreLeadingWhiteSpace=False,
          ignoreTrailingWhiteSpace=False))


def read_csv(spark, path: str, schema: StructType | str, sep: str = ",", line_sep: str | None = None,
             header: bool = False, line_breaks: bool = False) -> DataFrame:
    """Read back what :func:`write_csv` wrote, with fixed types.

    ``line_breaks`` admits line breaks inside quoted values; Spark then reads
    each file in one task instead of splitting it."""
    layout = {"lineSep": line_sep} if line_sep else {}
    return spark.read.csv(path, schema=schema, sep=sep, header=header, multiLine=line_breaks,
                          nullValue=NULL_FIELD, mode="FAILFAST", **layout)
