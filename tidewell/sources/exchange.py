"""Tables as text files for other tools, and back without loss.

The default is comma-separated text in UTF-8 with a header line in each file.
Every record is one line, so large exports are read in parallel: a line break
inside a text is written as ``\\n`` or ``\\r``, a backslash as two, and null as
``\\N``. Fields with a comma or quote are quoted, with inner quotes doubled, and so is empty
text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_ESCAPES = {"\n": "\\n", "\r": "\\r"}


def _escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, code in _ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def _unescaped(text: Column) -> Column:
    def plain(part: Column) -> Column:
        for char, code in _ESCAPES.items():
            part = F.replace(part, F.lit(code), F.lit(char))
        return part

    # Backslashes pair up from the left, so what lies between the pairs holds only line breaks.
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), plain), "\\")


def _texts(schema: T.StructType, change) -> list[Column]:
    return [
        change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema
    ]


def export_text(df: DataFrame, path: str, format: str = "csv", options: Mapping[str, str] | None = None) -> None:
    """Write ``df`` to a new folder. ``options`` go to the format's writer, over the defaults of ``csv``."""
    csv = format == "csv"
    rows = df.select(*_texts(df.schema, _escaped)) if csv else df
    rows.write.mode("errorifexists").format(format).options(**{**(_CSV if csv else {}), **(options or {})}).save(path)


def load_text(
    spark: SparkSession, path: str, schema: T.StructType, format: str = "csv", options: Mapping[str, str] | None = None
) -> DataFrame:
    """Load an export under its declared schema; pass the reader the delimiter and quotes it was written with."""
    csv = format == "csv"
    chosen = {**(_CSV if csv else {}), **(options or {})}
    rows = spark.read.format(format).schema(schema).options(**chosen).load(path)
    return rows.select(*_texts(schema, _unescaped)) if csv else rows
