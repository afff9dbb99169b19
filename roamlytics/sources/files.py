"""Text files in and out: fixed-schema line readers and delimited tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Every line of the given files or folders as ``line`` (a repeated path is read again).

    Only ``\\n`` ends a line, so a carriage return stays part of its line for the parsers
    to handle.  Folders are read with all their subfolders, whatever their names.  The schema is
    fixed: one string column.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    # One scan packs all distinct paths into partitions; Spark lists a repeated path once,
    # so each further repetition level is one more scan of the paths repeated that often.
    times = Counter(paths)
    distinct = list(dict.fromkeys(paths))
    scans = []
    for level in range(max(times.values())):
        chosen = [p for p in distinct if times[p] > level]
        scans.append(spark.read.schema("value string").options(lineSep="\n", recursiveFileLookup="true").text(chosen))
    lines = reduce(DataFrame.unionByName, scans)
    return lines.select(F.col("value").alias("line"))


# How delimited tables are written and read, so that every text comes back as it was: edge
# spaces, quotes, backslashes and carriage returns stay, and an empty text is not a null.
TEXT_OPTIONS = {"lineSep": "\n", "nullValue": "\\N", "escape": '"',
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_text_table(df: DataFrame, out_dir: str, sep: str = "\t") -> None:
    """Write a flat frame as delimited text files with a header line."""
    df.write.mode("errorifexists").options(**TEXT_OPTIONS).option("sep", sep).option("header", True).csv(out_dir)


def read_text_table(spark: SparkSession, in_dir: str, schema: str, sep: str = "\t") -> DataFrame:
    """Read back a folder written by ``write_text_table`` with its known schema."""
    return spark.read.schema(schema).options(**TEXT_OPTIONS).option("sep", sep).option("header", True).csv(in_dir)
