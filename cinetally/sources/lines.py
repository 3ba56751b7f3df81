"""Reading delimited text files as lines, minus the first line of every file.

The input layout is positional and its first line is a header, but files are
not trusted to carry one: the first line of each file is dropped whatever it
holds. Spark's CSV reader could skip headers, but it also drops blank and
whitespace-only lines and treats quote characters specially, which would
change the data. So the files are read with the plain text reader and the
first line of each file is found per partition:

* every row carries a key, from the hidden ``_metadata`` columns: a hash of
  its file's path in the split that starts at byte 0, and zero in all others;
* a file's first line is the first row of the split that starts at byte 0,
  and that split is read by exactly one task, front to back;
* an Arrow-batched function walks each partition's keys once and flags the
  row where a new key other than zero begins; the flagged rows are dropped.

Only this one number a line travels to Python; the lines stay in the JVM.
Nothing is shuffled, so the scan scales with the number of splits like any
text read. Two different files would be confused only if they were read
back to back in one task and their paths had the same 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _first_line_udf():
    """The per-partition flagging function as a pandas UDF.

    Built inside a function so that Spark ships it to the executors by value:
    they need numpy and pandas, not this package.
    """

    def first_line_flags(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        previous = 0
        for series in batches:
            keys = series.to_numpy()
            before = np.concatenate(([previous], keys[:-1])) if len(keys) else keys
            yield pd.Series((keys != 0) & (keys != before))
            previous = keys[-1] if len(keys) else previous

    # Nondeterministic: Catalyst must not push later filters below it, since
    # the flag depends on seeing every row of the partition in read order.
    return pandas_udf(first_line_flags, "boolean").asNondeterministic()


def scan_lines(spark: SparkSession, path: str | list[str], *, with_file: bool = False) -> DataFrame:
    """Lines of a text file or of every file under a folder, minus each file's first line.

    Files whose names start with ``_`` or ``.`` are skipped, sub-folders are
    read too, and line breaks (``\\n``, ``\\r\\n`` or ``\\r``) are removed. Blank
    lines and repeated lines stay. Returns ``DataFrame[line: string]``, or
    ``DataFrame[file: string, line: string]`` with ``with_file=True``.
    """
    paths = [path] if isinstance(path, str) else list(path)
    file_path = F.col("_metadata.file_path")
    raw = (
        spark.read.format("text")
        .option("recursiveFileLookup", "true")
        .load(paths)
        # Spark itself keeps a name such as _x=1.csv, which looks like a partition folder.
        .where(~F.col("_metadata.file_name").rlike("^[_.]"))
        .select(
            F.col("value").alias("line"),
            file_path.alias("file"),
            # Never zero for the split at byte 0: the lowest bit is set.
            F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64(file_path).bitwiseOR(F.lit(1)))
            .otherwise(F.lit(0))
            .alias("_key"),
        )
    )
    flagged = raw.withColumn("_first", _first_line_udf()("_key"))
    return flagged.where(~F.col("_first")).select(*(["file"] if with_file else []), "line")
