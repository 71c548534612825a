"""Read and write CSV files with a header, using a dialect that round-trips values losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Quotes are escaped by doubling (RFC 4180). Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ``df`` to a new folder with one CSV file per task. Fails if the path exists."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n", compression=compression).csv(path)


def read_csv(
    spark: SparkSession, path: str, ddl: str, separator: str = ","
) -> DataFrame:
    """Read CSV files with an explicit schema. A header mismatch or malformed row fails the job."""
    reader = spark.read.schema(ddl).options(
        **_CSV_OPTIONS,
        sep=separator,
        # Only string columns can contain newlines. With multiLine off, Spark can split large files.
        multiLine="string" in ddl,
        # Spark reads an empty field as this sentinel and the sentinel as null. The default is the
        # empty string, which would turn a quoted "" into null as well.
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path)
