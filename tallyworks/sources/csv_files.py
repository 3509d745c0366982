"""Lossless CSV reading and writing.

Fields are quoted as in RFC 4180. Null is written as an empty field and the empty string as ``""``, so the two
remain distinct from each other and from the literal string ``NA``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyworks.sources.storage import Location

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The CSV reader converts nullValue to null even inside quotes, so the default (the empty string) would
# turn "" into null. This sentinel uses Unicode noncharacters, which do not occur in normal text.
NULL_MARKER = "\ufdd0null\ufdd1"


def write_csv(df: DataFrame, location: Location) -> DataFrame:
    """Overwrite ``location`` with one CSV file per partition of ``df`` and return the data read back."""
    df.write.options(**CSV_OPTIONS).csv(location.path, mode="overwrite")
    return read_csv(location, df.schema)


def read_csv(location: Location, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. Values may span lines, so each file is read by a single task."""
    reader = location.spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.options(multiLine=True, nullValue=NULL_MARKER).csv(location.path)
