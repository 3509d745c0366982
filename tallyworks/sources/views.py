"""Named views that let reports and ad hoc SQL share a definition."""

from pyspark.sql import DataFrame

from tallyworks.sources.storage import Location


def quote_qualified_name(name: str) -> str:
    """Quote each part of a dot-separated catalog name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def replace_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` from ``df`` and return a DataFrame that reads it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_view(location: Location, name: str) -> None:
    """Create or replace a catalog view over a stored Parquet table so that other sessions can read it."""
    path = location.path.replace("`", "``")
    location.spark.sql(
        f"CREATE OR REPLACE VIEW {quote_qualified_name(name)} AS SELECT * FROM parquet.`{path}`"
    )
