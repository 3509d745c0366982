import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.session import scoped_settings
from tests.llm.corpus import INTERNAL_COLUMN_NAMES


@pytest.fixture(scope="package", autouse=True)
def small_plans(spark):
    """Reduce shuffle partitions and disable whole-stage codegen, which takes longer than execution on tiny inputs."""
    with scoped_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.codegen.wholeStage": "false"},
    ):
        yield


@pytest.fixture(scope="package")
def frame(spark):
    """Return a factory that creates a DataFrame from tuples. Omitted trailing columns are null."""

    def create_df(rows, schema="doc_id long, text string"):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
            )
        )

    return create_df


@pytest.fixture(scope="package")
def cluttered():
    """Return a function that adds columns with internal and caller-supplied names to test for name collisions.

    Each added column holds its own name as a literal.
    """
    return lambda df, *extra_names: df.withColumns(
        {name: lit(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )
