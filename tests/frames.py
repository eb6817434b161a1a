"""Helpers for building small DataFrames and inspecting results and query plans."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.operators.shaping import to_struct_type, create_literal_df

FAILURE_MESSAGE = "made-up failure"


def frame(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return create_literal_df(spark, rows, schema)


def create_sparse_df(spark: SparkSession, schema: str, *rows: dict) -> DataFrame:
    """Create a DataFrame from dicts, filling omitted columns with null."""
    columns = to_struct_type(schema).names
    assert all(row.keys() <= set(columns) for row in rows)
    return create_literal_df(
        spark, [[row.get(name) for name in columns] for row in rows], schema
    )


def rows_of(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert rows_of(df) == Counter(expected)


def assert_expression_results(
    spark: SparkSession, data_type: str, expression: Column, cases: dict
) -> None:
    """Assert that the expression, applied to a column ``x`` of ``data_type``, maps each ``cases`` key to its value."""
    inputs = frame(spark, f"x {data_type}", *((value,) for value in cases))
    assert (
        dict(
            zip(
                cases,
                (result for (result,) in inputs.select(expression).collect()),
                strict=True,
            )
        )
        == cases
    )


def inject_failure(df: DataFrame, column: str, condition: str) -> DataFrame:
    """Return ``df`` with ``column`` set to raise an error inside a task for rows matching ``condition``."""
    failure = F.when(F.expr(condition), F.raise_error(F.lit(FAILURE_MESSAGE)))
    return df.repartition(2).withColumn(column, failure.otherwise(F.col(column)))


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output without capturing stdout, which isn't thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def watching_writes(
    spark: SparkSession, watch: Callable[[str], None]
) -> Iterator[None]:
    """Call ``watch`` with the plan of every DataFrame written by any thread. A job's result is often just a scan."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    with mock.patch.object(
        df_class,
        "write",
        property(lambda df: watch(get_query_plan(df)) or get_writer(df)),
    ):
        yield


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written by its exchanges."""

    def count_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return written + sum(
            count_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())
