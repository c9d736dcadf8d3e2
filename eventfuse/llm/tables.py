"""Helpers shared by the corpus operators: stored intermediate tables and skew-proof scans."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir

#: Regular-expression class of the white space that separates words.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees: a lost executor costs its
    own tasks only, and an expensive scan is not repeated. The folder is never reused; give
    the shared folder an expiry, as for any checkpoint.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int):
    """Jobs that run inside this block hand at most `rows` rows at once to Python, and read as many from Parquet.

    Spark bounds these batches by their rows alone, so long rows need a small number.
    """
    names = "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, rows)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def share(spark: SparkSession, value):
    """A function that gives tasks a copy of `value`, rebuilt once in each worker process.

    Classes of this package travel with it, so workers need no installed copy of the package.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def get():
        if not hasattr(packed, "rebuilt"):
            packed.rebuilt = cloudpickle.loads(packed.value)
        return packed.rebuilt

    return get


def prefix_scan(
    df: DataFrame, group: list[str], block: str, order: list[str], values: dict[str, tuple[str, str]]
) -> DataFrame:
    """Running totals over each group's rows without ever holding a group in one task.

    `block` cuts a group into ordered pieces (all rows of a lower block come first); `order`
    sorts the rows inside a block. `values` maps a new column to (`sum` or `max`, column) and
    receives the total over all rows before the current one: 0 for a first `sum`, NULL for a
    first `max`. Blocks are scanned in parallel; only one total per block is scanned serially.
    `group` and `block` must not be NULL.
    """
    ops = {"sum": F.sum, "max": F.max}
    inside = Window.partitionBy(*group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*group, block).agg(*(ops[op](col).alias(f"_all_{new}") for new, (op, col) in values.items()))
    totals = totals.select(
        *group, block, *(ops[op](f"_all_{new}").over(before).alias(f"_before_{new}") for new, (op, _) in values.items())
    )

    def joined(new: str, op: str, col: str) -> Column:
        here = ops[op](col).over(inside)
        if op == "sum":
            return F.coalesce(here, F.lit(0)) + F.coalesce(F.col(f"_before_{new}"), F.lit(0))
        return F.greatest(here, F.col(f"_before_{new}"))

    return (
        df.join(totals, [*group, block])
        .withColumns({new: joined(new, op, col) for new, (op, col) in values.items()})
        .drop(*(f"_before_{new}" for new in values))
    )
