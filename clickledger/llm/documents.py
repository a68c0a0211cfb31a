"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.session import default_options
from clickledger.sources.folders import new_scratch_folder

# Estimated per-row overhead, so that rows with empty text still count toward a task's size.
ROW_BYTES = 64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression used directly inside an array function is re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a column, replacing any existing column of the same name."""
    struct_col = unique_column_name(df, "_fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def apply_and_filter(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column | str
) -> DataFrame:
    """Filter on an operator's output and return the input columns with the operator's ``text``.

    The other columns are passed through in a struct so the operator cannot overwrite them.
    """
    other_cols = [name for name in docs.columns if name != "text"]
    quoted_cols = [F.col("`" + name.replace("`", "``") + "`") for name in other_cols]
    result = operator(
        docs.select("doc_id", "text", F.struct(*quoted_cols).alias("others"))
    )
    restored = {name: F.col("others")[name].alias(name) for name in other_cols}
    return result.where(condition).select(
        *(restored.get(name, "text") for name in docs.columns)
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def rank_within_id(*partition_cols: str) -> Column:
    """Return the row number within each ``doc_id``, ordered by ``text`` descending.

    Pass the columns that the data is already partitioned by to avoid another shuffle.
    """
    id_window = Window.partitionBy(*partition_cols, "doc_id")
    return F.row_number().over(id_window.orderBy(F.desc("text")))


def deduplicate_by_id(texts: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate ``select_texts_with_id`` output by ``doc_id``, keeping the greatest text."""
    return (
        texts.withColumn("rank", rank_within_id(*partition_cols))
        .where("rank = 1")
        .drop("rank")
    )


def estimate_partition_count(texts: DataFrame, target_bytes: int) -> int:
    """Estimate the number of ``target_bytes`` partitions needed, with at least one per core."""
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES)).first()[0]
        or 0
    )
    return max(
        -(-total_bytes // target_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_round_robin(
    df: DataFrame, group_id_col: str, num_groups: int
) -> DataFrame:
    """Assign groups to partitions round-robin by id; hashing so few keys would cause skew."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(num_groups, shuffle_partitions), group_id_col)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, letting Spark clean up its shuffle files.

    ``path`` must be a new directory and defaults to one in shared scratch storage.
    """
    path = path or new_scratch_folder(df.sparkSession)
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with default_options(df.sparkSession, cleanup_conf):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
