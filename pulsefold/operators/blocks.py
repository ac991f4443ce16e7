"""Apply vectorised functions to bounded blocks of rows, together with the lookup rows for their key.

A ``CogroupFunc`` takes two Arrow tables, a block of rows for one key and all lookup rows for that key, and
yields dictionaries of output columns. Keys missing from either side produce no output.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsefold.execution import broadcast_if_small, collect_if_small, materialize_lookup
from pulsefold.functions.hashing import hash_bucket, uniform
from pulsefold.operators.arrays import (
    coalesce_batches,
    to_matrix,
    single_row_columns,
    iter_groups,
)

CogroupFunc = Callable[[pa.Table, pa.Table], Iterator[Mapping]]

BLOCK_ROWS = 1 << 15
# Sums over more tasks than this use two-stage aggregation.
MAX_FAN_IN = 1024


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of ``df``, made nullable, with the columns in ``extra_ddl`` appended."""
    return StructType(
        df.schema.toNullable().fields + StructType.fromDDL(extra_ddl).fields
    )


def _conform_to_schema(columns: Mapping, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}, schema=schema)


def _concat_to_table(chunks: Iterable[Mapping], schema: pa.Schema) -> pa.Table:
    return pa.concat_tables(
        [schema.empty_table(), *(_conform_to_schema(chunk, schema) for chunk in chunks)]
    ).combine_chunks()


def apply_to_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Mapping]],
    schema: StructType,
    n_shares: int = 1,
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each complete group. The caller must bound the group size.

    Each group is replicated ``n_shares`` times, and the replicas split the work by the added ``share`` column.
    Set ``n_tasks`` for compute-heavy work on small inputs, which adaptive execution would coalesce into few tasks.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return _concat_to_table(func(group), arrow_schema)

    replicated = rows.withColumn("share", explode(sequence(lit(0), lit(n_shares - 1))))
    if n_tasks is None:
        return replicated.groupBy(*keys, "share").applyInArrow(process_group, schema)
    with_task = replicated.withColumn(
        "task", (pmod(F.hash(*keys), n_tasks) + col("share")) % n_tasks
    )
    return (
        with_task.repartitionById(n_tasks, "task")
        .groupBy("task", *keys, "share")
        .applyInArrow(process_group, schema)
    )


def cogroup_blocks(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    func: CogroupFunc,
    schema: StructType,
    block_rows: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Cogroup ``rows`` and ``lookup`` by key and apply ``func`` to each block.

    A key with more than ``block_rows`` rows is salted by ``row_id`` into blocks of about that size. Its
    lookup rows are replicated to every block, so there must be few of them. ``rows`` is scanned twice,
    unless ``sizes`` provides an estimated ``count`` per key.
    """
    keys, arrow_schema = list(keys), to_arrow_schema(schema)
    sizes = rows.groupBy(*keys).count() if sizes is None else sizes
    sizes = sizes.select(
        *keys, ceil(col("count") / (block_rows or BLOCK_ROWS)).alias("n_blocks")
    )
    skewed_keys = materialize_lookup(sizes.where(col("n_blocks") > 1))
    n_blocks = coalesce("n_blocks", lit(1))

    def group_by_block(df: DataFrame, block: Column) -> GroupedData:
        return (
            df.join(skewed_keys, keys, "left")
            .withColumn("block", block)
            .drop("n_blocks")
            .groupBy(*keys, "block")
        )

    def process_block(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        return _concat_to_table(
            func(block, lookup_rows) if len(block) and len(lookup_rows) else (),
            arrow_schema,
        )

    salted = group_by_block(rows, hash_bucket("block", "row_id", n_blocks))
    replicated = group_by_block(lookup, explode(sequence(lit(0), n_blocks - 1)))
    return salted.cogroup(replicated).applyInArrow(process_block, schema)


def apply_by_key(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    func: CogroupFunc,
    schema: StructType,
    n_elements: int,
    block_rows: int | None = None,
) -> DataFrame:
    """Apply ``func`` to rows and their matching lookup rows, such as a model per cohort.

    A small lookup table is broadcast to avoid shuffling ``rows``; one that may exceed the broadcast budget
    falls back to :func:`cogroup_blocks`. ``n_elements`` is an upper bound on the numeric values per lookup row.
    """
    local_lookup = collect_if_small(lookup, n_elements)
    if local_lookup is None:
        return cogroup_blocks(rows, lookup, [key], func, schema, block_rows)
    broadcast_lookup = rows.sparkSession.sparkContext.broadcast(local_lookup)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup_by_key = dict(iter_groups(broadcast_lookup.value.combine_chunks(), key))
        for table in coalesce_batches(batches):
            for value, block in iter_groups(table, key):
                for chunk in (
                    func(block, lookup_by_key[value]) if value in lookup_by_key else ()
                ):
                    yield from _conform_to_schema(chunk, arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def summarise_sample(
    examples: DataFrame,
    key: str,
    size: int,
    summarise: Callable[[np.ndarray, int], Mapping],
    summary_ddl: str,
) -> DataFrame:
    """Return one row per key by calling ``summarise`` on about ``size`` sampled feature rows and the key's row count.

    Samples are used only to choose split points. They are never empty, and are deterministic given the row ids.
    """
    sizes = examples.groupBy(key).agg(
        count("*").alias("n_rows"), F.min("row_id").alias("first_id")
    )
    sample = (
        examples.select(
            key, "row_id", "features", uniform("sample", key, "row_id").alias("draw")
        )
        .join(broadcast_if_small(sizes), key)
        .where(
            (col("draw") * col("n_rows") < size) | (col("row_id") == col("first_id"))
        )
    )

    def summarise_group(group: pa.Table) -> Iterator[dict]:
        summary = summarise(
            to_matrix(group.sort_by("draw")["features"]), group["n_rows"][0].as_py()
        )
        yield {key: group[key][:1]} | single_row_columns(**summary)

    return apply_to_groups(
        sample, [key], summarise_group, extend_schema(examples.select(key), summary_ddl)
    )


def sum_vectors(partials: DataFrame, keys: Sequence[str], n_tasks: int) -> DataFrame:
    """Return the element-wise sum per key of the partial ``vector`` arrays produced by ``n_tasks`` tasks."""
    vector_sum = Summarizer.sum(col("vector")).alias("vector")
    vectors = partials.withColumn("vector", array_to_vector("vector"))
    if n_tasks > MAX_FAN_IN:
        partition_group = floor(spark_partition_id() / MAX_FAN_IN)
        vectors = (
            vectors.withColumn("bundle", partition_group)
            .groupBy(*keys, "bundle")
            .agg(vector_sum)
        )
    return (
        vectors.groupBy(*keys)
        .agg(vector_sum)
        .withColumn("vector", vector_to_array("vector"))
    )
