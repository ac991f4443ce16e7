"""SimHash near-deduplication (Charikar, 2002) with pivot-based candidate pruning.

Each distinct fingerprint's coordinates are its Hamming distances to fixed reference fingerprints (pivots). By the
triangle inequality, the difference in any coordinate is a lower bound on the distance between two fingerprints, so
a pair is pruned when its largest difference exceeds the threshold. Only the remaining pairs are compared exactly.

The pivot table is partitioned into size-bounded buckets such that every near-duplicate pair shares a bucket.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
)

from pulsefold.execution import collect_bounded, materialize, union_all
from pulsefold.llm.buffers import rebatch_by_group
from pulsefold.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    union_components,
)
from pulsefold.llm.staging import limit_arrow_batch_size
from pulsefold.operators.arrays import to_matrix

BITS = 64
HASH_SEED = 42
SHINGLES_PER_STEP = 1 << 15
MAX_MASKS = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer. A bit is set if over half of the shingles' XXH64 hashes set it."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    n_pivots: int = 32,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ in at most ``max_distance`` bits.

    Reads only ``doc_id`` and ``text``. Returns one row per document with ``doc_id``, ``fingerprint`` (a signed long)
    and ``component_id``, the smallest id in its group. ASCII letters are lowercased and texts are hashed in full.
    A text shorter than a shingle is one shingle; null and empty texts have fingerprint zero and are linked as usual.

    Rows with the same id are treated as one document, using their smallest fingerprint. Rows with a null id are
    dropped. ``n_pivots`` and ``max_bucket_size`` (the most fingerprints searched together) do not affect the result.
    """
    if max_bucket_size < 2**max_distance:
        raise ValueError("A cell has to hold at least 2 ** max_distance fingerprints.")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text or b"", shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    limit_arrow_batch_size(docs.sparkSession)
    doc_fingerprints = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        simhash(col("text").cast("binary")).alias("fingerprint"),
    )
    doc_fingerprints = materialize(
        doc_fingerprints.groupBy("doc_id").agg(
            F.min("fingerprint").alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(
        link_fingerprints(
            distinct_fingerprints, max_distance, n_pivots, max_bucket_size
        )
    )
    groups = distinct_fingerprints.join(roots, "node", "left").withColumn(
        "component_id", coalesce("root", "node")
    )
    return doc_fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = groups.where(col("doc_id") == col("component_id")).select("doc_id")
    canonical_rows = docs.select(
        col("doc_id").cast("long"), struct("*").alias("row")
    ).join(canonical_ids, "doc_id", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduped = (
        canonical_rows.withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
    )
    return deduped.union(docs.where(col("doc_id").isNull()))


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    n_pivots: int,
    max_bucket_size: int,
) -> DataFrame:
    """Return edges that connect the ``node`` ids of all ``fingerprint`` pairs within ``max_distance`` bits."""
    pivots = [
        _to_signed_int64(xxhash.xxh64_intdigest(f"pivot {i}")) for i in range(n_pivots)
    ]
    coordinates = array(
        *(
            bit_count(col("fingerprint").bitwiseXOR(pivot)).cast("byte")
            for pivot in pivots
        )
    )
    bucketed = _assign_buckets(
        distinct_fingerprints, max_distance + 1, max_bucket_size
    ).select("cell", "node", "fingerprint")
    # Compute the pivot distances after the shuffle, since they take more space than the fingerprint itself.
    pivot_table = bucketed.repartition("cell").withColumn("coordinates", coordinates)
    return pivot_table.sortWithinPartitions("cell", col("coordinates")[0]).mapInArrow(
        lambda batches: (
            _search_table(batch, max_distance)
            for batch in rebatch_by_group(batches, "cell")
        ),
        LINKS_SCHEMA,
    )


def _to_signed_int64(value: int) -> int:
    return (value + 2 ** (BITS - 1)) % 2**BITS - 2 ** (BITS - 1)


def _subdivide_mask(fixed_mask: int, n_shares: int) -> list[int]:
    free_bits = [1 << bit for bit in range(BITS) if not fixed_mask >> bit & 1]
    return [
        _to_signed_int64(fixed_mask | sum(free_bits[band::n_shares]))
        for band in range(n_shares)
    ]


def _assign_buckets(
    distinct_fingerprints: DataFrame, n_shares: int, max_bucket_size: int
) -> DataFrame:
    """Replicate each fingerprint into buckets of at most ``max_bucket_size`` rows that agree on the ``fixed`` bits.

    The bits are split into ``n_shares`` bands, one more than the maximum distance, so a near-duplicate pair matches
    on at least one full band. Oversized buckets are subdivided in the same way on the remaining free bits.
    """
    completed, masks = [], [0]
    pending = distinct_fingerprints.withColumns(
        {"cell": lit(0).cast("long"), "fixed": lit(0).cast("long")}
    )
    while True:
        band_masks = map_from_arrays(
            lit(masks), array(*(lit(_subdivide_mask(mask, n_shares)) for mask in masks))
        )
        pending = pending.withColumn(
            "fixed", explode(band_masks.cast("map<long, array<long>>")[col("fixed")])
        )
        pending = pending.withColumn(
            "cell", xxhash64("cell", "fixed", expr("fingerprint & fixed"))
        )
        oversized_buckets = materialize(
            pending.groupBy("cell", "fixed")
            .count()
            .where(col("count") > max_bucket_size)
        )
        masks = [
            row.fixed
            for row in collect_bounded(
                oversized_buckets.select("fixed").distinct(), MAX_MASKS, "bit masks"
            )
        ]
        if not masks:
            return union_all([*completed, pending])
        completed.append(
            pending.join(oversized_buckets.select("cell"), "cell", "left_anti")
        )
        pending = materialize(
            pending.join(oversized_buckets.select("cell"), "cell", "left_semi")
        )


def _search_table(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Scan buckets sorted by first coordinate, and return edges linking matched fingerprints to their component root."""
    buckets = batch["cell"].to_numpy()
    nodes = batch["node"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    coordinates = to_matrix(batch["coordinates"])
    roots = left = np.arange(len(batch))
    for offset in range(1, len(batch)):
        left = left[left + offset < len(batch)]
        in_range = coordinates[left + offset, 0] - coordinates[left, 0] <= max_distance
        left = left[in_range & (buckets[left + offset] == buckets[left])]
        if not len(left):
            break
        candidates = left[
            np.abs(coordinates[left + offset] - coordinates[left]).max(1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates + offset] ^ fingerprints[candidates]
            )
            <= max_distance
        ]
        roots = union_components(roots, matches, matches + offset)
    edges = np.sort([nodes, nodes[roots]], axis=0)[:, nodes != nodes[roots]]
    return pa.record_batch({"node": edges[1], "root": edges[0]})
