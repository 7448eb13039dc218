"""SimHash near-duplicate detection, using vantage-point trees for exact Hamming range search.

Fingerprints are deduplicated first, so exact copies become a single point. The top levels of a tree are built from a
bounded sample, and their leaves define the shards. Each fingerprint has one home shard and is replicated to other
shards that the triangle inequality cannot prune. Each task builds the rest of the tree over its shard's own points and
queries it with those points and the replicas. The sample only affects load balancing, never the result.

One tree is built for each of ``vantage_tree.covering_balls``, which keeps replication low. Tasks emit one edge per
point instead of all matching pairs, and the edges from all shards are merged into connected components.
"""

import math
from collections.abc import Iterator
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    DOC_KEY,
    ROW_COLUMN,
    key_columns,
    to_keyed_bytes,
    unpack_rows,
    pack_row,
)
from tillwatch.llm.kernels.vantage_tree import (
    ALL_BITS,
    HammingBall,
    VantagePointTree,
    covering_balls,
    find_connected_components,
)
from tillwatch.llm.steps import as_step, map_batches, map_rows, step
from tillwatch.runtime.sizes import get_shuffle_partitions
from tillwatch.runtime.workspace import saved_and_counted
from tillwatch.skew.graphs import find_min_reachable_nodes
from tillwatch.skew.hot_keys import salted_join

HASH_SEED = 42

_SHINGLES_PER_BLOCK = 1 << 15
_BATCHES_PER_DESCENT = 50
_SHARD_POINTS = 250_000
_SAMPLES_PER_SHARD = 32
_MAX_SAMPLES = 1 << 21
_MAX_DISTANCE = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: a bit is set if it is set in the XXH64 of more than half the word shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than ``shingle_words`` forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each input row's ``doc_id``, signed ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    Null or empty text has fingerprint 0, which is matched like any other. Long text is never truncated.
    Rows with null or duplicate ids are matched on their own text; if all of a group's ids are null, so is its
    ``component_id``. Other columns are ignored, and empty input produces no rows.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, choosing the lowest id and preserving all columns."""
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    is_canonical = F.struct(*DOC_KEY) == F.struct(
        *(f"first.{name}" for name in DOC_KEY)
    )
    key_counts = step(grouped.where(is_canonical).groupBy(*DOC_KEY).count())
    keyed_rows = documents.select(pack_row(), *key_columns())
    unique_keys = key_counts.where(F.col("count") == 1)
    duplicate_keys = key_counts.where(F.col("count") > 1)
    unique_rows = unpack_rows(keyed_rows.join(unique_keys, DOC_KEY, "left_semi"))
    if duplicate_keys.isEmpty():
        return unique_rows
    # Spark also applies the window group limit before the shuffle, so a heavily duplicated row does not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy(F.to_json(ROW_COLUMN))
    )
    ranked = keyed_rows.join(duplicate_keys, DOC_KEY, "left_semi").withColumn(
        "copy", row_number
    )
    return unique_rows.union(unpack_rows(ranked.where(F.col("copy") == 1)))


@as_step
def fingerprint_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` to the minimum of its connected ``component``, omitting the minima themselves."""
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_DISTANCE}.")
    points, n_points = saved_and_counted(fingerprints.select("fingerprint").distinct())
    balls = covering_balls(max_distance)

    def find_edges(shard: pa.Table) -> pa.Table:
        unsorted = shard["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(unsorted)
        members = unsorted[order]
        is_resident = shard["is_resident"].to_numpy()[order]
        roots = find_connected_components(
            members, is_resident, balls[shard["tree"][0].as_py()], max_distance
        )
        non_root = roots != members
        endpoints = members[non_root].view(np.int64), roots[non_root].view(np.int64)
        return pa.table({"high": np.maximum(*endpoints), "low": np.minimum(*endpoints)})

    shards = _assign_to_shards(
        points, _build_shard_trees(points, n_points, balls, max_distance)
    ).groupBy("tree", "shard")
    return find_min_reachable_nodes(
        step(shards.applyInArrow(find_edges, "high long, low long"))
    ).toDF("fingerprint", "component")


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, key and ``fingerprint``, plus the key and id of its group's ``first`` row."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")

    def hash_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((*ids, fingerprint(text, shingle_words)) for *ids, text in rows)

    hashed = step(
        map_rows(
            to_keyed_bytes(documents),
            hash_rows,
            "doc_id long, id long, text_hash long, fingerprint long",
        )
    )
    components = fingerprint_components(hashed, max_distance)
    salt_key = F.struct(*DOC_KEY)
    joined = salted_join(
        hashed, components, ["fingerprint"], spread_by=salt_key, how="left"
    )
    labelled = step(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_docs = step(
        labelled.groupBy("component").agg(
            F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
        )
    )
    return salted_join(labelled, canonical_docs, ["component"], spread_by=salt_key)


def _build_shard_trees(
    points: DataFrame, n_points: int, balls: list[HammingBall], max_distance: int
) -> list[VantagePointTree]:
    """Build the top levels of each Hamming ball's tree from a sample of at most ``_MAX_SAMPLES`` points."""
    n_shards = math.ceil(
        max(n_points / _SHARD_POINTS, get_shuffle_partitions(points) / len(balls))
    )
    sample_size = min(n_shards * _SAMPLES_PER_SHARD, _MAX_SAMPLES)
    sample_table = (
        points.sample(sample_size / max(n_points, sample_size), seed=0)
        .limit(_MAX_SAMPLES)
        .toArrow()
    )
    sample = sample_table["fingerprint"].to_numpy().view(np.uint64)
    leaf_size = math.ceil(sample_size / n_shards)
    return [
        VantagePointTree(sample, [ball, HammingBall(ALL_BITS, max_distance)], leaf_size)
        for ball in balls
    ]


def _assign_to_shards(points: DataFrame, trees: list[VantagePointTree]) -> DataFrame:
    """Per ``tree``, emit each ``fingerprint`` for its home ``shard`` (``is_resident``) and each shard it must probe."""

    def route_points(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch_group in batched(batches, _BATCHES_PER_DESCENT):
            hashes = pa.Table.from_batches(batch_group)["fingerprint"].to_numpy()
            for tree_id, tree in enumerate(trees):
                home_shards = np.empty(len(hashes), np.int64)
                for shard, members in tree.search(
                    hashes.view(np.uint64), own_leaf_only=True
                ):
                    home_shards[members] = shard
                    yield tree_id, shard, True, hashes[members]
                # Two neighbours each reach the other's shard, so replicating only to lower-numbered shards is enough.
                for shard, candidates in tree.search(hashes.view(np.uint64)):
                    yield tree_id, shard, False, hashes[
                        candidates[home_shards[candidates] > shard]
                    ]

    routed = map_batches(
        points,
        route_points,
        "tree int, shard int, is_resident boolean, fingerprint array<long>",
    )
    return routed.withColumn("fingerprint", F.explode("fingerprint"))
