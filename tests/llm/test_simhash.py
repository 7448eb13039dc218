import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    document,
    edge_case_documents,
    random_text,
    read_table_rows,
    table,
    replace_words,
)
from tillwatch.llm.kernels.vantage_tree import (
    ALL_BITS,
    HammingBall,
    VantagePointTree,
    covering_balls,
)
from tillwatch.llm.queries import simhash_near_dedup
from tillwatch.llm.simhash import drop_near_duplicates, fingerprint_components


def clustered_points(radius: int) -> list[int]:
    """Generate random fingerprints, a dense cluster, and chains with Hamming steps of ``radius`` or ``radius + 1``."""
    rng = random.Random(radius)

    def flip_bits(point: int, n_bits: int, bit_width: int = 64) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    points = [rng.getrandbits(64) for _ in range(500)]
    points += [
        flip_bits(points[0], rng.randint(1, 6), bit_width=12) for _ in range(500)
    ]
    for point in points[:100]:
        for _ in range(8):
            points.append(point := flip_bits(point, radius + (rng.random() < 0.2)))
    return sorted({point - 2**63 for point in points})


@pytest.mark.parametrize("radius", range(9))
def test_hamming_balls_cover_search_radius(radius):
    balls = covering_balls(radius)
    assert sum(ball.mask for ball in balls) == ALL_BITS
    assert sum(ball.radius + 1 for ball in balls) == radius + 1


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    tree = VantagePointTree(
        points, [covering_balls(4)[0], HammingBall(ALL_BITS, 4)], leaf_size=50
    )
    n_comparisons = sum(
        len(queries) * len(tree.leaves[leaf]) for leaf, queries in tree.search(points)
    )
    assert n_comparisons < 0.03 * len(points) ** 2


@pytest.mark.side_by_side
@pytest.mark.parametrize(("radius", "tasks"), [(4, 2), (4, 40), (3, 12), (6, 12)])
def test_sharded_search_matches_brute_force_connected_components(spark, radius, tasks):
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    points = clustered_points(radius)
    groups = brute_force.hamming_groups(points, radius)
    result = fingerprint_components(
        spark.createDataFrame(pa.table({"fingerprint": points})), radius
    )
    assert_same_rows(
        result,
        [(point, min(group)) for point, group in groups.items() if point > min(group)],
    )


@pytest.mark.side_by_side
def test_tiny_corpus_matches_brute_force(spark, data_dirs):
    expected = brute_force.near_duplicates(
        read_table_rows(data_dirs["tiny"], "documents")
    )
    assert_same_rows(simhash_near_dedup(spark, data_dirs["tiny"]), expected)


@pytest.mark.side_by_side
@pytest.mark.settings(
    {"spark.tillwatch.hotGroupRows": "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
)
def test_edge_case_rows_and_skewed_groups_match_brute_force_and_deduplicate_to_one_row_per_group(
    spark, tmp_path
):
    original = random_text("original", 600)
    near_duplicates = [
        document(doc_id, replace_words(original, [doc_id * 9])) for doc_id in range(30)
    ]
    rows = [
        *edge_case_documents(),
        *near_duplicates,
        *(document(doc_id, original.upper()) for doc_id in range(30, 60)),
    ]
    documents = table(spark, tmp_path, "documents", rows)
    expected = brute_force.near_duplicates(rows)
    assert_same_rows(simhash_near_dedup(spark, str(tmp_path)), expected)

    deduplicated = collect_rows(drop_near_duplicates(documents))
    expected_by_row = {
        (*row, *CONFLICTING_COLUMNS): expected_row
        for row, expected_row in zip(rows, expected)
    }
    groups = brute_force.hamming_groups(
        [int(fingerprint, 16) for _, fingerprint, _ in expected], 4
    )
    assert sorted(
        min(groups[int(expected_by_row[row][1], 16)]) for row in deduplicated
    ) == sorted(map(min, set(groups.values())))
    assert all(row[0] == expected_by_row[row][2] for row in deduplicated)
