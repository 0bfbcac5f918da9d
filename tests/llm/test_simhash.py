import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tablewright.llm.components import EDGE_SCHEMA, connected_components
from tablewright.llm.gray_index import find_similar_pairs, with_gray_rank
from tablewright.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
    text_fingerprint,
)
from tests.llm.corpora import DOC_SCHEMA, LONG_TEXT, generate_text
from tests.support import assert_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def generate_clustered_fingerprints(count, seed):
    """Generate fingerprints by random walks of a few bit flips per step, giving chains, near misses and singletons."""
    rng = random.Random(seed)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.2
            else rng.choice(fingerprints[-20:]) ^ flip_mask
        )
    return [to_signed_int64(value) for value in fingerprints]


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def within_hamming_distance(a, b, max_distance=3):
    return ((a ^ b) % 2**64).bit_count() <= max_distance


@pytest.mark.parametrize(
    "text, shingles",
    [
        (" \t\n", []),
        ("Ünï", ["Ünï"]),
        ("A\x0bb\xa0c", ["a b\xa0c"]),
        ("a b c D", ["a b c", "b c d"]),
        ("a a a a b", ["a a a", "a a a", "a a b"]),
        pytest.param("x " * 70_000, ["x x x"], id="long"),
    ],
)
def test_fingerprint_is_strict_bitwise_majority_of_shingle_hashes(text, shingles):
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )
    assert text_fingerprint(text.encode()) == to_signed_int64(majority)


def test_gray_rank_inverts_reflected_gray_code(table):
    ranks = [0, 1, 2, 3, 12345, 2**63 - 1, 2**63, 2**64 - 1]
    codes = [to_signed_int64(rank ^ rank >> 1) for rank in ranks]
    ranked = with_gray_rank(table([(code,) for code in codes], "fingerprint bigint"))
    assert_rows(ranked, [(code, rank - 2**63) for code, rank in zip(codes, ranks)])


@pytest.mark.parametrize("bits", [0, 3, 6])
def test_pruning_within_shards_preserves_all_similar_pairs(bits):
    values = sorted(set(generate_clustered_fingerprints(500, bits)))
    left = np.array(values[:330])
    right = np.array(values[300:])
    actual = [
        pair for batch in find_similar_pairs(left, right, bits) for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (a, b)
        for a in values[:330]
        for b in values[300:]
        if within_hamming_distance(a, b, bits)
    ]


def test_groups_match_brute_force_with_multilevel_index(table, as_if_large):
    fingerprints = generate_clustered_fingerprints(400, 1)
    fingerprints += [fingerprints[77]] * 200
    edges = [
        (a, b)
        for a in range(len(fingerprints))
        for b in range(a)
        if within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    expected = brute_force_components(range(len(fingerprints)), edges)
    groups = group_fingerprints(
        table(enumerate(fingerprints), "id bigint, fingerprint bigint"), shard_size=12
    )
    assert_rows(
        groups,
        [
            (row_id, value, expected[row_id])
            for row_id, value in enumerate(fingerprints)
        ],
    )


def test_connected_components_merge_across_tasks(table):
    chain = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table(edges, EDGE_SCHEMA).repartition(4), links_per_task=10
    )
    assert_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_keeps_one_document_per_near_duplicate_group(odd_docs, table):
    extra_docs = table(
        [
            (7, LONG_TEXT.upper().replace("Ü", "ü") + " One more line."),
            (8, generate_text(8, 300)),
        ],
        DOC_SCHEMA,
    )
    docs = odd_docs.unionByName(extra_docs, allowMissingColumns=True)
    assert_rows(
        drop_near_duplicates(docs),
        docs.filter("doc_id IN (1, 4, 6, 8) OR doc_id IS NULL").distinct(),
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_keeps_one_row_per_group_with_duplicate_and_null_ids(
    table, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    first, second, third, null_id_text = (generate_text(seed, 80) for seed in range(4))
    expected = [(1, first), (2, second), (2, third), (None, null_id_text)]
    duplicates = [
        (2, first),
        (None, second),
        *[(None, null_id_text)] * 40,
        *[(3, third)] * 40,
    ]
    assert_rows(
        drop_near_duplicates(table(expected + duplicates, DOC_SCHEMA)), expected
    )


def test_empty_table_has_no_groups(table):
    groups = find_near_duplicate_groups(table([], DOC_SCHEMA))
    assert (groups.columns, groups.collect()) == (
        ["doc_id", "fingerprint", "component_id"],
        [],
    )
