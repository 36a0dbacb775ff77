"""Test SimHash and its covering tables against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    find_plan_nodes,
    generate_text,
    reference_component_ids,
)
from tickerloom.llm import queries
from tickerloom.llm.simhash import SimHash, drop_near_duplicates


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


@pytest.mark.parametrize(
    ("radius", "field"), [(0, 2), (1, 3), (2, 2), (2, 5), (3, 2), (3, 3)]
)
def test_masks_cover_all_bit_flips_within_hamming_radius(radius, field):
    masks = SimHash(radius=radius, field=field).masks()
    for bits in itertools.combinations([1 << bit for bit in range(64)], radius):
        assert any(mask & sum(bits) == 0 for mask in masks)


def test_bucket_size_is_bounded():
    assert max((~mask % 2**64).bit_count() for mask in SimHash().masks()) == 14


def test_duplicate_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    words = generate_text(500, seed=0).split()
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((2000 + n, "one of many copies") for n in range(100)),
    ]
    for id in [None, *rng.sample(range(1000, 2000), 200)]:
        words[rng.randrange(len(words))] = "drift"
        rows.append((id, " ".join(words)))
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    actual_df = queries.simhash_duplicates(spark, str(tmp_path))

    ids = [id for id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    distances = {
        (a, b): (fingerprints[a] ^ fingerprints[b]).bit_count() for a, b in pairs
    }
    assert {0, 1, 2, 3} <= set(distances.values())
    groups = reference_component_ids(
        ids, (pair for pair, distance in distances.items() if distance <= 2)
    )
    assert to_multiset(actual_df) == to_multiset(
        zip(ids, (f"{value:016x}" for value in fingerprints), groups)
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text_a, text_b, text_c = (generate_text(50, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a.upper().replace("É", "é")),
        (None, text_a),
        (3, text_b),
        (3, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (8, None), (9, ""), (10, " ")]
    assert to_multiset(
        drop_near_duplicates(create_documents_df(spark, rows))
    ) == to_multiset([rows[1], (3, text_b), (None, text_c), (8, None)])


def test_deduplication_shuffles_texts_once(spark):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [(1, "a text"), (2, "a text")])
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffle_keys = find_plan_nodes(
            deduplicated_df, r"Exchange hashpartitioning\(((?:cast\()?key)"
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffle_keys == ["key", "key"]
