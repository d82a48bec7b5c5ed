"""Test centre selection and the pruning of pairwise comparisons in large groups of sets."""

import random

import numpy as np

from footfall.llm.set_groups import (
    SimilarityConfig,
    link_similar_sets,
    pairwise_jaccard,
)
from tests.support import collect_sorted, make_df

MEMBERS_SCHEMA = "group bigint, set_id bigint, weight bigint, size bigint, body binary"
BASE_TOKENS = range(100)
LINK_COUNT_COMPARISON = SimilarityConfig(
    lambda body: np.frombuffer(body, "<u2"), 0.8, counts_links=True
)
CONNECTIVITY_COMPARISON = SimilarityConfig(
    LINK_COUNT_COMPARISON.tokens_of, 0.8, counts_links=False
)


def edited_copy(number):
    """Return the base set with five tokens replaced (Jaccard similarity 0.905 to the base, about 0.82 to other copies)."""
    unique_tokens = range(1_000 + 5 * number, 1_005 + 5 * number)
    return np.array(
        [*random.Random(number).sample(BASE_TOKENS, 95), *unique_tokens], "<u2"
    )


def stranger(number):
    return np.arange(20_000 + 10 * number, 20_010 + 10 * number, dtype="<u2")


def link_single_group(spark, token_sets):
    members_df = make_df(
        spark,
        MEMBERS_SCHEMA,
        [
            (0, set_id, 1, len(tokens), tokens.tobytes())
            for set_id, tokens in enumerate(token_sets)
        ],
    )
    return collect_sorted(
        link_similar_sets(
            members_df, lambda df: df, LINK_COUNT_COMPARISON, block_size=128
        )
    )


def test_centre_of_near_duplicates_reconstructs_base_set():
    sample = [*map(edited_copy, range(9))]
    assert pairwise_jaccard(sample).max() < LINK_COUNT_COMPARISON.core_threshold
    assert LINK_COUNT_COMPARISON.centre(sample).tolist() == [*BASE_TOKENS]


def test_centre_is_existing_member_without_majority_or_link_counting():
    base_set = np.array(BASE_TOKENS, "<u2")
    no_majority_sample = [
        *map(stranger, range(4)),
        edited_copy(0),
        base_set,
        edited_copy(1),
    ]
    assert LINK_COUNT_COMPARISON.centre(no_majority_sample) is base_set
    sample = [stranger(0), *map(edited_copy, range(8))]
    assert CONNECTIVITY_COMPARISON.centre(sample) is sample[1]


def test_large_near_duplicate_group_emits_one_row_per_set(spark):
    assert link_single_group(spark, map(edited_copy, range(1_000))) == [
        (set_id, 0, 999) for set_id in range(1_000)
    ]


def test_large_group_without_core_preserves_links(spark):
    token_sets = [edited_copy(0), edited_copy(1), *map(stranger, range(400))]
    assert link_single_group(spark, token_sets) == [(0, 0, 1), (1, 0, 1)]
