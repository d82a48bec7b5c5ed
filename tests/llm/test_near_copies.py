"""Tests for the Chosen Path similarity join against an exact all-pairs comparison."""

import random
from collections import defaultdict

import pytest

from footfall.llm.near_copies import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicates,
    near_copy_classes,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    random_text,
)
from tests.support import collect_sorted


def reference_classify(rows):
    doc_words = [(text or "").encode().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in doc_words
    ]
    inverted_index = defaultdict(set)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].add(row)
    adjacency = []
    for shingles in shingle_sets:
        candidates = set().union(*map(inverted_index.get, shingles))
        adjacency.append(
            {
                row
                for row in candidates
                if 5 * len(shingles & shingle_sets[row])
                >= 4 * len(shingles | shingle_sets[row])
            }
        )
    for (doc_id, _), neighbours in zip(rows, adjacency, strict=True):
        component, frontier = set(), neighbours
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[row] for row in frontier)) - component
        ids = {rows[row][0] for row in component} - {None}
        yield doc_id, min(ids, default=None), len(neighbours) - 1, len(component)


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}-{edit}"
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


# Covers a dense near-duplicate cluster (not all pairs match), a shared passage, a transitive chain, and a pair at the threshold.
DENSE_CLUSTER_DOCS = [
    *(
        (doc_id, apply_random_edits(random_text(1, 150), doc_id, doc_id % 6))
        for doc_id in range(120)
    ),
    *(
        (doc_id, f"{random_text(2, 60)} {random_text(doc_id, 50)}")
        for doc_id in range(200, 500)
    ),
    *((600 + step, numbered_words(8 * step, 8 * step + 100)) for step in range(12)),
    (700, numbered_words(1_000, 1_044)),
    (701, numbered_words(1_000, 1_054)),
    (702, numbered_words(1_000, 1_035)),
]


def test_finds_all_pairs_with_oversized_buckets_and_edge_case_docs(spark):
    rows = [*DENSE_CLUSTER_DOCS, *EDGE_CASE_DOCS]
    result = find_near_duplicates(
        make_documents_df(spark, rows), ChosenPathConfig(bucket_size=16)
    )
    assert collect_sorted(result) == sort_rows(reference_classify(rows))


def test_drop_near_duplicates_keeps_first_row_per_cluster(spark):
    rows = [*DENSE_CLUSTER_DOCS, *DENSE_CLUSTER_DOCS[-3:]]
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, rows), ChosenPathConfig(bucket_size=64)
    )
    assert deduplicated.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    canonical_ids = {canonical_id for _, canonical_id, *_ in reference_classify(rows)}
    assert collect_sorted(deduplicated.select("doc_id", "text")) == [
        row for row in DENSE_CLUSTER_DOCS if row[0] in canonical_ids
    ]


def test_higher_recall_requires_more_paths():
    default_config = ChosenPathConfig()
    high_recall_config = ChosenPathConfig(recall=0.99999)
    assert (
        high_recall_config.runs * high_recall_config.branches
        > default_config.runs * default_config.branches
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPathConfig(recall=1)


def test_empty_input(spark):
    assert collect_sorted(find_near_duplicates(make_documents_df(spark, []))) == []


def test_sample_corpus_matches_reference(spark, corpus_dir, sample_texts):
    assert collect_sorted(near_copy_classes(spark, corpus_dir)) == sorted(
        reference_classify(list(sample_texts.items()))
    )
