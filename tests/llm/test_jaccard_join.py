import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.batches import Ragged
from tallymill.llm.jaccard_candidates import find_candidates
from tallymill.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallymill.llm.partenum import PartEnum, shingle_sets
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_keyed_documents,
    generate_text,
    shingles,
)


def generate_near_duplicates():
    """Generate near-threshold copies, a large variant cluster, an edit chain and shared passages."""
    rng = random.Random(5)
    words = support.generate_vocabulary(rng, 3000)
    originals = [
        generate_text(rng, words, length)
        for length in (1, 3, 4, 6, 9, 14, 25, 60, 130, 400)
    ]
    texts = [
        apply_random_edits(rng, text, rng.randrange(5))
        for text in originals
        for _ in range(8)
    ]
    base = generate_text(rng, words, 120)
    passage = generate_text(rng, words, 80)
    texts += [apply_random_edits(rng, base, rng.randrange(9)) for _ in range(150)] + [
        base.upper()
    ] * 30
    texts += [
        f"{passage} {generate_text(rng, words, rng.randrange(40))}" for _ in range(40)
    ]
    texts.append(generate_text(rng, words, 100))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [1, 3, 5])
def test_hashed_shingle_sets_match_reference_sizes_and_overlaps(width):
    texts = [text or "" for text in generate_near_duplicates()[:120] + EDGE_CASE_TEXTS]
    hashed = [set(row.tolist()) for row in shingle_sets(pa.array(texts), width).rows()]
    reference = [shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, reference)
    )
    assert actual == expected


@pytest.mark.parametrize("threshold", ["1", "9/10", "4/5", "1/2"])
@pytest.mark.parametrize("n_parts, n_omitted", [(3, 1), (2, 0), (5, 2)])
@pytest.mark.parametrize("domain", [2**64, 2**59], ids=["spread", "crowded"])
def test_similar_sets_share_required_number_of_signatures(
    threshold, n_parts, n_omitted, domain
):
    scheme = PartEnum(Fraction(threshold), n_parts, n_omitted)
    rng = random.Random(6)
    sets = []
    for overlap in [*range(1, 150), 1000, 5000]:
        shared = [rng.randrange(domain) for _ in range(overlap)]
        extra = [
            rng.randrange(domain)
            for _ in range(int(overlap / scheme.threshold) - overlap)
        ]
        split_index = rng.choice([0, rng.randint(0, len(extra))])
        sets += [
            sorted(shared + extra[:split_index]),
            sorted(shared + extra[split_index:]),
        ]
    flat = np.array([value for row in sets for value in row], np.uint64)
    signatures = defaultdict(lambda: defaultdict(set))
    for set_id, band, min_matches, value in zip(
        *scheme.sign(Ragged(flat, np.array([*map(len, sets)])))
    ):
        signatures[set_id][band, min_matches].add(value)
    for left_id in range(0, len(sets), 2):
        assert any(
            len(left_signatures & right_signatures) >= max(left_key[1], right_key[1])
            for left_key, left_signatures in signatures[left_id].items()
            for right_key, right_signatures in signatures[left_id + 1].items()
        )


@pytest.mark.parametrize(
    "width, threshold, block_weight", [(3, 0.9, 1 << 19), (5, 0.8, 12_000)]
)
def test_groups_match_brute_force(spark, width, threshold, block_weight):
    texts = generate_near_duplicates()
    sets = [shingles(text, width) for text in texts]
    labels = support.expected_component_labels(sets, threshold)
    actual = find_near_duplicate_groups(
        documents(spark, texts), width, threshold, block_weight
    )
    assert sorted(actual.collect()) == [
        (i, len(sets[i]), labels[i]) for i in range(len(sets))
    ]


def test_finds_all_similar_pairs_between_equivalence_classes(spark):
    texts = generate_near_duplicates()
    sets = [shingles(text, 3) for text in texts]
    class_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    classes, pairs = find_similar_pairs(
        documents(spark, texts), 3, 0.8, block_weight=40_000
    )
    assert sorted(classes.collect()) == list(enumerate(class_ids))
    expected = [
        (a, b)
        for a, b in support.links(sets, 0.8)
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert sorted(pairs.collect()) == sorted(expected)


def test_shared_boilerplate_produces_no_candidates(spark):
    rng = random.Random(7)
    words = support.generate_vocabulary(rng, 30_000)
    boilerplate = generate_text(rng, words, 60)
    docs = documents(
        spark, [f"{boilerplate} {generate_text(rng, words, 200)}" for _ in range(500)]
    )
    assert find_candidates(docs, 5, PartEnum(Fraction(4, 5))).members.isEmpty()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = "the same seven words in every copy"
    rows = [
        (9, text),
        (-4, text),
        (-4, text),
        (None, text),
        (5, None),
        (6, ""),
        (7, "other"),
    ]
    docs = support.with_conflicting_columns(
        make_keyed_documents(spark, rows), "component_id", "digest"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == {
        -4: 1,
        5: 1,
        6: 1,
        7: 1,
    }


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, "the same text", {"site": site}) for site in "abc"]
    schema = "doc_id long, text string, `found.at` map<string, string>"
    forward, backward = (
        drop_near_duplicates(
            spark.createDataFrame(ordered_rows, schema).coalesce(1)
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert len(forward) == 1 and forward == backward
