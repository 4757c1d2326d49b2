"""Check queries with no SQL equivalent against brute force on sample, edge-case and empty tables."""

import math
import zlib
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pytest

from tallymill.plans import (
    audits,
    elements,
    exports,
    models,
    sketches,
    streams,
    upserts,
    vocabulary,
    word_counts,
)
from tests import brute_force as plain
from tests.compare import to_row_multiset
from tests.support import on_all_tables


@on_all_tables
def test_read_text_files(spark, data_dir):
    assert to_row_multiset(elements.read_text_files(spark, data_dir)) == Counter(
        (upload["file_id"], line_no, line.decode(errors="replace"))
        for upload in plain.table(data_dir, "text_files")
        for line_no, line in enumerate(
            plain.split_lines(plain.upload_content(upload)[1]), 1
        )
    )


@on_all_tables
def test_check_text_files(spark, data_dir):
    expected = Counter()
    for upload in plain.table(data_dir, "text_files"):
        status, content = plain.upload_content(upload)
        lines = plain.split_lines(content)
        n_blank = sum(max(line, default=0) <= 0x20 for line in lines)
        counts = (
            [None] * 3
            if content is None
            else [len(lines), n_blank, len(plain.words(content))]
        )
        expected[upload["file_id"], status, *counts] += 1
    assert to_row_multiset(audits.check_text_files(spark, data_dir)) == expected


@on_all_tables
def test_word_count_files(spark, data_dir):
    expected = Counter(
        (f"{word}: {n}",) for word, n in plain.upload_word_counts(data_dir).items()
    )
    assert to_row_multiset(word_counts.word_count_files(spark, data_dir)) == expected


@on_all_tables
def test_words_by_length_export(spark, data_dir):
    assert to_row_multiset(
        word_counts.words_by_length_export(spark, data_dir)
    ) == Counter(
        (f"len{len(word)}-r1.txt", str(len(word)), word, n)
        for word, n in plain.upload_word_counts(data_dir).items()
    )


@on_all_tables
def test_stream_word_count_files(spark, data_dir):
    expected = Counter(plain.upload_word_counts(data_dir).items())
    assert to_row_multiset(streams.stream_word_count_files(spark, data_dir)) == expected


@on_all_tables
def test_word_count_changed_files(spark, data_dir):
    uploads = plain.table(data_dir, "text_files")
    uploads.sort(key=lambda upload: (upload["uploaded_at"], upload["file_id"]))
    latest_words = {
        upload["file_path"]: plain.words(plain.upload_content(upload)[1])
        for upload in uploads
    }
    counts = Counter(word for words in latest_words.values() for word in words)
    file_counts = Counter(
        word for words in latest_words.values() for word in set(words)
    )
    expected = Counter((word, n, file_counts[word]) for word, n in counts.items())
    assert (
        to_row_multiset(upserts.word_count_changed_files(spark, data_dir)) == expected
    )


@on_all_tables
def test_word_count_unicode(spark, data_dir):
    def is_word_char(character):
        return character == "'" or unicodedata.category(character)[0] in "LM"

    spellings = defaultdict(Counter)
    for row in plain.table(data_dir, "text_lines"):
        line = unicodedata.normalize("NFC", row["line"] or "").replace("’", "'")
        for spelling in (
            "".join(chars) for is_word, chars in groupby(line, is_word_char) if is_word
        ):
            spellings[unicodedata.normalize("NFC", spelling.lower())][spelling] += 1
    expected = Counter(
        (word, counts.total(), len(counts)) for word, counts in spellings.items()
    )
    assert to_row_multiset(word_counts.word_count_unicode(spark, data_dir)) == expected


@on_all_tables
def test_sorted_word_count_export(spark, data_dir):
    counts = sorted(plain.word_counts(data_dir).items())
    rows = sorted(word_counts.sorted_word_count_export(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(
        enumerate((f"{w}: {n}" for w, n in counts), 1)
    )
    names = [name for name, _ in groupby(row.file_name for row in rows)]
    assert names == [
        f"counts-{i:05d}-of-{len(names):05d}.txt" for i in range(len(names))
    ]
    assert len(names) <= 16
    if len(rows) >= 1_000:
        assert max(Counter(row.file_name for row in rows).values()) <= len(rows) / 4


@on_all_tables
def test_keyed_export_manifest(spark, data_dir):
    expected = defaultdict(list)
    for row in plain.table(data_dir, "text_lines"):
        if row["line"] is not None and 0 < len((row["folder"] or "").encode()) <= 64:
            expected[row["folder"]] += row["line"].encode().split(b"\n")
    manifest = exports.keyed_export_manifest(spark, data_dir).collect()
    assert sorted(row.data_key for row in manifest) == sorted(expected)
    for row in manifest:
        path = Path(row.file_path.removeprefix("file:"))
        *lines, trailing_bytes = path.read_bytes().split(b"\n")
        assert (sorted(lines), trailing_bytes) == (sorted(expected[row.data_key]), b"")
        assert (row.export_uid, row.n_lines, row.n_bytes) == (
            "r1",
            len(lines),
            path.stat().st_size,
        )
        assert len(list(path.parent.iterdir())) == len(manifest)


@on_all_tables
def test_keyed_export_packed(spark, data_dir):
    sizes_by_person = defaultdict(list)
    for sale in plain.table(data_dir, "person_sales"):
        if sale["person"] is not None:
            sizes_by_person[sale["person"]].append(
                len(f"{sale['person']}: {sale['sale_id']}\n".encode())
            )
    index = sorted(
        exports.keyed_export_packed(spark, data_dir).collect(), key=lambda row: row[1:3]
    )
    assert Counter((row.person, row.n_values, row.n_bytes) for row in index) == Counter(
        (person, len(sizes), sum(sizes)) for person, sizes in sizes_by_person.items()
    )
    total_bytes = sum(row.n_bytes for row in index)
    for shard_no, blocks in groupby(index, lambda row: row.shard_no):
        offsets, lengths = zip(*((row.start_byte, row.n_bytes) for row in blocks))
        assert 0 <= shard_no < 16
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
        assert sum(lengths) - max(lengths) <= total_bytes / 16


@on_all_tables
def test_word_graph_rank(spark, data_dir):
    counts = plain.word_counts(data_dir)
    node_ids = {word: i for i, word in enumerate(counts)}
    lines = (plain.words(row["line"]) for row in plain.table(data_dir, "text_lines"))
    edges = [
        (node_ids[src], node_ids[dst])
        for words in lines
        for src, dst in pairwise(words)
    ]
    rows = vocabulary.word_graph_rank(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(counts.items())
    if rows:
        expected_scores = plain.pagerank(len(node_ids), edges)
        assert (
            max(
                abs(row.score / expected_scores[node_ids[row.word]] - 1) for row in rows
            )
            < 1e-3
        )
        assert math.fsum(row.score for row in rows) == pytest.approx(1, abs=1e-9)


@on_all_tables
def test_word_variant_families(spark, data_dir):
    counts = {
        word: n for word, n in plain.word_counts(data_dir).items() if len(word) >= 6
    }
    alphabet = set("".join(counts))
    edges = (
        (word, variant)
        for word in counts
        for i in range(len(word))
        for letter in alphabet
        if (variant := word[:i] + letter + word[i + 1 :]) in counts
    )
    expected = Counter()
    for family in plain.components(counts, edges):
        canonical_word = min(family, key=lambda word: (-counts[word], word))
        total = sum(counts[word] for word in family)
        expected.update(
            (word, counts[word], canonical_word, len(family), total) for word in family
        )
    assert (
        to_row_multiset(vocabulary.word_variant_families(spark, data_dir)) == expected
    )


@on_all_tables
def test_approx_distinct_words(spark, data_dir):
    exact_counts = {
        **plain.word_counts_by(data_dir, lambda row: ("folder", row["folder"], None)),
        **plain.word_counts_by(
            data_dir, lambda row: ("day", None, row["received_at"].date())
        ),
        **plain.word_counts_by(data_dir, lambda row: ("all", None, None)),
    }
    rows = sketches.approx_distinct_words(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(exact_counts.keys())
    for row in rows:
        assert row.n_words == exact_counts[row[:3]].total()
        assert row.n_distinct == pytest.approx(
            len(exact_counts[row[:3]]), rel=0.05, abs=2
        )


@on_all_tables
def test_approx_frequent_words(spark, data_dir):
    counts = plain.word_counts(data_dir)
    total = counts.total()
    rows = sketches.approx_frequent_words(spark, data_dir).collect()
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= total / 1000
    }
    for word, n_estimate, n_total in rows:
        assert n_total == total
        assert counts[word] >= total / 2000
        assert abs(n_estimate - counts[word]) <= total / 2000


@on_all_tables
def test_approx_word_counts(spark, data_dir):
    counts = plain.word_counts(data_dir)
    total = counts.total()
    lines = plain.table(data_dir, "inline_lines")
    query_words = {word for row in lines for word in plain.words(row["line"])}
    rows = sketches.approx_word_counts(spark, data_dir).collect()
    assert sorted(row.word for row in rows) == sorted(query_words)
    assert all(
        counts[row.word] <= row.n_estimate <= row.n_total == total for row in rows
    )
    within_tolerance = [
        row for row in rows if row.n_estimate - counts[row.word] <= total / 10_000
    ]
    assert len(within_tolerance) >= math.floor(0.98 * len(rows))


@on_all_tables
def test_approx_vocabulary_overlap(spark, data_dir):
    folder_counts = plain.word_counts_by(data_dir, lambda row: row["folder"])
    rows = sketches.approx_vocabulary_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(folder_counts.keys() - {None}), 2)
    )
    for folder_a, folder_b, overlap in rows:
        vocab_a = folder_counts[folder_a].keys()
        vocab_b = folder_counts[folder_b].keys()
        assert overlap == pytest.approx(
            len(vocab_a & vocab_b) / len(vocab_a | vocab_b), abs=0.02
        )


@on_all_tables
def test_approx_sales_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    for sale in plain.table(data_dir, "person_sales"):
        if sale["amount"] is not None and math.isfinite(sale["amount"]):
            amounts[sale["person"]].append(sale["amount"])
    rows = sketches.approx_sales_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (k, len(v)) for k, v in amounts.items()
    )
    for person, n, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for value, fraction in zip(quantiles, [0.5, 0.9, 0.99], strict=True):
            min_rank = math.floor((fraction - 0.005) * n)
            max_rank = math.ceil((fraction + 0.005) * n)
            assert value in sorted(amounts[person])[max(min_rank, 1) - 1 : max_rank]


@on_all_tables
def test_sample_values_per_key(spark, data_dir):
    pairs = defaultdict(dict)
    for pair in plain.table(data_dir, "keyed_pairs"):
        pairs[pair["data_key"]][pair["pair_id"]] = pair["data_value"]
    pairs.pop(None, None)
    rows = sketches.sample_values_per_key(spark, data_dir).collect()
    assert len({row.pair_id for row in rows}) == len(rows)
    assert Counter(row.data_key for row in rows) == {
        k: min(len(v), 20) for k, v in pairs.items()
    }
    relative_ranks = []
    for pair_id, key, value, n_pairs in rows:
        assert (value, n_pairs) == (pairs[key][pair_id], len(pairs[key]))
        if n_pairs > 20:
            relative_ranks.append((sorted(pairs[key]).index(pair_id) + 0.5) / n_pairs)
    if relative_ranks:
        assert abs(np.mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
            len(relative_ranks)
        )


@on_all_tables
def test_genre_classifier_matches_naive_bayes(spark, data_dir):
    counts_by_text = plain.word_counts_by(data_dir, lambda row: row["text_id"])
    labels = {
        row["text_id"]: row["genre"] for row in plain.table(data_dir, "text_genres")
    }
    splits = {
        text_id: (
            "unlabelled"
            if labels.get(text_id) is None
            else "train" if text_id % 5 else "test"
        )
        for text_id in counts_by_text
    }
    train_ids = [text_id for text_id in counts_by_text if splits[text_id] == "train"]
    priors = Counter(labels[text_id] for text_id in train_ids)
    counts_by_genre = defaultdict(Counter)
    for text_id in train_ids:
        counts_by_genre[labels[text_id]].update(counts_by_text[text_id])
    vocab = set().union(*counts_by_genre.values())
    smoothed_totals = {
        genre: counts.total() + 0.1 * len(vocab)
        for genre, counts in counts_by_genre.items()
    }

    def score(text_id, genre):
        count_pairs = (
            (n, counts_by_genre[genre][word])
            for word, n in counts_by_text[text_id].items()
            if word in vocab
        )
        log_likelihood = sum(
            n * math.log((count + 0.1) / smoothed_totals[genre])
            for n, count in count_pairs
        )
        return math.log(priors[genre]) + log_likelihood

    rows = models.genre_classifier(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(splits.items())
    for text_id, _, genre in rows:
        assert score(text_id, genre) == pytest.approx(
            max(score(text_id, candidate) for candidate in priors)
        )


def test_text_clusters(spark, data_dirs, data_root):
    large_data_dir = str(data_root / "sf0.01")
    assert len(plain.text_vectors(large_data_dir)) >= 300
    check_text_clusters(spark, [*data_dirs, large_data_dir])


@on_all_tables
def check_text_clusters(spark, data_dir):
    vectors = plain.text_vectors(data_dir)
    rows = models.text_clusters(spark, data_dir).collect()
    assert sorted(row.text_id for row in rows) == sorted(vectors)
    assert {row.cluster_no for row in rows} <= set(range(8))
    distances = plain.distances_to_means(vectors, dict(row[:2] for row in rows))
    for text_id, cluster_no, distance in rows:
        assert distance == pytest.approx(distances[text_id][cluster_no], abs=1e-9)
    assigned_to_nearest = [
        row
        for row in rows
        if row.distance <= min(distances[row.text_id].values()) + 1e-9
    ]
    assert len(assigned_to_nearest) >= 0.98 * len(rows)

    def compute_cost(assign_cluster):
        centroid_distances = plain.distances_to_means(
            vectors, {text_id: assign_cluster(text_id) for text_id in vectors}
        )
        return sum(
            centroid_distances[text_id][assign_cluster(text_id)] for text_id in vectors
        )

    if len(rows) >= 300:
        one_cluster_cost = compute_cost(lambda text_id: 0)
        baseline_cost = compute_cost(lambda text_id: text_id % 8)
        assert one_cluster_cost - sum(row.distance for row in rows) >= 1.2 * (
            one_cluster_cost - baseline_cost
        )


@on_all_tables
def test_text_topics_returns_topic_distribution_per_text(spark, data_dir):
    counts_by_text = plain.word_counts_by(data_dir, lambda row: row["text_id"])
    vocab = set().union(*counts_by_text.values())
    distributions = defaultdict(dict)
    for text_id, topic_no, share, top_words in models.text_topics(
        spark, data_dir
    ).collect():
        distributions[text_id][topic_no] = share
        assert top_words and set(top_words) <= vocab
    assert distributions.keys() == counts_by_text.keys()
    for distribution in distributions.values():
        assert sorted(distribution) == list(range(8))
        assert sum(distribution.values()) == pytest.approx(1)


@on_all_tables
def test_word_vectors_cover_frequent_words_and_find_nearest_neighbours(spark, data_dir):
    frequent_counts = {
        word: n for word, n in plain.word_counts(data_dir).items() if n >= 5
    }
    rows = models.word_vectors(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(frequent_counts.items())
    nonzero_rows = [row for row in rows if any(row.vector)]
    embeddings = np.array([row.vector for row in nonzero_rows])
    word_to_index = {row.word: i for i, row in enumerate(nonzero_rows)}
    top_k_hits = []
    for i, row in enumerate(nonzero_rows):
        cosines = embeddings @ embeddings[i]
        assert cosines[i] == pytest.approx(1, abs=1e-5)
        assert row.cosines == pytest.approx(
            [cosines[word_to_index[w]] for w in row.neighbours], abs=1e-5
        )
        top_cosines = -np.sort(-np.delete(cosines, i))[:5]
        assert len(set(row.neighbours) - {row.word}) == len(top_cosines)
        top_k_hits += [cosine >= top_cosines[-1] - 1e-5 for cosine in row.cosines]
    assert sum(top_k_hits) >= 0.9 * len(top_k_hits)


@on_all_tables
def test_sink_receives_each_complete_group_exactly_once(spark, data_dir):
    groups = defaultdict(list)
    for row in plain.table(data_dir, "keyed_pairs"):
        if row["data_key"] is not None and row["data_value"] is not None:
            groups[row["data_key"]].append(row["data_value"].encode())
    records = exports.user_sink_whole_groups(spark, data_dir).collect()
    assert all(record.writer_uid for record in records)
    assert sorted((record.data_key, *record[2:]) for record in records) == sorted(
        (
            key,
            len(values),
            sum(map(len, values)) + len(values),
            sum(map(zlib.crc32, values)) % 2**32,
        )
        for key, values in groups.items()
    )
