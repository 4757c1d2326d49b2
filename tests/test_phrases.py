"""Tests for phrase counting across many small partitions."""

import random
from collections import defaultdict

from tallymill.analysis import phrases


def test_partitions_scale_with_input_and_split_texts_are_counted_once(
    spark, monkeypatch
):
    rng, rows, words_by_text = random.Random(2), [], defaultdict(list)
    for line_id in range(1_500):
        text_id = line_id % 2 if line_id < 900 else line_id // 2
        words = rng.choices("abcdef", k=rng.randrange(4))
        rows.append((text_id, line_id, line_id, " ".join(words)))
        words_by_text[text_id] += words
    text_ids_by_phrase = defaultdict(list)
    for text_id, words in words_by_text.items():
        for phrase in (*zip(words, words[1:]), *zip(words, words[1:], words[2:])):
            text_ids_by_phrase[phrase].append(text_id)
    rows += rows[::7]

    monkeypatch.setattr(phrases, "BYTES_PER_TASK", 400)
    lines_df = spark.createDataFrame(
        rows, "text_id long, line_no long, line_id long, line string"
    )
    counts_df = phrases.count_phrases(lines_df)
    assert sorted(counts_df.collect()) == sorted(
        (" ".join(phrase), len(phrase), len(text_ids), len(set(text_ids)))
        for phrase, text_ids in text_ids_by_phrase.items()
        if len(text_ids) >= 2
    )
    assert (
        counts_df.rdd.getNumPartitions() >= 2 * sum(len(row[-1]) for row in rows) / 400
    )
