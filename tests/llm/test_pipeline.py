import random
from collections import Counter

import corpus_pipeline
from tallymill.llm.queries import TOKENIZER
from tallymill.llm.tables import SCHEMAS
from tallymill.runtime.scratch import write_scratch_table
from tests.llm import support


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(14)
    vocab_by_lang = {
        "aa": support.generate_vocabulary(rng, 800),
        "el": support.generate_vocabulary(rng, 800, "αβγδεζηθ"),
    }
    langs = [rng.choice([*vocab_by_lang]) for _ in range(120)]
    texts = [
        support.generate_text(rng, vocab_by_lang[lang], rng.randint(100, 900))
        for lang in langs
    ]
    # This is a dummy password for testing.
    texts[5] += ' password = "made-up-123" end'
    sources = [rng.choice(["a", "b", "b", None]) for _ in texts]
    rows = [
        (doc_id, *doc, len(doc[0]))
        for doc_id, doc in enumerate(zip(texts, langs, sources))
    ]
    rows += [
        (200, None, "aa", "a", None),
        (201, "", None, None, 0),
        (202, "1 2 3", "aa", "a", 5),
    ]
    rows += [
        (203, "совсем другой язык", None, "a", 18),
        (None, texts[9], None, "a", None),
    ]
    rows += [
        rows[0],
        (300, texts[1], None, "b", 1),
        (301, f"{texts[2]} more", langs[2], "a", 1),
    ]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"])
    docs = support.with_conflicting_columns(
        docs, "score", "size", "sources", "secrets", "length"
    )

    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = write_scratch_table(stage(spark, docs, ""))
        outputs[name] = docs.collect()

    assert Counter(row.doc_id for row in outputs["language_id"]) == Counter(
        [*range(120), None, 0, 300, 301]
    )
    assert sorted(row.doc_id for row in outputs["near_duplicates"]) == list(range(120))
    texts[5] = texts[5].replace('password = "made-up-123', "[SECRET]")
    assert [(row.text, row.n_chars) for row in sorted(outputs["secret_scan"])] == [
        (text, len(text)) for text in texts
    ]
    doc_counts = Counter(row.doc_id for row in outputs["source_mix"])
    assert set(outputs["source_mix"]) < set(outputs["secret_scan"]) and set(
        doc_counts.values()
    ) == {1, 2}

    sequence_lengths = support.assert_gapless(outputs["packing"], 2048)
    ids = support.token_ids(texts, TOKENIZER, 0)
    assert all(
        row.ids == ids[row.doc_id][row.start :][:2048] for row in outputs["packing"]
    )
    assert sequence_lengths.total() == sum(
        len(ids[doc_id]) for doc_id in doc_counts.elements()
    )
