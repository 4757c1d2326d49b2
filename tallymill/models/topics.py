"""Latent Dirichlet allocation (LDA) topic model, fitted with expectation-maximization (EM).

The model is a single table of expected topic counts per document and per word. Each iteration
joins it to the word counts and re-aggregates them (Asuncion et al., "On smoothing and inference
for topic models", 2009). Every iteration processes the full corpus, and the word counts keep
their tile partitioning throughout.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    ln,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from tallymill.analysis.search import build_corpus
from tallymill.models.clusters import EXPLORATION_STEPS, refine_clusters
from tallymill.models.text_matrix import tile_counts
from tallymill.operators.ordering import top_per_key
from tallymill.runtime.scratch import write_scratch_table_with_metrics, release

# Pseudocount added to every document-topic and topic-word count.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class Topics:
    """A fitted model: ``main_words`` per ``topic_no``, and each topic's ``share`` per document.

    ``words`` holds the expected count ``n`` for each ``word`` and topic.
    """

    topics: DataFrame
    mixes: DataFrame
    words: DataFrame


def learn_topics(
    lines: DataFrame, k: int = 8, *, n_words: int = 10, steps: int = 8, seed: int = 1
) -> Topics:
    """Fit ``k`` topics and the topic distribution of every non-empty document.

    Each document is initialized with half of its weight on the topic given by a coarse clustering,
    which converges much faster than random initialization. A topic's top words are ranked by their
    contribution to its KL divergence from the corpus, so globally common words do not dominate.
    """
    corpus = build_corpus(lines)
    cluster_no = col("next_cluster_no")
    init_step = _make_em_step(
        [when(cluster_no == topic, k + 1.0).otherwise(1.0) for topic in range(k)]
    )
    # Topic sizes are applied per word, so the pass over all counts is identical in every iteration.
    em_step = _make_em_step(
        [(col("in_text")[i] + _SMOOTHING) * col("of_word")[i] for i in range(k)]
    )

    with tile_counts(corpus) as counts:
        clusterings = islice(
            refine_clusters(corpus, counts, k, 2, seed), EXPLORATION_STEPS - 1, None
        )
        clusters = next(clusterings).texts
        model, topic_sizes = init_step(
            counts.join("left", text_id=clusters.select("text_id", cluster_no))
        )
        release(clusters)
        for _ in range(steps):
            word_probs = zip_with(
                "of_word", lit(topic_sizes), lambda n, size: (n + _SMOOTHING) / size
            )
            by_word = _select_topic_counts(model, "word", "of_word").withColumn(
                "of_word", word_probs
            )
            by_text, previous_model = (
                _select_topic_counts(model, "text_id", "in_text"),
                model,
            )
            model, topic_sizes = em_step(counts.join(text_id=by_text, word=by_word))
            release(previous_model)

    def explode_topic_counts(key: str) -> DataFrame:
        total = aggregate("counts", lit(k * _SMOOTHING), lambda acc, n: acc + n)
        topic_counts = _select_topic_counts(model, key, "counts").withColumn(
            "total", total
        )
        return topic_counts.select(
            key, "total", posexplode("counts").alias("topic_no", "n")
        )

    share = (col("n") + _SMOOTHING) / col("total")
    divergence = col("n") * ln(
        share * sum(topic_sizes) / lit(topic_sizes)[col("topic_no")]
    )
    words = explode_topic_counts("word")
    top_words = top_per_key(words, ["topic_no"], [divergence.desc(), "word"], n_words)
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    return Topics(
        top_words.groupBy("topic_no").agg(ranked_words.alias("main_words")),
        explode_topic_counts("text_id").select(
            "text_id", "topic_no", share.alias("share")
        ),
        words.select("word", "topic_no", "n"),
    )


def _make_em_step(
    weights: list[Column],
) -> Callable[[DataFrame], tuple[DataFrame, list[float]]]:
    """Build an EM step that distributes each count across topics in proportion to ``weights``.

    The step returns a scratch table of topic counts per document and per word, and the topic sizes.
    """
    weight_cols = {f"topic_{topic}": weight for topic, weight in enumerate(weights)}
    scale = col("n") / sum(map(col, weight_cols))
    counts = array(
        *(F.sum(col(name) * col("scale")).cast("float") for name in weight_cols)
    )
    word_counts = when(col("word").isNotNull(), col("counts"))
    totals = (F.sum(word_counts[topic] + _SMOOTHING) for topic in range(len(weights)))
    topic_sizes = array(*(coalesce(total, lit(_SMOOTHING)) for total in totals))

    def run_em_step(entries: DataFrame) -> tuple[DataFrame, list[float]]:
        scaled = entries.withColumns(weight_cols).withColumn("scale", scale)
        grouped = scaled.groupingSets([["text_id"], ["word"]], "text_id", "word")
        model, metrics = write_scratch_table_with_metrics(
            grouped.agg(counts.alias("counts")), sizes=topic_sizes
        )
        return model, metrics["sizes"]

    return run_em_step


def _select_topic_counts(model: DataFrame, key: str, alias: str) -> DataFrame:
    return model.where(col(key).isNotNull()).select(key, col("counts").alias(alias))
