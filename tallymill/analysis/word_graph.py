"""PageRank on the directed word adjacency graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from tallymill.operators.aggregates import count_per_element
from tallymill.operators.pagerank import pagerank
from tallymill.operators.words import explode_bigrams
from tallymill.runtime.scratch import release, write_scratch_table


def compute_pagerank(
    lines: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``word`` with its count ``n`` and PageRank ``score``. Edges do not span lines."""
    bigrams = explode_bigrams(lines, keep_last=True)
    bigram_counts = write_scratch_table(count_per_element(bigrams, "word", "next_word"))
    # Assign numeric node ids so that the PageRank iterations shuffle integers instead of strings.
    words = bigram_counts.groupBy("word").agg(F.sum("n").alias("n"))
    words = write_scratch_table(words.withColumn("node", monotonically_increasing_id()))
    node_ids = words.drop("n")
    edges = write_scratch_table(
        bigram_counts.join(node_ids.toDF("word", "src"), "word")
        .join(node_ids.toDF("next_word", "dst"), "next_word")
        .select("src", "dst", col("n").alias("weight"))
    )
    scores = pagerank(words.select("node"), edges, damping=damping, tolerance=tolerance)
    release(bigram_counts, edges)
    return words.join(scores, "node").drop("node")
