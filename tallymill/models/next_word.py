"""Next-word prediction from bigram counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from tallymill.operators.ordering import top_per_key
from tallymill.operators.words import explode_bigrams
from tallymill.runtime.scratch import write_scratch_table


def suggest_next_words(lines: DataFrame, held_out: Column, k: int = 3) -> DataFrame:
    """Return each word's ``k`` most likely next words, evaluated on the ``held_out`` lines.

    ``n_trials`` counts the held-out bigrams that start with the word, and ``n_hits`` those that
    also end with the suggestion. Training and evaluation share a single pass over the text.
    """
    bigrams = write_scratch_table(
        explode_bigrams(lines.select(held_out.alias("held_out"), "line"))
        .groupBy("word", "next_word")
        .agg(
            count_if(~col("held_out")).alias("n"), count_if("held_out").alias("n_hits")
        )
    )
    totals = bigrams.groupBy("word").agg(
        F.sum("n").alias("n_all"), F.sum("n_hits").alias("n_trials")
    )
    top_k = top_per_key(
        bigrams.where(col("n") > 0), ["word"], [desc("n"), "next_word"], k
    )
    probability = (col("n") / col("n_all")).alias("probability")
    return top_k.join(totals, "word").select(
        "word", "place", "next_word", probability, "n_trials", "n_hits"
    )
