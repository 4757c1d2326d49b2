"""A tiled document-term matrix for iterative models."""

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64, zeroifnull

from tallymill.analysis.search import Corpus
from tallymill.functions.numbers import ceil_div
from tallymill.operators.tiles import (
    TiledMatrix,
    choose_tile_count,
    partition_into_tiles,
)

_CHUNKS_PER_TILE = 16


def tile_counts(corpus: Corpus) -> TiledMatrix:
    """Partition ``corpus.counts`` into tiles by text, splitting only very long texts."""
    n_cells, n_words = corpus.words.agg(
        zeroifnull(F.sum("n_texts")), count("*")
    ).first()
    n_tiles = choose_tile_count(
        corpus.counts.sparkSession, n_cells, n_words + corpus.size
    )
    n_chunks = ceil_div(count("*"), n_cells // (n_tiles * _CHUNKS_PER_TILE) + 1)
    texts = corpus.counts.groupBy("text_id").agg(n_chunks.alias("n_pieces"))
    # Safe to broadcast: fewer than n_tiles * _CHUNKS_PER_TILE texts can exceed one chunk.
    cells = corpus.counts.join(
        broadcast(texts.where(col("n_pieces") > 1)), "text_id", "left"
    )
    salt = zeroifnull(pmod(xxhash64("word"), "n_pieces"))
    tile = pmod(F.hash("text_id") + salt, lit(n_tiles))
    return TiledMatrix(
        partition_into_tiles(cells, tile, n_tiles).drop("n_pieces"), n_tiles
    )
