"""Tiled sparse matrices for repeated joins with changing vectors.

Once the vectors are too large to broadcast, a regular join shuffles every cell on each iteration.
Here the cells are partitioned into *tiles* once and cached, one tile per partition, and each vector
is replicated to the tiles that contain its key. A task streams its cells and holds only the vectors
for its own tile in memory.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, explode

from tallymill.runtime.scratch import release, write_scratch_table
from tallymill.runtime.session import settings

CELLS_PER_TILE = 40_000_000
KEYS_PER_TILE = 500_000
UPDATES_PER_CHECKPOINT = 8


def choose_tile_count(spark: SparkSession, n_cells: int, n_keys: int) -> int:
    """Return the smallest tile count that bounds tile size and keeps all cores busy.

    Each additional tile increases vector replication.
    """
    n_cores = spark.sparkContext.defaultParallelism
    min_tiles = max(n_cells // CELLS_PER_TILE, n_keys // KEYS_PER_TILE)
    return n_cores * (min_tiles // n_cores + 1)


def partition_into_tiles(cells: DataFrame, tile_id: Column, n_tiles: int) -> DataFrame:
    """Add a ``tile`` column, which must be below ``n_tiles``, and use it as the partition ID."""
    return cells.withColumn("tile", tile_id.cast("int")).repartitionById(
        n_tiles, "tile"
    )


class TiledState(AbstractContextManager):
    """Context manager that keeps ``rows`` partitioned by tile across iterative updates.

    The latest state is cached and periodically checkpointed to shared storage. A lost tile is
    recomputed from the last checkpoint.
    """

    def __init__(self, df: DataFrame, n_tiles: int) -> None:
        self.rows = df
        self._n_tiles = n_tiles
        self._n_updates = 0
        self._sources: list[DataFrame] = []

    def adopt(self, *tables: DataFrame) -> None:
        """Register scratch tables the next update reads, for release after the next checkpoint."""
        self._sources += tables

    def update(self, df: DataFrame, **aggregates: Column) -> dict:
        """Eagerly replace the state with ``df`` and return ``aggregates`` computed over it."""
        self._n_updates += 1
        if self._n_updates % UPDATES_PER_CHECKPOINT == 0:
            checkpoint = write_scratch_table(df)
            release(*self._sources)
            df, self._sources = checkpoint.repartitionById(self._n_tiles, "tile"), [
                checkpoint
            ]
        # An AQE plan lists its inputs twice, so the plan string would double with every update.
        with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
            previous_df, self.rows = self.rows, df.persist()
        try:
            agg_exprs = (
                aggregate.alias(name) for name, aggregate in aggregates.items()
            )
            return self.rows.agg(*agg_exprs).first().asDict()
        finally:
            previous_df.unpersist()

    def __exit__(self, *_: object) -> None:
        self.rows.unpersist()
        release(*self._sources)


class TiledMatrix(AbstractContextManager):
    """Context manager that caches cells from :func:`partition_into_tiles` or :meth:`join`.

    Lost tiles are recomputed from lineage, so the source tables must exist until the matrix is
    closed. ``expand_cells`` is a row-wise transformation that derives any cells that need not be
    stored.
    """

    def __init__(
        self,
        cells: DataFrame,
        n_tiles: int,
        expand_cells: Callable[[DataFrame], DataFrame] = lambda cells: cells,
    ) -> None:
        self._stored = cells.persist()
        self._cells = expand_cells(self._stored)
        self._n_tiles = n_tiles
        self._routes: dict[str, DataFrame] = {}
        self._until_closed = ExitStack()

    def join(self, how: str = "inner", /, **tables: DataFrame) -> DataFrame:
        """Join the cells with each table without shuffling the cells. Keywords name the join keys.

        Tables that already have a ``tiles`` column from :meth:`locate` skip the routing lookup.
        """
        joined = self._cells
        for key, table in tables.items():
            routed = (
                table if "tiles" in table.columns else table.join(self._route(key), key)
            )
            replicated = self.send(routed).drop("tiles")
            joined = joined.join(replicated.hint("shuffle_hash"), ["tile", key], how)
        return joined

    def locate(self, key: str, table: DataFrame) -> DataFrame:
        """Add the ``tiles`` containing each ``key``; store the result until the matrix closes."""
        routed = write_scratch_table(table.join(self._route(key), key))
        self._until_closed.callback(release, routed)
        return routed

    def send(self, routed: DataFrame) -> DataFrame:
        """Replicate each row to the partition of every ``tile`` listed in its ``tiles``."""
        replicated = routed.withColumn("tile", explode("tiles"))
        return replicated.repartitionById(self._n_tiles, "tile")

    def keep(self, routed: DataFrame) -> TiledState:
        """Replicate rows to their tiles as a :class:`TiledState` that closes with the matrix."""
        return self._until_closed.enter_context(
            TiledState(self.send(routed), self._n_tiles)
        )

    def __exit__(self, *_: object) -> None:
        self._until_closed.close()
        self._stored.unpersist()
        release(*self._routes.values())

    def _route(self, key: str) -> DataFrame:
        """Return the routing table that maps each value of ``key`` to the tiles containing it."""
        if key not in self._routes:
            tile_keys = self._cells.select("tile", key).distinct().repartition(key)
            tiles = collect_list("tile").alias("tiles")
            self._routes[key] = write_scratch_table(tile_keys.groupBy(key).agg(tiles))
        return self._routes[key]
