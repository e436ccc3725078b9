"""Join and union helpers that handle skewed keys and large history tables."""

import heapq
from collections.abc import Sequence
from functools import reduce
from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The maximum number of id ranges pushed down to a scan, and the maximum number of 8-byte ids to broadcast.
NUM_ID_RANGES = 24
BROADCAST_IDS = 4_000_000


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key, using null-safe equality.

    Use this when the join key may be skewed. Adaptive query execution splits a skewed key across
    several tasks, but not when the join shares its shuffle with an adjacent aggregation or join on
    the same key. A null-safe join always gets its own shuffle, so it can always be split.
    Spark still broadcasts the table if it turns out to be small.
    """
    keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"_wanted_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by one aggregation on the common key replaces a chain of outer joins with a
    single shuffle, and lets map-side aggregation reduce a hot key first.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_explode(df: DataFrame, *by: str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a step that expands each row into many.

    The partition count is explicit because Spark would otherwise coalesce the small partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


class IdSet:
    """A set of integer ids, such as those in one day's load, used to filter full-history tables."""

    def __init__(self, ids: DataFrame) -> None:
        self._ids = ids.toDF("_id").dropna()
        id_stats = F.min("_id"), F.percentile_approx("_id", 0.5, 100), F.max("_id")
        self._size, min_id, median_id, max_id = self._ids.agg(
            F.count("*"), *id_stats
        ).collect()[0]
        self._ranges = [(min_id, max_id)] if self._size else []
        if self._size and max_id - min_id > 2 * self._size:
            self._ranges = list(
                batched([min_id, *chain(*self._widest_gaps(median_id)), max_id], 2)
            )

    def near(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to rows whose ``column`` falls in a few ranges that cover all the ids and exclude the widest gaps.

        The range predicates are pushed down to the file scan. If ids increase over time, nearly all old files are skipped.
        """
        predicates = (
            f"(`{column}` >= {lower}L AND `{column}` <= {upper}L)"
            for lower, upper in self._ranges
        )
        return df.filter(" OR ".join(predicates) or "false")

    def among(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to rows whose ``column`` is in the set. Other rows are shuffled only if the set is too large to broadcast."""
        ids = self._ids.toDF(column)
        if self._size <= BROADCAST_IDS:
            return (
                self.near(df, column)
                .join(F.broadcast(ids), column, "left_semi")
                .select(*df.columns)
            )
        return lookup_join(self.near(df, column), ids.distinct(), column, "left_semi")

    def _widest_gaps(self, median_id: int) -> list[tuple[int, int]]:
        # Log-scale bins around the median stay few for any distribution, and an outlier does not coarsen the other bins.
        distance = F.col("_id").cast("double") - median_id
        bins = self._ids.groupBy(
            F.floor(F.signum(distance) * F.log1p(F.abs(distance)) * 500)
        )
        bin_bounds = sorted(
            row[1:] for row in bins.agg(F.min("_id"), F.max("_id")).collect()
        )
        gaps = [
            (end, start)
            for (_, end), (start, _) in pairwise(bin_bounds)
            if start - end > 1
        ]
        return sorted(
            heapq.nlargest(NUM_ID_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
