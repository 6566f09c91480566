"""A type-2 slowly changing dimension: every change closes one version and opens the next.

A version is valid from ``start_date`` until before ``end_date``. One load uses one instant for
both, so its intervals have no gaps. Keys that the source no longer lists stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions.dates import OPEN_END, timestamp_literal
from reviewmart.operators.frames import any_of
from reviewmart.operators.merge import unmatched, with_defaults
from reviewmart.operators.skew import lookup_join

_INCOMING = "incoming"


@dataclass(frozen=True)
class SCD2Dimension:
    """The rules of one dimension. A *source* has the key and the tracked attributes.

    By default a null on either side is no difference, as with SQL's ``<>``, so a value that
    appears or vanishes opens no version. ``null_safe`` makes null equal only to null.
    ``sparse`` names the one attribute that may be null in a source that spans several loads.
    """

    key: str
    tracked: tuple[str, ...]
    null_safe: bool = False
    sparse: str | None = None

    def differs(self, incoming: Column) -> Column:
        """Whether a row's attributes differ from those in a struct; false if the struct is null."""
        if self.null_safe:
            unequal = (~F.col(name).eqNullSafe(incoming[name]) for name in self.tracked)
        else:
            unequal = (F.col(name) != incoming[name] for name in self.tracked)
        return incoming.isNotNull() & F.coalesce(any_of(unequal), F.lit(False))

    # One load. The source has one row per key.

    def initial_load(self, source: DataFrame, as_of: Column) -> DataFrame:
        """Every source row as an open, current version."""
        return source.select(self.key, *self.tracked, *open_interval(as_of))

    def first_versions(
        self, dimension: DataFrame, source: DataFrame, as_of: Column
    ) -> DataFrame:
        """A version for each key that has none yet, current or closed."""
        return self.initial_load(unmatched(source, dimension, [self.key]), as_of)

    def compare(self, dimension: DataFrame, source: DataFrame) -> DataFrame:
        """The dimension with its source's values in ``incoming``, and whether they ``differ``."""
        compared = lookup_join(dimension, self._packed(source), self.key)
        return compared.withColumn("differ", self.differs(F.col(_INCOMING)))

    def expire_changed(
        self, dimension: DataFrame, source: DataFrame, as_of: Column
    ) -> DataFrame:
        """The dimension after closing every current version that differs from its source."""
        closing = _close_interval_if_changed(F.col("differ"), as_of)
        return self.compare(dimension, source).select(self.key, *self.tracked, *closing)

    def newest_starts(self, dimension: DataFrame) -> DataFrame:
        """Each key's ``newest_start``."""
        return dimension.groupBy(self.key).agg(
            F.max("start_date").alias("newest_start")
        )

    def newest_versions(self, dimension: DataFrame) -> DataFrame:
        """Each key's versions with the greatest start, current or not. Ties are all kept."""
        newest = self.newest_starts(dimension).toDF(self.key, "start_date")
        kept = lookup_join(dimension, newest, [self.key, "start_date"], "left_semi")
        return kept.select(*dimension.columns)

    def successors(
        self, dimension: DataFrame, source: DataFrame, as_of: Column
    ) -> DataFrame:
        """A new version for each newest version that is closed and differs from its source."""
        closed = self.newest_versions(dimension).filter("NOT is_current")
        changed = self.compare(closed, source).filter("differ")
        return self.initial_load(changed.select(self.key, f"{_INCOMING}.*"), as_of)

    def refresh(
        self, dimension: DataFrame, source: DataFrame, as_of: Column
    ) -> DataFrame:
        """The dimension after :meth:`first_versions`, :meth:`expire_changed`, :meth:`successors`.

        The three steps share one join. Repeating a refresh changes nothing, provided that
        ``as_of`` is later than the start of every stored version.
        """
        arrivals = self._packed(source).join(
            self.newest_starts(dimension), self.key, "left"
        )
        unseen = arrivals.filter("newest_start IS NULL").select(
            self.key, f"{_INCOMING}.*"
        )

        differ = F.col("differ")
        stored = F.struct(*self.tracked, *_close_interval_if_changed(differ, as_of))
        successor = F.struct(f"{_INCOMING}.*", *open_interval(as_of))
        succeeded = differ & (F.col("start_date") == F.col("newest_start"))
        versions = F.when(succeeded, F.array(stored, successor)).otherwise(
            F.array(stored)
        )
        return (
            lookup_join(dimension, arrivals, self.key)
            .withColumn("differ", self.differs(F.col(_INCOMING)))
            .select(self.key, F.inline(versions))
            .unionByName(self.initial_load(unseen, as_of))
        )

    # Several loads at once. The source has one row per key and ``delivered_at``, so a window
    # over a key's rows is as long as the number of loads, however large the feed is.

    def replay(self, source: DataFrame) -> DataFrame:
        """The numbered versions that refreshing an empty dimension after each load would leave."""
        loads = Window.partitionBy(self.key).orderBy("delivered_at")
        next_start = F.lead("delivered_at").over(loads)
        return self._openings(source).select(
            self.key,
            F.row_number().over(loads).alias("version_no"),
            *self.tracked,
            F.col("delivered_at").alias("start_date"),
            F.coalesce(next_start, timestamp_literal(OPEN_END)).alias("end_date"),
            next_start.isNull().alias("is_current"),
        )

    def first_changes(self, dimension: DataFrame, source: DataFrame) -> DataFrame:
        """The dimension with ``changed_at``: the first load that differs from each version."""
        loads = source.groupBy(self.key).agg(
            F.collect_list(F.struct("delivered_at", *self.tracked)).alias("loads")
        )
        changed_at = F.array_min(F.filter("loads", self.differs)["delivered_at"])
        return (
            lookup_join(dimension, loads, self.key)
            .withColumn("changed_at", changed_at)
            .drop("loads")
        )

    def catch_up(self, first_changes: DataFrame, source: DataFrame) -> DataFrame:
        """The dimension after one :meth:`refresh` per load, computed in a single pass.

        ``opened`` and ``closed`` mark the versions that these loads opened and closed. Unless
        there is only one load, all must be later than the start of every stored version.

        A stored version closes at its first change. The key's history goes on from the first
        change to any of its newest versions, once for each that changed then, as in a replay.
        """
        changed_at = F.col("changed_at")
        marked = with_defaults(
            first_changes, {"opened": F.lit(False), "closed": F.lit(False)}
        )
        stored = marked.select(
            self.key,
            *self.tracked,
            *_close_interval_if_changed(changed_at.isNotNull(), changed_at),
            "opened",
            F.expr("closed OR (is_current AND changed_at IS NOT NULL) AS closed"),
        )

        # Nulls sort first, so a version that never changes loses to one that does.
        precedence = F.struct("start_date", -F.unix_micros(changed_at))
        resumed = first_changes.groupBy(self.key).agg(
            F.max("start_date").alias("start_date"),
            F.max_by(changed_at, precedence).alias("changed_at"),
        )
        ahead = source.join(resumed, self.key, "left").filter(
            "start_date IS NULL OR delivered_at >= changed_at"
        )
        heirs = lookup_join(
            first_changes, resumed, [self.key, "start_date", "changed_at"], "left_semi"
        )
        newcomers = ahead.filter("start_date IS NULL").select(self.key).distinct()
        histories = self.replay(ahead.select(*source.columns)).drop("version_no")
        opened = lookup_join(
            heirs.select(self.key).union(newcomers), histories, self.key, "inner"
        )
        return stored.unionByName(
            opened.selectExpr("*", "true AS opened", "NOT is_current AS closed")
        )

    def _openings(self, source: DataFrame) -> DataFrame:
        """The source rows that differ from the version that is current when they arrive."""
        sparse = None if self.null_safe else self.sparse
        loads = Window.partitionBy(self.key).orderBy("delivered_at")
        dense = F.struct(*(name for name in self.tracked if name != sparse))
        rows = source.withColumn("opens", ~dense.eqNullSafe(F.lag(dense).over(loads)))
        if sparse:
            # While the rest stays the same, a version that has the sparse value follows its
            # changes, and a version that lacks it cannot be told from any later row.
            value, opens = F.col(sparse), F.col("opens")
            has_value = F.last(F.when(opens, value.isNotNull()), ignorenulls=True).over(
                loads
            )
            earlier = loads.rowsBetween(Window.unboundedPreceding, -1)
            last_value = F.last(value, ignorenulls=True).over(earlier)
            rows = rows.withColumn("opens", opens | (has_value & (value != last_value)))
        return rows.filter("opens")

    def _packed(self, source: DataFrame) -> DataFrame:
        # Joins infer this filter for some readers of the source. Stated for all, it leaves their
        # plans alike, and the source is computed once.
        keyed = source.filter(F.isnotnull(self.key))
        return keyed.select(self.key, F.struct(*self.tracked).alias(_INCOMING))


def open_interval(as_of: Column) -> list[Column]:
    """The three validity columns of a version that starts at ``as_of`` and is current."""
    return [
        as_of.alias("start_date"),
        timestamp_literal(OPEN_END).alias("end_date"),
        F.lit(True).alias("is_current"),
    ]


def _close_interval_if_changed(changed: Column, as_of: Column) -> list[Column]:
    current = F.col("is_current")
    return [
        F.col("start_date"),
        F.when(current & changed, as_of).otherwise(F.col("end_date")).alias("end_date"),
        (current & ~changed).alias("is_current"),
    ]
