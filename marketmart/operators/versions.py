"""Type 2 slowly changing dimensions (SCD): each change expires a version and inserts the next.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A null bound is
open-ended.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from marketmart.operators.joins import lookup_join
from marketmart.operators.numbering import number_rows, number_sorted_rows
from marketmart.operators.shaping import add_missing_columns, union_all
from marketmart.operators.updates import update_where

END_OF_TIME = dt.date(9999, 12, 31)

VERSION_COLUMNS = {
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
    "version_no": "int",
}


def is_valid_on(as_of_date: dt.date | Column) -> Column:
    """Return whether a version is valid on ``as_of_date``."""
    start = col("valid_from")
    end = col("valid_to")
    return (start.isNull() | (start <= as_of_date)) & (
        end.isNull() | (end > as_of_date)
    )


def expire_versions(
    versions: DataFrame, condition: Column, end_date: dt.date
) -> DataFrame:
    """Expire the current versions that match ``condition`` as of ``end_date``."""
    assignments = {"valid_to": end_date, "is_current": False}
    return update_where(versions, col("is_current") & condition, assignments)


@dataclass(frozen=True)
class ScdType2Spec:
    """Versioning configuration for an SCD type 2 dimension.

    ``keys`` is the business key and ``id_column`` is the surrogate key. A change in any ``tracked``
    column creates a new version. Current versions have ``valid_to`` set to ``open_end``.
    """

    id_column: str
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    open_end: dt.date | None = END_OF_TIME

    def begin(self, df: DataFrame, effective_date: dt.date) -> DataFrame:
        """Initialize rows as current from ``effective_date``, keeping existing version columns."""
        if self.open_end and self.open_end <= effective_date:
            raise ValueError(
                f"the open end {self.open_end} is not after the first day {effective_date}"
            )
        return add_missing_columns(
            df,
            VERSION_COLUMNS,
            valid_from=effective_date,
            valid_to=self.open_end,
            is_current=True,
            version_no=1,
        )

    def apply(
        self,
        versions: DataFrame,
        changes: DataFrame,
        effective_date: dt.date,
        next_id: int,
    ) -> DataFrame:
        """Merge ``changes``, one row per key, into the dimension as of ``effective_date``.

        Current versions that differ from the incoming change are expired. Unless it matches a
        current version, the change is inserted as a new version, with IDs starting at ``next_id``.
        """
        incoming = changes.select(*self.keys, struct(*self.tracked).alias("_incoming"))
        joined = lookup_join(versions, incoming, self.keys)
        has_incoming = col("_incoming").isNotNull()
        is_unchanged = struct(*self.tracked) == col("_incoming")
        key_status = (
            joined.filter(has_incoming)
            .groupBy(*self.keys)
            .agg(
                bool_or(col("is_current") & is_unchanged).alias("_in_effect"),
                F.max("version_no").alias("version_no"),
            )
        )
        inserts = (
            changes.join(key_status, list(self.keys), "left")
            .fillna({"_in_effect": False, "version_no": 0})
            .filter(~col("_in_effect"))
            .withColumn("version_no", col("version_no") + 1)
            .drop("_in_effect")
        )
        new_versions = self.begin(
            number_rows(inserts, self.id_column, self.keys, next_id), effective_date
        )
        return union_all(
            [
                expire_versions(
                    joined, has_incoming & ~is_unchanged, effective_date
                ).drop("_incoming"),
                new_versions,
            ]
        )

    def replay(
        self,
        changes: DataFrame,
        sequence_by: tuple[str, ...],
        next_id: int,
        hot_rows: int = 10_000,
    ) -> DataFrame:
        """Rebuild the version history from the complete change log of each key.

        Changes are applied in ``sequence_by`` order, nulls first, each effective on its
        ``valid_from``. Consecutive duplicates are dropped, except for versions from outside the
        feed, whose last sequence column is null. Existing IDs are preserved, and missing ones are
        assigned from ``next_id``, possibly with gaps. Keys must not be null.

        A window partitioned by key would put a hot key's entire history in one task, so it is used
        only if no key has more than ``hot_rows`` changes. The threshold affects neither the
        resulting rows nor their IDs.
        """
        order_by = [*sequence_by, col(self.id_column).asc_nulls_last()]
        is_new_version = (
            ~self._state().eqNullSafe(col("_before")) | col(sequence_by[-1]).isNull()
        )
        hot_keys = changes.groupBy(*self.keys).count().filter(col("count") > hot_rows)
        build_versions = (
            self._chained_by_window if hot_keys.isEmpty() else self._chained_by_number
        )
        return (
            build_versions(changes, order_by, is_new_version, next_id)
            .withColumns(
                {
                    self.id_column: coalesce(self.id_column, "_version"),
                    "valid_to": coalesce("valid_to", lit(self.open_end)),
                    "is_current": col("valid_to").isNull(),
                }
            )
            .select(*changes.columns, "valid_to", "is_current", "version_no")
        )

    def _state(self) -> Column:
        return struct(*self.keys, *self.tracked)

    def _chained_by_window(
        self,
        changes: DataFrame,
        order_by: list[Column | str],
        is_new_version: Column,
        next_id: int,
    ) -> DataFrame:
        """Number the versions and set each ``valid_to`` from the next version, in one shuffle."""
        key_window = Window.partitionBy(*self.keys).orderBy(*order_by)
        versions = (
            changes.repartitionByRange(*self.keys)
            .withColumn("_before", lag(self._state()).over(key_window))
            .filter(is_new_version)
            .select(
                *changes.columns,
                lead("valid_from").over(key_window).alias("valid_to"),
                row_number().over(key_window).alias("version_no"),
            )
        )
        return number_sorted_rows(
            versions.sortWithinPartitions(*self.keys, *order_by), "_version", next_id
        )

    def _chained_by_number(
        self,
        changes: DataFrame,
        order_by: list[Column | str],
        is_new_version: Column,
        next_id: int,
    ) -> DataFrame:
        """Build the same versions for skewed keys, replacing lag/lead with row number self-joins."""
        numbered = number_rows(changes, "_change", [*self.keys, *order_by])
        next_change_no = (col("_change") + 1).alias("_change")
        previous_states = numbered.select(
            next_change_no, self._state().alias("_before")
        )
        deduplicated = (
            numbered.join(previous_states, "_change", "left")
            .filter(is_new_version)
            .drop("_before")
        )

        versions = number_rows(deduplicated, "_version", ["_change"], next_id)
        first_versions = versions.groupBy(*self.keys).agg(
            F.min("_version").alias("_first")
        )
        end_dates = versions.select(
            (col("_version") - 1).alias("_version"),
            *self.keys,
            col("valid_from").alias("valid_to"),
        )
        joined = lookup_join(
            versions.join(end_dates, ["_version", *self.keys], "left"),
            first_versions,
            self.keys,
        )
        return joined.withColumn(
            "version_no", (col("_version") - col("_first") + 1).cast("int")
        )
