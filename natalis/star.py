"""The star schema as four DataFrames, and the denormalized view that users query."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collate

from natalis.operators.grouping import aggregate, union_all
from natalis.operators.joins import hot_keys, is_small, prefilter_history, drop_orphans
from natalis.operators.ordering import over
from natalis.schema import (
    DIMENSIONS,
    FACT_JOIN_KEY,
    FLAT_FIELDS,
    STAR_TABLES,
    Dimension,
    Table,
)

FOREIGN_KEYS = ("state_abbreviation", "year", "education_level_code")


def facts_near(
    facts: DataFrame,
    years: DataFrame,
    df: DataFrame,
    input_years_df: DataFrame | None = None,
) -> DataFrame:
    """Prefilter ``facts`` to a superset of those that share a key with ``df``.

    Unless ``facts`` is small, partitions for stored ``years`` absent from ``df`` are pruned. Pass
    precomputed years as ``input_years_df`` to avoid an extra scan of ``df``.
    """
    if is_small(facts):
        return facts
    distinct_years_df = (
        (df if input_years_df is None else input_years_df).select("year").distinct()
    )
    pruned_years = [
        row.year for row in years.select("year").subtract(distinct_years_df).collect()
    ]
    return prefilter_history(
        facts.filter(~col("year").isin(pruned_years)), df, FACT_JOIN_KEY
    )


def flag_first_new_rows(df: DataFrame, facts: DataFrame, order_col: str) -> DataFrame:
    """Add ``is_first``, true for the row with the lowest ``order_col`` per key not in ``facts``.

    ``order_col`` must be unique, and both it and the key must be non-null. Input rows are compared
    with stored keys in a single shuffle. For hot keys, only the first row is shuffled; the rest are
    flagged map-side.
    """
    hot_duplicate_dfs = []
    if (hot_keys_df := hot_keys(df, FACT_JOIN_KEY)) is not None:
        hot_rows_df = df.join(broadcast(hot_keys_df), FACT_JOIN_KEY)
        min_order_df = aggregate(
            hot_rows_df, FACT_JOIN_KEY, f"min({order_col}) AS lowest"
        )
        joined_df = df.join(broadcast(min_order_df), FACT_JOIN_KEY, "left")
        is_duplicate = f"({order_col} > lowest) IS TRUE"
        hot_duplicate_dfs.append(
            joined_df.filter(is_duplicate).selectExpr(*df.columns, "false AS is_first")
        )
        df = joined_df.filter(f"NOT ({is_duplicate})").drop("lowest")
    is_first_expr = f"row_number() {over(FACT_JOIN_KEY, f'{order_col} NULLS FIRST')} = 1 AS is_first"
    ranked_df = union_all([df, facts.select(*FACT_JOIN_KEY)]).selectExpr(
        "*", is_first_expr
    )
    return union_all([ranked_df.filter(f"{order_col} IS NOT NULL"), *hot_duplicate_dfs])


@dataclass(frozen=True)
class StarSchema:
    """Three dimensions and a fact table with one row per state, year, education level and gender.

    If ``lazy`` is set, reports do not read the fact table during planning, so filters applied to
    them afterwards can still be pushed down to the scan.
    """

    states: DataFrame
    years: DataFrame
    levels: DataFrame
    facts: DataFrame
    lazy: bool = False

    @property
    def tables(self) -> dict[Table, DataFrame]:
        return dict(
            zip(STAR_TABLES, (self.states, self.years, self.levels, self.facts))
        )

    @property
    def parents(self) -> dict[str, DataFrame]:
        """Mapping from each fact table foreign key to the dimension it references."""
        return dict(zip(FOREIGN_KEYS, (self.states, self.years, self.levels)))

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the stored keys and labels of a dimension."""
        return self.tables[dimension.table]

    def in_years(self, condition: Column | str) -> StarSchema:
        """Filter the years and facts by a condition on ``year``, enabling partition pruning."""
        return replace(
            self, years=self.years.filter(condition), facts=self.facts.filter(condition)
        )

    def in_year(self, year: int | None) -> StarSchema:
        """Filter to a single year; ``None`` keeps all years."""
        return self if year is None else self.in_years(col("year") == year)

    def facts_near(
        self, df: DataFrame, input_years_df: DataFrame | None = None
    ) -> DataFrame:
        """Return a superset of the facts that share a key with ``df``; see ``facts_near``."""
        return facts_near(self.facts, self.years, df, input_years_df)

    def collated(self, collation: str) -> StarSchema:
        """Apply a Spark collation such as ``UNICODE`` to labels, replacing code point ordering."""
        states, levels = (
            self.members(dim).withColumn(dim.label, collate(dim.label, collation))
            for dim in DIMENSIONS
        )
        return replace(self, states=states, levels=levels)

    def with_label(
        self, df: DataFrame, dimension: Dimension, how: str = "inner"
    ) -> DataFrame:
        """Join a dimension's label onto ``df`` by its key. Best called after aggregation."""
        return df.join(self.members(dimension), dimension.key, how)

    def with_dimensions(self, facts: DataFrame) -> DataFrame:
        """Join both labels and the leap year flag onto ``facts``, dropping orphaned facts.

        Only the education dimension can be too large to broadcast, and that join is not skewed:
        each code has at most one fact per state, year and gender.
        """
        for key, dimension_df in self.parents.items():
            facts = facts.join(dimension_df, key)
        return facts

    def linked_facts(self, joined_later: tuple[Dimension, ...] = ()) -> DataFrame:
        """Return the facts that have a match in every dimension, without adding label columns.

        List any dimensions that the caller inner-joins after aggregation in ``joined_later``
        to skip their per-fact foreign key check.
        """
        facts = self.facts
        for key, dimension_df in self.parents.items():
            if all(key != dimension.key for dimension in joined_later):
                facts = drop_orphans(facts, dimension_df, key, self.lazy)
        return facts

    def view(self) -> DataFrame:
        """Return the denormalized facts with both labels, matching the nine input columns."""
        return self.with_dimensions(self.facts).select(*FLAT_FIELDS)

    def slice(
        self,
        year: int,
        state: str | None = None,
        gender: str | None = None,
        education_level_code: int | None = None,
    ) -> DataFrame:
        """Drill through a report row by filtering the view on a year and any given members."""
        filters = {
            "state": state,
            "gender": gender,
            "education_level_code": education_level_code,
        }
        df = self.in_year(year).view()
        for column, value in filters.items():
            if value is not None:
                df = df.filter(col(column) == value)
        return df
