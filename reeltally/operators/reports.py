"""Build the published reports: top movies, biggest climbers and biggest fallers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    broadcast,
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    when,
)

from reeltally.operators.joins import lookup_join
from reeltally.rules import REPORT_SIZE


@dataclass(frozen=True)
class ReportSpec:
    """A report's name, sort column, sort direction and output columns."""

    name: str
    ordered_by: str
    direction: Callable[[str], Column]
    columns: tuple[str, ...]

    def order(self) -> list[Column]:
        return [self.direction(self.ordered_by), asc("movie_id")]


# Downstream consumers depend on these report file names and columns.
_MOVIE_COLUMNS = ("title", "avg_rating", "release_year")
TOP_MOVIES_REPORT = ReportSpec(
    "top_10_movies", "movie_rank", asc_nulls_first, _MOVIE_COLUMNS
)
CLIMBERS_REPORT = ReportSpec(
    "top_10_trending", "rank_diff", desc_nulls_last, (*_MOVIE_COLUMNS, "rank_diff")
)
FALLERS_REPORT = ReportSpec(
    "bot_10_trending", "rank_diff", asc_nulls_first, (*_MOVIE_COLUMNS, "rank_diff")
)
REPORTS = (TOP_MOVIES_REPORT, CLIMBERS_REPORT, FALLERS_REPORT)


def select_report_rows(
    averages: DataFrame,
    ranks: DataFrame,
    reports: Sequence[ReportSpec],
    size: int = REPORT_SIZE,
) -> DataFrame:
    """Return the top rank rows per ``report``, with a one-based ``place`` and movie attributes.

    Rank rows with no match in ``averages`` are dropped. The top rows are selected from the narrow
    rank table, so at most ``size`` rows per report are broadcast to look up the titles.
    """
    matched_ranks = lookup_join(
        ranks, averages.select("movie_id"), ["movie_id"], "left_semi"
    )
    top_rows = reduce(
        DataFrame.union,
        (_top_n_rows(matched_ranks, report, size) for report in reports),
    )
    return averages.select("movie_id", *_MOVIE_COLUMNS).join(
        broadcast(top_rows), "movie_id"
    )


def build_reports(
    averages: DataFrame, ranks: DataFrame, size: int = REPORT_SIZE
) -> DataFrame:
    """Return all three reports in one DataFrame, with one row per ``report`` and ``place``."""
    rank_diff = when(col("report") != TOP_MOVIES_REPORT.name, col("rank_diff")).alias(
        "rank_diff"
    )
    return select_report_rows(averages, ranks, REPORTS, size).select(
        "report", "place", *_MOVIE_COLUMNS, rank_diff
    )


def diff_top_lists(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    """Return the movies that ``entered``, ``left``, ``climbed`` or ``fell`` between two top lists.

    If ``keys`` are given, each DataFrame holds one list per group, and matching groups are compared.
    """
    old_place = col("old_place")
    new_place = col("new_place")
    change_type = (
        when(old_place.isNull(), "entered")
        .when(new_place.isNull(), "left")
        .when(new_place < old_place, "climbed")
        .when(new_place > old_place, "fell")
    )
    return (
        before.withColumnRenamed("place", "old_place")
        .unionByName(
            after.withColumnRenamed("place", "new_place"), allowMissingColumns=True
        )
        .groupBy(*keys, "movie_id")
        .agg(*[F.max(name).alias(name) for name in ("title", "old_place", "new_place")])
        .select(
            *keys, "movie_id", "title", change_type.alias("move"), old_place, new_place
        )
        .filter(isnotnull("move"))
    )


def _top_n_rows(ranks: DataFrame, report: ReportSpec, size: int) -> DataFrame:
    """Number a report's top ``size`` rows. Limiting first keeps the unpartitioned window small."""
    row_number = F.row_number().over(Window.orderBy(report.order()))
    top_rows = ranks.orderBy(report.order()).limit(size)
    return top_rows.withColumns({"report": lit(report.name), "place": row_number})
