"""Readers of the landed feeds and of the request tables.

Each reader applies the declared schema (no inference) and leaves the rest to Catalyst: the season filter and
the column narrowing reach the Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectlens import schemas as S


#: Text that holds a decimal number. A cast alone would also take Java's own forms, such as '12d' and '0x1p3'.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


class MissingColumnError(ValueError):
    """Raised when no file of a landed table has a column that its declared schema names."""


class EmptyFeedError(RuntimeError):
    """Raised when a feed that the job cannot run without yields no rows."""


def read_table(spark: SparkSession, path: str | Sequence[str], schema, fmt: str = "parquet") -> DataFrame:
    """Read a landed table with its declared schema.

    ``path`` may list several landed files or folders (for example one per season or draft year); they are
    read as one multi-path scan, stacked by column name, with columns a file lacks read as NULL. A column that all
    files lack is an error, since its values would silently be lost.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "parquet":
        _require_columns(spark, paths, schema.fieldNames())
    return spark.read.schema(schema).format(fmt).load(paths)


def _require_columns(spark: SparkSession, paths: list[str], names: list[str]) -> None:
    missing = set(names)
    for merge in (False, True):  # one footer is enough if it has all columns
        try:
            missing -= set(spark.read.option("mergeSchema", merge).parquet(*paths).columns)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # no file at all: an empty table
                return
            raise
        if not missing:
            return
    raise MissingColumnError(f"no file of {', '.join(paths)} has {', '.join(sorted(missing))}")


def whole_number(text: Column | str) -> Column:
    """Parse text holding a number into an int, truncating toward zero: ' 12.7' -> 12.

    Empty text, 'N/A', infinities and anything else that is not a finite number give NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    d = F.when(F.trim(c).rlike(DECIMAL_NUMBER), F.trim(c)).try_cast("double")
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != float("inf"))
    return F.when(finite, d.try_cast("int"))


def require_rows(df: DataFrame, what: str = "box-score feed") -> DataFrame:
    """Stop the job if ``df`` has no rows; otherwise return it unchanged."""
    if df.isEmpty():
        raise EmptyFeedError(f"the {what} returned no rows")
    return df


def box_scores_all_columns(spark: SparkSession, path: str | Sequence[str], seasons: Iterable[int] = S.SEASONS) -> DataFrame:
    """Every landed box-score column, for rows of the given seasons."""
    df = read_table(spark, path, S.BOX_SCORES)
    return df.where(F.col("season").isin(list(seasons)))


def load_box_scores(
    spark: SparkSession, path: str | Sequence[str], seasons: Iterable[int] = S.SEASONS, check_rows: bool = True
) -> DataFrame:
    """Player-game rows of the given seasons, narrowed to the sixteen columns the rollup uses.

    Repeated rows are kept; values are unchanged. Raises ``EmptyFeedError`` if no row is read.
    """
    df = box_scores_all_columns(spark, path, seasons).select(*S.ROLLUP_COLUMNS)
    return require_rows(df) if check_rows else df


def draft_year(season_text: Column | str) -> Column:
    """Draft year of the service's SEASON text; surrounding spaces and a fraction are tolerated."""
    return whole_number(season_text)


def load_draft_history(spark: SparkSession, path: str | Sequence[str], years: Iterable[int] = S.DRAFT_YEARS) -> DataFrame:
    """Draft picks of the given draft years, every field kept as the service sends it.

    Rows whose SEASON does not parse as a number are dropped; SEASON itself keeps its spaces.
    """
    df = read_table(spark, path, S.DRAFT_HISTORY)
    return df.where(draft_year("SEASON").isin(list(years)))


def load_scenarios(spark: SparkSession, path: str) -> DataFrame:
    """Hypothetical stat lines to rate."""
    return read_table(spark, path, S.SCENARIOS)


def load_player_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Comparison requests: two display names, or a scenario against a display name."""
    return read_table(spark, path, S.PLAYER_PAIRS)


def load_name_queries(spark: SparkSession, path: str) -> DataFrame:
    """Name search ('search') and exact lookup ('lookup') requests."""
    return read_table(spark, path, S.NAME_QUERIES)


def load_board_requests(spark: SparkSession, path: str) -> DataFrame:
    """Saved filter settings of the drafted and prospect boards."""
    return read_table(spark, path, S.BOARD_REQUESTS)
