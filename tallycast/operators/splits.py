"""Chronological splits in which validation data always follows the training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.session import create_local_dataframe

N_FOLDS = 5


@dataclass(frozen=True)
class TimeSplit:
    """A split that trains on months through ``train_end`` and tests from ``test_start`` onward."""

    train_end: date = date(2019, 4, 1)
    test_start: date = date(2019, 5, 1)
    column: str = "month"

    @property
    def is_train(self) -> Column:
        """True for training rows."""
        return F.col(self.column) <= self.train_end

    @property
    def is_test(self) -> Column:
        """True for test rows."""
        return F.col(self.column) >= self.test_start

    def parts(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the training and test sets."""
        return df.filter(self.is_train), df.filter(self.is_test)


DEMAND_SPLIT = TimeSplit()
RETAIL_SPLIT = TimeSplit(date(2018, 12, 1), date(2019, 1, 1), "date")


@dataclass(frozen=True)
class Fold:
    """A fold that validates on ``valid_start`` through ``valid_end`` and trains on all prior data."""

    number: int
    valid_start: date
    valid_end: date
    column: str

    def parts(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the training and validation sets."""
        month = F.col(self.column)
        train = df.filter(month < self.valid_start)
        return train, df.filter(month.between(self.valid_start, self.valid_end))


def distinct_months(df: DataFrame, column: str = "month") -> list[date]:
    """Collect the distinct months in ascending order. The date range bounds the result size."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def build_expanding_folds(
    df: DataFrame, column: str, n_folds: int = N_FOLDS
) -> list[Fold]:
    """Build folds with consecutive, equal-length validation periods ending at the last month."""
    months = distinct_months(df, column)
    fold_size = len(months) // (n_folds + 1)
    if fold_size == 0:
        raise ValueError(
            f"{n_folds} folds need {n_folds + 1} months, but there are {len(months)}."
        )
    starts = range(len(months) - n_folds * fold_size, len(months), fold_size)
    return [
        Fold(number, months[start], months[start + fold_size - 1], column)
        for number, start in enumerate(starts, 1)
    ]


def split_by_timestamp(
    df: DataFrame, column: str, starts: Sequence[date]
) -> list[DataFrame]:
    """Split on a timezone-naive timestamp: rows before the first start, then one range per start."""
    start_conditions = [
        F.col(column) >= F.lit(start).cast("timestamp_ntz") for start in starts
    ]
    bounds = pairwise([F.lit(True), *start_conditions, F.lit(False)])
    return [df.filter(has_started & ~has_ended) for has_started, has_ended in bounds]


def describe_splits(datasets: Mapping[str, DataFrame], split: TimeSplit) -> DataFrame:
    """Summarize the size, date range and demand of each dataset and its train and test splits.

    Each dataset must have one row per product and month. Its ``n_rows`` column holds the source
    row count, so transactions can be summarized from their monthly totals.
    """
    columns = "product_id", "month", "ordered_qty", "n_rows"
    tagged_dfs = [
        datasets[name].select(F.lit(name).alias("dataset"), *columns)
        for name in datasets
    ]
    combined = reduce(DataFrame.unionByName, tagged_dfs)
    split_names = F.array(
        F.lit("all"), F.when(split.is_train, "train"), F.when(split.is_test, "test")
    )
    split_stats = (
        combined.withColumn("split", F.explode(F.array_compact(split_names)))
        .groupBy("dataset", "split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("product_id").alias("n_products"),
            F.count_distinct("month").alias("n_months"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.sum("ordered_qty").alias("ordered_total"),
        )
    )
    expected_splits = create_local_dataframe(
        combined.sparkSession,
        product(datasets, ["all", "train", "test"]),
        "dataset string, split string",
    )
    return expected_splits.join(split_stats, ["dataset", "split"], "left").fillna(0)
