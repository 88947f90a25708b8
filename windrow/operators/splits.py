"""Time series splits: holdout periods, cross-validation folds and deterministic samples.

The fold operators take the output of `number_rows` and use only arithmetic on `row_no` and `n_rows`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from windrow.functions.times import time_literal
from windrow.operators.frames import (
    derive,
    explode_variants,
    top_n_per_group,
    aggregate_by,
)

# The last training hour for each forecast horizon.
HORIZONS = {
    "day": datetime(2019, 1, 14, 23),
    "week": datetime(2019, 1, 8, 23),
    "month": datetime(2018, 12, 14, 23),
}
DEFAULT_SPLIT_DATE = HORIZONS["month"]
N_FOLDS = 6


def is_history(split_date: datetime = DEFAULT_SPLIT_DATE) -> str:
    """Return a SQL predicate matching the hours up to and including `split_date`."""
    return f"valid_time <= {time_literal(split_date)}"


def _split_expr(split_date: datetime) -> str:
    return f"IF({is_history(split_date)}, 'train', 'test')"


def with_split(df: DataFrame, split_date: datetime = DEFAULT_SPLIT_DATE) -> DataFrame:
    """Add `split`: 'train' up to and including `split_date`, 'test' after it."""
    return derive(df, split=_split_expr(split_date))


def with_horizons(
    df: DataFrame, horizons: Mapping[str, datetime] = HORIZONS
) -> DataFrame:
    """Explode each row into one row per `horizon`, with that horizon's `split_date` and `split`."""
    variants = (
        {
            "horizon": f"'{name}'",
            "split_date": time_literal(date),
            "split": _split_expr(date),
        }
        for name, date in horizons.items()
    )
    return explode_variants(df, ["*"], variants)


def with_expanding_folds(
    numbered_df: DataFrame, n_folds: int = N_FOLDS, with_refit: bool = False
) -> DataFrame:
    """Explode each row into one row per expanding-window `fold` that uses it, and add `is_train`.

    Test windows are consecutive, equal in size and end at the last row of the series. Each fold trains on all rows
    before its test window. Series that are too short are dropped.
    `with_refit` adds fold number `n_folds`, which trains on the full series.
    """
    test_size = f"(n_rows DIV {n_folds + 1})"
    folds_df = derive(
        numbered_df.filter(f"n_rows > {n_folds}"),
        fold=f"explode(sequence(0, {n_folds - 1 + with_refit}))",
    )
    test_start = f"(n_rows - ({n_folds} - fold) * {test_size})"
    return derive(
        folds_df.filter(f"row_no < {test_start} + {test_size}"),
        is_train=f"row_no < {test_start}",
    )


def with_blocked_folds(
    numbered_df: DataFrame, n_folds: int = N_FOLDS, train_pct: int = 80
) -> DataFrame:
    """Split each series into `n_folds` equal blocks, dropping leftover rows.

    The first `train_pct` percent of each block is used for training.
    """
    block_size = f"nullif(n_rows DIV {n_folds}, 0)"
    trimmed_df = numbered_df.filter(f"row_no < {n_folds} * {block_size}")
    return derive(
        trimmed_df,
        fold=f"int(row_no DIV {block_size})",
        is_train=f"row_no % {block_size} < {block_size} * {train_pct} DIV 100",
    )


def with_holdout_split(numbered_df: DataFrame, train_pct: int = 90) -> DataFrame:
    """Add `is_train`, which is true for the first `train_pct` percent of each series."""
    return derive(numbered_df, is_train=f"row_no < n_rows * {train_pct} DIV 100")


def with_kfold_splits(numbered_df: DataFrame, n_folds: int) -> DataFrame:
    """Explode each row into one row per `fold`, with `is_train` true outside the fold's contiguous test block.

    `place` is the 0-based index among a fold's training rows, and `n_common` is the size of the smallest training set.
    """

    def start_expr(fold: str) -> str:
        return (
            f"(({fold}) * (n_rows DIV {n_folds}) + least({fold}, n_rows % {n_folds}))"
        )

    return derive(
        derive(numbered_df, fold=f"explode(sequence(0, {n_folds - 1}))"),
        is_train=f"row_no < {start_expr('fold')} OR row_no >= {start_expr('fold + 1')}",
        place=f"IF(row_no < {start_expr('fold')}, row_no, row_no - {start_expr('fold + 1')} + {start_expr('fold')})",
        n_common=f"n_rows - {start_expr('1')}",
    )


def with_learning_curve_subsets(
    numbered_df: DataFrame, n_folds: int = 10, n_steps: int = 10
) -> DataFrame:
    """Apply `with_kfold_splits` and add `first_step`, the first learning curve step that uses each row.

    Each fold trains on a prefix of its training rows that grows in `n_steps` equal steps, up to the size of the
    smallest training set. Series too short to add a row at every step are dropped.
    """
    folds_df = with_kfold_splits(
        numbered_df.filter(f"n_rows >= {2 * max(n_folds, n_steps)}"), n_folds
    )
    first_step = f"IF(is_train, int(((place + 1) * {n_steps} - 1) DIV n_common) + 1, 1)"
    return (
        derive(folds_df, first_step=first_step)
        .filter(f"first_step <= {n_steps}")
        .drop("place", "n_common")
    )


def sample_rows(df: DataFrame, keys: Sequence[str], size: int, seed: int) -> DataFrame:
    """Sample `size` rows per group without replacement, using a seeded hash of `id`. `n_eligible` is the group size."""
    sampled_df = top_n_per_group(df, keys, [f"xxhash64({seed}L, id)", "id"], size)
    return sampled_df.join(aggregate_by(df, keys, n_eligible="count(*)"), list(keys))
