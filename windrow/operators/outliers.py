"""Detect and remove hourly records that deviate from a farm's power curve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from windrow.functions.wind import wind_speed
from windrow.operators.frames import derive, explode_variants, aggregate_by
from windrow.operators.lookup import LookupTable, attach
from windrow.operators.ordering import count_std_median

# Fixed thresholds for the outlier rules. Speeds are in m/s, production in MWh.
RATED_SPEED_RANGE = (12.5, 2000)
STORM_SPEED = 40
OPERATING_PRODUCTION_RANGE = (0.025, 2000)
FIRST_BIN_EDGE = 0.025
BINNED_FRACTION_OF_PEAK = 0.99

OUTLIER_FLAGS = ("is_top", "is_bottom", "is_sparse")
ANY_OUTLIER_FLAG = " OR ".join(OUTLIER_FLAGS)


def _bin_edge_expr(bin_index: str) -> str:
    return f"({FIRST_BIN_EDGE}D + ({bin_index}) * sparse_bin_width)"


def _radius_expr(frac_std: str) -> str:
    """Build the outlier radius. It scales the production stddev but bounds a speed deviation; farms are tuned to it."""
    return f"{frac_std} * std_production * IF(threshold_type = 'std', std_wspeed, 1D)"


def _outlier_conditions(frac_std: str = "frac_std") -> dict[str, str]:
    rules = {
        "is_top": f"""production BETWEEN top_frac_max * peak AND peak
                      AND wspeed NOT BETWEEN {RATED_SPEED_RANGE[0]}D AND {RATED_SPEED_RANGE[1]}D""",
        "is_bottom": f"""wspeed BETWEEN bottom_max AND {STORM_SPEED}D
                         AND production NOT BETWEEN {OPERATING_PRODUCTION_RANGE[0]}D AND {OPERATING_PRODUCTION_RANGE[1]}D""",
        "is_sparse": f"abs(wspeed - median_wspeed) > {_radius_expr(frac_std)}",
    }
    return {flag: f"coalesce({rule}, false)" for flag, rule in rules.items()}


def compute_farm_thresholds(
    hourly_df: DataFrame, settings: DataFrame, keys: Sequence[str] = ("wf",)
) -> LookupTable:
    """Return each configured farm's thresholds, with the `peak` and sample standard deviation of its production."""
    is_valid = "sparse_bin_width > 0 AND threshold_type IN ('scalar', 'std')"
    thresholds = settings.selectExpr(
        "wf",
        "top_frac_max",
        "bottom_max",
        "frac_std",
        "threshold_type",
        f"IF({is_valid}, sparse_bin_width, raise_error('unusable outlier settings for ' || wf)) AS sparse_bin_width",
    )
    production_stats = aggregate_by(
        hourly_df,
        keys,
        peak="max(production)",
        std_production="stddev_samp(production)",
    )
    return LookupTable(thresholds.join(production_stats, "wf", "left"), keys)


def with_production_bin(hourly_df: DataFrame, thresholds: LookupTable) -> DataFrame:
    """Add `wspeed`, the farm's thresholds and `bin` (null if out of range). Bins include their upper edge.

    Dividing by the bin width can be off by one near an edge, so the estimate is corrected against the actual edges.
    """
    in_range = f"production > {FIRST_BIN_EDGE}D AND production <= {BINNED_FRACTION_OF_PEAK}D * peak"
    estimated_bin = f"IF({in_range}, ceil((production - {FIRST_BIN_EDGE}D) / sparse_bin_width) - 1, NULL)"
    binned = derive(
        thresholds.attach(hourly_df, "left"), wspeed=wind_speed(), bin=estimated_bin
    )
    return derive(
        binned,
        bin=f"bin - int(production <= {_bin_edge_expr('bin')}) + int(production > {_bin_edge_expr('bin + 1D')})",
    )


def _get_binned_speeds(hourly_df: DataFrame, thresholds: LookupTable) -> DataFrame:
    return with_production_bin(hourly_df, thresholds).filter(
        "bin IS NOT NULL AND wspeed IS NOT NULL"
    )


def approximate_bin_medians(
    hourly_df: DataFrame, settings: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate each bin's median speed with a mergeable sketch, avoiding a sort. Rank error is at most 1/`accuracy`."""
    speeds = _get_binned_speeds(hourly_df, compute_farm_thresholds(hourly_df, settings))
    median = f"percentile_approx(wspeed, 0.5, {accuracy})"
    return aggregate_by(speeds, ["wf", "bin"], n_rows="count(*)", median_wspeed=median)


class PowerCurves:
    """Per-farm power curves fitted on `history`, used to detect outliers in any hourly data.

    `keys` identify a series and must include `wf`, the join key for the thresholds in `settings`.
    """

    def __init__(
        self, history: DataFrame, settings: DataFrame, keys: Sequence[str] = ("wf",)
    ):
        self._limits = compute_farm_thresholds(history, settings, keys)
        bin_keys = [*keys, "bin"]
        speeds = _get_binned_speeds(history, self._limits)
        self._bins = LookupTable(
            count_std_median(speeds, bin_keys, "wspeed", "n_rows"), bin_keys
        )

    def bins(self) -> DataFrame:
        """Return one row per non-empty production bin with its edges, speed median and stddev, and outlier radius."""
        return self._limits.attach(self._bins.table).selectExpr(
            *self._bins.keys,
            "n_rows",
            f"{_bin_edge_expr('bin')} AS bin_low",
            f"least({_bin_edge_expr('bin + 1D')}, {BINNED_FRACTION_OF_PEAK}D * peak) AS bin_high",
            "median_wspeed",
            "std_wspeed",
            f"{_radius_expr('frac_std')} AS radius",
        )

    def flag(self, hourly_df: DataFrame) -> DataFrame:
        """Add `wspeed` and three outlier flags, each false if a value, a statistic or the farm's settings are missing.

        `is_top`: near-peak production despite low wind. `is_bottom`: no production despite sufficient wind.
        `is_sparse`: wind speed far from the median of its production bin.
        """
        return derive(self._placed(hourly_df), **_outlier_conditions()).select(
            *hourly_df.columns, "wspeed", *OUTLIER_FLAGS
        )

    def losses(self, hourly_df: DataFrame, frac_std_pcts: Sequence[int]) -> DataFrame:
        """Compute the hours and energy flagged per configured farm at each radius factor, in a single pass."""
        binned = self._placed(hourly_df).filter("threshold_type IS NOT NULL")
        variants = [
            {"frac_std_pct": str(pct), **_outlier_conditions(f"{pct / 100}D")}
            for pct in frac_std_pcts
        ]
        return aggregate_by(
            explode_variants(binned, [*self._limits.keys, "production"], variants),
            [*self._limits.keys, "frac_std_pct"],
            n_rows="count(*)",
            n_top="count_if(is_top)",
            n_bottom="count_if(is_bottom)",
            n_sparse="count_if(is_sparse)",
            n_flagged=f"count_if({ANY_OUTLIER_FLAG})",
            flagged_production=f"sum(IF({ANY_OUTLIER_FLAG}, production, 0D))",
        )

    def _placed(self, hourly_df: DataFrame) -> DataFrame:
        """Join rows to their bin statistics. Out-of-range rows use the join key -1, which unlike null can be salted."""
        return self._bins.attach(
            derive(
                with_production_bin(hourly_df, self._limits), bin="coalesce(bin, -1)"
            ),
            "left",
        )


def remove_outlier_rows(flagged: DataFrame) -> DataFrame:
    """Drop rows with any outlier flag set."""
    return flagged.filter(f"NOT ({ANY_OUTLIER_FLAG})")


def remove_outlier_speeds(
    flagged: DataFrame, keys: Sequence[str] = ("wf",)
) -> DataFrame:
    """Drop flagged rows unless an unflagged row in the same group has exactly the same wind speed."""
    speed_keys = [*keys, "wspeed"]
    null_filled = derive(flagged, wspeed="coalesce(wspeed, -1D)")
    speed_flags = aggregate_by(
        null_filled,
        speed_keys,
        _shared=f"bool_or({ANY_OUTLIER_FLAG}) AND NOT bool_and({ANY_OUTLIER_FLAG})",
    )
    filtered = attach(
        null_filled, speed_flags.filter("_shared"), speed_keys, "left"
    ).filter(f"_shared OR NOT ({ANY_OUTLIER_FLAG})")
    return derive(filtered, wspeed="nullif(wspeed, -1D)").drop("_shared")
