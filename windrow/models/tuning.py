"""Grid search with time series cross-validation, covering all farms, folds and candidates in one query plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from windrow.models.algorithms import Grid
from windrow.models.fleet import MODEL_ID_COLUMNS, FleetModels
from windrow.models.grid_scores import score_grid
from windrow.models.recipes import encode, fit_preprocessors, build_model_setups
from windrow.operators.experiments import score_to_loss
from windrow.operators.frames import derive, top_n_per_group, max_count, aggregate_by
from windrow.operators.ordering import number_rows
from windrow.operators.scoring import score
from windrow.operators.splits import N_FOLDS, with_expanding_folds


def select_best_candidates(
    fold_scores: DataFrame, keys: Sequence[str], metric: str = "cape"
) -> DataFrame:
    """Return the `alg`, `k_best` and `params` with the best mean `metric` across folds, per group of `keys`.

    Folds where the metric is undefined are skipped. Ties are broken by earliest candidate, then by fewest features.
    """
    group_cols = list(dict.fromkeys([*keys, "alg", "k_best"]))
    mean_scores = aggregate_by(
        fold_scores,
        [*group_cols, "candidate", "candidate_params"],
        mean=f"avg({metric})",
    )
    losses = derive(mean_scores, badness=score_to_loss(f"'{metric}'", "mean"))
    best_candidates = top_n_per_group(
        losses, keys, ["badness NULLS LAST", "candidate", "k_best"]
    )
    return best_candidates.selectExpr(*group_cols, "candidate_params AS params")


class ModelSearch:
    """Expanding-window cross-validation per training set, with preprocessors fitted only on each fold's training rows.

    Folds and preprocessors are computed once and reused across algorithms, grids and feature counts.
    Training sets with fewer than `n_folds` + 1 rows have no folds and get no model.
    """

    def __init__(
        self,
        train: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        n_folds: int = N_FOLDS,
        transform_target: bool = False,
    ):
        self.keys = list(keys)
        self.features = list(features)
        self.transform_target = transform_target
        self._fold_keys = [*keys, "fold"]
        self.history = number_rows(
            train.select(*keys, "id", "valid_time", *features, "production"), keys
        )
        self._most_rows = max_count(self.history, "n_rows")
        self._folds = with_expanding_folds(self.history, n_folds)
        folds_with_refit = with_expanding_folds(self.history, n_folds, with_refit=True)
        preprocessors = fit_preprocessors(
            folds_with_refit.filter("is_train"),
            self._fold_keys,
            features,
            self._most_rows,
        )
        self._fold_recipes = preprocessors.filter(f"fold < {n_folds}")
        self._full_recipes = preprocessors.filter(f"fold = {n_folds}")

    def with_feature_counts(self, counts: Sequence[int]) -> DataFrame:
        """Return one row per training set and feature count `k_best`, typically the `trials` for `score_candidates`."""
        return self._full_recipes.selectExpr(
            *self.keys, f"explode(array({', '.join(map(str, counts))})) AS k_best"
        )

    def score_candidates(self, alg: str, grid: Grid, trials: DataFrame) -> DataFrame:
        """Return test scores per candidate and fold for the training sets and feature counts in `trials`."""
        setups = self._setups(
            self._fold_recipes,
            derive(trials, alg=f"'{alg}'", params="''"),
            self._fold_keys,
        )
        examples = derive(
            encode(self._folds, setups, self._fold_keys, self.features),
            is_scored="NOT is_train",
        )
        examples = examples if self.transform_target else examples.drop("target")
        return score_grid(
            examples, [*self._fold_keys, "alg", "k_best"], alg, grid, self._most_rows
        ).drop("is_train")

    def score_choices(self, selections: DataFrame) -> DataFrame:
        """Return `n_train`, `n_rows` and test scores per fold for each set's selected `alg`, `k_best` and `params`."""
        setups = self._setups(self._fold_recipes, selections, self._fold_keys)
        models = FleetModels.fit(
            self._folds.filter("is_train"), setups, self._fold_keys, self.features
        )
        predictions = models.predict(
            self._folds.filter("NOT is_train"), self.features, keep=["production"]
        )
        model_keys = [*self._fold_keys, *MODEL_ID_COLUMNS]
        return score(predictions, model_keys).join(models.summary(), model_keys)

    def refit(self, selections: DataFrame) -> FleetModels:
        """Refit each training set's selected `alg`, `k_best` and `params` on all its rows."""
        setups = self._setups(self._full_recipes, selections, self.keys)
        return FleetModels.fit(self.history, setups, self.keys, self.features)

    def _setups(
        self, preprocessors: DataFrame, selections: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        joined_df = preprocessors.join(
            selections.select(*self.keys, *MODEL_ID_COLUMNS), self.keys
        )
        return build_model_setups(joined_df, keys, self.transform_target)
