"""Select lags and a model per series on a validation set, then evaluate the selection on a holdout set."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from decimal import Decimal
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.models.estimators import fit_each
from panelcast.operators.histories import (
    Columns,
    History,
    map_histories,
    pack_histories,
)
from panelcast.operators.series import filter_by_min_history, split_day_no

_RESULT_SCHEMA = (
    "lag_days string, model_name string, n_validation bigint, validation_rmse double, is_selected boolean,"
    " n_test bigint, test_rmse double, naive_rmse double"
)


def search_hyperparameters(
    series: DataFrame,
    lag_sets: Sequence[Sequence[int]],
    estimators: Mapping[str, object],
    fit_fraction: float = 0.6,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Grid-search ``lag_sets`` and ``estimators``, returning one row per candidate and series with enough history.

    Each candidate is trained on the first ``fit_fraction`` of the days and validated on the rest up to the split day
    of ``config``. The lowest validation RMSE is flagged ``is_selected``, with ties going to the earlier candidate.
    Only that candidate is refitted through the split day and gets a ``test_rmse``, reported alongside the RMSE of
    the naive previous-day baseline.

    All candidates start on the same day and share one pass over the series, so each adds only its fitting cost.
    """
    if not 0 < fit_fraction < config.train_fraction:
        raise ValueError("fit_fraction must lie between 0 and the train fraction")
    config = replace(
        config, lags=tuple(sorted({lag for lags in lag_sets for lag in lags}))
    )
    candidates = list(product(lag_sets, estimators))
    last_train_day = split_day_no(replace(config, train_fraction=fit_fraction))
    has_both_periods = (last_train_day >= config.warm_up) & (
        last_train_day < split_day_no(config)
    )
    histories = pack_histories(
        filter_by_min_history(series, config).filter(has_both_periods), spec, config
    )

    def evaluate_candidate(
        candidate_idx: int, batch: list[History], eval_periods: list[slice]
    ) -> list[float]:
        """Return the candidate's RMSE on each history's evaluation period, after training on all earlier days."""
        lags, name = candidates[candidate_idx]
        columns = [
            *map(config.lags.index, lags),
            *range(len(config.lags), len(config.features)),
        ]
        train_periods = [slice(config.warm_up, period.start) for period in eval_periods]
        models = fit_each(
            estimators[name],
            [(h.x[days, columns], h.y[days]) for h, days in zip(batch, train_periods)],
        )
        eval_inputs = zip(batch, eval_periods, models)
        return [
            _rmse(h.y[days] - np.ravel(model.predict(h.x[days, columns])))
            for h, days, model in eval_inputs
        ]

    def search_batch(batch: list[History]) -> Iterator[Columns]:
        val_periods = [
            slice(int(len(y) * Decimal(str(fit_fraction))) + 1, split_no + 1)
            for y, _, split_no in batch
        ]
        rmse_matrix = np.transpose(
            [evaluate_candidate(i, batch, val_periods) for i in range(len(candidates))]
        )
        # Refit series that selected the same candidate as a batch, which is faster than fitting them individually.
        best_candidates = rmse_matrix.argmin(axis=1)
        test_rmses = np.empty(len(batch))
        for candidate_idx in np.unique(best_candidates):
            series_indices = (best_candidates == candidate_idx).nonzero()[0]
            holdouts = [slice(val_periods[i].stop, None) for i in series_indices]
            test_rmses[series_indices] = evaluate_candidate(
                candidate_idx, [batch[i] for i in series_indices], holdouts
            )
        for history, days, val_rmses, test_rmse in zip(
            batch, val_periods, rmse_matrix, test_rmses.tolist()
        ):
            is_selected = np.arange(len(candidates)) == val_rmses.argmin()
            diffs = np.diff(history.y[history.split_no :])
            series_stats = {
                "n_validation": days.stop - days.start,
                "n_test": len(diffs),
                "naive_rmse": _rmse(diffs),
            }
            yield {
                "lag_days": [",".join(map(str, lags)) for lags, _ in candidates],
                "model_name": [name for _, name in candidates],
                "validation_rmse": val_rmses.tolist(),
                "is_selected": is_selected,
                "test_rmse": [
                    test_rmse if selected else None for selected in is_selected
                ],
                **{
                    name: [value] * len(candidates)
                    for name, value in series_stats.items()
                },
            }

    return map_histories(histories, search_batch, _RESULT_SCHEMA).drop(
        "first_date", "split_no"
    )


def _rmse(errors: np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
