"""Fit, apply and explain tree ensembles stored as a table with one row per tree.

The table has the series key, ``tree_id`` and ``nodes``; the trees of one series form its forest. Predictions
and SHAP values are means over trees, so a forest of any size can be split into chunks. Each chunk is
evaluated independently on the series' feature rows, and Spark sums the partial results.
"""

import datetime
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.functions.numeric import stable_sum, stable_sum_local, mean_and_stddev
from panelcast.models.attribution import shapley_values, tabulated_shapley_values
from panelcast.models.packing import pack_trees, unpack_trees
from panelcast.models.trees import LEAF, Trees
from panelcast.operators.backtest import with_shap_rank
from panelcast.operators.features import next_day_features, get_lookback_rows
from panelcast.operators.histories import Columns, History, map_histories
from panelcast.operators.joins import skew_aware_join
from panelcast.operators.tuning import compute_partitions
from panelcast.session import materialize

NODES_TYPE = (
    "array<struct<feature: string, threshold: double, left_node: int, right_node: int,"
    " node_value: double, cover: bigint>>"
)
FITTED_SCHEMA = f"n_train bigint, train_min double, train_max double, tree_id bigint, nodes {NODES_TYPE}"
PACKED_SCHEMA = (
    "n_train bigint, train_min double, train_max double, packed_trees binary"
)
TREES_PER_CHUNK = 500
MAX_NODES_PER_TASK = 1_000_000
# Mean absolute SHAP values below this threshold are floating-point noise.
_SHAP_ZERO_TOLERANCE = 1e-12
_UNKNOWN_FEATURE_MESSAGE = "a stored tree splits on a feature other than {}"


def fit_forests(
    histories: DataFrame,
    estimator,
    config: ForecastConfig = DEFAULT_CONFIG,
    *,
    packed: bool = False,
) -> DataFrame:
    """Fit a tree model on each full history and return one row per tree, with its ``trained_through`` date.

    If ``packed``, return one row per model instead, serialized in the much smaller ``packed_trees`` format.
    """

    def fit_batch(batch: list[History]) -> Iterator[Columns]:
        training_sets = [
            (history.x[config.warm_up :], history.y[config.warm_up :])
            for history in batch
        ]
        for trees, (_, y) in zip(estimator.fit_each(training_sets), training_sets):
            summary = {"n_train": len(y), "train_min": y.min(), "train_max": y.max()}
            columns = {
                name: np.full(1 if packed else len(trees.sizes), value)
                for name, value in summary.items()
            }
            yield columns | (
                {"packed_trees": [pack_trees(trees)]}
                if packed
                else _to_tree_rows(trees, config.features)
            )

    fitted = map_histories(
        with_trained_through(histories),
        fit_batch,
        PACKED_SCHEMA if packed else FITTED_SCHEMA,
    )
    return fitted.drop("first_date", "split_no")


def pack_forests(
    forests: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Serialize each forest to one ``packed_trees`` row, grouping by all columns except ``tree_id`` and ``nodes``."""
    group_schema = forests.drop("tree_id", "nodes").schema
    schema = StructType(list(group_schema)).add("packed_trees", "binary")
    group_cols = group_schema.names

    def pack_group(rows: pa.Table) -> pa.Table:
        trees = _from_nodes(
            rows.sort_by("tree_id")["nodes"].combine_chunks(), config.features
        )
        return rows.select(group_cols)[:1].append_column(
            "packed_trees", pa.array([pack_trees(trees)])
        )

    return forests.groupBy(*group_cols).applyInArrow(pack_group, schema)


def unpack_forests(models: DataFrame) -> DataFrame:
    """Deserialize ``packed_trees`` to one row per tree (``tree_id``, ``nodes``), using the names in ``features``."""
    passthrough_schema = models.drop("packed_trees", "features").schema
    schema = StructType(
        [
            *passthrough_schema,
            *StructType.fromDDL(f"tree_id bigint, nodes {NODES_TYPE}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    passthrough_cols = passthrough_schema.names

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, packed in enumerate(batch["packed_trees"]):
                trees, feature_names = (
                    unpack_trees(packed.as_py()),
                    batch["features"][row_idx].as_py(),
                )
                passthrough = {
                    name: pa.repeat(batch[name][row_idx], len(trees.sizes))
                    for name in passthrough_cols
                }
                yield pa.RecordBatch.from_pydict(
                    passthrough | _to_tree_rows(trees, feature_names), arrow_schema
                )

    return models.mapInArrow(unpack_batches, schema)


def packed_prediction(features_col: Column | str) -> Column:
    """Predict from each row's ``packed_trees`` and feature array, averaging the trees as in ``predict_next_day``."""

    def predict_batch(models: pa.Array, rows: pa.Array) -> pa.Array:
        means = [
            _mean_leaf_value(unpack_trees(packed.as_py()), row)
            for packed, row in zip(models, rows.to_pylist())
        ]
        return pa.array(means, pa.float64())

    return F.arrow_udf(predict_batch, "double")("packed_trees", features_col)


def with_trained_through(histories: DataFrame) -> DataFrame:
    return histories.withColumn(
        "trained_through", F.date_add("first_date", F.size("days") - 1)
    )


def predict(
    features: DataFrame,
    forests: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return ``actual`` and ``prediction`` for each feature row whose series has a forest."""

    def predict_chunk(rows: pa.Table, trees: Trees, weight: float) -> Columns:
        prediction = weight * trees.predict(_to_feature_matrix(rows, config))
        return {
            spec.date: rows[spec.date],
            "actual": rows["y"],
            "prediction": prediction,
        }

    schema = "actual double, prediction double"
    partials = _map_tree_chunks(
        features,
        forests,
        _chunk_counts(forests, spec),
        predict_chunk,
        schema,
        spec,
        config,
    )
    return partials.groupBy(*spec.series_key, spec.date).agg(
        F.max("actual").alias("actual"), stable_sum("prediction").alias("prediction")
    )


def predict_packed(
    features: DataFrame,
    models: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the feature rows of each series that has a packed model, with the same ``prediction`` as ``predict``.

    Each series' rows are collected into one array, so its model is shuffled and deserialized only once.
    """

    def predict_batch(packed_models: pa.Array, rows: pa.Array) -> pa.Array:
        matrices = (
            row.values.flatten().to_numpy(zero_copy_only=False).reshape(len(row), -1)
            for row in rows
        )
        predictions = [
            unpack_trees(packed.as_py()).predict(x)
            for packed, x in zip(packed_models, matrices)
        ]
        return pa.array(predictions, pa.list_(pa.float64()))

    key = spec.series_key
    per_series = features.groupBy(*key).agg(
        F.collect_list(F.struct(*features.drop(*key).columns)).alias("days")
    )
    predictors = F.transform(
        "days",
        lambda day: F.array(*(day[name].cast("double") for name in config.features)),
    )
    joined = per_series.withColumn("predictors", predictors).join(
        models.select(*key, "packed_trees"), key
    )
    scored = joined.withColumn(
        "prediction",
        F.arrow_udf(predict_batch, "array<double>")("packed_trees", "predictors"),
    )
    # Plain ``inline`` would add a filter for empty arrays, which evaluates the prediction UDF a second time.
    return scored.select(
        *key, F.inline_outer(F.arrays_zip("days", "prediction"))
    ).select(*key, "days.*", "prediction")


def predict_next_day(
    series: DataFrame,
    forests: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return each forest's ``prediction`` for the day after the end of its series.

    With one feature row per series, it is cheaper to join that row to the trees and traverse each tree in place.
    If ``forests`` has a date column, each tree applies only to that date.
    """
    features = next_day_features(series, spec, config)
    key_cols = [*spec.series_key, spec.date]
    feature_names = F.lit(config.features)
    feature_maps = features.select(
        *key_cols,
        F.map_from_arrays(feature_names, F.array(*config.features)).alias("values"),
    )
    joined = skew_aware_join(
        forests,
        feature_maps,
        [name for name in key_cols if name in forests.columns],
        spread_by=["tree_id"],
    )

    def descend(node_idx: Column, _step: Column) -> Column:
        node = F.col("nodes")[node_idx]
        value = F.coalesce(
            F.col("values")[node.feature],
            F.raise_error(_UNKNOWN_FEATURE_MESSAGE.format(config.features)),
        )
        child_idx = F.when(value <= node.threshold, node.left_node).otherwise(
            node.right_node
        )
        return F.when(node.feature.isNull(), node_idx).otherwise(child_idx)

    one_step_per_split = F.array_repeat(F.lit(0), F.shiftright(F.size("nodes"), 1))
    leaf = F.col("nodes")[F.aggregate(one_step_per_split, F.lit(0), descend)]
    leaves = joined.select(*key_cols, leaf.node_value.alias("leaf"))
    mean = stable_sum("leaf") / F.count("*")
    # Clamp to the range of leaf values: rounding error could push the mean of identical leaves just outside it.
    return leaves.groupBy(*key_cols).agg(
        F.least(F.greatest(mean, F.min("leaf")), F.max("leaf")).alias("prediction")
    )


def explain(
    features: DataFrame,
    forests: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the exact ``shap_value`` per row and ``feature``. With ``base_value``, they sum to the prediction."""
    key_cols = [*spec.series_key, spec.date]
    wide_df = _compute_shap_columns(features, forests, shapley_values, spec, config)
    long_df = wide_df.unpivot(
        [*key_cols, "base_value"], config.features, "feature", "shap_value"
    )
    return long_df.select(*key_cols, "feature", "shap_value", "base_value")


def rank_features_by_shap(
    shap_values: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rank each series' features by mean absolute SHAP value over ``n_days``, given the output of ``explain``."""
    means = shap_values.groupBy(*spec.series_key, "feature").agg(
        F.count("*").alias("n_days"), F.avg(F.abs("shap_value")).alias("mean_abs_shap")
    )
    return _rank_mean_shap(means, spec, config)


def rank_features_by_pattern_shap(
    features: DataFrame,
    forests: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the same result as ``rank_features_by_shap``, up to rounding, at lower cost for many days.

    Each leaf is evaluated once per pattern of split outcomes instead of once per day, and the SHAP values are
    aggregated before unpivoting, which avoids creating a row per day and feature.
    """
    wide_df = _compute_shap_columns(
        features, forests, tabulated_shapley_values, spec, config
    )
    mean_abs_exprs = (F.avg(F.abs(name)).alias(name) for name in config.features)
    means = wide_df.groupBy(*spec.series_key).agg(
        F.count("*").alias("n_days"), *mean_abs_exprs
    )
    long_df = means.unpivot(
        [*spec.series_key, "n_days"], config.features, "feature", "mean_abs_shap"
    )
    return _rank_mean_shap(
        long_df.select(*spec.series_key, "feature", "n_days", "mean_abs_shap"),
        spec,
        config,
    )


def _compute_shap_columns(
    features: DataFrame,
    forests: DataFrame,
    shap_func: Callable,
    spec: PanelSpec,
    config: ForecastConfig,
) -> DataFrame:
    def explain_chunk(rows: pa.Table, trees: Trees, weight: float) -> Columns:
        shap_values, base_value = shap_func(trees, _to_feature_matrix(rows, config))
        by_feature = dict(zip(config.features, weight * shap_values.T))
        return {
            spec.date: rows[spec.date],
            "base_value": np.full(len(rows), weight * base_value),
            **by_feature,
        }

    value_cols = ["base_value", *config.features]
    schema = ", ".join(f"{name} double" for name in value_cols)
    partials = _map_tree_chunks(
        features,
        forests,
        _chunk_counts(forests, spec),
        explain_chunk,
        schema,
        spec,
        config,
    )
    return partials.groupBy(*spec.series_key, spec.date).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def _rank_mean_shap(
    means: DataFrame, spec: PanelSpec, config: ForecastConfig
) -> DataFrame:
    magnitude = F.col("mean_abs_shap")
    thresholded = means.withColumn(
        "mean_abs_shap",
        F.when(magnitude < _SHAP_ZERO_TOLERANCE, 0.0).otherwise(magnitude),
    )
    return with_shap_rank(thresholded, spec.series_key, config)


def importance(
    forests: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute each feature's share of a tree's gain (squared-error reduction), averaged over trees with any gain."""
    nodes = F.col("nodes")

    def compute_split_gain(split: Column) -> Column:
        left = nodes[split.left_node]
        right = nodes[split.right_node]
        gain = (
            left.cover
            / split.cover
            * right.cover
            * (left.node_value - right.node_value) ** 2
        )
        return F.struct(split.feature.alias("feature"), gain.alias("gain"))

    def sum_feature_gain(feature: str) -> Column:
        feature_splits = F.filter("splits", lambda split: split.feature == feature)
        return F.aggregate(
            feature_splits, F.lit(0.0), lambda acc, split: acc + split.gain
        )

    splits = F.transform(
        F.filter(nodes, lambda node: node.feature.isNotNull()), compute_split_gain
    )
    gains = forests.withColumn("splits", splits).withColumns(
        {name: sum_feature_gain(name) for name in config.features}
    )
    total_gain = sum(F.col(name) for name in config.features)
    importances = gains.groupBy(*spec.series_key).agg(
        *(
            F.coalesce(F.avg(F.try_divide(name, total_gain)), F.lit(0.0)).alias(name)
            for name in config.features
        )
    )
    return importances.unpivot(
        spec.series_key, config.features, "feature", "importance"
    )


def forecast_recursive(
    series: DataFrame,
    forests: DataFrame,
    n_ahead: int,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Forecast ``n_ahead`` days past the end of each series by feeding the predictions back in as inputs.

    Each step needs the whole forest's prediction for the previous day. A forest that fits in one task runs all
    steps there; larger ones run one distributed step per day. Both do the same arithmetic in the same order.
    """

    def forecast_series(rows: pa.Table, trees: Trees, _: float) -> Columns:
        rows = rows.sort_by(spec.date)
        values = rows["y"].to_pylist()
        last_date = rows[spec.date][-1].as_py()
        dates = [last_date + datetime.timedelta(step + 1) for step in range(n_ahead)]
        for date in dates:
            lags = [values[-lag] for lag in config.lags]
            window_values = values[-config.window :]
            predictors = [
                *lags,
                *mean_and_stddev(window_values),
                date.weekday(),
                date.month,
            ]
            values.append(_mean_leaf_value(trees, predictors))
        return {
            spec.date: dates,
            "horizon": np.arange(n_ahead) + 1,
            "prediction": values[-n_ahead:],
        }

    lookback = get_lookback_rows(series, config).drop("is_interpolated")
    fits_task = (F.sum(F.size("nodes")) <= MAX_NODES_PER_TASK).alias("fits_task")
    sizes = materialize(
        forests.groupBy(*spec.series_key).agg(F.count("*").alias("n_trees"), fits_task)
    )
    small_forests = sizes.where("fits_task").withColumn("n_chunks", F.lit(1))
    large_forests = sizes.where("NOT fits_task")
    result = _map_tree_chunks(
        lookback,
        forests,
        small_forests,
        forecast_series,
        "horizon int, prediction double",
        spec,
        config,
    )
    if not large_forests.isEmpty():
        trees = materialize(
            skew_aware_join(
                forests,
                large_forests,
                spec.series_key,
                "left_semi",
                spread_by=["tree_id"],
            )
        )
        stepwise_lookback = lookback.join(large_forests, spec.series_key, "left_semi")
        result = result.unionByName(
            _forecast_recursive_stepwise(
                stepwise_lookback, trees, n_ahead, spec, config
            )
        )
    return result.select(*spec.series_key, "horizon", spec.date, "prediction")


def _forecast_recursive_stepwise(
    lookback: DataFrame,
    forests: DataFrame,
    n_ahead: int,
    spec: PanelSpec,
    config: ForecastConfig,
) -> DataFrame:
    day_no = F.col("day_no") - F.col("n_days") + config.warm_up
    series = lookback.select(*spec.series_key, spec.date, "y", day_no.alias("day_no"))
    for n_days in range(config.warm_up, config.warm_up + n_ahead):
        next_day = predict_next_day(
            series.withColumn("n_days", F.lit(n_days)), forests, spec, config
        )
        series = materialize(
            series.union(
                next_day.select(
                    *spec.series_key, spec.date, "prediction", F.lit(n_days)
                )
            )
        )
        series = series.coalesce(compute_partitions(lookback))
    horizon = F.col("day_no") - config.warm_up + 1
    return series.where(horizon > 0).select(
        *spec.series_key,
        spec.date,
        horizon.alias("horizon"),
        F.col("y").alias("prediction"),
    )


def _chunk_counts(forests: DataFrame, spec: PanelSpec) -> DataFrame:
    sizes = forests.groupBy(*spec.series_key).agg(F.count("*").alias("n_trees"))
    return sizes.withColumn("n_chunks", F.ceil(F.col("n_trees") / TREES_PER_CHUNK))


def _map_tree_chunks(
    df: DataFrame,
    forests: DataFrame,
    sizes: DataFrame,
    func: Callable[[pa.Table, Trees, float], Columns],
    value_schema: str,
    spec: PanelSpec,
    config: ForecastConfig,
) -> DataFrame:
    """Call ``func`` with a series' rows, a chunk of its trees and the chunk's weight (its fraction of the forest).

    ``sizes`` provides ``n_trees`` and ``n_chunks`` for each forest to process. ``func`` must return a date column
    and the columns in ``value_schema``.
    """
    key = spec.series_key
    chunks = skew_aware_join(forests, sizes, key, spread_by=["tree_id"]).select(
        *key,
        F.pmod(F.xxhash64("tree_id"), "n_chunks").alias("chunk"),
        "n_trees",
        "tree_id",
        "nodes",
    )
    replicated = df.join(sizes, key).select(
        *df.columns,
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_chunks") - 1)).alias(
            "chunk"
        ),
    )
    schema = StructType(
        [*df.select(*key, spec.date).schema, *StructType.fromDDL(value_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_chunk(rows: pa.Table, chunk: pa.Table) -> pa.Table:
        if not len(rows) or not len(chunk):
            return arrow_schema.empty_table()
        trees = _from_nodes(
            chunk.sort_by("tree_id")["nodes"].combine_chunks(), config.features
        )
        columns = func(rows, trees, len(chunk) / chunk["n_trees"][0].as_py())
        key_arrays = {
            name: pa.repeat(rows[name][0], len(columns[spec.date])) for name in key
        }
        return pa.table({**key_arrays, **columns}, arrow_schema)

    n_partitions = max(compute_partitions(df), compute_partitions(forests))
    left, right = (
        side.repartition(n_partitions, *key, "chunk").groupBy(*key, "chunk")
        for side in (replicated, chunks)
    )
    return left.cogroup(right).applyInArrow(process_chunk, schema)


def _mean_leaf_value(trees: Trees, predictors: list[float]) -> float:
    leaves = trees.leaf_values(np.array([predictors]))
    return float(
        np.clip(stable_sum_local(leaves) / len(leaves), leaves.min(), leaves.max())
    )


def _to_tree_rows(trees: Trees, feature_names: list[str]) -> dict:
    return {
        "tree_id": np.arange(len(trees.sizes)),
        "nodes": _to_nodes(trees, feature_names),
    }


def _to_feature_matrix(rows: pa.Table, config: ForecastConfig) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in config.features])


def _from_nodes(nodes: pa.ListArray, feature_names: list[str]) -> Trees:
    flat_nodes = nodes.flatten()
    sizes = nodes.value_lengths().to_numpy().astype(np.intp)
    feature_idx = pc.index_in(flat_nodes.field("feature"), pa.array(feature_names))
    if feature_idx.null_count > flat_nodes.field("feature").null_count:
        raise ValueError(_UNKNOWN_FEATURE_MESSAGE.format(feature_names))
    node_idx = pa.array(
        np.arange(len(flat_nodes)) - (sizes.cumsum() - sizes).repeat(sizes)
    )
    fields = (
        feature_idx.fill_null(LEAF),
        flat_nodes.field("threshold").fill_null(0.0),
        pc.coalesce(flat_nodes.field("left_node"), node_idx),
        pc.coalesce(flat_nodes.field("right_node"), node_idx),
        flat_nodes.field("node_value"),
        flat_nodes.field("cover"),
    )
    return Trees(*(field.to_numpy() for field in fields), sizes)


def _to_nodes(trees: Trees, feature_names: list[str]) -> pa.ListArray:
    is_leaf = trees.feature == LEAF
    fields = {
        "feature": pa.array(feature_names).take(pa.array(trees.feature, mask=is_leaf)),
        "threshold": pa.array(trees.threshold, mask=is_leaf),
        "left_node": pa.array(trees.left, pa.int32(), mask=is_leaf),
        "right_node": pa.array(trees.right, pa.int32(), mask=is_leaf),
        "node_value": pa.array(trees.value),
        "cover": pa.array(trees.cover),
    }
    offsets = pa.array(np.append(0, trees.sizes.cumsum()), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
