"""Scoring forecasts against actuals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    flatten,
    get,
    inline_outer,
    isnotnull,
    lit,
    map_from_entries,
    rank,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from seasonloom.functions import metrics as builtin
from seasonloom.functions.calendar import HOURLY, Frequency, hours_between, start_of_day
from seasonloom.functions.metrics import POINT_METRICS, Metric
from seasonloom.functions.numbers import is_finite
from seasonloom.operators.forecasting import (
    Model,
    fit,
    future_steps,
    predict,
    predict_held_out,
)
from seasonloom.operators.profiles import split_into_blocks
from seasonloom.panel import Panel


def join_actuals(
    forecasts: DataFrame, actuals: DataFrame, panel: Panel, how: str = "inner"
) -> DataFrame:
    """Join forecasts to actuals on the series keys and time, so gaps cannot misalign them."""
    # Force a sort-merge join: both sides scale with the data, and Spark underestimates the size of exploded rows.
    return forecasts.join(
        actuals.select(*panel.columns).hint("merge"), [*panel.keys, panel.time], how
    )


def predict_with_actuals(
    state: DataFrame,
    holdout: DataFrame,
    panel: Panel,
    models: Sequence[Model],
    horizon: int,
) -> DataFrame:
    """Run an hourly ``predict`` and add each hour's actual from the ``holdout`` profiles, or null if missing.

    Each series' holdout is joined to its state as a single array of clock hours, to avoid shuffling hourly rows.
    """
    holdout_days = holdout.groupBy(*panel.keys).agg(
        map_from_entries(collect_list(struct("date", "hours"))).alias("by_date"),
        sequence(F.min("date"), F.max("date")).alias("dates"),
    )
    null_day = array_repeat(lit(None).cast("double"), 24)
    actuals = flatten(
        transform(
            "dates", lambda date: coalesce(try_element_at("by_date", date), null_day)
        )
    )
    packed = holdout_days.select(
        *panel.keys,
        actuals.alias("actuals"),
        start_of_day(get("dates", 0)).alias("actuals_start"),
    )
    # Force a sort-merge join: both sides scale with the data, and Spark underestimates the size of arrays.
    joined = state.join(packed.hint("merge"), list(panel.keys), "left")
    joined = joined.withColumn(
        "first_step", hours_between("last_time", "actuals_start").cast("int")
    )
    forecasts = predict(
        joined, panel, models, horizon, HOURLY, keep=["actuals", "first_step"]
    )
    return forecasts.withColumn(
        panel.value, F.expr("get(actuals, step - first_step)")
    ).drop("actuals", "first_step")


def _null_unless_all_finite(*names: str) -> list[Column]:
    all_finite = lit(True)
    for name in names:
        all_finite &= is_finite(name)
    return [when(all_finite, col(name)) for name in names]


def _aggregate_and_unpivot(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    agg_exprs: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Compute all aggregates in one pass, then unpivot to one row per group and outer key of ``agg_exprs``."""
    structs = [
        struct(
            lit(label).alias(label_col),
            *(expr.alias(name) for name, expr in exprs.items()),
        )
        for label, exprs in agg_exprs.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*structs).alias("table"))
        .select(*keys, inline_outer("table"))
    )


def _build_score_exprs(
    actual: str, models: Sequence[str], metrics: Mapping[str, Metric]
) -> dict[str, dict[str, Column]]:
    pairs = {model: _null_unless_all_finite(actual, model) for model in models}
    return {
        model: {name: metric(*pairs[model]) for name, metric in metrics.items()}
        for model in models
    }


def scores_by_method(
    df: DataFrame,
    keys: Sequence[str],
    models: Sequence[str],
    metrics: Mapping[str, Metric] = POINT_METRICS,
    actual: str = "y",
) -> DataFrame:
    """Return one row per group and model (``method``), with a column per metric. Supports streaming DataFrames.

    Each model is scored on the rows where both the actual and its own forecast are finite.
    """
    return _aggregate_and_unpivot(
        df, keys, "method", _build_score_exprs(actual, models, metrics)
    )


def scores_by_metric(
    df: DataFrame,
    keys: Sequence[str],
    models: Sequence[str],
    metrics: Mapping[str, Metric] = POINT_METRICS,
    actual: str = "y",
) -> DataFrame:
    """Return ``scores_by_method`` transposed: one row per group and ``metric``, with a column per model."""
    scores = _build_score_exprs(actual, models, metrics)
    return _aggregate_and_unpivot(
        df,
        keys,
        "metric",
        {name: {model: scores[model][name] for model in models} for name in metrics},
    )


def rank_methods(scores: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Rank methods per series by ascending ``metric`` and return their ``n_series``, ``wins`` and ``mean_rank``.

    Expects the output of ``scores_by_method``. Ranking weights small and large series equally. Scores
    equal to nine decimals share the better rank, and a method is ranked only where its score is non-null.
    """
    return (
        scores.filter(isnotnull(metric))
        .withColumn(
            "rank", rank().over(Window.partitionBy(*keys).orderBy(F.round(metric, 9)))
        )
        .groupBy("method")
        .agg(
            F.expr("count(*) AS n_series"),
            F.expr("count_if(rank = 1) AS wins"),
            F.expr("avg(rank) AS mean_rank"),
        )
    )


def quantile_scores(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    actual: str = "y",
) -> DataFrame:
    """Return ``n_pairs`` and twice the pinball loss (``score``) per group and column in ``quantiles`` (``model``)."""
    agg_exprs = {}
    for model, quantile in quantiles.items():
        agg_exprs |= _build_score_exprs(
            actual,
            [model],
            {"n_pairs": builtin.pair_count, "score": builtin.quantile_score(quantile)},
        )
    return _aggregate_and_unpivot(df, keys, "model", agg_exprs)


def multi_quantile_loss(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    actual: str = "y",
) -> DataFrame:
    """Return the pinball ``loss`` averaged over ``quantiles``, and the ``coverage`` of their outermost interval.

    Only rows where the actual and all forecasts are finite are included.
    """
    models = sorted(quantiles, key=quantiles.get)
    value, *forecasts = _null_unless_all_finite(actual, *models)
    losses = [
        builtin.quantile_loss(quantiles[model])(value, column)
        for model, column in zip(models, forecasts)
    ]
    return df.groupBy(*keys).agg(
        count(value).alias("n_rows"),
        (sum(losses) / len(losses)).alias("loss"),
        avg(value.between(forecasts[0], forecasts[-1]).cast("double")).alias(
            "coverage"
        ),
    )


def _model_aliases(models: Sequence[Model]) -> list[str]:
    return [model.alias for model in models]


def holdout_mase(
    df: DataFrame, panel: Panel, models: Sequence[Model], season: int, holdout: int
) -> DataFrame:
    """Compute each model's mean absolute scaled error (``mase``) on the last ``holdout`` points.

    This is the holdout ``mae`` divided by the in-sample seasonal-naive MAE (``scale``). Series with at
    most one season of training data produce no rows.
    """
    state = fit(df, panel, models, residual_lag=season, holdout=holdout).filter(
        col("n") > season
    )
    forecasts = predict_held_out(
        state.withColumnRenamed("residual_mae", "scale"), panel, models, ["scale"]
    )
    scores = scores_by_method(
        forecasts,
        [*panel.keys, "scale"],
        _model_aliases(models),
        {"mae": builtin.mae},
        panel.value,
    )
    return scores.select(
        *panel.keys, "method", "mae", "scale", try_divide("mae", "scale").alias("mase")
    )


def best_model_forecast(
    df: DataFrame,
    panel: Panel,
    models: Sequence[Model],
    horizon: int,
    frequency: Frequency,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Forecast each series with the model that best predicted its last ``horizon`` points.

    The first model within ``tolerance`` of the lowest ``holdout_rmse`` is selected and refitted on all
    points. Series whose training data is no longer than the longest season produce no rows.
    """
    train_state = fit(df, panel, models, holdout=horizon).filter(
        col("n") > max(model.memory for model in models)
    )
    errors = array(
        *(builtin.rmse(col(panel.value), col(model.alias)) for model in models)
    )
    is_best = transform(
        "errors", lambda error: error <= array_min("errors") + tolerance
    )
    best_models = (
        predict_held_out(train_state, panel, models)
        .groupBy(*panel.keys)
        .agg(errors.alias("errors"))
        .withColumn("choice", array_position(is_best, True).cast("int"))
    )

    def select_best(model_values: Column | str) -> Column:
        return element_at(model_values, col("choice"))

    refitted = fit(df, panel, models).join(best_models.hint("merge"), list(panel.keys))
    return future_steps(refitted, panel, horizon, frequency).select(
        *panel.keys,
        "step",
        panel.time,
        select_best(lit(_model_aliases(models))).alias("method"),
        select_best("errors").alias("holdout_rmse"),
        select_best(array(*(model.forecast(col("step")) for model in models))).alias(
            "forecast"
        ),
    )


def rolling_origin_forecasts(
    profiles: DataFrame, panel: Panel, models: Sequence[Model], horizon: int
) -> DataFrame:
    """Return forecasts and actuals for every complete ``block`` of ``horizon`` readings after the first.

    Each block is predicted from the previous one, so the models must be naive or
    seasonal-naive with a season no longer than the horizon.
    """
    if any(model.memory > horizon for model in models):
        raise ValueError("A season must not be longer than the horizon")
    folds = split_into_blocks(profiles, panel, horizon).filter(
        (col("block") > 0) & (size("values") == horizon)
    )
    state = folds.withColumnsRenamed({"previous": "tail", "values": "held_out"})
    return predict_held_out(state, panel, models, ["block"])
