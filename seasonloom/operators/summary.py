"""Descriptive statistics that scale to groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    covar_pop,
    expr,
    floor,
    get,
    inline,
    isnull,
    lit,
    log2,
    percentile_approx,
    posexplode,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from seasonloom.functions.arrays import collect_in_order
from seasonloom.functions.calendar import clock_seconds
from seasonloom.functions.columns import quoted
from seasonloom.functions.numbers import clip, finite_or_null, is_finite

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Gives each bucket a relative width of about 0.07 percent.
_BUCKETS_PER_OCTAVE = 1024


def _log_bucket(value: Column) -> Column:
    """Map a value to an order-preserving logarithmic bucket ID; zero and null share bucket 0."""
    shifted_log = log2(F.abs(value)) + 1100
    return coalesce(floor(signum(value) * shifted_log * _BUCKETS_PER_OCTAVE), lit(0))


def nearest_rank(n: Column, quantile: float) -> Column:
    """Return the zero-based rank of a quantile among ``n`` sorted values: ``(n - 1) q``, rounded half up."""
    return floor((n - 1) * quantile + 0.5)


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
    origin: Column | float = 0.0,
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quantiles of each group's finite values.

    A quantile is the value at its ``nearest_rank``. To avoid sorting a whole group in one task, value
    counts are aggregated into narrow buckets (the ``band`` column) to find each bucket's starting rank,
    and then each bucket is ranked independently. Keys must not be null.

    Buckets widen with distance from ``origin``, an expression over the keys. Many distinct values in a narrow
    range far from it, such as one day's timestamps, would share a bucket; pass an origin within that range.
    """
    value_counts = (
        df.groupBy(*keys, finite_or_null(value_col).alias("number"))
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {
                "band": _log_bucket(col("number") - origin),
                "weight": expr("IF(number IS NULL, 0, n_rows)"),
            }
        )
        .repartition(*keys, "band")
    )
    group_window = Window.partitionBy(*keys)
    bucket_stats = (
        value_counts.groupBy(*keys, "band")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("weight").alias("size"),
            expr("sum(number * weight) AS total"),
        )
        .select(
            *keys,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - col("size")).alias(
                "below"
            ),
            F.sum("size").over(group_window).alias("n"),
            try_divide(
                F.sum("total").over(group_window), F.sum("size").over(group_window)
            ).alias("mean"),
        )
    )
    cumulative_count = col("below") + F.sum("weight").over(
        Window.partitionBy(*keys, "band").orderBy("number")
    )
    ranked = value_counts.join(bucket_stats.hint("merge"), [*keys, "band"]).withColumn(
        "up_to", cumulative_count
    )
    return ranked.groupBy(*keys).agg(
        expr("sum(weight) AS n_values"),
        expr("sum(n_rows - weight) AS n_missing"),
        expr("first(mean) AS mean"),
        expr(
            "sqrt(try_divide(sum(weight * pow(number - mean, 2)), sum(weight) - 1)) AS std"
        ),
        expr("min(number) AS min_value"),
        *(
            F.min(when(col("up_to") > nearest_rank(col("n"), q), col("number"))).alias(
                name
            )
            for name, q in quantiles.items()
        ),
        expr("max(number) AS max_value"),
    )


def _column_kind(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "number"
    return (
        "time"
        if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType)
        else "text"
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``kind`` and summary statistics.

    Numeric and time columns (as wall-clock seconds) get the ``describe`` statistics. All other columns are
    cast to string and get their min and max. An empty table still yields a row for each column.
    """
    converters = {
        "number": lambda column: finite_or_null(column.cast("double")),
        "time": clock_seconds,
    }
    kinds = {field.name: _column_kind(field) for field in df.schema}
    numeric_cols = {
        name: converters[kind](col(quoted(name)))
        for name, kind in kinds.items()
        if kind in converters
    }

    def summarize_column(name: str) -> Column:
        text = (lit(None) if name in numeric_cols else col(quoted(name))).cast("string")
        n_values = F.count(numeric_cols.get(name, text))
        counts = n_values.alias("n_values"), (F.count("*") - n_values).alias(
            "n_missing"
        )
        labels = lit(name).alias("column_name"), lit(kinds[name]).alias("kind")
        return struct(
            *labels,
            *counts,
            F.min(text).alias("min_text"),
            F.max(text).alias("max_text"),
        )

    summaries = df.agg(array(*map(summarize_column, kinds)).alias("columns")).select(
        inline("columns")
    )
    unpivoted = df.select(
        posexplode(array(*numeric_cols.values()).cast("array<double>")).alias(
            "index", "value"
        )
    )
    medians = df.agg(
        array(*(percentile_approx(value, 0.5, 100) for value in numeric_cols.values()))
    ).first()[0]
    origin = get(
        lit([median or 0.0 for median in medians]).cast("array<double>"), "index"
    )
    name = get(lit(list(numeric_cols)).cast("array<string>"), "index").alias(
        "column_name"
    )
    stat_cols = ["mean", "std", "min_value", *QUARTILES, "max_value"]
    numeric_stats = describe(unpivoted, ["index"], "value", origin=origin).select(
        name, *stat_cols
    )
    joined = summaries.join(numeric_stats, "column_name", "left")
    return joined.select(*summaries.columns[:4], *stat_cols, "min_text", "max_text")


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the count and approximate quantiles of each group's finite values from one mergeable sketch."""
    # Target half the allowed error to leave room for the error added by merging many sketches.
    estimates = percentile_approx(
        value_col, list(quantiles.values()), round(2 / rank_error)
    )
    return (
        df.filter(is_finite(value_col))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def compute_group_means(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``n_values`` and ``mean`` of each group's finite values, plus the table's ``overall_mean``."""
    group_totals = df.groupBy(*keys).agg(
        F.count(finite_or_null(value_col)).alias("n_values"),
        F.sum(finite_or_null(value_col)).alias("total"),
    )
    overall_mean = group_totals.agg(
        try_divide(F.sum("total"), F.sum("n_values"))
    ).scalar()
    return group_totals.withColumns(
        {"mean": try_divide("total", "n_values"), "overall_mean": overall_mean}
    ).drop("total")


def bottom_n(
    df: DataFrame, keys: Sequence[str], value_col: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` rows with the smallest values, nulls last, with their ``rank``.

    Values are rounded to nine decimals so that ties are broken by the keys, not by floating-point noise.
    """
    sort_key = struct(isnull(value_col), F.round(value_col, 9), *keys)
    ranked = (
        df.orderBy(sort_key)
        .limit(count)
        .agg(collect_in_order(struct("*"), sort_key).alias("rows"))
    )
    return ranked.select(posexplode("rows").alias("index", "row")).selectExpr(
        "index + 1 AS rank", "row.*"
    )


def pearson_correlation(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Compute each group's number of finite pairs ``n`` and their Pearson correlation ``r``.

    ``r`` is null with fewer than three pairs or if either column is constant, where Spark's ``corr`` would raise.
    """
    both_finite = is_finite(x) & is_finite(y)
    pairs = df.select(
        *keys,
        when(both_finite, col(x)).alias("left"),
        when(both_finite, col(y)).alias("right"),
    )
    n = F.count("left")
    is_defined = (
        (n >= 3) & (F.min("left") < F.max("left")) & (F.min("right") < F.max("right"))
    )
    r = try_divide(covar_pop("left", "right"), stddev_pop("left") * stddev_pop("right"))
    return pairs.groupBy(*keys).agg(
        n.alias("n"), when(is_defined, clip(r, -1.0, 1.0)).alias("r")
    )
