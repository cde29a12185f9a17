"""Linear regression on labelled-point and CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count_if,
    get,
    isnotnull,
    regr_intercept,
    regr_slope,
    size,
    split,
    when,
)

from sightloom.functions.common import complex_literal
from sightloom.functions.numeric_lines import NUMBER_PATTERN, LineLayout, parse_number
from sightloom.functions.vectors import dot
from sightloom.operators.arrow import create_small_df
from sightloom.operators.joins import lookup_join
from sightloom.operators.metrics import regression_report
from sightloom.operators.ordering import top_n
from sightloom.operators.regression import reduce_least_squares
from sightloom.operators.sampling import random_split
from sightloom.session import pin, new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.tables import table_path
from sightloom.sources.text_files import (
    LAYOUTS,
    LINE_KEYS,
    read_dataset_lines,
    read_points,
    parse_valid_lines,
)
from sightloom.sources.weights import Tensor, load_weights, save_weights


def train_linear_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    steps: int = 100,
    rate: float = 1e-8,
    width: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Train on 95% of the rows by gradient descent, then score all rows with the saved model."""
    points = read_points(
        spark, input_path, "regression", model_path, LineLayout(width, NUMBER_PATTERN)
    )
    points = random_split(points, {"train": 0.95, "test": 0.05}, LINE_KEYS, seed)
    fitted_weights = reduce_least_squares(
        points.filter("split = 'train'"), width
    ).descend(steps, rate)
    save_weights(spark, f"{model_path}/model", {"linear": Tensor(fitted_weights[None])})

    weights = load_weights(spark, f"{model_path}/model", "linear")["linear"].values[0]
    predictions = points.select(
        *LINE_KEYS, "split", "label", dot("features", weights).alias("prediction")
    )
    metrics_df = storage.write_table(
        regression_report(predictions, ["split"]), f"{model_path}/errors"
    )
    mse_by_split = complex_literal(
        dict(metrics_df.select("split", "mse").collect()), "map<string, double>"
    )
    return predictions.withColumn("mse", mse_by_split[col("split")])


def fit_lines(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    x: str = "speed",
    y: str = "dist",
    n_train: int = 200,
) -> DataFrame:
    """Regress ``y`` on ``x`` per CSV file, holding out valid rows after the first ``n_train``."""
    lines = _with_xy_columns(read_dataset_lines(spark, input_path, "stopping"), x, y)
    lines = pin(lines.withColumn("line", when(~col("observed"), col("line"))))
    rejected_df = lines.filter("not observed and line_no > 1").select(
        *LINE_KEYS, "line"
    )
    storage.quarantine(rejected_df, output_path, "lines")
    coefficients = _fit_on_first_observations(lines.filter("observed"), n_train)
    report = _compute_costs(lookup_join(lines, coefficients, ["file_path"], "left"))
    return storage.write_table(report, f"{output_path}/fits")


def _fit_on_first_observations(observations: DataFrame, n_train: int) -> DataFrame:
    """Return each file's least-squares fit on its first ``n_train`` rows and the last line used."""
    has_x_variance = F.min("x") < F.max("x")
    return (
        top_n(observations, n_train, ["line_no"], ["file_path"])
        .groupBy("file_path")
        .agg(
            F.max("line_no").alias("last_train_line"),
            when(has_x_variance, regr_slope("y", "x")).alias("slope"),
            when(has_x_variance, regr_intercept("y", "x")).alias("intercept"),
        )
    )


def _compute_costs(fitted_lines: DataFrame) -> DataFrame:
    """Return each file's coefficients and its training and test costs (half the MSE)."""
    squared_error = (col("slope") * col("x") + col("intercept") - col("y")) ** 2
    in_train_range = col("line_no") <= col("last_train_line")
    is_train = col("observed") & in_train_range
    is_test = col("observed") & ~in_train_range
    train_cost, test_cost = (
        avg(when(mask, squared_error)) / 2 for mask in (is_train, is_test)
    )
    return fitted_lines.groupBy("file_path").agg(
        count_if(is_train).alias("n_train"),
        count_if(is_test).alias("n_test"),
        F.max("slope").alias("slope"),
        F.max("intercept").alias("intercept"),
        train_cost.alias("train_cost"),
        test_cost.alias("test_cost"),
        F.sum(when(is_test, squared_error)).alias("test_sse"),
        F.abs(train_cost - test_cost).alias("cost_gap"),
    )


def _with_xy_columns(lines: DataFrame, x: str, y: str) -> DataFrame:
    """Add numeric ``x`` and ``y`` columns, locating the fields by name in each file's header."""
    fields = split("line", ",")
    headers = lines.filter("line_no = 1").select("file_path", fields.alias("header"))

    def parse_field(name: str) -> Column:
        field_index = (array_position("header", name) - 1).cast("int")
        is_valid_row = (size("fields") == size("header")) & (col("line_no") > 1)
        return when(is_valid_row, parse_number(get("fields", field_index)))

    return (
        lookup_join(lines, headers, ["file_path"], "left")
        .withColumn("fields", fields)
        .select(
            *LINE_KEYS, "line", parse_field(x).alias("x"), parse_field(y).alias("y")
        )
        .withColumn("observed", isnotnull("x") & isnotnull("y"))
    )


def linear_descent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row of the regression dataset with its split, prediction and per-split MSE."""
    lines_path = table_path(data_dir, "text_lines")
    return train_linear_model(
        spark, lines_path, new_scratch_dir(spark, "linear-descent")
    )


def linear_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact least-squares weights, which low-learning-rate descent does not reach."""
    layout = LAYOUTS["regression"]
    lines = read_dataset_lines(spark, table_path(data_dir, "text_lines"), "regression")
    problem = reduce_least_squares(parse_valid_lines(lines, layout), layout.width)
    weights = problem.solve() if problem.n else ()
    rows = (
        (*indexed_weight, problem.n, problem.mse(weights))
        for indexed_weight in enumerate(weights)
    )
    return create_small_df(
        spark, rows, "feature_no int, weight double, n bigint, mse double"
    )


def stopping_line_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress stopping distance on speed for each file and report training and test costs."""
    return fit_lines(
        spark, table_path(data_dir, "text_lines"), new_scratch_dir(spark, "line-fits")
    )
