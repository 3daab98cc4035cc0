"""Residual diagnostics of held-out predictions, as tables instead of charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.histograms import histogram, histogram_2d, kernel_density
from postlens.operators.keyed import attach_group_stats
from postlens.plans.models import model_input, predict_held_out
from postlens.plans.profile import histogram_2d_sql, histogram_sql
from postlens.runtime import new_run_folder
from postlens.sources.csv_files import scan_predictions_csv
from postlens.sources.tables import read_table

RESIDUAL_BINS = 30
DENSITY_POINTS = 200


def with_residual(predictions: DataFrame) -> DataFrame:
    """Add ``residual``: actual minus predicted score."""
    return predictions.withColumn("residual", F.col("score").cast("double") - F.col("prediction"))


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Rows, RMSE, MAE and mean residual of a predictions table."""
    e = F.col("prediction") - F.col("score").cast("double")
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(-e).alias("mean_residual"),
    )


def residual_histogram(predictions: DataFrame, bins: int = RESIDUAL_BINS) -> DataFrame:
    """Histogram of residuals over their own range."""
    return histogram(with_residual(predictions), "residual", bins)


def residual_density(predictions: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of residuals on evenly spaced points."""
    return kernel_density(with_residual(predictions), "residual", points)


def residual_diagnostics(predictions: DataFrame, cells: int = 10, bins: int = RESIDUAL_BINS) -> DataFrame:
    """All panels as one long table: actual against predicted and residual
    against actual as 2-D counts, the residual histogram, and the density
    scaled to histogram counts (n times the bin width)."""
    r = with_residual(predictions)
    scatter = r.select(
        F.explode(
            F.array(
                F.struct(F.lit("actual_vs_predicted").alias("panel"), F.col("score").cast("double").alias("x"), F.col("prediction").alias("y")),
                F.struct(F.lit("residual_vs_actual").alias("panel"), F.col("score").cast("double").alias("x"), F.col("residual").alias("y")),
            )
        ).alias("_p")
    ).select("_p.panel", "_p.x", "_p.y")
    grid = histogram_2d(scatter, "x", "y", cells, ["panel"]).select(
        "panel", "xbin", "ybin", "x_lo", "x_hi", "y_lo", "y_hi", F.col("n").cast("double").alias("value")
    )
    hist = histogram(r, "residual", bins)
    hist_rows = hist.select(
        F.lit("residual_histogram").alias("panel"),
        F.col("bin").alias("xbin"),
        F.lit(None).cast("int").alias("ybin"),
        F.col("bin_lo").alias("x_lo"),
        F.col("bin_hi").alias("x_hi"),
        F.lit(None).cast("double").alias("y_lo"),
        F.lit(None).cast("double").alias("y_hi"),
        F.col("n").cast("double").alias("value"),
    )
    values = r.where(F.col("residual").isNotNull() & ~F.isnan("residual"))
    scale = values.agg(
        (F.count(F.lit(1)) * (F.max("residual") - F.min("residual")) / F.lit(float(bins))).alias("_scale")
    )
    dens = attach_group_stats(kernel_density(r, "residual"), scale, [], bounded=True)
    dens_rows = dens.select(
        F.lit("residual_density").alias("panel"),
        F.col("point").alias("xbin"),
        F.lit(None).cast("int").alias("ybin"),
        F.col("x").alias("x_lo"),
        F.col("x").alias("x_hi"),
        F.lit(None).cast("double").alias("y_lo"),
        F.lit(None).cast("double").alias("y_hi"),
        (F.col("density") * F.col("_scale")).alias("value"),
    )
    return grid.unionByName(hist_rows).unionByName(dens_rows)


# ---------------------------------------------------------------- table runners


def _predictions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "score_predictions")


def run_prediction_errors(spark: SparkSession, tables: str) -> DataFrame:
    return prediction_errors(_predictions(spark, tables))


def run_residual_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return residual_histogram(_predictions(spark, tables))


def run_residual_density(spark: SparkSession, tables: str) -> DataFrame:
    return residual_density(_predictions(spark, tables))


def run_residual_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    return residual_diagnostics(_predictions(spark, tables))


def run_model_to_residual_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the full model, export its held-out predictions as CSV, read them
    back and return the residual panels."""
    path = f"{new_run_folder(spark, 'model_to_residual_diagnostics')}/predictions"
    predict_held_out(model_input(read_table(spark, tables, "post_features")), path)
    return residual_diagnostics(scan_predictions_csv(spark, path))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the diagnostics return, over ``score_predictions``.

RESIDUAL_HISTOGRAM_SQL = histogram_sql(
    "SELECT CAST(score AS DOUBLE) - prediction AS v FROM score_predictions", [], 30
)

PREDICTION_ERRORS_SQL = """
SELECT count(*) AS n, sqrt(avg((prediction - score) * (prediction - score))) AS rmse,
  avg(abs(prediction - score)) AS mae, avg(score - prediction) AS mean_residual
FROM score_predictions
"""

RESIDUAL_DENSITY_SQL = """
WITH r AS (SELECT CAST(score AS DOUBLE) - prediction AS v FROM score_predictions),
s AS (
  SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM r
  HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
p AS (SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199.0 AS x, sd * pow(n, -0.2) AS h, n FROM s, range(0, 200) t(i))
SELECT point, x, sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM p, r GROUP BY point, x, h, n
"""

RESIDUAL_DIAGNOSTICS_SQL = f"""
WITH grid AS ({histogram_2d_sql(
    """SELECT 'actual_vs_predicted' AS panel, CAST(score AS DOUBLE) AS x, prediction AS y FROM score_predictions
    UNION ALL SELECT 'residual_vs_actual', CAST(score AS DOUBLE), CAST(score AS DOUBLE) - prediction
    FROM score_predictions""",
    ["panel"],
    10,
)}),
hist AS ({RESIDUAL_HISTOGRAM_SQL}),
dens AS ({RESIDUAL_DENSITY_SQL}),
scale AS (
  SELECT count(*) * (max(CAST(score AS DOUBLE) - prediction) - min(CAST(score AS DOUBLE) - prediction)) / 30.0 AS k
  FROM score_predictions
)
SELECT panel, xbin, ybin, x_lo, x_hi, y_lo, y_hi, CAST(n AS DOUBLE) AS value FROM grid
UNION ALL
SELECT 'residual_histogram', bin, NULL, bin_lo, bin_hi, NULL, NULL, CAST(n AS DOUBLE) FROM hist
UNION ALL
SELECT 'residual_density', point, NULL, x, x, NULL, NULL, density * k FROM dens, scale
"""
