"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The MCD estimate is the mean and covariance of the most concentrated half of a group, called the support.
It is found with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): refit on the half closest
to the current estimate until the determinant stops decreasing. Each step is one aggregation over all rows
that sums their moments by distance bin. The closest bins form the support, so no group is ever sorted,
sampled or collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil, inf, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    log1p,
    posexplode,
)

from ocellus.llm import arrays
from ocellus.llm.corpus import materialize_with_metrics
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import first_per_group, union_by_name

_SUPPORT_FRACTION = 0.5
_BINS_PER_LOG_UNIT = 16
_MODELS_PER_TASK = 2000
# A model has converged once a step reduces its log determinant by less than this.
_CONVERGENCE_TOLERANCE = 0.01


def fit_mcd(points: DataFrame, resolution: Sequence[float]) -> DataFrame:
    """Fit one MCD ``model`` per ``group``. Rows must have a non-null ``group`` and a ``vector`` of finite numbers.

    ``resolution`` gives a negligible difference for each coordinate. Its square is added to the variance as
    regularization, keeping the covariance invertible when most of a group has identical values. Fitting is
    initialized from both the medians and the classical estimate, and the lower-determinant model is returned.
    """
    estimator = _build_estimator(resolution)
    models, metrics = materialize_with_metrics(
        _initialize_models(points, len(resolution), estimator), moving=count("*")
    )
    converged_models = []
    while metrics["moving"]:
        support_moments = _compute_support_moments(
            points, models, len(resolution)
        ).coalesce(ceil(metrics["moving"] / _MODELS_PER_TASK))
        refitted = support_moments.select(
            "group", "start", "before", estimator("moments").alias("model")
        )
        is_improving = (
            col("model.log_determinant") < col("before") - _CONVERGENCE_TOLERANCE
        )
        updated_models, metrics = materialize_with_metrics(
            refitted, moving=count_if(is_improving)
        )
        converged_models.append(updated_models.filter(~is_improving))
        models = updated_models.filter(is_improving).withColumn(
            "before", col("model.log_determinant")
        )
    best_models = first_per_group(
        union_by_name(converged_models or [models]),
        ["group"],
        "model.log_determinant",
        "start",
    )
    return best_models.select("group", "model")


def squared_distance(vector_col: str, model_col: str, dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of a vector under a model from ``fit_mcd``."""
    centered = [
        f"({vector_col}[{i}] - {model_col}.centre[{i}])" for i in range(dimensions)
    ]
    whitened = [
        " + ".join(
            f"{model_col}.whitening[{row * dimensions + i}] * {centered[i]}"
            for i in range(row + 1)
        )
        for row in range(dimensions)
    ]
    return expr(" + ".join(f"power({term}, 2)" for term in whitened))


def _moments(vector_col: str, dimensions: int) -> list[str]:
    """Return SQL expressions for a vector's coordinates, followed by the upper triangle of its outer product."""
    products = [
        f"{vector_col}[{i}] * {vector_col}[{j}]"
        for i, j in zip(*np.triu_indices(dimensions))
    ]
    return [*(f"{vector_col}[{i}]" for i in range(dimensions)), *products]


def _initialize_models(
    points: DataFrame, dimensions: int, estimator: Callable[[str], Column]
) -> DataFrame:
    medians = [f"percentile_approx(vector[{i}], 0.5, 100)" for i in range(dimensions)]
    means = [f"avg({moment})" for moment in _moments("vector", dimensions)]
    summaries = points.groupBy("group").agg(
        _array_expr(medians).alias("medians"), _array_expr(means).alias("means")
    )
    initial_moments = posexplode(
        array(_array_expr(_moments("medians", dimensions)), "means")
    ).alias("start", "moments")
    return summaries.select("group", initial_moments).select(
        "group", "start", lit(inf).alias("before"), estimator("moments").alias("model")
    )


def _compute_support_moments(
    points: DataFrame, models: DataFrame, dimensions: int
) -> DataFrame:
    """Compute the mean ``moments`` of each model's support. The boundary bin gets a fractional weight."""
    model_key = ["group", "start", "before"]
    moments = _moments("vector", dimensions)
    distance_bin = floor(
        log1p(squared_distance("vector", "model", dimensions)) * _BINS_PER_LOG_UNIT
    ).alias("shell")
    bin_totals = (
        lookup_join(points, models, "group")
        .groupBy(*model_key, distance_bin)
        .agg(
            count("*").alias("held"),
            _array_expr([f"sum({moment})" for moment in moments]).alias("sums"),
        )
    )
    model_window = Window.partitionBy(*model_key)
    preceding_count = F.sum("held").over(model_window.orderBy("shell")) - col("held")
    remaining_support = (
        F.ceil(F.sum("held").over(model_window) * _SUPPORT_FRACTION) - preceding_count
    )
    return (
        bin_totals.withColumn("share", least(remaining_support / col("held"), lit(1.0)))
        .filter(col("share") > 0)
        .groupBy(*model_key)
        .agg(
            _array_expr(
                [
                    f"sum(share * sums[{i}]) / sum(share * held)"
                    for i in range(len(moments))
                ]
            ).alias("moments")
        )
    )


def _build_estimator(resolution: Sequence[float]) -> Callable[[str], Column]:
    """Build a UDF that maps mean moments to a model: center, inverse Cholesky factor and log determinant."""
    dimensions = len(resolution)
    ridge = np.diag(np.square(resolution))
    consistency_factor = _consistency_factor(dimensions)

    @arrow_udf(
        "struct<centre: array<double>, whitening: array<double>, log_determinant: double>"
    )
    def estimate(moments: pa.Array) -> pa.Array:
        n_models = len(moments)
        means, second_moments = np.hsplit(
            moments.flatten().to_numpy().reshape(n_models, -1), [dimensions]
        )
        rows, columns = np.triu_indices(dimensions)
        covariance = np.zeros((n_models, dimensions, dimensions))
        covariance[:, rows, columns] = covariance[:, columns, rows] = (
            second_moments - means[:, rows] * means[:, columns]
        )
        cholesky_factor = np.linalg.cholesky(covariance * consistency_factor + ridge)
        return arrays.struct_array(
            centre=arrays.list_array(
                means.ravel(), np.arange(n_models + 1) * dimensions
            ),
            whitening=arrays.list_array(
                np.linalg.inv(cholesky_factor).ravel(),
                np.arange(n_models + 1) * dimensions**2,
            ),
            log_determinant=2
            * np.log(np.diagonal(cholesky_factor, axis1=1, axis2=2)).sum(axis=1),
        )

    return estimate


def _consistency_factor(dimensions: int) -> float:
    """Return the factor by which a normal sample's support underestimates its covariance (Croux and Haesbroeck, 1999)."""

    def cube_root_of_chi_squared(dof: int) -> NormalDist:
        return NormalDist(1 - 2 / (9 * dof), sqrt(2 / (9 * dof))) * dof ** (1 / 3)

    cutoff = cube_root_of_chi_squared(dimensions).inv_cdf(_SUPPORT_FRACTION)
    return _SUPPORT_FRACTION / cube_root_of_chi_squared(dimensions + 2).cdf(cutoff)


def _array_expr(expressions: Sequence[str]) -> Column:
    return expr(f"array({', '.join(expressions)})")
