"""Logistic regression on categorical features.

Rows with the same terms and label are interchangeable, so the optimizer runs on one weighted row
per combination. The training data is scanned once, regardless of its size.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exp,
    explode,
    expr,
    from_json,
    greatest,
    least,
    lit,
    try_element_at,
)

from slotwise.models.solver import Solver
from slotwise.sources.scratch import stage

INTERCEPT = "intercept"

# Reported odds ratios need a tight tolerance. Probabilities converge much sooner than coefficients.
COEFFICIENT_SOLVER = Solver(tolerance=1e-9)
SCORING_SOLVER = Solver(tolerance=1e-6)

# Log odds are clipped to this bound so that no probability is exactly 0 or 1.
_MAX_LOG_ODDS = 12.0


@dataclass(frozen=True)
class OddsModel:
    """A fitted model with the log-odds coefficient and training row count of each term.

    A boolean factor is a single term named after its column. Any other factor is one-hot encoded as
    ``column:value`` terms. A model trained on empty or single-class data has no terms.
    """

    factors: Sequence[str]
    coefficients: Mapping[str, float]
    rows: Mapping[str, int]

    def log_odds(self) -> Column:
        """Return an expression for a row's log odds. Unseen categories contribute zero."""
        total = lit(self.coefficients.get(INTERCEPT, 0.0))
        for factor in self.factors:
            weights = from_json(
                lit(json.dumps(self._weights(factor))), "map<string, double>"
            )
            total += coalesce(
                try_element_at(weights, expr(f"string({factor})")), lit(0.0)
            )
        return total

    def _weights(self, factor: str) -> dict[str, float]:
        """Return a factor's coefficients, keyed by its values as strings."""
        if factor in self.coefficients:
            return {"true": self.coefficients[factor]}
        factor_terms = (
            term for term in self.coefficients if term.startswith(f"{factor}:")
        )
        return {
            term.removeprefix(f"{factor}:"): self.coefficients[term]
            for term in factor_terms
        }


def fit_odds(
    df: DataFrame, label: str, factors: Sequence[str], penalty: float, solver: Solver
) -> OddsModel:
    """Fit the 0/1 ``label`` by minimizing mean log loss plus ``penalty`` times squared weights."""
    dtypes = dict(df.select(*factors).dtypes)
    terms = array(
        lit(INTERCEPT), *(_encode_factor(*factor) for factor in dtypes.items())
    )
    weighted_df = stage(
        df.groupBy(label, *factors)
        .count()
        .select(label, "count", array_compact(terms).alias("terms"))
        .sortWithinPartitions("terms", label)
    )
    term_stats = (
        weighted_df.withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(
            F.sum("count").alias("rows"),
            (F.min(label) < F.max(label)).alias("both_labels"),
        )
        .collect()
    )
    if not any(stats.both_labels for stats in term_stats):
        return OddsModel(factors, {}, {})

    row_counts = {
        factor: 0 for factor, data_type in dtypes.items() if data_type == "boolean"
    }
    row_counts |= {stats.term: stats.rows for stats in term_stats}
    vocabulary = sorted(row_counts)
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features")
    # Spark halves the L2 penalty. It also fits its own intercept, leaving our constant term at zero.
    lr_model = LogisticRegression(
        labelCol=label,
        weightCol="count",
        regParam=2 * penalty,
        standardization=False,
        tol=solver.tolerance,
        maxIter=solver.max_steps,
    ).fit(encoder.transform(weighted_df))
    solver.require_converged(lr_model.summary.totalIterations)
    coefficients = dict(zip(vocabulary, lr_model.coefficients.toArray().tolist()))
    return OddsModel(
        factors, coefficients | {INTERCEPT: lr_model.intercept}, row_counts
    )


def fit_and_score(
    df: DataFrame,
    is_history: Column,
    label: str,
    factors: Sequence[str],
    group: str,
    name: str,
    solver: Solver = SCORING_SOLVER,
    penalty: float = 1e-4,
    shrinkage: float = 8.0,
) -> DataFrame:
    """Train on historical rows and return the rest with their ``label`` probability in ``name``.

    ``group`` is a key whose cardinality is too high for a factor, such as the doctor. Each group's
    log odds are corrected by one Newton step on its residuals. ``shrinkage`` regularizes that step
    toward zero, most strongly for groups with little history.
    """
    df = stage(df)
    model = fit_odds(df.filter(is_history), label, factors, penalty, solver)
    df = df.withColumn("_log_odds", model.log_odds())
    newton_step = (
        f"sum({label} - _expected) / (sum(_expected * (1 - _expected)) + {shrinkage})"
    )
    corrections = (
        df.filter(is_history)
        .withColumn("_expected", _sigmoid(col("_log_odds")))
        .groupBy(group)
        .agg(expr(newton_step).alias("_correction"))
    )
    return (
        df.filter(~is_history)
        .join(stage(corrections), group, "left")
        .withColumn(name, _sigmoid(expr("_log_odds + coalesce(_correction, 0)")))
        .drop("_log_odds", "_correction")
    )


def _encode_factor(factor: str, data_type: str) -> Column:
    if data_type == "boolean":
        return expr(f"if({factor}, '{factor}', NULL)")
    return expr(f"'{factor}:' || string({factor})")


def _sigmoid(log_odds: Column) -> Column:
    clipped = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
    return 1 / (1 + exp(-clipped))
