"""Patient segmentation by booking behavior, so reminder and deposit rules can vary by segment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit

from slotwise.models.solver import Solver
from slotwise.plans.cleaning import read_clean_appointments
from slotwise.sources.scratch import stage

# Log-transform the count so that shared accounts with thousands of bookings do not dominate.
_FEATURE_EXPRESSIONS = (
    "ln(appointments)",
    "no_show_share",
    "cancel_share",
    "mean_lead_days",
)


def segment_patients(
    clean_df: DataFrame,
    num_segments: int = 5,
    seed: int = 1,
    solver: Solver = Solver(tolerance=1e-3),
) -> DataFrame:
    """Return each patient's booking features and ``segment``, using k-means on their z-scores.

    Training stops when no centroid moves by more than the tolerance, in standard deviations.
    """
    patients = stage(
        clean_df.groupBy("patient_id").agg(
            count("*").alias("appointments"),
            avg("is_no_show").alias("no_show_share"),
            avg("is_cancelled").alias("cancel_share"),
            avg("booking_lead_days").alias("mean_lead_days"),
        )
    )
    stats_template = (
        "(avg({0}) AS mean, stddev_pop({0}) AS spread, min({0}) < max({0}) AS varies)"
    )
    moments = patients.selectExpr(
        *map(stats_template.format, _FEATURE_EXPRESSIONS)
    ).first()
    scaled = [
        (F.expr(expr) - m.mean) / m.spread
        for expr, m in zip(_FEATURE_EXPRESSIONS, moments)
        if m.varies
    ]
    if not scaled:
        return patients.withColumn("segment", lit(0))

    # Most feature vectors are shared by many patients, so deduplicate them and weight by count.
    vector = array_to_vector(array(*scaled)).alias("features")
    points = (
        patients.groupBy(patients.drop("patient_id").columns)
        .count()
        .select(vector, "count")
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="count", predictionCol="segment"
    )
    model = kmeans.setTol(solver.tolerance).setMaxIter(solver.max_steps).fit(points)
    solver.require_converged(model.summary.numIter)
    return model.transform(patients.select("*", vector)).drop("features")


def run_patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's booking features and assign one of five segments."""
    return segment_patients(read_clean_appointments(spark, data_dir))
