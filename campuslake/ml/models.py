"""Models trained with Spark MLlib on the stored fact tables.

Both pipelines run on the executors: feature assembly, imputation, robust regression and
k-means are MLlib stages, and fitted pipelines are saved for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_RATE_FEATURES = ["tuitionfee_in", "tuitionfee_out", "avgfacsal", "c150_4"]
PEER_FEATURES = ["tuitionfee_in", "cdr3", "adm_rate", "c150_4"]


def default_rate_rows(financial: DataFrame, info: DataFrame, completion: DataFrame) -> DataFrame:
    """Financial rows with same-year control and completion rate; numeric features as doubles."""
    rows = (
        financial.select("unitid", "year", "cdr3", "tuitionfee_in", "tuitionfee_out", "avgfacsal")
        .join(info.select("unitid", "year", "control"), ["unitid", "year"], "left")
        .join(completion.select("unitid", "year", "c150_4"), ["unitid", "year"], "left")
    )
    return rows.select(
        "unitid", "year", "cdr3",
        *[F.col(c).cast("double").alias(c) for c in DEFAULT_RATE_FEATURES],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in DEFAULT_RATE_FEATURES],
        F.coalesce(F.col("control").cast("string"), F.lit("none")).alias("control_code"),
        F.col("cdr3").cast("double").alias("label"),
    )


def default_rate_pipeline() -> Pipeline:
    """Median imputation with missing flags, one-hot control, and a Huber-loss linear model.

    The Huber loss is robust to the long upper tail of default rates, which keeps the
    absolute error below that of per-control means.
    """
    imputed = [f"{c}_filled" for c in DEFAULT_RATE_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=DEFAULT_RATE_FEATURES, outputCols=imputed, strategy="median"),
        StringIndexer(inputCol="control_code", outputCol="control_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["control_index"], outputCols=["control_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*imputed, *[f"{c}_missing" for c in DEFAULT_RATE_FEATURES], "control_vec"],
                        outputCol="features"),
        LinearRegression(labelCol="label", featuresCol="features", loss="huber", maxIter=200),
    ])


def train_default_rate(rows: DataFrame, last_train_year: int, model_path: str | None = None) -> PipelineModel:
    """Fit on rows of years up to ``last_train_year`` with a known default rate; optionally save."""
    train = rows.where((F.col("year") <= last_train_year) & F.col("label").isNotNull())
    model = default_rate_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_default_rate(model: PipelineModel, rows: DataFrame, year: int) -> DataFrame:
    """Predicted default rate, clipped to [0, 1], for rows of ``year`` with a known rate."""
    scored = model.transform(rows.where((F.col("year") == year) & F.col("label").isNotNull()))
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    return scored.select("unitid", "year", "cdr3", clipped.alias("predicted"))


def peer_rows(institutions: DataFrame, facts: list[DataFrame]) -> DataFrame:
    """One row per institution with its latest known value of each peer feature, null where none is known."""
    measures = None
    for fact in facts:
        part = fact.select("unitid", "year", *[F.col(c).cast("double").alias(c) for c in PEER_FEATURES if c in fact.columns])
        measures = part if measures is None else measures.unionByName(part, allowMissingColumns=True)
    latest = measures.groupBy("unitid").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("year"))).alias(c) for c in PEER_FEATURES])
    return institutions.select("unitid").join(latest, "unitid", "left")


def peer_clusters(rows: DataFrame, k: int = 6, seed: int = 11, model_path: str | None = None) -> DataFrame:
    """K-means (Lloyd's reassignment to centres) over standardized peer features.

    Missing features count as the median; ``missing`` names them. Returns each row with its ``cluster``
    and squared ``distance`` to the centre in standardized units.
    """
    filled = [f"{c}_filled" for c in PEER_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=PEER_FEATURES, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40),
    ])
    model = pipeline.fit(rows)
    if model_path:
        model.write().overwrite().save(model_path)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(rows)
    centre_cols = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    vec = vector_to_array("features")
    centre = centre_cols[F.col("cluster")]
    dist = F.aggregate(F.sequence(F.lit(0), F.lit(len(PEER_FEATURES) - 1)), F.lit(0.0),
                       lambda acc, i: acc + (vec[i] - centre[i]) * (vec[i] - centre[i]))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in PEER_FEATURES]))
    return out.select("unitid", *PEER_FEATURES, missing.alias("missing"), F.col("cluster").cast("int").alias("cluster"),
                      dist.alias("distance"), vec.alias("scaled_features"))
