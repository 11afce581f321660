"""Learned models over facilities: level classification and staff-count imputation.

Both use Spark ML estimators, trained and applied as distributed jobs. Rows are split into
training and held-out sets by a hash of the facility code, so the split is repeatable.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facstar.functions.text import fold
from facstar.plans.reports import facilities
from facstar.schema import BEDS_COLUMN, SERVICE_COLUMNS, STAFF_COLUMNS

HELD_OUT_PERCENT = 20


def _features(df: DataFrame) -> DataFrame:
    cols = [F.col("facility_code"), fold("facility_level").alias("level")]
    for c in [BEDS_COLUMN, *STAFF_COLUMNS]:
        cols += [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"f_{c}"),
                 F.col(c).isNull().cast("double").alias(f"m_{c}")]
    cols += [F.size(c).cast("double").alias(f"f_{c}") for c in SERVICE_COLUMNS]
    split = F.when(F.pmod(F.xxhash64("facility_code"), F.lit(100)) < HELD_OUT_PERCENT, "test").otherwise("train")
    return df.select(*cols, *[F.col(c) for c in STAFF_COLUMNS], split.alias("split"))


def facility_level_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each facility's level from beds, staff counts and service lists.

    Trained on facilities with a known level outside the held-out split; every facility gets
    a prediction, and `split` tells held-out rows apart for measuring accuracy.
    """
    data = _features(facilities(spark, source_dir))
    feats = [c for c in data.columns if c.startswith(("f_", "m_"))]
    known = data.where(F.col("level").isin("primary", "secondary", "tertiary"))
    indexer = StringIndexer(inputCol="level", outputCol="label")
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=40, maxDepth=8, seed=7)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(known.where(F.col("split") == "train"))
    labels = model.stages[0].labels
    # The indexer asks for a level of every row; unknown ones stay unknown in the result.
    scored = model.transform(data.withColumn("known_level", F.col("level")).fillna("primary", ["level"]))
    back = IndexToString(inputCol="prediction", outputCol="predicted_level", labels=labels)
    return back.transform(scored).select(
        "facility_code", F.col("known_level").alias("facility_level"), "predicted_level", "split"
    )


def staff_count_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill missing doctor and nurse counts from facilities with similar beds, staff and services.

    One random-forest regressor per measure is trained on facilities where the count is known;
    known counts are kept, missing ones are predicted (rounded, never negative).
    """
    data = _features(facilities(spark, source_dir))
    out = None
    for measure in ("number_of_doctors", "number_of_nurses"):
        feats = [c for c in data.columns if c.startswith(("f_", "m_")) and not c.endswith(measure)]
        assembler = VectorAssembler(inputCols=feats, outputCol="features")
        forest = RandomForestRegressor(labelCol="y", featuresCol="features", numTrees=30, maxDepth=8, seed=7)
        train = data.where(F.col(measure).isNotNull()).withColumn("y", F.col(measure).cast("double"))
        model = Pipeline(stages=[assembler, forest]).fit(train)
        scored = model.transform(data).select(
            "facility_code", F.lit(measure).alias("measure"), F.col(measure).alias("observed"),
            F.coalesce(F.col(measure), F.greatest(F.lit(0), F.round("prediction")).cast("int")).alias("value"),
            F.col(measure).isNull().alias("imputed"),
        )
        out = scored if out is None else out.unionByName(scored)
    return out
