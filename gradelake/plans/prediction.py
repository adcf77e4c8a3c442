"""Final grades foretold from what is known before them, to find students at risk of failing."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gradelake import presets as P
from gradelake.functions.numbers import strip_outer_whitespace
from gradelake.functions.times import utc_time
from gradelake.plans.records import gold_records

#: What the prediction may use: everything but the final grade itself.
KNOWN = tuple(c for c in (*P.ATTRIBUTES, P.SUBJECT) if c != P.FINAL_GRADE)
#: Places for the values of all attributes together. Rare values may share one.
FEATURES = 1024
#: Keeps the effects of rare values small.
REGULARISATION = 0.01


def with_features(gold: DataFrame) -> DataFrame:
    """Add a vector of features: one place for each value of each attribute.

    Values are hashed to their places, so new schools, unexpected text and missing
    values need no special care, and the vector has the same length however many
    values there are. Earlier grades within the scale also count as numbers.
    """
    # Trimmed as elements of one array: column by column, it makes a method too long for the JVM to compile.
    texts = [c for c in KNOWN if c not in P.MEASURES and isinstance(gold.schema[c].dataType, StringType)]
    trimmed = F.transform(F.array(*texts), strip_outer_whitespace)

    def category(c: str):
        text = F.get("__texts", F.lit(texts.index(c))) if c in texts else (F.round(c) if c in P.MEASURES else F.col(c)).cast("string")
        return F.coalesce(text, F.lit("?")).alias(f"__{c}")

    earlier = [c for c in P.GRADES if c != P.FINAL_GRADE]
    numbers = [F.when(F.col(c).between(P.GRADE_MIN, P.GRADE_MAX), F.col(c)).otherwise(0.0).alias(f"__number_{c}") for c in earlier]
    values = [f"__{c}" for c in KNOWN]
    hasher = FeatureHasher(inputCols=[*values, *[f"__number_{c}" for c in earlier]], outputCol="__features", numFeatures=FEATURES)
    hashed = hasher.transform(gold.withColumn("__texts", trimmed).select(*gold.columns, *map(category, KNOWN), *numbers))
    return hashed.select(*gold.columns, "__features")


def predict_final_grades(spark: SparkSession, tables_dir: str, train_until: dt.datetime = dt.datetime(2026, 10, 1)) -> DataFrame:
    """Predict the final grade of each record loaded at or after ``train_until`` (UTC) from those loaded before.

    The model is a linear regression, fitted in one pass over the earlier records
    whose final grade lies on the scale. One row per later record, repeats each
    time: source_file, line_no, loaded_at, predicted_g3 (0 to 20) and at_risk (below
    the pass mark). Final grades of later records are never looked at. Without any
    grade to learn from, every prediction is the middle of the scale.
    """
    gold = gold_records(spark, tables_dir)
    early = utc_time(F.col("loaded_at"), gold.schema["loaded_at"].dataType) < F.lit(train_until.isoformat(" ")).cast("timestamp_ntz")
    learned = gold.where(early & F.col(P.FINAL_GRADE).between(P.GRADE_MIN, P.GRADE_MAX))
    later = gold.where(~early)
    if learned.isEmpty():
        predicted = later.withColumn("__predicted", F.lit((P.GRADE_MIN + P.GRADE_MAX) / 2))
    else:
        # Of the regressions that solve the normal equations, this one doesn't read the records again to rate the fit.
        regression = GeneralizedLinearRegression(featuresCol="__features", labelCol=P.FINAL_GRADE, predictionCol="__predicted", regParam=REGULARISATION)
        model = regression.fit(with_features(learned).select("__features", P.FINAL_GRADE))
        predicted = model.transform(with_features(later.drop(P.FINAL_GRADE)))
    grade = F.greatest(F.lit(float(P.GRADE_MIN)), F.least(F.lit(float(P.GRADE_MAX)), F.col("__predicted")))
    return predicted.select("source_file", "line_no", "loaded_at", grade.alias("predicted_g3")).withColumn("at_risk", F.col("predicted_g3") < P.PASS_MARK)
