"""Predict a product's group from its description and supplier.

Trains a multinomial naive Bayes model (Spark ML) on history and price-sheet
rows whose hierarchy names a group, using hashed word counts of the
description and the supplier, then fills rows whose hierarchy is blank. The
model is learned and applied on the executors; only its coefficients (one
vector per group) live on the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators import sheets as SH
from pricebook.sources.tables import read_tables

NUM_FEATURES = 1 << 16


def _text(df: DataFrame) -> DataFrame:
    """Description words plus the supplier name as one token stream."""
    supplier = F.concat(F.lit(" sup_"), F.regexp_replace(F.lower(F.coalesce("supplier", F.lit(""))), r"\W+", "_"))
    return df.withColumn("_text", F.concat(F.lower(F.coalesce("description", F.lit(""))), supplier))


def _featurize(df: DataFrame) -> DataFrame:
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\w%]+", minTokenLength=1)
    tf = HashingTF(inputCol="_words", outputCol="features", numFeatures=NUM_FEATURES)
    return tf.transform(words.transform(df))


class GroupModel:
    """Label index plus naive Bayes model; predicts a group for any row with text."""

    def __init__(self, labelled: DataFrame, smoothing: float = 0.5):
        self.indexer = StringIndexer(inputCol="group", outputCol="label").fit(labelled)
        data = self.indexer.transform(_featurize(labelled))
        self.model = NaiveBayes(modelType="multinomial", smoothing=smoothing).fit(data)

    def predict(self, rows: DataFrame) -> DataFrame:
        scored = self.model.transform(_featurize(rows))
        named = IndexToString(inputCol="prediction", outputCol="predicted_group",
                              labels=self.indexer.labels).transform(scored)
        return named.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def training_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(labelled rows, rows to fill): history and sheet rows with and without a group."""
    t = read_tables(spark, base_dir)
    m = SH.file_manifest(t.workbooks, t.sheet_rows).cache()
    sheet = SH.price_projection(m, t.sheet_rows).select("workbook_id", "row_num", "description", "supplier", "group")
    hist = t.price_history.select(F.lit(None).cast("long").alias("workbook_id"), F.lit(None).cast("int").alias("row_num"),
                                  "description", "supplier", "group")
    rows = _text(sheet.unionByName(hist)).filter(F.col("description").isNotNull() | F.col("supplier").isNotNull())
    return rows.filter(F.col("group") != ""), _text(sheet.filter(F.col("group") == ""))


def held_out_accuracy(labelled: DataFrame, seed: int = 7, test_fraction: float = 0.2) -> tuple[float, float]:
    """(model accuracy, majority-group accuracy) on a random held-out split."""
    train_df, test_df = labelled.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    scored = GroupModel(train_df).predict(test_df.withColumnRenamed("group", "truth"))
    acc = scored.agg(F.avg((F.col("predicted_group") == F.col("truth")).cast("double"))).first()[0] or 0.0
    top = train_df.groupBy("group").count().orderBy(F.desc("count")).first()
    base = test_df.agg(F.avg((F.col("group") == F.lit(top["group"] if top else "")).cast("double"))).first()[0] or 0.0
    return float(acc), float(base)


def hierarchy_fill_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet rows with a blank hierarchy, with the predicted group and its probability."""
    labelled, blank = training_rows(spark, base_dir)
    out = GroupModel(labelled).predict(blank)
    return out.select("workbook_id", "row_num", "description", "supplier", "predicted_group", "confidence")
