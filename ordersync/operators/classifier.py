"""Learning an item's category from its text, to fill missing or stale
categories so that manufactured items get their jobs.

Labels are the categories the ERP reports for items (latest item replies);
features are only the stored item's own code, description, unit and type.
Training and prediction are Spark ML pipelines (tokeniser, hashed term
frequencies, naive Bayes).  Rows that have a label are predicted by a
model trained on the other folds only (cross-fitting), so no row's own label
is ever used to predict it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.config import SyncConfig
from ordersync.functions import norm_key
from ordersync.operators import payloads as P

LABELS = ("MATT", "BASE", "PILL", "ACC", "RAW")
FOLDS = 5


def _text(items: DataFrame) -> F.Column:
    code = F.coalesce(F.col("code"), F.lit(""))
    # the code's letter prefix and its pieces are strong signals
    return F.lower(F.concat_ws(" ", code, F.regexp_replace(code, "[^A-Za-z]+", " "),
                               F.concat(F.lit("prefix_"), F.regexp_extract(code, "^([A-Za-z]+)", 1)),
                               F.coalesce("description", F.lit("")),
                               F.concat(F.lit("uom_"), F.coalesce("uom", F.lit(""))),
                               F.concat(F.lit("type_"), F.coalesce("type", F.lit("")))))


def labelled_items(responses: DataFrame, items: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Stored items with the ERP's category as label (when it is one of LABELS)."""
    erp = (P.parse_stock_items(responses, cfg)
           .filter(F.col("stock_category").isin(*LABELS) & F.col("stock_code").isNotNull())
           .groupBy(norm_key("stock_code").alias("_c"))
           .agg(F.max(F.struct("received_at", "stock_category")).alias("s"))
           .select("_c", F.col("s.stock_category").alias("label")))
    return (items.join(erp, norm_key("code") == F.col("_c"), "left").drop("_c")
            .withColumn("text", _text(items))
            .withColumn("fold", F.pmod(F.xxhash64(norm_key("code")), F.lit(FOLDS)).cast("int")))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[^a-z0-9_]+"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16),
        NaiveBayes(featuresCol="features", labelCol="y", smoothing=0.5),
    ])


def item_category_classifier(responses: DataFrame, items: DataFrame,
                             cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Predicted category for every stored item whose category is NULL or OLD."""
    data = labelled_items(responses, items, cfg)
    train = data.filter(F.col("label").isNotNull())
    target = data.filter(F.col("category").isNull() | (F.col("category") == "OLD"))
    out = None
    for fold in range(FOLDS):
        model = _pipeline().fit(train.filter(F.col("fold") != fold))
        labels = model.stages[0].labelsArray[0]
        # predict with every stage but the label indexer
        pred = PipelineModel(stages=model.stages[1:]).transform(target.filter(F.col("fold") == fold))
        pred = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(pred)
        part = pred.select("id", "predicted")
        out = part if out is None else out.unionByName(part)
    return out
