"""Learned views of runs: yield prediction, profile clusters and anomaly scores.

All three train and score with Spark ML or distributed aggregates; only model
parameters (a few hundred numbers) live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.operators.metrics import metric_values
from runqc.operators.ranking import row_positions
from runqc.session import checkpointed
from runqc.warehouse import Warehouse, broadcast_if_small

YIELD_LABEL = "Yield (Gb)"
CATEGORICAL = ("sequencing_chemistry_id", "instrument_id", "run_description")
NUMERIC = ("num_cycles", "num_samples")
MISSING = "(missing)"

# Most training rows of one task, which keeps them in memory.
TRAINING_ROWS_PER_TASK = 250_000


def held_out(run_id: str = "run_id", share_in_five: int = 1) -> F.Column:
    """A fixed fifth of run ids, chosen from a hash of the id text only."""
    return F.pmod(F.xxhash64(F.col(run_id)), F.lit(5)) < F.lit(share_in_five)


def yield_features(wh: Warehouse) -> DataFrame:
    """Stored runs with model inputs, the yield target (NULL when absent) and the held-out flag."""
    target = (
        metric_values(wh)
        .where(F.col("metric_label") == F.lit(YIELD_LABEL))
        .select("run_id", "day_id", F.col("value").alias("target"))
    )
    runs = wh.table("sequencing_run").select(
        "run_id",
        "day_id",
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
    )
    return runs.join(target, ["run_id", "day_id"], "left").withColumn("held_out", held_out())


def yield_pipeline(max_iter: int = 40, max_depth: int = 3) -> Pipeline:
    """Categorical indexing and one-hot encoding, median imputation, then boosted trees."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    imputer = Imputer(
        inputCols=list(NUMERIC), outputCols=[f"{c}_im" for c in NUMERIC], strategy="median"
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + [f"{c}_im" for c in NUMERIC], outputCol="features"
    )
    gbt = GBTRegressor(labelCol="target", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, seed=7)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, gbt])


def _spread(rows: DataFrame, rows_per_task: int = TRAINING_ROWS_PER_TASK) -> DataFrame:
    """``rows`` in enough partitions; stored rows are so small that one file part holds millions."""
    tasks = -(-rows.count() // rows_per_task)
    return rows.repartition(tasks, "run_id", "day_id") if tasks > rows.rdd.getNumPartitions() else rows


def yield_prediction(wh: Warehouse) -> DataFrame:
    """Predicted yield for every stored run, trained on runs outside the held-out fifth.

    Missing categories and counts are features too (a missing category is
    its own level, a missing count takes the median), so every run gets a
    prediction.
    """
    data = checkpointed(yield_features(wh))
    train = _spread(data.where(~F.col("held_out") & F.col("target").isNotNull()))
    model = yield_pipeline().fit(train)
    fallback = train.agg(F.avg("target")).first()[0] or 0.0
    scored = model.transform(data)
    pred = F.col("prediction")
    return scored.select(
        "run_id",
        "day_id",
        F.when(pred.isNull() | F.isnan(pred), F.lit(fallback)).otherwise(pred).alias("predicted"),
        "held_out",
    )


def yield_holdout_error(wh: Warehouse, predictions: DataFrame) -> DataFrame:
    """RMSE on held-out runs with a target, and that of predicting the training mean."""
    data = yield_features(wh)
    mean = data.where(~F.col("held_out") & F.col("target").isNotNull()).agg(F.avg("target")).first()[0]
    test = data.where(F.col("held_out") & F.col("target").isNotNull()).join(
        predictions.select("run_id", "day_id", "predicted"), ["run_id", "day_id"]
    )
    return test.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("target")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("target")) ** 2)).alias("baseline_rmse"),
        F.count("*").alias("n"),
    )


def _standardised(wh: Warehouse, group: str) -> DataFrame:
    """Run values joined to their run's ``group`` column, standardised per (group, label)."""
    runs = wh.table("sequencing_run").select("run_id", "day_id", group).where(F.col(group).isNotNull())
    vals = runs.join(metric_values(wh), ["run_id", "day_id"], "inner")
    stats = vals.groupBy(group, "metric_label").agg(
        F.avg("value").alias("_m"), F.stddev_samp("value").alias("_s")
    )
    return vals.join(broadcast_if_small(stats), [group, "metric_label"], "inner").withColumn(
        "z", F.when(F.col("_s") > 0, (F.col("value") - F.col("_m")) / F.col("_s")).otherwise(F.lit(0.0))
    )


def run_clusters(wh: Warehouse, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster each platform's runs by their standardised metric profile (k-means).

    A run's profile holds one z-score per label of its platform, 0 where the
    run lacks the label.  Returns each run's cluster and its distance to the
    cluster centre, so families of similar and failing runs stand out.
    """
    z = _standardised(wh, "platform_id")
    labels = sorted(r[0] for r in z.select("metric_label").distinct().collect())
    aggs = [F.max(F.when(F.col("metric_label") == F.lit(lab), F.col("z"))).alias(f"f{i}") for i, lab in enumerate(labels)]
    wide = z.groupBy("platform_id", "run_id", "day_id").agg(*aggs).fillna(0.0)
    feats = [f"f{i}" for i in range(len(labels))]
    vec = checkpointed(
        VectorAssembler(inputCols=feats, outputCol="features")
        .transform(wide)
        .select("platform_id", "run_id", "day_id", "features")
    )
    platforms = [r[0] for r in vec.select("platform_id").distinct().collect()]
    out = None
    for plat in sorted(platforms):
        part = vec.where(F.col("platform_id") == F.lit(plat))
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(part)
        centres = model.clusterCenters()
        centre_map = F.create_map(
            *[x for i, c in enumerate(centres) for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))]
        )
        scored = model.transform(part).withColumn("_c", centre_map[F.col("cluster")])
        arr = vector_to_array("features")
        dist = F.sqrt(
            F.aggregate(
                F.zip_with(arr, F.col("_c"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
            )
        )
        scored = scored.select("run_id", "day_id", "platform_id", F.col("cluster").cast("int"), dist.alias("distance"))
        out = scored if out is None else out.unionByName(scored)
    return out


def run_anomaly_scores(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """How unusual each run's metric profile is among runs of the same chemistry.

    Per (chemistry, label) a robust centre and spread (median and MAD from a
    bounded quantile sketch) turn each value into a robust z-score; a run's
    score is the root mean square of its z-scores, with its most extreme
    label.  Runs are ranked by score, highest first, by a parallel sort.
    """
    runs = wh.table("sequencing_run").select("run_id", "day_id", "sequencing_chemistry_id").where(
        F.col("sequencing_chemistry_id").isNotNull()
    )
    vals = runs.join(metric_values(wh), ["run_id", "day_id"], "inner")
    groups = ["sequencing_chemistry_id", "metric_label"]
    med = vals.groupBy(*groups).agg(F.percentile_approx("value", 0.5, accuracy).alias("_med"))
    dev = vals.join(broadcast_if_small(med), groups).withColumn("_ad", F.abs(F.col("value") - F.col("_med")))
    mad = dev.groupBy(*groups).agg(F.percentile_approx("_ad", 0.5, accuracy).alias("_mad"))
    scored = dev.join(broadcast_if_small(mad), groups).withColumn(
        "z",
        F.when(F.col("_mad") > 0, (F.col("value") - F.col("_med")) / (F.lit(1.4826) * F.col("_mad"))).otherwise(
            F.lit(0.0)
        ),
    )
    per_run = scored.groupBy("run_id", "day_id").agg(
        F.sqrt(F.avg(F.col("z") * F.col("z"))).alias("score"),
        F.max_by(F.struct("metric_label", "z"), F.abs("z")).alias("_w"),
        F.count("*").alias("n_metrics"),
    ).select(
        "run_id",
        "day_id",
        "score",
        F.col("_w.metric_label").alias("worst_label"),
        F.col("_w.z").alias("worst_z"),
        "n_metrics",
    )
    return row_positions(per_run, [F.col("score").desc(), "run_id", "day_id"], (), "rank")
