"""Machine-learning jobs: churn, segment and failure classifiers, trip fare regression, model
selection, learning curves, customer clustering, recommendations, PCA and feature hashing.

Held-out rows are chosen by key (for example ``customer_id % 5 = 0``), so splits are
reproducible and independent of partitioning.  Metrics are reported through the ``kiln``
logger and returned by the ``*_report`` functions.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes,
    RandomForestClassifier)
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import MinMaxScaler, PCA, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.ml import (
    SEED, area_under_roc, dense_codes, feature_stages, logistic_pipeline, multiclass_metric, positive_probability, prepare,
    slot_sources, split_by_key)
from kiln.plans.common import sales
from kiln.session import shared_dir, use_utc, work_path
from kiln.sources.tables import read_table

log = logging.getLogger("kiln")

CHURN_NUMERIC = ("age", "salary", "score", "visits")
CHURN_CATEGORICAL = ("segment",)


def churn_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features and the churn label, with types and null categories prepared."""
    s = read_table(spark, data_dir, "shoppers").select(
        "customer_id", *CHURN_NUMERIC, *CHURN_CATEGORICAL, F.col("churned").cast("double").alias("label"))
    return prepare(s, CHURN_NUMERIC, CHURN_CATEGORICAL)


def _scored(pred: DataFrame, key: str = "customer_id") -> DataFrame:
    p = positive_probability()
    return pred.select(key, F.col("label").cast("int").alias("label"), p.alias("probability"),
                       (p > 0.5).cast("int").alias("prediction"))


def fit_churn_model(train: DataFrame) -> PipelineModel:
    """Logistic churn pipeline fitted on the training rows."""
    return logistic_pipeline(CHURN_NUMERIC, CHURN_CATEGORICAL).fit(train)


def churn_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """(scores of the held-out customers, the area under the ROC curve on them) of one fitted churn model."""
    train, test = split_by_key(churn_frame(spark, data_dir), "customer_id")
    tested = fit_churn_model(train).transform(test)
    report = {"test_auc": area_under_roc(tested)}
    log.info("churn model test area under ROC: %.4f", report["test_auc"])
    return _scored(tested), report


def churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and prediction for every held-out customer (a fifth, by id); the area under the ROC curve is logged."""
    return churn_report(spark, data_dir)[0]


def saved_model_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the churn model, save it, reload it and score every customer with the reloaded copy."""
    df = churn_frame(spark, data_dir)
    train, _ = split_by_key(df, "customer_id")
    path = model_path or work_path(spark, "churn-model")
    fit_churn_model(train).write().save(path)
    reloaded = PipelineModel.load(path)
    p = positive_probability()
    return reloaded.transform(df).select("customer_id", p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))


def tree_models_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """(importance per input feature, test AUC of the tree and the forest)."""
    train, test = split_by_key(churn_frame(spark, data_dir), "customer_id")
    stages = feature_stages(CHURN_NUMERIC, CHURN_CATEGORICAL)
    tree = Pipeline(stages=[*stages, DecisionTreeClassifier(labelCol="label", seed=SEED, maxDepth=6, minInstancesPerNode=50)]).fit(train)
    forest = Pipeline(stages=[*stages, RandomForestClassifier(labelCol="label", numTrees=10, seed=SEED)]).fit(train)
    aucs = {"tree": area_under_roc(tree.transform(test)), "forest": area_under_roc(forest.transform(test))}
    log.info("tree test AUC %.4f, forest test AUC %.4f", aucs["tree"], aucs["forest"])
    assembled = forest.transform(train.limit(1))
    sources = slot_sources(assembled, "features", [f"{c}_imp" for c in CHURN_NUMERIC] + [f"{c}_ohe" for c in CHURN_CATEGORICAL])
    importances = forest.stages[-1].featureImportances.toArray()
    per_input: dict[str, float] = {}
    for src, value in zip(sources, importances):
        name = src.replace("_imp", "").replace("_ohe", "")
        per_input[name] = per_input.get(name, 0.0) + float(value)
    for c in (*CHURN_NUMERIC, *CHURN_CATEGORICAL):
        per_input.setdefault(c, 0.0)
    rows = spark.createDataFrame(sorted(per_input.items()), "feature string, importance double")
    return rows, aucs


def tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each input feature in a ten-tree churn forest (segment indicators summed)."""
    return tree_models_report(spark, data_dir)[0]


def other_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test area under ROC and accuracy of boosted trees, naive Bayes (features min-max scaled
    to 0..1) and a feed-forward network with one hidden layer of 8 units, on churn."""
    train, test = split_by_key(churn_frame(spark, data_dir), "customer_id")
    stages = feature_stages(CHURN_NUMERIC, CHURN_CATEGORICAL)
    n_features = Pipeline(stages=stages).fit(train).transform(train.limit(1)).first()["features"].size
    models = {
        "boosted": [*stages, GBTClassifier(labelCol="label", seed=SEED, maxIter=20)],
        "network": [*stages, StandardScaler(inputCol="features", outputCol="z", withMean=True),
                    MultilayerPerceptronClassifier(featuresCol="z", labelCol="label", layers=[n_features, 8, 2],
                                                   seed=SEED, maxIter=100)],
    }
    rows = []
    for name, st in models.items():
        pred = Pipeline(stages=st).fit(train).transform(test)
        rows.append((name, area_under_roc(pred), multiclass_metric(pred, "accuracy")))
    # Naive Bayes needs features in 0..1: scale by the training minimum and maximum, and clip
    # held-out values that fall outside the training range.
    from pyspark.ml.functions import array_to_vector
    scaler = Pipeline(stages=[*stages, MinMaxScaler(inputCol="features", outputCol="unit_raw")]).fit(train)

    def unit(df: DataFrame) -> DataFrame:
        clipped = F.transform(vector_to_array("unit_raw"), lambda x: F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))
        return scaler.transform(df).withColumn("unit", array_to_vector(clipped))
    nb = NaiveBayes(featuresCol="unit", labelCol="label").fit(unit(train))
    pred = nb.transform(unit(test))
    rows.insert(1, ("naive_bayes", area_under_roc(pred), multiclass_metric(pred, "accuracy")))
    return spark.createDataFrame(rows, "model string, auc double, accuracy double")


# --------------------------------------------------------------------------------------
# Model selection and learning curve
# --------------------------------------------------------------------------------------

REG_PARAMS = (0.0, 0.01, 0.1)
ELASTIC_NETS = (0.0, 0.5)


def _grid(lr: LogisticRegression):
    return ParamGridBuilder().addGrid(lr.regParam, list(REG_PARAMS)).addGrid(lr.elasticNetParam, list(ELASTIC_NETS)).build()


def model_selection_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """(cross-validated AUC per grid point, best test AUC and the split's choice)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    train, test = split_by_key(churn_frame(spark, data_dir), "customer_id")
    lr = LogisticRegression(labelCol="label", maxIter=100)
    pipe = Pipeline(stages=[*feature_stages(CHURN_NUMERIC, CHURN_CATEGORICAL), lr])
    grid = _grid(lr)
    ev = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=ev, numFolds=3, seed=SEED).fit(train)
    metrics = list(cv.avgMetrics)
    best_i = max(range(len(metrics)), key=lambda i: metrics[i])
    rows = [(float(g[lr.regParam]), float(g[lr.elasticNetParam]), float(m), i == best_i)
            for i, (g, m) in enumerate(zip(grid, metrics))]
    tvs = TrainValidationSplit(estimator=pipe, estimatorParamMaps=grid, evaluator=ev, trainRatio=0.8, seed=SEED).fit(train)
    tvs_best = max(range(len(grid)), key=lambda i: tvs.validationMetrics[i])
    report = {"best_test_auc": area_under_roc(cv.bestModel.transform(test)),
              "split_choice": (float(grid[tvs_best][lr.regParam]), float(grid[tvs_best][lr.elasticNetParam]))}
    log.info("model selection: %s", report)
    return spark.createDataFrame(rows, "reg_param double, elastic_net double, mean_auc double, best boolean"), report


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean three-fold cross-validated AUC of each churn grid point and the best one."""
    return model_selection_report(spark, data_dir)[0]


FRACTIONS = (0.1, 0.25, 0.5, 1.0)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test AUC of the churn model on nested samples of the training rows.

    Each training row gets a fixed pseudo-random number from its id, and a fraction's sample
    is the rows below it, so smaller samples are contained in larger ones."""
    train, test = split_by_key(churn_frame(spark, data_dir), "customer_id")
    u = (F.xxhash64("customer_id", F.lit(SEED)) % 1_000_000).cast("double")
    u = F.abs(u) / 1_000_000.0
    keyed = train.withColumn("_u", u)
    rows = []
    for frac in FRACTIONS:
        sample = keyed if frac >= 1.0 else keyed.where(F.col("_u") < frac)
        model = fit_churn_model(sample)
        rows.append((frac, sample.count(), area_under_roc(model.transform(sample)), area_under_roc(model.transform(test))))
    return spark.createDataFrame(rows, "fraction double, train_rows bigint, train_auc double, test_auc double")


# --------------------------------------------------------------------------------------
# Segments
# --------------------------------------------------------------------------------------

def segment_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """(confusion matrix, named accuracy and weighted F1) of the segment model."""
    s = read_table(spark, data_dir, "shoppers").where(F.col("segment").isNotNull())
    df = prepare(s.select("customer_id", *CHURN_NUMERIC, "segment"), CHURN_NUMERIC, ())
    train, test = split_by_key(df, "customer_id")
    stages = [StringIndexer(inputCol="segment", outputCol="label", stringOrderType="frequencyDesc", handleInvalid="keep"),
              *feature_stages(CHURN_NUMERIC, ()),
              RandomForestClassifier(labelCol="label", numTrees=50, maxDepth=8, seed=SEED)]
    model = Pipeline(stages=stages).fit(train)
    pred = model.transform(test)
    labels = model.stages[0].labels
    to_name = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    matrix = pred.groupBy(F.col("segment").alias("actual"), to_name.alias("predicted")).agg(F.count("*").alias("count"))
    report = {"accuracy": multiclass_metric(pred, "accuracy"), "weighted_f1": multiclass_metric(pred, "f1")}
    log.info("segment model: %s", report)
    return matrix, report


def segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix (actual, predicted, count) of the segment model on held-out customers."""
    return segment_report(spark, data_dir)[0]


CLUSTER_FEATURES = ("age", "salary", "score", "visits")


def cluster_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with all four features, standardised by mean and sample standard deviation."""
    s = read_table(spark, data_dir, "shoppers").select("customer_id", *CLUSTER_FEATURES).dropna()
    s = prepare(s, CLUSTER_FEATURES, ())
    raw = VectorAssembler(inputCols=list(CLUSTER_FEATURES), outputCol="raw").transform(s)
    return StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(raw).transform(raw)


def customer_clusters_report(spark: SparkSession, data_dir: str, k: int = 3) -> tuple[DataFrame, dict]:
    """(cluster per customer, centroids and silhouette)."""
    data = cluster_input(spark, data_dir)
    model = KMeans(k=k, seed=SEED, maxIter=200, tol=1e-9).fit(data)
    out = model.transform(data)
    report = {"centroids": [list(map(float, c)) for c in model.clusterCenters()],
              "silhouette": ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(out)}
    log.info("customer clusters: %s", report)
    return out.select("customer_id", F.col("prediction").cast("int").alias("cluster")), report


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three clusters of customers by standardised age, salary, score and visits."""
    return customer_clusters_report(spark, data_dir)[0]


def cluster_variants(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Centroid, divisive and mixture clustering of the same rows, each with its silhouette."""
    data = cluster_input(spark, data_dir)
    ev = ClusteringEvaluator(distanceMeasure="squaredEuclidean")
    # Divisive clustering splits a cluster by perturbing its centre in proportion to the
    # centre's length; standardised data is centred at the origin, so it is shifted by a
    # constant first (a translation changes no distance and no silhouette).
    from pyspark.ml.functions import array_to_vector
    shifted = data.withColumn("features", array_to_vector(F.transform(vector_to_array("features"), lambda x: x + 10.0)))
    methods = {"kmeans": (KMeans(k=k, seed=SEED, maxIter=200), data),
               "bisecting": (BisectingKMeans(k=k, seed=SEED), shifted),
               "mixture": (GaussianMixture(k=k, seed=SEED), data)}
    rows = []
    for name, (est, frame) in methods.items():
        out = est.fit(frame).transform(frame)
        clusters = out.select("prediction").distinct().count()
        rows.append((name, clusters, ev.evaluate(out) if clusters > 1 else None))
    return spark.createDataFrame(rows, "method string, clusters int, silhouette double")


# --------------------------------------------------------------------------------------
# Trips
# --------------------------------------------------------------------------------------

def fare_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and R² of the three fare regressors."""
    t = read_table(spark, data_dir, "trips")
    minutes = (F.unix_micros("dropoff_ts") - F.unix_micros("pickup_ts")) / 60_000_000.0
    kept = (t.withColumn("duration_min", minutes).where((F.col("distance") > 0) & (F.col("total") > 0)
                                                         & F.col("duration_min").between(1, 180))
            .withColumn("hour", F.hour("pickup_ts")).withColumn("label", F.col("total")))
    numeric = ("distance", "duration_min", "passengers", "hour")
    df = prepare(kept.select("trip_id", *numeric, "payment", "label"), numeric, ("payment",))
    train, test = split_by_key(df, "trip_id")
    stages = feature_stages(numeric, ("payment",), scale=True)
    regressors = {"linear": LinearRegression(labelCol="label"),
                  "tree": DecisionTreeRegressor(labelCol="label", maxDepth=8, seed=SEED),
                  "forest": RandomForestRegressor(labelCol="label", numTrees=30, maxDepth=8, seed=SEED)}
    rows = []
    for name, reg in regressors.items():
        pred = Pipeline(stages=[*stages, reg]).fit(train).transform(test)
        rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(pred)
        r2 = RegressionEvaluator(labelCol="label", metricName="r2").evaluate(pred)
        rows.append((name, rmse, r2))
    return spark.createDataFrame(rows, "model string, rmse double, r2 double")


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and R² of linear, tree and forest regressors predicting trip totals."""
    return fare_regression_report(spark, data_dir)


PCA_FEATURES = ("distance", "fare", "tip", "total")


def trip_pca_model(spark: SparkSession, data_dir: str):
    """(fitted PCA over standardised trip features, the standardised rows)."""
    t = read_table(spark, data_dir, "trips")
    raw = VectorAssembler(inputCols=list(PCA_FEATURES), outputCol="raw").transform(t)
    z = StandardScaler(inputCol="raw", outputCol="z", withMean=True, withStd=True).fit(raw).transform(raw)
    return PCA(k=len(PCA_FEATURES), inputCol="z", outputCol="pcs").fit(z), z


def trip_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of variance explained by each of the first two principal components of the
    standardised trip features."""
    model, _ = trip_pca_model(spark, data_dir)
    ev = model.explainedVariance.toArray()
    return spark.createDataFrame([(1, float(ev[0])), (2, float(ev[1]))], "component int, explained double")


def trip_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip projected onto the first two principal components."""
    model, z = trip_pca_model(spark, data_dir)
    pcs = vector_to_array(F.col("pcs"))
    return model.transform(z).select("trip_id", pcs.getItem(0).alias("pc1"), pcs.getItem(1).alias("pc2"))


def hashed_features(spark: SparkSession, data_dir: str, width: int = 64) -> DataFrame:
    """Trip payment, zones, passengers, distance and total hashed into a fixed-width vector."""
    from pyspark.ml.feature import FeatureHasher
    t = read_table(spark, data_dir, "trips").withColumn("origin", F.col("origin_id").cast("string")) \
        .withColumn("dest", F.col("dest_id").cast("string"))
    hasher = FeatureHasher(inputCols=["payment", "origin", "dest", "passengers", "distance", "total"],
                           outputCol="v", numFeatures=width, categoricalCols=["passengers"])
    return hasher.transform(t.fillna({"passengers": 0})).select("trip_id", vector_to_array("v").alias("features"))


# --------------------------------------------------------------------------------------
# Hosts, recommendations and the retail exercise
# --------------------------------------------------------------------------------------

HOST_FEATURES = ("cpu", "memory", "disk_io", "network")


def failure_risk_report(spark: SparkSession, data_dir: str, cut: float = 0.7) -> tuple[DataFrame, dict]:
    """(latest-sample risk per host, test AUC of the failure forest)."""
    use_utc(spark)
    s = (read_table(spark, data_dir, "host_metrics").dropDuplicates(["host", "ts"]).dropna(subset=list(HOST_FEATURES))
         .withColumn("label", F.col("failed").cast("double")))
    boundary = F.lit("2024-03-01T00:00:00Z").cast("timestamp")
    train, test = s.where(F.col("ts") < boundary), s.where(F.col("ts") >= boundary)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(HOST_FEATURES), outputCol="features"),
                             RandomForestClassifier(labelCol="label", numTrees=50, maxDepth=8, seed=SEED)]).fit(train)
    auc = area_under_roc(model.transform(test))
    log.info("failure model test AUC %.4f", auc)
    latest = s.groupBy("host").agg(F.max("ts").alias("ts")).join(s, on=["host", "ts"])
    p = positive_probability()
    flagged = model.transform(latest).select("host", "ts", p.alias("probability"), (p > cut).alias("flagged"))
    return flagged, {"test_auc": auc}


def failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure probability of each host's latest complete sample, flagged above 0.7."""
    return failure_risk_report(spark, data_dir)[0]


def purchase_ratings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(ratings, held-out sales): ratings sum positive quantities per customer and product over
    sales not held out (held out: sale_id % 5 = 0)."""
    s = sales(spark, data_dir, "customer_id", "product_id", "quantity").where(F.col("customer_id").isNotNull())
    held = (F.col("sale_id") % 5) == 0
    ratings = (s.where(~held & (F.col("quantity") > 0)).groupBy("customer_id", "product_id")
               .agg(F.sum("quantity").cast("float").alias("rating")))
    return ratings, s.where(held)


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten products per customer by implicit-feedback collaborative filtering.

    The factorisation takes 32-bit numbers for customers and products, so both are numbered without gaps first."""
    ratings, _ = purchase_ratings(spark, data_dir)
    shared_dir(spark)
    customers = dense_codes(ratings, "customer_id", "customer").checkpoint()
    products = dense_codes(ratings, "product_id", "product").checkpoint()
    numbered = ratings.join(customers, "customer_id").join(products, "product_id").select("customer", "product", "rating")
    als = ALS(userCol="customer", itemCol="product", ratingCol="rating", implicitPrefs=True, rank=16,
              maxIter=10, regParam=0.05, alpha=10.0, seed=SEED, coldStartStrategy="drop")
    recs = als.fit(numbered).recommendForAllUsers(k).select("customer", F.posexplode("recommendations").alias("pos", "r"))
    return (recs.select("customer", (F.col("pos") + 1).cast("int").alias("rank"), "r.product", F.col("r.rating").cast("double").alias("score"))
            .join(customers, "customer").join(products, "product").select("customer_id", "rank", "product_id", "score"))


def recommendation_hits(recommended: DataFrame, held_out: DataFrame, products: DataFrame) -> DataFrame:
    """How many ``held_out`` sales of customers with recommendations are in the customer's top category.

    That is the most frequent category among the recommended products; of equally frequent ones, that of the best product.  Products
    without a category have none and match none."""
    categories = products.select("product_id", "category")
    top = (recommended.join(categories, "product_id").where("category IS NOT NULL").groupBy("customer_id", "category")
           .agg(F.count("*").alias("n"), F.min("rank").alias("best"))
           .groupBy("customer_id").agg(F.max_by("category", F.struct("n", -F.col("best"))).alias("top")))
    known = recommended.select("customer_id").distinct().join(top, "customer_id", "left")
    matches = F.count_if(F.col("category") == F.col("top"))
    return (held_out.join(known, "customer_id").join(categories, "product_id", "left")
            .agg(F.count("*").alias("held_out"), matches.alias("hits"))
            .withColumn("hit_share", F.try_divide("hits", "held_out")))


def recommendation_hit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out sales in the top category recommended to their customer, without knowledge of those sales."""
    _, held_out = purchase_ratings(spark, data_dir)
    return recommendation_hits(product_recommendations(spark, data_dir), held_out, read_table(spark, data_dir, "products"))


def retail_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """(the outputs of ``retail_models``, their quality on the customers held out from fitting)."""
    use_utc(spark)
    s = sales(spark, data_dir, "customer_id", "amount", "sold_at", "product_id").where(F.col("customer_id").isNotNull())
    month = F.month("sold_at")
    agg = s.groupBy("customer_id").agg(
        F.count_if(month <= 2).cast("double").alias("orders_jf"),
        F.coalesce(F.sum(F.when(month <= 2, F.col("amount"))), F.lit(0)).cast("double").alias("spend_jf"),
        F.count_distinct(F.when(month <= 2, F.col("product_id"))).cast("double").alias("products_jf"),
        F.coalesce(F.sum(F.when(month == 3, F.col("amount"))), F.lit(0)).cast("double").alias("spend_mar"))
    people = read_table(spark, data_dir, "shoppers").select("customer_id", "score", "visits", "age")
    median = people.agg(F.percentile_approx("score", 0.5, 10000).alias("m")).first()["m"] or 0.0
    df = prepare(agg.join(people, on="customer_id"), ("visits", "age", "score"), ())
    shared_dir(spark)  # the models pass over the customers many times, over the sales once
    df = df.withColumn("satisfied", (F.col("score") > F.lit(median)).cast("double")).checkpoint()
    feats = ["orders_jf", "spend_jf", "products_jf"]
    base = [*feature_stages(("visits", "age"), (), output="extra"),
            VectorAssembler(inputCols=feats + ["extra"], outputCol="features")]
    forecast = Pipeline(stages=[*base, LinearRegression(labelCol="spend_mar", predictionCol="forecast")]).fit(split_by_key(df, "customer_id")[0])
    out = forecast.transform(df).drop("features", "extra")
    satisfied = Pipeline(stages=[*base, LogisticRegression(labelCol="satisfied", probabilityCol="p_sat",
                                                           rawPredictionCol="raw_sat", predictionCol="pred_sat")]).fit(split_by_key(out, "customer_id")[0])
    out = satisfied.transform(out).drop("features", "extra")
    seg = Pipeline(stages=[*base, StandardScaler(inputCol="features", outputCol="z", withMean=True),
                           KMeans(featuresCol="z", k=4, seed=SEED, predictionCol="segment_cluster")]).fit(split_by_key(out, "customer_id")[0])
    out = seg.transform(out)
    tested = split_by_key(out, "customer_id")[1]
    spend = RegressionEvaluator(labelCol="spend_mar", predictionCol="forecast")
    report = {"spend_rmse": spend.setMetricName("rmse").evaluate(tested), "spend_r2": spend.setMetricName("r2").evaluate(tested),
              "satisfaction_auc": area_under_roc(tested, "satisfied", "raw_sat"),
              "segment_silhouette": ClusteringEvaluator(featuresCol="z", predictionCol="segment_cluster").evaluate(tested)}
    log.info("retail models on held-out customers: %s", report)
    found = out.select("customer_id", F.col("forecast").alias("forecast_march_spend"),
                      positive_probability("p_sat").alias("satisfaction_probability"),
                      F.col("segment_cluster").cast("int").alias("segment_cluster"))
    return found, report


def retail_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer aggregates of January and February feed three models: a March spend
    forecast (linear regression), a satisfaction classifier (score above the median, logistic
    regression) and customer segments (k-means).  One row per customer with the three outputs; a fifth of the customers
    takes no part in fitting, and the models' errors on them are logged."""
    return retail_report(spark, data_dir)[0]
