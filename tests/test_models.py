"""Model jobs checked by held-out quality and by the laws their outputs must satisfy."""

import numpy as np
from pyspark.sql import functions as F
from kiln.plans import models as M
from tests.conftest import data_dir

D = data_dir("sf0.01")


def test_churn_classifier_beats_chance(spark):
    out = M.churn_classifier(spark, D)
    assert out.where((F.col("customer_id") % 5) != 0).count() == 0
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert M.churn_report(spark, D)[1]["test_auc"] >= 0.70


def test_top_category_ties_go_to_the_best_product(spark):
    # Recommendations and sales made up for the test.
    recommended = spark.createDataFrame([(1, 1, 10), (1, 2, 20), (1, 3, 21), (1, 4, 11), (1, 5, 30), (2, 1, 30)], "customer_id int, rank int, product_id int")
    products = spark.createDataFrame([(10, "b"), (11, "b"), (20, "a"), (21, "a"), (30, None)], "product_id int, category string")
    sold = spark.createDataFrame([(1, 11), (1, 20), (1, 30), (1, 99), (2, 30), (3, 10)], "customer_id int, product_id int")
    assert tuple(M.recommendation_hits(recommended, sold, products).first()) == (5, 1, 0.2)
    assert tuple(M.recommendation_hits(recommended, sold.limit(0), products).first()) == (0, 0, None)


def test_tree_models_importances(spark):
    rows, aucs = M.tree_models_report(spark, D)
    imp = {r.feature: r.importance for r in rows.collect()}
    assert set(imp) == {"age", "salary", "score", "visits", "segment"}
    assert abs(sum(imp.values()) - 1.0) < 1e-9 and min(imp.values()) >= 0
    assert aucs["forest"] >= 0.70 and aucs["tree"] >= 0.65


def test_model_selection_marks_one_best(spark):
    rows, report = M.model_selection_report(spark, D)
    got = rows.collect()
    assert len(got) == 6 and sum(r.best for r in got) == 1
    best = max(got, key=lambda r: r.mean_auc)
    assert best.best and best.mean_auc >= 0.70 and report["best_test_auc"] >= 0.70


def test_other_classifiers_beat_chance(spark):
    rows = {r.model: r for r in M.other_classifiers(spark, D).collect()}
    assert set(rows) == {"boosted", "naive_bayes", "network"}
    assert all(r.auc >= 0.65 for r in rows.values())


def test_segment_classifier_confusion_matrix(spark):
    matrix, report = M.segment_report(spark, D)
    rows = matrix.collect()
    test_rows = spark.read.parquet(f"{D}/shoppers.parquet").where("segment IS NOT NULL AND customer_id % 5 = 0")
    assert sum(r["count"] for r in rows) == test_rows.count()
    majority = test_rows.groupBy("segment").count().agg(F.max("count")).first()[0] / test_rows.count()
    assert report["accuracy"] >= 0.55 and report["accuracy"] > majority


def test_customer_clusters_laws(spark):
    labels, _ = M.customer_clusters_report(spark, D)
    data = M.cluster_input(spark, D).join(labels, on="customer_id")
    rows = data.select("cluster", "features").collect()
    x = np.array([r.features.toArray() for r in rows])
    c = np.array([r.cluster for r in rows])
    assert set(c) == {0, 1, 2}
    means = np.array([x[c == k].mean(axis=0) for k in range(3)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(c)), c]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_cluster_variants(spark):
    rows = {r.method: r for r in M.cluster_variants(spark, D).collect()}
    assert set(rows) == {"kmeans", "bisecting", "mixture"}
    for r in rows.values():
        assert 1 <= r.clusters <= 3
        assert r.silhouette is None or -1 <= r.silhouette <= 1


def test_fare_regression_quality(spark):
    rows = {r.model: r for r in M.fare_regression(spark, D).collect()}
    assert set(rows) == {"linear", "tree", "forest"}
    assert all(r.r2 >= 0.8 and r.rmse >= 0 for r in rows.values())


def test_trip_pca_matches_numpy(spark):
    t = spark.read.parquet(f"{D}/trips.parquet").select(*M.PCA_FEATURES).toPandas().to_numpy()
    z = (t - t.mean(axis=0)) / t.std(axis=0, ddof=1)
    ev = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    got = {r.component: r.explained for r in M.trip_pca(spark, D).collect()}
    assert abs(got[1] - ev[0] / ev.sum()) < 1e-6 and abs(got[2] - ev[1] / ev.sum()) < 1e-6


def test_failure_risk(spark):
    flagged, report = M.failure_risk_report(spark, D)
    assert report["test_auc"] >= 0.75
    hosts = spark.read.parquet(f"{D}/host_metrics.parquet").dropna(subset=list(M.HOST_FEATURES)).select("host").distinct()
    assert flagged.count() == hosts.count()


def test_recommendations(spark):
    recs = M.product_recommendations(spark, D)
    bad = recs.groupBy("customer_id").agg(F.count("*").alias("n"), F.count_distinct("product_id").alias("d")) \
        .where("n > 10 OR n <> d").count()
    assert bad == 0
    assert M.recommendation_hit_share(spark, D).first().hit_share >= 0.25


def test_hashed_features_fixed_width(spark):
    rows = M.hashed_features(spark, D, width=64).collect()
    assert rows and all(len(r.features) == 64 for r in rows)


def test_retail_models_pass_over_the_sales_once(spark):
    found, _ = M.retail_report(spark, data_dir("sf0.01"))
    assert found.count() and not found.inputFiles()  # the customers' figures are stored, not worked out again for each model
