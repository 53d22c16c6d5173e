"""Jobs whose output no SQL statement fixes, checked by the laws they must satisfy."""

import math

import numpy as np
from pyspark.sql import functions as F

from kiln.operators import logs as L
from kiln.plans import logs as P
from kiln.plans import models as M
from kiln.plans import quality as DQ
from kiln.plans import social as S
from tests.conftest import data_dir

D = data_dir("odd")


def test_mixed_logs_agree_with_each_parser(spark):
    mixed = {(r.source, r.host, r.file, r.line_no, r.event_time, r.message, r.parsed)
             for r in P.parse_mixed_logs(spark, D).collect()}
    lines = spark.read.parquet(f"{D}/log_lines.parquet")
    expect = set()
    for r in L.parse_access(lines.where("source = 'access'"), keep=("source", "host", "file", "line_no")).collect():
        expect.add((r.source, r.host, r.file, r.line_no, r.ts, r.url, r.parsed))
    for r in L.parse_app(lines.where("source = 'app'"), keep=("source", "host", "file", "line_no")).collect():
        expect.add((r.source, r.host, r.file, r.line_no, r.ts, r.message, r.parsed))
    for r in L.parse_syslog_lines(lines.where("source = 'syslog'"), 2024, keep=("source", "host", "file", "line_no")).collect():
        expect.add((r.source, r.host, r.file, r.line_no, r.ts, r.message, r.parsed))
    assert mixed == expect
    assert P.parse_mixed_logs(spark, D).count() == lines.count()


def test_post_embeddings_laws(spark):
    emb = {r.post_id: r.embedding for r in S.post_embeddings(spark, D).collect()}
    tokens = {r.post_id: tuple(r.t) for r in spark.read.parquet(f"{D}/posts.parquet")
              .select("post_id", S.content_tokens("body").alias("t")).collect()}
    assert set(emb) == set(tokens)
    assert all(len(v) == 50 and all(math.isfinite(x) for x in v) for v in emb.values())
    by_tokens = {}
    for pid, t in tokens.items():
        by_tokens.setdefault(t, []).append(emb[pid])
    for t, vecs in by_tokens.items():
        assert all(v == vecs[0] for v in vecs)
        if not t:
            assert all(x == 0.0 for x in vecs[0])


def test_partition_checksums_count_rows_per_day(spark):
    sums = {r.day: r.rows for r in DQ.partition_checksums(spark, D).collect()}
    raw = {r.day: r.n for r in spark.read.parquet(f"{D}/purchases.parquet")
           .groupBy(F.to_date("sold_at").alias("day")).agg(F.count("*").alias("n")).collect()}
    assert sums == raw


def test_retail_models_outputs(spark):
    rows = M.retail_models(spark, data_dir("sf0.01")).collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert all(0.0 <= r.satisfaction_probability <= 1.0 for r in rows)
    assert {r.segment_cluster for r in rows} <= {0, 1, 2, 3}


def test_trip_projections_match_numpy_up_to_sign(spark):
    d = data_dir("sf0.01")
    proj = {r.trip_id: (r.pc1, r.pc2) for r in M.trip_projections(spark, d).collect()}
    t = spark.read.parquet(f"{d}/trips.parquet").select("trip_id", *M.PCA_FEATURES).toPandas()
    x = t[list(M.PCA_FEATURES)].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    w, v = np.linalg.eigh(np.cov(z, rowvar=False))
    top = v[:, np.argsort(w)[::-1][:2]]
    ref = z @ top
    got = np.array([proj[i] for i in t["trip_id"]])
    for k in range(2):
        a, b = got[:, k], ref[:, k]
        assert min(np.abs(a - b).max(), np.abs(a + b).max()) < 1e-6 * max(1.0, np.abs(b).max())
