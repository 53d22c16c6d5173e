"""Social feed analytics over ``posts``: inverted index, match search, tags, influencers,
word counts, sentiment and text features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.text import utrim, whitespace_tokens, word_tokens
from kiln.session import shared_dir, work_path
from kiln.sources.tables import read_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def term_postings_frames(docs: DataFrame, doc_id: str, field: str) -> DataFrame:
    """Inverted index rows (term, field, document, term frequency) of one text field."""
    terms = docs.select(F.col(doc_id), F.explode(word_tokens(F.col(field))).alias("term"))
    return (terms.groupBy("term", doc_id).agg(F.count("*").alias("freq"))
            .select("term", F.lit(field).alias("field"), doc_id, "freq"))


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index of post bodies: term, field, post and term frequency."""
    return term_postings_frames(_posts(spark, data_dir), "post_id", "body")


TOKENS_SQL = "list_filter(regexp_split_to_array(lower(body), '[^\\p{L}\\p{Nd}]+'), lambda t: t <> '')"

TERM_POSTINGS_SQL = f"""
WITH t AS (SELECT post_id, unnest({TOKENS_SQL}) AS term FROM posts)
SELECT term, 'body' AS field, post_id, COUNT(*) AS freq FROM t GROUP BY term, post_id
"""

SEARCH_TEXT = "Coffee morning"
SEARCH_FROM = "2024-02-01T00:00:00Z"
SEARCH_UNTIL = "2024-03-01T00:00:00Z"
SEARCH_MIN_LIKES = 100


def search_match_frames(posts: DataFrame, text: str, ts_from: str, ts_until: str, min_likes: int) -> DataFrame:
    """Posts sharing any token with ``text`` whose time and likes satisfy every range (no scoring)."""
    query = word_tokens(F.lit(text))
    cond = (F.arrays_overlap(word_tokens(F.col("body")), query)
            & (F.col("ts") >= F.lit(ts_from).cast("timestamp")) & (F.col("ts") < F.lit(ts_until).cast("timestamp"))
            & (F.col("likes") >= min_likes))
    return posts.where(F.coalesce(cond, F.lit(False))).select("post_id", "user_id", "ts", "likes")


def search_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts matching the free-text query 'Coffee morning' posted in February 2024 with 100+ likes."""
    return search_match_frames(_posts(spark, data_dir), SEARCH_TEXT, SEARCH_FROM, SEARCH_UNTIL, SEARCH_MIN_LIKES)


SEARCH_MATCH_SQL = f"""
SELECT post_id, user_id, ts, likes FROM posts
WHERE list_has_any({TOKENS_SQL}, ['coffee', 'morning'])
  AND ts >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-01 00:00:00+00' AND likes >= 100
"""


def popular_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hashtags carried by most posts (trimmed, case-insensitive, once per post)."""
    p = _posts(spark, data_dir)
    tags = (p.select("post_id", F.explode(F.transform("tags", lambda t: F.lower(utrim(t)))).alias("tag"))
            .where(F.col("tag").isNotNull() & (F.col("tag") != "")).distinct())
    return tags.groupBy("tag").agg(F.count("*").alias("posts")).orderBy(F.desc("posts"), "tag").limit(k)


POPULAR_TAGS_SQL = """
WITH t AS (SELECT DISTINCT post_id, lower(trim(unnest(tags))) AS tag FROM posts)
SELECT tag, COUNT(*) AS posts FROM t WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag ORDER BY posts DESC, tag LIMIT 10
"""


def latest_handles(posts: DataFrame) -> DataFrame:
    """Each posting user's handle on their latest post (ties: smaller post_id)."""
    return posts.groupBy("user_id").agg(
        F.min_by("handle", F.struct((-F.unix_micros("ts")).alias("t"), F.col("post_id"))).alias("handle"))


def influential_users(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    """Posting users ranked by reach (largest follower count), then mean likes; top ``k``, or all unranked."""
    p = _posts(spark, data_dir)
    per = p.groupBy("user_id").agg(
        F.min_by("handle", F.struct((-F.unix_micros("ts")).alias("t"), F.col("post_id"))).alias("handle"),
        F.max("followers").alias("followers"), F.avg("likes").alias("avg_likes"),
        F.avg("shares").alias("avg_shares"), F.count("*").alias("posts"))
    if k is None:
        return per
    return per.orderBy(F.desc("followers"), F.desc_nulls_last("avg_likes"), "user_id").limit(k)


def engagement_ranking(spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None) -> DataFrame:
    """Posting users ranked by engagement, the sum of their mean likes and mean shares, then by followers.
    The ranking is also written as tab-separated text, to ``output`` or a new folder."""
    shared_dir(spark)
    best = (influential_users(spark, data_dir, k=None).withColumn("engagement", F.col("avg_likes") + F.col("avg_shares"))
            .orderBy(F.desc_nulls_last("engagement"), F.desc("followers"), "user_id").limit(k).checkpoint())
    order = Window.orderBy(F.desc_nulls_last("engagement"), F.desc("followers"), "user_id")  # of k rows
    ranked = best.select(F.row_number().over(order).alias("rank"), "user_id", "handle", "followers", "posts", "engagement")
    ranked.write.csv(output or work_path(spark, "engagement"), sep="\t", header=True)
    return ranked


ENGAGEMENT_RANKING_SQL = """
WITH h AS (SELECT user_id, handle FROM (SELECT user_id, handle, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, post_id) AS rn FROM posts) WHERE rn = 1),
a AS (SELECT user_id, MAX(followers) AS followers, COUNT(*) AS posts, AVG(likes) + AVG(shares) AS engagement FROM posts GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY engagement DESC NULLS LAST, followers DESC, user_id) AS INT) AS rank, a.user_id, h.handle,
       a.followers, a.posts, a.engagement
FROM a JOIN h USING (user_id) ORDER BY rank LIMIT 10
"""


INFLUENTIAL_USERS_SQL = """
WITH h AS (SELECT user_id, handle FROM (SELECT user_id, handle, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, post_id) AS rn FROM posts) WHERE rn = 1),
a AS (SELECT user_id, MAX(followers) AS followers, AVG(likes) AS avg_likes, AVG(shares) AS avg_shares, COUNT(*) AS posts FROM posts GROUP BY user_id)
SELECT a.user_id, h.handle, a.followers, a.avg_likes, a.avg_shares, a.posts FROM a JOIN h USING (user_id)
ORDER BY followers DESC, avg_likes DESC NULLS LAST, user_id LIMIT 10
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each white-space separated token over all post bodies, case and
    punctuation kept."""
    p = _posts(spark, data_dir)
    return (p.select(F.explode(whitespace_tokens("body")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("occurrences")))


WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(list_filter(regexp_split_to_array(body, '[ \\t\\n\\r\\f\\v]+'), lambda t: t <> '')) AS word FROM posts)
SELECT word, COUNT(*) AS occurrences FROM w GROUP BY word
"""


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of reviewed sentiment labels and the day's prevailing mood."""
    p = _posts(spark, data_dir)
    s = F.col("sentiment")
    daily = p.groupBy(F.to_date("ts").alias("day")).agg(
        F.count_if(s == "positive").alias("positive"), F.count_if(s == "negative").alias("negative"),
        F.count_if(s == "neutral").alias("neutral"))
    return daily.withColumn("overall", F.when(F.col("positive") > F.col("negative"), "positive")
                            .when(F.col("negative") > F.col("positive"), "negative").otherwise("neutral"))


SENTIMENT_TREND_SQL = """
SELECT CAST(ts AS DATE) AS day, COUNT(*) FILTER (WHERE sentiment = 'positive') AS positive,
       COUNT(*) FILTER (WHERE sentiment = 'negative') AS negative, COUNT(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       CASE WHEN COUNT(*) FILTER (WHERE sentiment = 'positive') > COUNT(*) FILTER (WHERE sentiment = 'negative') THEN 'positive'
            WHEN COUNT(*) FILTER (WHERE sentiment = 'negative') > COUNT(*) FILTER (WHERE sentiment = 'positive') THEN 'negative'
            ELSE 'neutral' END AS overall
FROM posts GROUP BY 1
"""

# English stop words removed before counting terms.
STOP_WORDS = ("a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of",
              "on", "or", "that", "the", "to", "with")


def content_tokens(col: str) -> F.Column:
    """Body tokens in order, repeats kept, stop words removed."""
    return F.filter(word_tokens(F.col(col)), lambda t: ~t.isin(*STOP_WORDS))


def text_features(spark: SparkSession, data_dir: str, min_posts: int = 2) -> DataFrame:
    """Per post: its content tokens and a map of each vocabulary term it holds to its count.

    The vocabulary is every term found in at least ``min_posts`` posts; it is computed and
    joined as a distributed table, so its size never has to fit on the driver.
    """
    p = _posts(spark, data_dir).select("post_id", content_tokens("body").alias("tokens"))
    terms = p.select("post_id", F.explode("tokens").alias("term"))
    vocab = (terms.distinct().groupBy("term").agg(F.count("*").alias("df"))
             .where(F.col("df") >= min_posts).select("term"))
    # Spark broadcasts a small vocabulary and splits the hot partitions of very common terms otherwise.
    counts = (terms.join(vocab, "term", "left_semi").groupBy("post_id", "term").agg(F.count("*").alias("n"))
              .groupBy("post_id").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("term", "n")))).alias("m")))
    empty = F.create_map().cast("map<string,bigint>")
    return (p.join(counts, on="post_id", how="left")
            .select("post_id", "tokens", F.coalesce("m", empty).alias("term_counts")))


TEXT_FEATURES_SQL = f"""
WITH p AS (SELECT post_id, list_filter({TOKENS_SQL}, lambda t: t NOT IN {STOP_WORDS}) AS tokens FROM posts),
t AS (SELECT post_id, unnest(tokens) AS term FROM p),
v AS (SELECT term FROM t GROUP BY term HAVING COUNT(DISTINCT post_id) >= 2),
c AS (SELECT post_id, term, COUNT(*) AS n FROM t WHERE term IN (SELECT term FROM v) GROUP BY 1, 2),
m AS (SELECT post_id, map_from_entries(list((term, n))) AS m FROM c GROUP BY post_id)
SELECT p.post_id, p.tokens, COALESCE(m.m, MAP {{}}::MAP(VARCHAR, BIGINT)) AS term_counts FROM p LEFT JOIN m USING (post_id)
"""


def post_embeddings(spark: SparkSession, data_dir: str, size: int = 50, seed: int = 42,
                    posts_per_part: int = 100_000) -> DataFrame:
    """Fifty-dimensional post vectors: word vectors learned from all posts' content tokens
    (seeded), averaged over each post's tokens; a post without tokens gets zeros.  Training is
    spread over tasks of about ``posts_per_part`` posts."""
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array
    p = _posts(spark, data_dir).select("post_id", content_tokens("body").alias("tokens"))
    parts = max(1, p.count() // posts_per_part)
    model = Word2Vec(vectorSize=size, minCount=1, seed=seed, numPartitions=parts, inputCol="tokens", outputCol="v").fit(p)
    return model.transform(p).select("post_id", vector_to_array("v").alias("embedding"))
