"""Topic modelling of posts with latent Dirichlet allocation (LDA)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.learning.lda import to_mllib_model, fit_topic_counts
from chatterlake.learning.mixtures import infer_topic_weights
from chatterlake.operators.ranking import top_k
from chatterlake.silver.posts import distinct_posts
from chatterlake.sources.lake import Lake
from chatterlake.sources.scratch import materialize, materialize_with_count

UNASSIGNED = "unassigned"

_WORDS_PER_LABEL = 8
_POSTS_PER_TASK = 500_000
_PRIORS = {"doc_concentration": 1.1, "topic_concentration": 1.001}


def tokenize_posts(posts: DataFrame) -> DataFrame:
    """Tokenize each post's full text into ``words``, after removing URLs and mentions."""
    clean_text = F.regexp_replace("content_text", r"(?i)https?://\S+|@\w+", " ").alias(
        "prose"
    )
    with_text = distinct_posts(posts, "content_text").dropna(subset="content_text")
    tokenizer = RegexTokenizer(inputCol="prose", outputCol="words", pattern=r"\P{L}+")
    return tokenizer.transform(
        with_text.select("post_id", "date", "platform", clean_text)
    ).drop("prose")


def compute_topic_shares(
    lake: Lake,
    posts: DataFrame,
    n_topics: int = 16,
    *,
    n_features: int = 2**17,
    n_passes: int = 25,
    seed: int = 7,
) -> DataFrame:
    """Fit and save a topic model, and return topic shares per day and platform.

    Words are hashed into ``n_features`` buckets and weighted by inverse document frequency. Each
    of the ``n_passes`` of expectation maximisation uses every post.

    ``share`` is a topic's mean weight in the day's posts. ``n_posts`` counts the posts where it is
    the dominant topic, so it sums to the number of posts with text. ``top_words`` labels the topic.
    Posts with an all-zero TF-IDF vector get a null topic, labelled as unassigned.
    """
    documents, n_documents = materialize_with_count(tokenize_posts(posts), "documents")
    mixtures = documents.withColumn("weights", F.array().cast("array<double>"))
    if n_documents:
        hashing_tf = HashingTF(
            inputCol="words", outputCol="counts", numFeatures=n_features
        )
        tfidf = Pipeline(
            stages=[hashing_tf, IDF(inputCol="counts", outputCol="features")]
        )
        tfidf = tfidf.fit(documents)
        if any(0 < count < n_documents for count in tfidf.stages[-1].docFreq):
            # Inference is expensive relative to input bytes, so size partitions by row count.
            # Sort the rows so that the initialisation is deterministic for a given seed.
            n_partitions = max(
                n_documents // _POSTS_PER_TASK,
                lake.spark.sparkContext.defaultParallelism,
            )
            partitioned = documents.repartition(
                n_partitions, "post_id"
            ).sortWithinPartitions("post_id")
            vectors = tfidf.transform(partitioned)
            counts = fit_topic_counts(
                vectors, n_features, n_topics, n_passes=n_passes, seed=seed, **_PRIORS
            )
            lda_model = to_mllib_model(lake.spark, counts, **_PRIORS).setSeed(seed)
            pipeline_model = PipelineModel([*tfidf.stages, lda_model])
            pipeline_model.write().overwrite().save((lake.root / "models/topics").uri)
            prior = _PRIORS["doc_concentration"]
            weights = infer_topic_weights(lake.spark, F.col("features"), counts, prior)
            mixtures = vectors.select(*documents.columns, weights.alias("weights"))
            mixtures = materialize(mixtures, "topic-mixtures")

    label = F.when(F.isnull("topic"), UNASSIGNED).otherwise(
        F.coalesce("top_words", F.lit(""))
    )
    labelled = _aggregate_shares(mixtures).join(
        _build_topic_labels(mixtures), "topic", "left"
    )
    labelled = labelled.withColumn("top_words", label)
    return labelled.select("date", "platform", "topic", "top_words", "n_posts", "share")


def _dominant_topic() -> Column:
    max_weight = F.array_max("weights")
    return F.when(max_weight > 0, F.array_position("weights", max_weight) - 1).cast(
        "int"
    )


def _aggregate_shares(mixtures: DataFrame) -> DataFrame:
    mixtures = mixtures.select(
        "date", "platform", "weights", _dominant_topic().alias("main")
    )
    weights = F.when(F.isnotnull("main"), F.col("weights"))
    daily_window = Window.partitionBy("date", "platform")
    return (
        mixtures.select("*", F.posexplode_outer(weights).alias("topic", "weight"))
        .groupBy("date", "platform", "topic")
        .agg(
            F.count_if(F.col("topic").eqNullSafe(F.col("main"))).alias("n_posts"),
            F.sum(F.coalesce("weight", F.lit(1.0))).alias("weight"),
        )
        .withColumn("share", F.col("weight") / F.sum("weight").over(daily_window))
    )


def _build_topic_labels(mixtures: DataFrame) -> DataFrame:
    """Select each topic's ``top_words`` by contribution to its KL divergence from the corpus."""
    word = F.explode(F.array_distinct("words")).alias("word")
    assigned = mixtures.select(_dominant_topic().alias("topic"), "words")
    counts = assigned.select("topic", word).groupBy("topic", "word").count()
    counts = materialize(counts.dropna(), "topic-words")
    totals = dict(counts.groupBy("topic").sum("count").collect())
    sizes = [float(totals.get(topic, 0)) for topic in range(max(totals, default=0) + 1)]
    share = F.lit(sizes)[F.col("topic")] / (sum(sizes) or 1)
    expected = F.sum("count").over(Window.partitionBy("word")) * share
    scored = counts.withColumn(
        "excess", F.col("count") * F.log(F.col("count") / expected)
    )
    top_words = top_k(
        scored, ["topic"], [F.desc("excess"), F.desc("count"), "word"], _WORDS_PER_LABEL
    )
    words = F.sort_array(F.collect_list(F.struct("rank_position", "word")))["word"]
    return top_words.groupBy("topic").agg(F.array_join(words, " ").alias("top_words"))
