"""Tests for model accuracy and persistence."""

import random
from collections import Counter, defaultdict
from itertools import batched, product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from chatterlake.learning import lda, mixtures, queries, segments
from chatterlake.learning.popularity import PopularityModel, stories, train
from chatterlake.learning.topics import tokenize_posts, compute_topic_shares
from chatterlake.learning.volume import compute_hourly_baseline
from chatterlake.sources.snapshot import Snapshot
from tests.support import (
    DAY,
    MIDNIGHT,
    timestamp_at,
    to_multiset,
    make_df,
    item,
    make_post,
    run_sql,
    table,
)

HN_POSTS_SQL = (
    "${distinct_posts} WHERE post_type IN ('story', 'ask', 'comment', 'job', 'poll')"
)
HOLDOUT_LABELS_SQL = """
    SELECT id, score >= 10 FROM ${distinct_hn_items}
    WHERE type = 'story' AND score IS NOT NULL AND time >= epoch(DATE '2024-01-14')
"""
AUTHOR_ACTIVITY_SQL = f"""
    SELECT author_username, count(*) FILTER (post_type = 'comment'),
           count(*) FILTER (post_type <> 'comment'), count(DISTINCT date)
    FROM {HN_POSTS_SQL} AND author_username <> '' GROUP BY ALL
"""
HOURLY_COUNTS_SQL = f"SELECT post_type, date_trunc('hour', created_at), count(*) FROM {HN_POSTS_SQL} GROUP BY ALL"


def test_every_holdout_story_gets_a_probability(spark, folder):
    result = queries.learn_story_popularity(spark, folder).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        run_sql(folder, HOLDOUT_LABELS_SQL).fetchall()
    )
    assert all(0 <= row.probability <= 1 for row in result)


def test_popularity_model_is_accurate_without_label_leakage(spark, lake, typical):
    items = Snapshot(spark, typical)["hn_items"]
    model = PopularityModel(lake)
    model.learn(items, queries.HOLD_OUT_FROM)
    result = model.held_out.read().toPandas()
    positive_probs, negative_probs = (
        result.probability[result.is_popular == label].values for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_probs, negative_probs)).mean() + 1) / 2
    assert auc >= 0.7
    assert result.probability.mean() == pytest.approx(
        result.is_popular.mean(), abs=0.05
    )
    assert tuple(model.evaluation.read().first()) == pytest.approx(
        (len(result), auc), abs=1e-4
    )

    model.learn(
        items.withColumn(
            "score", F.expr(f"IF(time >= {MIDNIGHT - 86_400}, -score, score)")
        ),
        queries.HOLD_OUT_FROM,
    )
    retrained_probs = {
        row.id: row.probability for row in model.held_out.read().collect()
    }
    assert retrained_probs == pytest.approx(
        dict(zip(result.id, result.probability)), abs=1e-6
    )


def test_popularity_model_handles_single_class_or_empty_training_set(spark, lake):
    model = PopularityModel(lake)
    holdout_item = item(1, 1, score=50)
    for training_items, expected in (([], 0.5), ([item(2, 2, score=1, time=0)], 0.0)):
        model.learn(table(spark, "hn_items", [holdout_item, *training_items]), DAY)
        assert to_multiset(model.held_out.read()) == to_multiset([(1, True, expected)])


def test_segments_are_compact_and_non_empty(spark, folder):
    result = queries.learn_author_segments(spark, folder).collect()
    assert to_multiset(row[:4] for row in result) == to_multiset(
        run_sql(folder, AUTHOR_ACTIVITY_SQL).fetchall()
    )
    if result:
        points = np.log1p([row[1:4] for row in result])
        labels = np.array([row.segment for row in result])
        assert set(labels) == set(range(5))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        assert (
            distances.min(axis=1).sum()
            <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
        )


def test_hashed_feature_count_is_independent_of_story_count(spark):
    items = table(
        spark, "hn_items", [item(n, n, title=f"t{n}", score=10 * n) for n in range(2)]
    )
    assert train(stories(items), 2).stages[-1].numFeatures == 2**18


def test_new_authors_are_assigned_to_saved_centroids(spark, lake):
    columns = dict.fromkeys(segments.FEATURE_COLUMNS, "bigint")
    segments.fit_segments(
        lake, make_df(spark, [(1, 0, 1), (1, 0, 1), (90, 9, 20)], **columns)
    )
    assignments = segments.assign_segments(
        lake, make_df(spark, [(0, 1, 1), (70, 20, 25)], **columns)
    )
    assert to_multiset(assignments) == to_multiset([(0, 1, 1, 0), (70, 20, 25, 1)])


def assert_matches_least_squares_fit(rows):
    by_type = defaultdict(list)
    for row in sorted(rows):
        by_type[row.post_type].append(row)
    assert (
        len({tuple(row.hour_start for row in series) for series in by_type.values()})
        <= 1
    )
    for series in by_type.values():
        hours = [row.hour_start for row in series]
        assert (hours[-1] - hours[0]).total_seconds() == 3600 * (len(hours) - 1)
        design = np.array(
            [[*np.eye(24)[h.hour], h.weekday() > 4, n] for n, h in enumerate(hours)]
        )
        counts = np.array([row.n_posts for row in series])
        fitted = design @ np.linalg.lstsq(design, counts)[0]
        errors = abs(counts - fitted)
        threshold = max(0.5, 3 * np.sqrt((errors**2).mean()))
        assert [row.expected_posts for row in series] == pytest.approx(fitted, abs=1e-7)
        assert [row.is_anomaly for row in series] == list(errors > threshold)


def test_hourly_baseline_matches_least_squares_fit(spark, folder):
    result = queries.learn_hourly_volume_baseline(spark, folder).collect()
    assert to_multiset(row[:3] for row in result if row.n_posts) == to_multiset(
        run_sql(folder, HOURLY_COUNTS_SQL).fetchall()
    )
    assert_matches_least_squares_fit(result)


@pytest.mark.parametrize("hours", [range(1), range(30), range(-24, 24), range(-1, 24)])
def test_hourly_baseline_handles_rank_deficient_short_series(spark, hours):
    hour_offsets = random.Random(5).choices(hours, k=90) + [hours[0], hours[-1]]
    posts = [
        make_post(str(n), created_at=timestamp_at(3600 * hour))
        for n, hour in enumerate(hour_offsets)
    ]
    assert_matches_least_squares_fit(
        compute_hourly_baseline(table(spark, "stored_posts", posts)).collect()
    )


def test_hourly_baseline_handles_multi_year_gap(spark):
    posts = [
        make_post(str(n), created_at=timestamp_at(-3600 * hour))
        for n, hour in enumerate([0, 0, 5, 20_000])
    ]
    assert_matches_least_squares_fit(
        compute_hourly_baseline(table(spark, "stored_posts", posts)).collect()
    )


def test_topic_shares_sum_to_one_and_post_counts_reconcile(spark, folder):
    posts_with_text_sql = (
        "SELECT date, platform FROM ${distinct_posts} WHERE content_text IS NOT NULL"
    )
    expected = Counter(run_sql(folder, posts_with_text_sql).fetchall())
    shares, n_posts = Counter(), Counter()
    for row in queries.learn_post_topics(spark, folder).collect():
        shares[row.date, row.platform] += row.share
        n_posts[row.date, row.platform] += row.n_posts
    assert n_posts == expected and shares == pytest.approx(dict.fromkeys(expected, 1))


@pytest.mark.parametrize("n_posts", [99, 100])
def test_topics_are_consistent_across_corpus_sizes(spark, lake, n_posts):
    texts = ["sea wave salt tide", "sky star moon wind"]
    posts = [make_post(str(n), content_text=texts[n % 2]) for n in range(n_posts)]
    posts.append(make_post("wordless", content_text="12 + 3"))
    shares = compute_topic_shares(lake, table(spark, "stored_posts", posts), n_topics=2)
    expected = [
        ("salt sea tide wave", 50),
        ("moon sky star wind", n_posts - 50),
        ("unassigned", 1),
    ]
    assert to_multiset(shares.select("top_words", "n_posts")) == to_multiset(expected)


def test_topic_vocabulary_includes_rare_words(spark, lake):
    words = map("".join, product("abcdefghijklmnop", repeat=4))
    posts = [
        make_post(str(n), content_text=" ".join(post_words))
        for n, post_words in enumerate(batched(words, 64))
    ]
    shares = compute_topic_shares(
        lake, table(spark, "stored_posts", posts), n_topics=2, n_passes=2
    )
    assert (
        sum(row.n_posts for row in shares.dropna().collect())
        == len(posts)
        == 65_536 // 64
    )


def test_topics_recover_disjoint_vocabularies(spark, lake):
    rng = random.Random(2)
    suffixes = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    prefixes = {"story": "sea", "tweet": "sky"}

    def generate_text(prefix):
        return " ".join(prefix + suffix for suffix in rng.sample(suffixes, 8))

    posts = [
        make_post(str(n), post_type=post_type, content_text=generate_text(prefix))
        for n, (post_type, prefix) in enumerate([*prefixes.items()] * 300)
    ]
    shares = compute_topic_shares(lake, table(spark, "stored_posts", posts), n_topics=2)
    dominant_topics = {
        row.platform: row for row in shares.where("share > 0.8").collect()
    }
    for platform, prefix in {"HackerNews": "sea", "X": "sky"}.items():
        assert dominant_topics[platform].n_posts == 300
        assert {word[:3] for word in dominant_topics[platform].top_words.split()} == {
            prefix
        }
    saved_model = PipelineModel.load((lake.root / "models/topics").uri)
    unseen_df = tokenize_posts(
        table(
            spark, "stored_posts", [make_post("new", content_text="seaab seacd what")]
        )
    )
    weights = saved_model.transform(unseen_df).first().topicDistribution
    assert (
        saved_model.stages[-1].getK() == 2
        and weights[dominant_topics["HackerNews"].topic] > 0.7
    )


def test_blockwise_lda_matches_mllib(spark, monkeypatch):
    monkeypatch.setattr(lda, "_ENTRIES_PER_BLOCK", 20)
    monkeypatch.setattr(mixtures, "_ENTRIES_AT_A_TIME", 30)
    rng = random.Random(5)

    def make_sparse_vector(n_terms):
        term_weights = {
            term: rng.choice([0, 0.5, 1.5, 7])
            for term in rng.sample(range(60), n_terms)
        }
        return Vectors.sparse(64, term_weights)

    rows = [(n, make_sparse_vector(n % 41)) for n in range(200)]
    vectors = spark.createDataFrame(rows, ["n", "features"])
    vectors = vectors.repartition(5, F.col("n") % 3).sortWithinPartitions("n")
    priors = {"doc_concentration": 1.1, "topic_concentration": 1.001}
    counts = lda.fit_topic_counts(vectors, 64, 3, n_passes=4, seed=7, **priors)
    mllib_lda = LDA(k=3, seed=7, optimizer="em", maxIter=4, topicConcentration=1.001)
    mllib_lda = mllib_lda.setDocConcentration([1.1]).fit(vectors).toLocal().setSeed(7)
    assert counts.T == pytest.approx(mllib_lda.topicsMatrix().toArray(), rel=1e-9)

    weights = mixtures.infer_topic_weights(spark, F.col("features"), counts, 1.1)
    for model in (mllib_lda, lda.to_mllib_model(spark, counts, **priors).setSeed(7)):
        weight_pairs = (
            model.transform(vectors).select(weights, "topicDistribution").collect()
        )
        assert len(weight_pairs) == len(rows)
        for actual, expected in weight_pairs:
            assert actual == pytest.approx(expected.toArray(), abs=1e-9)
