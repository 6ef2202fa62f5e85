import math
import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from modelyard.jobs import post_models, post_models_sql, posts, posts_sql
from modelyard.operators import hashing
from modelyard.operators.hashing import HashedTfIdf
from modelyard.operators.topics import TopicModel
from modelyard.operators.vocabulary import clean_tokens, find_rare_terms
from modelyard.operators.word_vectors import MODEL_BYTES_SETTING
from modelyard.plans.frames import small_table
from modelyard.plans.shared import materialize
from modelyard.session import overridden
from tests.helpers import read_rows, sql


def tokenize_post(post):
    return [word.lower() for word in re.findall(r"\w+", post["text"] or "", re.ASCII)]


def test_clean_tokens_drops_rare_terms_and_keeps_unseen_terms(spark):
    train_df = small_table(
        spark, [("a", "cat cat dog the x 4u")], "path string, text string"
    )
    test_df = small_table(
        spark,
        [("b", "dog cat emu"), ("c", "dog"), ("d", None)],
        "path string, text string",
    )
    tokens_df = clean_tokens(train_df.union(test_df), find_rare_terms(train_df))
    assert sorted(tokens_df.collect()) == [
        ("a", ["cat", "cat"]),
        ("b", ["cat", "emu"]),
        ("c", []),
        ("d", []),
    ]


@pytest.mark.parametrize("n_buckets", [64, 2**18])
def test_hashed_tfidf_sums_colliding_term_counts(spark, tiny, tmp_path, n_buckets):
    train_df = posts.read_posts(spark, tiny, "train")
    HashedTfIdf.fit(train_df, n_buckets).save(str(tmp_path))
    entries = (
        HashedTfIdf.load(spark, str(tmp_path))
        .entries(posts.read_posts(spark, tiny))
        .toArrow()
        .to_pandas()
    )
    expected = sql(tiny, posts_sql.POST_TFIDF).to_pandas()
    term_counts = sorted(zip(entries.path, entries.term, entries.term_count))
    assert term_counts == sorted(zip(expected.path, expected.term, expected.tf))
    assert (
        entries.bucket.between(0, n_buckets - 1).all()
        and entries.groupby("term").bucket.nunique().max() == 1
    )
    assert (
        entries.bucket_tf
        == entries.groupby(["path", "bucket"]).term_count.transform("sum")
    ).all()
    doc_freq = entries.bucket.map(
        entries[entries.path.str.contains("/train/")].groupby("bucket").path.nunique()
    ).fillna(0)
    np.testing.assert_allclose(
        entries.bucket_tfidf,
        entries.bucket_tf * np.log((train_df.count() + 1) / (doc_freq + 1)),
    )


def test_topic_model_matches_spark_naive_bayes_on_same_vectors(spark, tiny, tmp_path):
    train_df = posts.read_posts(spark, tiny, "train")
    all_posts_df = posts.read_posts(spark, tiny)
    vectors_df = HashedTfIdf.fit(train_df, 512).vectors(all_posts_df).cache()
    indexer = StringIndexer(
        inputCol="topic", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    reference_df = (
        NaiveBayes(smoothing=0.1)
        .fit(indexer.transform(train_df).join(vectors_df, "path"))
        .transform(vectors_df)
    )
    expected = {
        path: indexer.labels[int(label_idx)]
        for path, label_idx in reference_df.select("path", "prediction").collect()
    }
    vectors_df.unpersist()

    TopicModel.fit(train_df, n_buckets=512).save(str(tmp_path / "model"))
    loaded_model = TopicModel.load(spark, str(tmp_path / "model"))
    assert (
        dict(loaded_model.label(all_posts_df.select("path", "text")).collect())
        == expected
    )


@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_hash_collisions_rarely_change_topic_predictions(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = dict(
        row.values()
        for row in sql(folder, post_models_sql.COLLISION_FREE_TOPICS).to_pylist()
    )
    rows = post_models.topic_classifier(spark, folder).collect()
    assert sorted(row.path for row in rows) == sorted(
        path for path in expected if "/test/" in path
    )
    assert np.mean([row.predicted_topic == expected[row.path] for row in rows]) >= 0.95


def test_raw_baseline_accuracy_matches_reference_implementation(spark, small):
    splits = defaultdict(list)
    for post in read_rows(small, "posts"):
        text = (post["text"] or "").rstrip(" ")
        splits[post["path"].split("/")[-3]].append(
            (post["path"].split("/")[-2], text.split(" ") if text else [])
        )
    doc_counts = Counter(topic for topic, _ in splits["train"])
    term_counts = defaultdict(Counter)
    for topic, tokens in splits["train"]:
        term_counts[topic].update(tokens)
    totals = {topic: term_counts[topic].total() + 0.1 * 2**18 for topic in doc_counts}

    def score_topic(topic, tokens):
        return math.log(doc_counts[topic] + 0.1) + sum(
            math.log((term_counts[topic][token] + 0.1) / totals[topic])
            for token in tokens
        )

    def predict_topic(tokens):
        return max(sorted(doc_counts), key=lambda topic: score_topic(topic, tokens))

    accuracy = np.mean(
        [predict_topic(tokens) == topic for topic, tokens in splits["test"]]
    )
    report = post_models.text_cleaning_comparison(spark, small).toArrow().to_pandas()
    assert report[report.variant == "raw"].accuracy.iloc[0] == pytest.approx(
        accuracy, abs=0.03
    )
    assert sorted(report.variant.unique()) == ["clean", "raw"]
    for _, variant in report.groupby("variant"):
        assert variant.n_true.sum() == variant.n_predicted.sum() == len(splits["test"])
        np.testing.assert_allclose(
            variant.weighted_f1, np.average(variant.f1, weights=variant.n_true)
        )


def test_token_sample_is_deterministic_and_near_expected_size(spark, small):
    rows = sorted(posts.token_sample(spark, small).collect())
    term_counts = Counter(
        word
        for post in read_rows(small, "posts")
        if "/train/" in post["path"]
        for word in tokenize_post(post)
    )
    assert {row.term: row.n_occurrences for row in rows} == term_counts
    expected = 0.3 * term_counts.total()
    assert sum(row.n_sampled for row in rows) == pytest.approx(
        expected, abs=5 * math.sqrt(expected)
    )
    assert any(row.n_sampled > row.n_occurrences for row in rows)
    assert rows == sorted(posts.token_sample(spark, small).collect())


def test_poisson_sample_returns_complete_training_posts(spark, small):
    texts = {
        post["path"]: post["text"]
        for post in read_rows(small, "posts")
        if "/train/" in post["path"]
    }
    sampled_rows = posts.sample_poisson(spark, small).collect()
    assert len(sampled_rows) == pytest.approx(
        0.1 * len(texts), abs=5 * math.sqrt(0.1 * len(texts))
    )
    assert all(row.text == texts[row.path] for row in sampled_rows)


def test_approx_vocabulary_sizes_are_accurate_and_ignore_duplicates_and_case(
    spark, medium, tables
):
    corpus = read_rows(medium, "posts")[:4000] + [
        {"path": "x/wordless/1", "text": "..."}
    ]
    term_counts = defaultdict(Counter)
    for post in corpus:
        for topic in (post["path"].split("/")[-2], None):
            term_counts[topic].update(tokenize_post(post))
    rows = [(post["path"], post["text"]) for post in corpus]
    estimates = posts.approx_vocabulary_sizes(spark, tables(posts=rows)).collect()
    assert {row.topic: row.n_tokens for row in estimates} == {
        topic: counts.total() for topic, counts in term_counts.items()
    }
    assert all(
        row.approx_terms == pytest.approx(len(term_counts[row.topic]), rel=0.03)
        for row in estimates
    )

    uppercase_rows = [
        (f"{path}-copy", text.encode().upper().decode())
        for path, text in rows[::3]
        if text
    ]
    estimates_with_duplicates = posts.approx_vocabulary_sizes(
        spark, tables(posts=uppercase_rows + rows[::-1])
    ).collect()
    assert {row.topic: row.approx_terms for row in estimates_with_duplicates} == {
        row.topic: row.approx_terms for row in estimates
    }


# Two vocabularies that never co-occur in a post; all words except the first in each are synthetic.
VOCABULARIES = {
    word: [word] + [word[:3] + letter for letter in ascii_lowercase]
    for word in ("hockey", "legislation")
}


def make_two_topic_corpus():
    rng = np.random.default_rng(0)
    return [
        (f"train/{topic}/{n}", " ".join(rng.choice(vocabulary, 40)))
        for topic, vocabulary in VOCABULARIES.items()
        for n in range(800)
    ]


def test_synonyms_come_from_the_same_vocabulary(spark, tables):
    corpus = make_two_topic_corpus()
    data_dir = tables(posts=[*corpus, ("train/hockey/seldom", "seldom " * 4)])
    vectors = post_models.word_vectors(spark, data_dir).collect()
    assert {row.term: row.n_occurrences for row in vectors} == Counter(
        " ".join(text for _, text in corpus).split()
    )
    assert {len(row.vector) for row in vectors} == {100}
    synonyms = sorted(post_models.word_synonyms(spark, data_dir).collect())
    assert [(row.word, row.rank) for row in synonyms] == list(
        product(VOCABULARIES, range(1, 21))
    )
    assert all(row.term in VOCABULARIES[row.word][1:] for row in synonyms)


def test_word_vectors_raises_when_model_exceeds_memory_limit(spark, tiny):
    with overridden(spark, {MODEL_BYTES_SETTING: "1000"}), pytest.raises(
        ValueError, match=MODEL_BYTES_SETTING
    ):
        post_models.word_vectors(spark, tiny)


def test_word_vectors_capture_topics_and_cooccurrence_on_large_sample(spark, medium):
    train_posts = [
        post for post in read_rows(medium, "posts") if "/train/" in post["path"]
    ]
    vectors_df = materialize(post_models.word_vectors(spark, medium))
    embeddings = {
        row.term: np.array(row.vector) / np.linalg.norm(row.vector)
        for row in vectors_df.collect()
    }
    tokenized_posts = [
        [word for word in tokenize_post(post) if word in embeddings]
        for post in train_posts
    ]
    counts_by_topic = defaultdict(Counter)
    for post, tokens in zip(train_posts, tokenized_posts):
        counts_by_topic[post["path"].split("/")[-2]].update(tokens)
    corpus_counts = sum(counts_by_topic.values(), Counter())
    topic_by_term = {
        term: topic
        for topic, counts in counts_by_topic.items()
        for term in counts
        if 2 * counts[term] > corpus_counts[term]
    }
    top_terms = sorted(topic_by_term, key=lambda term: (-corpus_counts[term], term))[
        :200
    ]
    unit_vectors = np.array([embeddings[term] for term in top_terms])
    nearest_indices = (unit_vectors @ unit_vectors.T - 2 * np.eye(200)).argmax(axis=1)
    assert (
        sum(
            topic_by_term[term] == topic_by_term[top_terms[idx]]
            for term, idx in zip(top_terms, nearest_indices)
        )
        >= 100
    )

    synonyms = post_models.find_nearest_terms(
        vectors_df, post_models.EXAMPLE_WORDS
    ).collect()
    for word in post_models.EXAMPLE_WORDS:
        cooccurrences = Counter(
            token for tokens in tokenized_posts if word in tokens for token in tokens
        )
        cooccurrence_rates = [
            cooccurrences[row.term] / corpus_counts[row.term]
            for row in synonyms
            if row.word == word
        ]
        assert (
            sum(
                rate > 2 * cooccurrences.total() / corpus_counts.total()
                for rate in cooccurrence_rates
            )
            >= 10
        )


def test_labelling_scans_input_once_without_broadcast(spark, tiny, without_broadcasts):
    model = TopicModel.fit(posts.read_posts(spark, tiny, "train"))
    test_df = posts.read_posts(spark, tiny, "test")
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = test_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        test_df.schema,
    )
    with without_broadcasts():
        labels = sorted(model.label(instrumented_df).collect())
    assert rows_read.value == test_df.count() and labels == sorted(
        replace(model).label(test_df).collect()
    )


SAMPLE_POSTS = [
    ("train/hockey/1", "Cat cat dog the x 4u"),
    ("train/hockey/2", "dog emu, emu"),
    ("train/baseball/3", "emu cat once"),
    ("test/hockey/4", "cat zebra"),
    ("test/hockey/5", None),
]


def test_term_reports_match_hand_computed_counts(spark, tables):
    data_dir = tables(posts=SAMPLE_POSTS)
    assert {
        row.stage: row[1:] for row in posts.vocabulary_funnel(spark, data_dir).collect()
    } == {
        "space": (8, 12),
        "word": (7, 12),
        "no_digits": (6, 11),
        "no_stop_words": (5, 10),
        "no_short": (4, 9),
        "no_rare": (3, 8),
    }
    first_term_by_listing = {
        row.listing: row[2:] for row in posts.top_terms(spark, data_dir, k=1).collect()
    }
    assert first_term_by_listing["top_all"] == ("cat", 3)
    assert (
        first_term_by_listing["bottom_no_short"],
        first_term_by_listing["bottom_no_rare"],
    ) == (("once", 1), ("dog", 2))
    weights = posts.word_list_weights(
        spark, data_dir, {"list": ["cat", "once", "zebra"]}
    ).collect()
    expected = {"cat": math.log(4 / 3), "once": math.log(4), "zebra": math.log(4)}
    assert {row.term: row.weight for row in weights} == pytest.approx(expected)


def test_cosine_similarities_match_hand_computed_values(spark, tables):
    # All three retained terms have the same IDF, so the post vectors are proportional to (2, 1, 0), (0, 1, 2) and (1, 0, 1).
    data_dir = tables(posts=SAMPLE_POSTS)
    cross_topic_similarity = 2 / math.sqrt(10)
    assert [
        row.cosine for row in sorted(posts.post_similarity(spark, data_dir).collect())
    ] == pytest.approx([cross_topic_similarity, 1, 1 / 5])
    assert sorted(posts.topic_similarity(spark, data_dir).collect()) == [
        ("baseball", "hockey", 2, pytest.approx(cross_topic_similarity)),
        ("hockey", "hockey", 1, pytest.approx(1 / 5)),
    ]
    normalized_cat_weight = math.log(4 / 3) / math.hypot(math.log(4 / 3), math.log(4))
    assert sorted(posts.related_posts(spark, data_dir).collect()) == [
        (
            "test/hockey/4",
            1,
            "train/hockey/1",
            pytest.approx(normalized_cat_weight * 2 / math.sqrt(5)),
        ),
        (
            "test/hockey/4",
            2,
            "train/baseball/3",
            pytest.approx(normalized_cat_weight / math.sqrt(2)),
        ),
    ]


def test_vocabulary_sample_is_uniform_over_distinct_terms(spark, small):
    terms = {
        word
        for post in read_rows(small, "posts")
        if "/train/" in post["path"]
        for word in tokenize_post(post)
    }
    rows = posts.vocabulary_sample(spark, small).collect()
    for stage, expected in {
        "word": terms,
        "no_digits": {term for term in terms if not re.search(r"\d", term)},
    }.items():
        sample_counts = {row.term: row.n_sampled for row in rows if row.stage == stage}
        assert sample_counts.keys() == expected and max(sample_counts.values()) > 1
        assert sum(sample_counts.values()) == pytest.approx(
            0.3 * len(expected), abs=5 * math.sqrt(0.3 * len(expected))
        )


def test_hashed_tfidf_aggregation_sizes_partitions_by_text_bytes(spark, monkeypatch):
    monkeypatch.setattr(hashing, "TEXT_BYTES_PER_TASK", 5000, raising=False)
    documents_df = spark.range(2000).selectExpr(
        "string(id) AS path", "'cat dog cat emu' AS text"
    )
    entries = (
        HashedTfIdf.fit(documents_df)
        .entries(documents_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    entry_counts = Counter((row.term, row.bucket_tf) for row in entries)
    assert entry_counts == {("cat", 2): 2000, ("dog", 1): 2000, ("emu", 1): 2000}
    assert max(Counter(row.task for row in entries).values()) < 500
