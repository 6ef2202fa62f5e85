"""Tokenisation, TF-IDF weighting and similarity jobs for discussion posts.

Post paths end in ``<set>/<topic>/<name>``. All text models are fitted on the ``train`` set.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.strings import path_segment
from modelyard.functions.tokens import (
    has_digit,
    is_short,
    is_stop_word,
    space_pieces,
    words,
)
from modelyard.operators.hashing import HashedTfIdf
from modelyard.operators.sampling import sample_with_replacement, times_drawn
from modelyard.operators.similarity import cosines_to, mean_cosines, most_similar
from modelyard.operators.vocabulary import (
    Vocabulary,
    clean_tokens,
    find_rare_terms,
    is_rare,
    term_counts,
)
from modelyard.plans.frames import (
    small_table,
    repartition_scan,
    union_with_key,
    with_totals,
)
from modelyard.plans.ordering import rank_in_group
from modelyard.plans.shared import materialize, new_scratch_path
from modelyard.sources.folders import read_text_files
from modelyard.sources.sinks import write_and_reopen, write_tables
from modelyard.sources.tables import TablePaths, raw_path, read_table

WORD_LISTS = {
    "common": ("you", "do", "we"),
    "uncommon": ("telescope", "legislation", "investment"),
}
COMPARED_TOPICS = ("hockey", "comp.graphics", "baseball")
# Each theta sketch retains 2^14 hashes (0.8% standard error) and is exact below that many distinct terms.
SKETCH_BITS = 14


def read_posts(
    spark: SparkSession, tables: TablePaths, post_set: str | None = None
) -> DataFrame:
    """Read posts as ``(path, post_set, topic, text)``, optionally filtered to one set.

    Instead of ``posts``, ``tables`` may provide separate ``train_posts`` and ``test_posts`` directories.
    """
    split_dirs = {
        name: folder
        for name in ("train", "test")
        if (folder := raw_path(tables, f"{name}_posts"))
    }
    if split_dirs:
        posts = union_with_key(
            "post_set",
            {
                name: read_text_files(spark, folder)
                for name, folder in split_dirs.items()
            },
        )
    else:
        posts = read_table(spark, tables, "posts").withColumn(
            "post_set", path_segment(F.col("path"), 3)
        )
    if post_set is not None:
        posts = posts.filter(F.col("post_set") == post_set)
    return repartition_scan(posts, "path").select(
        "path", "post_set", path_segment(F.col("path"), 2).alias("topic"), "text"
    )


def load_post_folders(
    spark: SparkSession, tables: TablePaths, output: str | None = None
) -> DataFrame:
    """Write non-empty posts to a corpus table and return counts per set and topic, ranked by descending post count."""
    posts = read_posts(spark, tables).filter(F.col("text") != "")
    corpus = write_and_reopen(
        posts.select(
            "post_set", "topic", path_segment(F.col("path"), 1).alias("name"), "text"
        ),
        output or new_scratch_path(spark, "corpus"),
    )
    topic_counts = corpus.groupBy("post_set", "topic").agg(
        F.count("*").alias("n_posts"), F.sum(F.length("text")).alias("n_chars")
    )
    return topic_counts.withColumn(
        "rank", rank_in_group(["post_set"], [F.desc("n_posts"), "topic"])
    )


def vocabulary_funnel(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Count distinct terms and total tokens after splitting on spaces and after each cleaning stage."""
    train = read_posts(spark, tables, "train")
    term = F.col("term")
    space_split_counts = term_counts(train, space_pieces(F.lower("text"))).filter(
        term != ""
    )
    space_split_stats = space_split_counts.agg(
        F.lit("space"), F.count("*"), F.coalesce(F.sum("n_occurrences"), F.lit(0))
    )

    drop_conditions = {
        "word": F.lit(False),
        "no_digits": has_digit(term),
        "no_stop_words": is_stop_word(term),
        "no_short": is_short(term),
        "no_rare": is_rare(F.col("n_occurrences")),
    }
    stages, is_retained = [], F.lit(True)
    for stage, drop_condition in drop_conditions.items():
        is_retained &= ~drop_condition
        n_tokens = F.coalesce(
            F.sum(F.when(is_retained, F.col("n_occurrences"))), F.lit(0)
        )
        stages.append(F.struct(F.lit(stage), F.count_if(is_retained), n_tokens))
    stage_stats = (
        term_counts(train, words(F.col("text")))
        .agg(F.array(*stages).alias("stages"))
        .select(F.inline("stages"))
    )
    return space_split_stats.union(stage_stats).toDF("stage", "n_terms", "n_tokens")


def top_terms(spark: SparkSession, tables: TablePaths, k: int = 20) -> DataFrame:
    """Return the ``k`` most and least frequent terms without digits at successive cleaning stages."""
    term = F.col("term")
    n_occurrences = F.col("n_occurrences")
    counts = materialize(
        term_counts(read_posts(spark, tables, "train"), words(F.col("text")))
    ).filter(~has_digit(term))
    no_stop_words = counts.filter(~is_stop_word(term))
    no_short = no_stop_words.filter(~is_short(term))

    def take_first_k(terms: DataFrame, sort_key: Column) -> DataFrame:
        return terms.withColumn("order", sort_key).orderBy("order", term).limit(k)

    listings = {
        "top_all": take_first_k(counts, -n_occurrences),
        "top_no_stop_words": take_first_k(no_stop_words, -n_occurrences),
        "top_no_short": take_first_k(no_short, -n_occurrences),
        "bottom_no_short": take_first_k(no_short, n_occurrences),
        "bottom_no_rare": take_first_k(
            no_short.filter(~is_rare(n_occurrences)), n_occurrences
        ),
    }
    rank = rank_in_group(["listing"], ["order", term])
    return union_with_key("listing", listings).select(
        "listing", rank.alias("rank"), term, n_occurrences
    )


def post_tokens(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return each post's tokens in order, excluding numbers, stop words, single characters and rare words."""
    tokens = clean_tokens(
        read_posts(spark, tables), find_rare_terms(read_posts(spark, tables, "train"))
    )
    return tokens.withColumn("n_tokens", F.size("tokens"))


def rare_words(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return the words dropped during tokenisation because they occur only once in the training set."""
    return find_rare_terms(read_posts(spark, tables, "train"))


def post_tfidf(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute term frequency, document frequency and TF-IDF weight for each term in each post."""
    vocabulary = Vocabulary.fit(read_posts(spark, tables, "train"))
    return vocabulary.tfidf(read_posts(spark, tables).select("path", "text"))


def hashed_term_vectors(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Map each term in each post to its entry in the hashed count and TF-IDF vectors."""
    return HashedTfIdf.fit(read_posts(spark, tables, "train")).entries(
        read_posts(spark, tables)
    )


def word_list_weights(
    spark: SparkSession,
    tables: TablePaths,
    word_lists: Mapping[str, Sequence[str]] = WORD_LISTS,
) -> DataFrame:
    """Return the IDF of each listed word, with the minimum and maximum TF-IDF weights in the training set."""
    train = read_posts(spark, tables, "train")
    vocabulary = Vocabulary.fit(train)
    term_rows = [(name, term) for name, terms in word_lists.items() for term in terms]
    weight_range = vocabulary.tfidf(train).agg(
        F.min("tfidf").alias("min_weight"), F.max("tfidf").alias("max_weight")
    )
    return with_totals(
        vocabulary.weigh_terms(
            small_table(spark, term_rows, "word_list string, term string")
        ),
        weight_range,
    )


def post_similarity(
    spark: SparkSession, tables: TablePaths, path_parts: Sequence[str] = COMPARED_TOPICS
) -> DataFrame:
    """Compute TF-IDF cosine similarity between a query post and each candidate post.

    Candidates are training posts whose path contains any of ``path_parts``. The query post (``probe_path``) is the
    first candidate by path that has tokens and matches ``path_parts[0]``.
    """
    train = read_posts(spark, tables, "train")
    path = F.col("path")
    candidates = train.filter(reduce(or_, map(path.contains, path_parts))).select(
        "path", "text"
    )
    weights = materialize(
        Vocabulary.fit(train).tfidf(candidates).select("path", "term", "tfidf")
    )
    probe_path = (
        weights.filter(path.contains(path_parts[0])).agg(F.min(path)).first()[0]
    )
    return (
        candidates.join(cosines_to(weights, probe_path), "path", "left")
        .select("path", F.lit(probe_path).cast("string").alias("probe_path"), "cosine")
        .filter(F.col("probe_path").isNotNull())
    )


def related_posts(spark: SparkSession, tables: TablePaths, k: int = 10) -> DataFrame:
    """Return the ``k`` training posts with the highest positive TF-IDF cosine similarity to each test post."""
    train, test = (
        read_posts(spark, tables, name).select("path", "text")
        for name in ("train", "test")
    )
    vocabulary = Vocabulary.fit(train)
    return most_similar(vocabulary.tfidf(test), vocabulary.tfidf(train), k)


def topic_similarity(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute mean pairwise TF-IDF cosine similarity of training posts, within and between topics."""
    train = read_posts(spark, tables, "train")
    return mean_cosines(Vocabulary.fit(train).tfidf(train), "topic")


def token_sample(
    spark: SparkSession, tables: TablePaths, fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """Count each term's occurrences in the training set and in a token sample drawn with replacement."""
    tokens = read_posts(spark, tables, "train").select(
        "path", F.posexplode(words(F.col("text"))).alias("at", "term")
    )
    n_sampled = F.sum(times_drawn(fraction, seed, "path", "at"))
    return tokens.groupBy("term").agg(
        F.count("*").alias("n_occurrences"), n_sampled.alias("n_sampled")
    )


def vocabulary_sample(
    spark: SparkSession, tables: TablePaths, fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """Sample distinct training terms with replacement and return the number of draws per term.

    The full vocabulary and the terms without digits are sampled separately.
    """
    terms = term_counts(read_posts(spark, tables, "train"), words(F.col("text")))
    stages = F.array_compact(
        F.array(F.lit("word"), F.when(~has_digit(F.col("term")), "no_digits"))
    )
    terms_by_stage = terms.select(F.explode(stages).alias("stage"), "term")
    return terms_by_stage.withColumn(
        "n_sampled", times_drawn(fraction, seed, "stage", "term").cast("bigint")
    )


def sample_poisson(
    spark: SparkSession, tables: TablePaths, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Sample training posts with replacement for manual inspection; ``copy`` indexes each draw of a post."""
    return sample_with_replacement(
        read_posts(spark, tables, "train").drop("post_set"), "path", fraction, seed
    )


def approx_vocabulary_sizes(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return token counts and approximate distinct term counts per topic, with overall totals under a null topic.

    Only one sketch per task and topic is shuffled, and the estimate is independent of row order.
    """
    tokens = read_posts(spark, tables).select(
        "topic", F.explode_outer(words(F.col("text"))).alias("term")
    )
    topic_sketches = materialize(
        tokens.groupBy("topic").agg(
            F.count("term").alias("n_tokens"),
            F.theta_sketch_agg("term", SKETCH_BITS).alias("sketch"),
        )
    )
    overall = topic_sketches.agg(
        F.lit(None),
        F.coalesce(F.sum("n_tokens"), F.lit(0)),
        F.theta_union_agg("sketch", SKETCH_BITS),
    )
    return topic_sketches.union(overall).select(
        "topic", "n_tokens", F.theta_sketch_estimate("sketch").alias("approx_terms")
    )


def run(spark: SparkSession, tables: TablePaths, output: str) -> None:
    """Write the corpus, tokens and hashed vectors, and save the rare terms and bucket weights for use on new posts."""
    posts = read_posts(spark, tables)
    vectorizer = HashedTfIdf.fit(read_posts(spark, tables, "train"))
    vectorizer.save(f"{output}/hashing")
    write_tables(
        output,
        topic_sizes=load_post_folders(spark, tables, f"{output}/corpus"),
        vocabulary_funnel=vocabulary_funnel(spark, tables),
        tokens=clean_tokens(posts, vectorizer.rare_terms),
        vectors=vectorizer.vectors(posts),
    )
