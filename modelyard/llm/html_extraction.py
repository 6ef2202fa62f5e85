"""Extract the main text of web pages as the contiguous token span with the highest total score.

Words score positive and tags negative, following Pasternack and Roth, "Extracting article text from the web with
maximum subsequence segmentation" (2009). Weights depend on how often such tokens are main text in labelled pages.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.html_tokens import BLOCK_ELEMENTS, Token, tokenize_page

TOKEN_KINDS = ("words", "opening", "closing")
TOKEN_NAMES = (*sorted(BLOCK_ELEMENTS), "inline", "link", "furniture")
# Penalty for a tag that is never main text, relative to a score of 1 for a word that always is.
TAG_COST = 3.0
# Prior probabilities that a token is main text, and their weight as a pseudocount of tokens.
PRIOR_PSEUDOCOUNT = 20
PRIOR_PROBABILITIES = {
    ("words", "furniture"): 1e-6,
    ("words", "link"): 0.1,
    ("opening", "furniture"): 0.2,
    ("closing", "furniture"): 0.2,
    **{
        (kind, name): 0.9
        for kind in TOKEN_KINDS
        for name in ("p", "br", "inline", "h1", "h2", "h3", "blockquote", "pre")
    },
}
ZONE_PROBABILITIES = {"article": 0.999, "outside": 1e-4}

Feature = tuple[str, str, str]
Weights = Mapping[Feature, float]


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each page's full ``html``.

    The highest-scoring token span is expanded to block boundaries, and embedded adverts and forms are dropped.
    Character references are decoded, whitespace is collapsed within each block, and blocks are joined with newlines.

    Null, empty and boilerplate-only pages yield empty text. Ties go to the first span. Pages are processed
    independently in linear time, so there is no shuffle and duplicate rows get identical text. Empty input yields no
    rows, and other columns pass through unchanged, including nulls.
    """

    @F.arrow_udf("string")
    def extract_text_udf(markup: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py(), weights) for page in markup], pa.string()
        )

    return pages.withColumn("text", extract_text_udf(_html_as_utf8()))


def fit_token_weights(labelled: DataFrame) -> Weights:
    """Fit a weight for each ``(kind, name, zone)`` token feature from ``html`` and ground-truth ``main_text``.

    Tokens from all pages are counted on the executors; only a few hundred totals are collected to the driver. Rare
    features back off to the same name in other zones and then to fixed priors. With no labelled pages, only the
    priors are used.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_counts, main_counts = Counter(), Counter()
        for batch in batches:
            for page, text in zip(batch["html"], batch["main_text"]):
                for feature, n, is_main in _label_tokens(
                    tokenize_page(page.as_py()), text.as_py()
                ):
                    total_counts[feature] += n
                    main_counts[feature] += n * is_main
        if total_counts:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "feature": list(feature),
                        "seen": n,
                        "in_main": main_counts[feature],
                    }
                    for feature, n in total_counts.items()
                ]
            )

    examples = labelled.select(
        _html_as_utf8().alias("html"), F.make_valid_utf8("main_text").alias("main_text")
    ).dropna()
    counts = examples.mapInArrow(
        count_features, "feature array<string>, seen bigint, in_main bigint"
    )
    totals = counts.groupBy("feature").agg(F.sum("in_main"), F.sum("seen")).collect()
    return weights_from_counts(
        {tuple(feature): (n_main, n_total) for feature, n_main, n_total in totals}
    )


def label_pages_from_markup(pages: DataFrame) -> DataFrame:
    """Add a ``main_text`` label derived from each page's semantic markup, or null if it marks no main content.

    Labels come from ``article`` and ``main`` elements, which provides training data when no manual labels are
    available.
    """

    def extract_article_text(page: str) -> str | None:
        article_tokens = [
            token for token in tokenize_page(page) if token.zone == "article"
        ]
        return (
            "\n".join(_block_texts(article_tokens).values()) if article_tokens else None
        )

    @F.arrow_udf("string")
    def label_udf(markup: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page.as_py()) for page in markup], pa.string()
        )

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    return pages.withColumn(
        "main_text", label_udf.asNondeterministic()(_html_as_utf8())
    )


def weights_from_counts(counts: Mapping[Feature, tuple[int, int]]) -> Weights:
    """Compute weights from each feature's main-text and total token counts."""

    def estimate_probability(features: list[Feature], prior: float) -> float:
        n_main, n_total = map(
            sum, zip(*[counts.get(feature, (0, 0)) for feature in features])
        )
        return (n_main + PRIOR_PSEUDOCOUNT * prior) / (n_total + PRIOR_PSEUDOCOUNT)

    weights = {}
    for kind, name in product(TOKEN_KINDS, TOKEN_NAMES):
        features = [(kind, name, zone) for zone in ("unmarked", *ZONE_PROBABILITIES)]
        pooled_probability = estimate_probability(
            features, PRIOR_PROBABILITIES.get((kind, name), 0.5)
        )
        zone_priors = (
            {} if (kind, name) == ("words", "furniture") else ZONE_PROBABILITIES
        )
        for feature in features:
            probability = estimate_probability(
                [feature], zone_priors.get(feature[2], pooled_probability)
            )
            weights[feature] = (
                probability if kind == "words" else TAG_COST * (probability - 1)
            )
    return weights


def main_text(page: str, weights: Weights) -> str:
    """Extract the main text of a single page."""
    tokens = tokenize_page(page)
    start, end = find_max_subarray(
        weights[_token_feature(token)] * _token_size(token) for token in tokens
    )
    if start == end:
        return ""
    first_block = tokens[start].block
    last_block = tokens[end - 1].block
    return "\n".join(
        _block_texts(
            token for token in tokens if first_block <= token.block <= last_block
        ).values()
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the range of the first maximum-sum subarray (Kadane's algorithm); empty if no score is positive."""
    best_range = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_range = (start, position + 1)
            best_sum = running_sum
    return best_range


def _label_tokens(
    tokens: list[Token], label: str
) -> Iterator[tuple[Feature, int, bool]]:
    """Label words as main text if their block matches a line of ``label``, and tags if they lie between such words."""
    lines = {" ".join(line.split()) for line in label.split("\n")}
    main_blocks = {
        block for block, text in _block_texts(tokens).items() if text in lines
    }
    is_main = [
        token.n_words > 0 and token.name != "furniture" and token.block in main_blocks
        for token in tokens
    ]
    main_indices = [i for i, flag in enumerate(is_main) if flag] or [0]
    for i, token in enumerate(tokens):
        yield _token_feature(token), _token_size(token), is_main[
            i
        ] or token.text is None and main_indices[0] < i < main_indices[-1]


def _block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    text_tokens = (
        token
        for token in tokens
        if token.text is not None and token.name != "furniture"
    )
    blocks = groupby(text_tokens, lambda token: token.block)
    return {
        block: text
        for block, group in blocks
        if (text := " ".join("".join(token.text for token in group).split()))
    }


def _token_feature(token: Token) -> Feature:
    return token.kind, token.name, token.zone


def _token_size(token: Token) -> int:
    return 1 if token.text is None else token.n_words


def _html_as_utf8() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit("")))
