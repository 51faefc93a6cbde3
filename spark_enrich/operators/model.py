"""A learned confidence score for (company title, organization name) pairs.

Features are computed with built-in expressions (plus the name-normalizing UDF) and the
model is Spark ML logistic regression, trained where the data lives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_enrich.functions.text import jaccard, normalize_name, trigrams
from spark_enrich.operators.matching import PREFIX_LENGTH

FEATURES = ("lower_equal", "form_equal", "trigram_jaccard", "token_jaccard", "length_ratio", "prefix_equal")


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("double")


def form_features(left: str, right: str, similarity: Column) -> dict[str, Column]:
    """All features but ``lower_equal``, from two columns of normalized names and their trigram similarity."""
    ll, rl = F.char_length(left), F.char_length(right)
    lt, rt = (F.array_distinct(F.split(F.col(form), " ")) for form in (left, right))
    return {
        "form_equal": _flag((F.col(left) == F.col(right)) & (F.col(left) != "")),
        "trigram_jaccard": F.coalesce(similarity, F.lit(0.0)),
        "token_jaccard": F.coalesce(jaccard(lt, rt), F.lit(0.0)),
        "length_ratio": F.coalesce(F.try_divide(F.least(ll, rl).cast("double"), F.greatest(ll, rl).cast("double")), F.lit(0.0)),
        "prefix_equal": _flag(F.substring(left, 1, PREFIX_LENGTH) == F.substring(right, 1, PREFIX_LENGTH)),
    }


def pair_features(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Name-similarity features of each pair, as double columns named in :data:`FEATURES`."""
    lf, rf = normalize_name(F.col(left_col)), normalize_name(F.col(right_col))
    df = pairs.withColumn("__lf", F.coalesce(lf, F.lit(""))).withColumn("__rf", F.coalesce(rf, F.lit("")))
    features = form_features("__lf", "__rf", jaccard(trigrams("__lf"), trigrams("__rf")))
    return df.select("*", _flag(F.lower(F.col(left_col)) == F.lower(F.col(right_col))).alias("lower_equal"),
                     *[c.alias(name) for name, c in features.items()]).drop("__lf", "__rf")


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)


@dataclass(frozen=True)
class NameScorer:
    """A learned match score for pairs of names in ``left_col`` and ``right_col``."""

    model: LogisticRegressionModel
    left_col: str
    right_col: str

    def __call__(self, pairs: DataFrame) -> DataFrame:
        """Adds ``score``, the probability of a match."""
        scored = self.model.transform(_assembled(pair_features(pairs, self.left_col, self.right_col)))
        return scored.select(*[F.col(c) for c in pairs.columns], vector_to_array(F.col("probability"))[1].alias("score"))

    def of_forms(self, left: str, right: str, similarity: Column) -> Column:
        """The score of two normalized names, of known trigram similarity, that differ in more than case."""
        features = form_features(left, right, similarity)
        margin = F.lit(float(self.model.intercept))
        for name, weight in self._weights().items():
            if name in features:
                margin = margin + F.lit(weight) * features[name]
        return 1 / (1 + F.exp(-margin))

    def least_similarity(self, min_score: float, *, prefix_equal: bool) -> float:
        """No two names of a lower trigram similarity reach ``min_score``, whatever their other features."""
        weights = self._weights()
        slope = weights.pop("trigram_jaccard")
        # Names that are equal in case or form have similarity 1, which is never below the result.
        best = self.model.intercept + (weights["prefix_equal"] if prefix_equal else 0.0) + sum(
            max(weights[name], 0.0) for name in ("token_jaccard", "length_ratio"))
        missing = math.log(min_score / (1 - min_score)) - best
        # The tolerance keeps rounding from excluding a pair that just reaches the score.
        return min(max(missing / slope - 1e-9, 0.0), 1.0) if slope > 0 else 0.0

    def _weights(self) -> dict[str, float]:
        return dict(zip(FEATURES, map(float, self.model.coefficients)))


def train_scorer(reviews: DataFrame, *, left_col: str = "company_title", right_col: str = "org_name", label_col: str = "is_match") -> NameScorer:
    """Learn from reviewed pairs to score pairs of the same columns."""
    train = _assembled(pair_features(reviews, left_col, right_col)).withColumn("label", F.col(label_col).cast("double"))
    return NameScorer(LogisticRegression(maxIter=100, regParam=0.01).fit(train), left_col, right_col)


def score_held_out(
    reviews: DataFrame,
    held_out: Column,
    *,
    left_col: str = "company_title",
    right_col: str = "org_name",
    label_col: str = "is_match",
    id_col: str = "review_id",
) -> DataFrame:
    """Train on the reviews outside ``held_out`` and score the held-out ones.

    Returns ``id_col, score`` with ``score`` the predicted probability of a match. Only the
    two names feed the model; ids, reviewers and times are not used.
    """
    score = train_scorer(reviews.where(~held_out), left_col=left_col, right_col=right_col, label_col=label_col)
    return score(reviews.where(held_out)).select(F.col(id_col), "score")
