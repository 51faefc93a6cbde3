"""Entity resolution: which one organization a listed company is.

Candidates are organizations of the same name up to case and, for companies without one,
of a similar name. A model learned from analyst verdicts scores the names; among
organizations that share a name, those in the company's country come first. Organizations
are reduced to one for each name and country before any join, so a name that very many
of them share costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_enrich.functions.countries import country_alpha3
from spark_enrich.functions.text import normalize_name
from spark_enrich.operators import joins, matching
from spark_enrich.operators.model import NameScorer, train_scorer
from spark_enrich.operators.storage import store
from spark_enrich.plans.inputs import read_company_nodes, read_organizations
from spark_enrich.sources.tables import read_table


def resolve_companies(
    companies: DataFrame, organizations: DataFrame, reviews: DataFrame, *, min_similarity: float = 0.5, min_score: float = 0.5,
) -> DataFrame:
    """``company_id, title, org_uuid, org_name, confidence`` for every distinct company and title.

    ``companies`` has ``company_id, title, country_code`` (repeats allowed), ``organizations``
    the organization records, ``reviews`` analyst verdicts ``company_title, org_name,
    is_match``. An organization of the same name is always taken; another only if its name
    is at least ``min_similarity`` similar and the model gives it ``min_score`` or more.
    The confidence is the model's score, shared between the organizations that are equally
    likely. Without any match and mismatch to learn from, the similarity is the score.
    """
    companies = store(companies.groupBy("company_id", "title").agg(F.collect_set("country_code").alias("countries")), "companies")
    holders = organizations.where("uuid is not null and name is not null").groupBy(F.lower("name").alias("name_key"), "country_code").agg(
        F.min(F.struct("uuid", "name")).alias("organization"), F.approx_count_distinct("uuid").alias("n"))
    holders = store(holders.withColumn("form", normalize_name(F.col("name_key"))), "name-holders")

    titles = companies.select("title", F.lower("title").alias("title_key")).where("title is not null").distinct()
    same = joins.semi_join_ignore_case(holders.select("name_key"), "name_key", titles, "title").distinct()
    exact = store(titles.join(same, F.col("title_key") == F.col("name_key")), "same-names").select(
        F.col("title").alias("company_title"), F.col("name_key").alias("org_name"), F.lit(1.0).alias("similarity"))
    rest = titles.join(exact, F.col("title") == F.col("company_title"), "left_anti").select("title")
    title_forms = store(matching.name_forms(rest, "title"), "title-forms")

    scorer = _scorer(reviews)
    same_names = scorer(exact) if scorer else exact.withColumn("score", F.col("similarity"))
    similar = _likeliest_similar(title_forms, holders, scorer, min_similarity, min_score)
    scored = store(same_names.select("company_title", "org_name", "score").unionByName(similar), "scored-names")

    likely = joins.reduced_left_join(companies, scored, "title", "company_title", name="likely-names").where("company_title is not null")
    named = joins.reduced_left_join(likely, holders.drop("form"), "org_name", "name_key", name="likely-holders")
    here = F.coalesce(F.array_contains("countries", F.col("country_code")), F.lit(False))
    # The best score first, then the company's own country, then the smallest id.
    rated = named.groupBy("company_id", "title", "name_key", "score", here.alias("here")).agg(
        F.min("organization").alias("organization"), F.sum("n").alias("n"))
    best = rated.groupBy("company_id", "title").agg(
        F.max_by(F.struct("organization", F.least(F.lit(1.0), F.col("score") / F.col("n")).alias("confidence")), F.struct("score", "here", "name_key")).alias("best"))
    best = best.select(F.col("company_id").alias("id"), F.col("title").alias("resolved"), "best.*")
    return companies.join(best, F.col("company_id").eqNullSafe(F.col("id")) & (F.col("title") == F.col("resolved")), "left").select(
        "company_id", "title", F.col("organization.uuid").alias("org_uuid"), F.col("organization.name").alias("org_name"), "confidence")


def _likeliest_similar(titles: DataFrame, holders: DataFrame, scorer: NameScorer | None, min_similarity: float, min_score: float) -> DataFrame:
    """``company_title, org_name, score``: for each title, the likeliest name that organizations of each country have.

    The many pairs of similar names are scored and reduced where they are found, so none
    but the likeliest are shuffled or stored. Most of what makes names match is often an
    equal beginning; names that begin otherwise then need a higher similarity to reach
    ``min_score``, and only those are looked up by their grams.
    """
    titles, names = titles.where("form != ''"), holders.where("form != ''").select(F.col("form").alias("r_form"), "country_code", "name_key")
    other_prefix = max(min_similarity, scorer.least_similarity(min_score, prefix_equal=False) if scorer else min_score)
    pairs = matching.similar_forms(titles, names.select(F.col("r_form").alias("form")), other_prefix).withColumnRenamed("r_form", "form").join(
        names, F.col("form") == F.col("r_form")).select("l_form", *names.columns, "similarity")
    if scorer:
        one_prefix = max(min_similarity, scorer.least_similarity(min_score, prefix_equal=True))
        pairs = pairs.unionByName(matching.similar_forms_of_one_prefix(titles, names, one_prefix))
    score = scorer.of_forms("l_form", "r_form", F.col("similarity")) if scorer else F.col("similarity")
    likeliest = pairs.withColumn("score", score).where(F.col("score") >= min_score).groupBy("l_form", "country_code").agg(
        F.max(F.struct("score", "name_key")).alias("best"))
    return titles.join(likeliest, F.col("form") == F.col("l_form")).select(
        F.col("title").alias("company_title"), F.col("best.name_key").alias("org_name"), F.col("best.score").alias("score")).distinct()


def _scorer(reviews: DataFrame) -> NameScorer | None:
    labels = reviews.where("is_match is not null").select("company_title", "org_name", "is_match")
    return train_scorer(labels) if labels.select("is_match").distinct().count() == 2 else None


def _learned_from(review_id: str) -> Column:
    """Every fifth review is kept out, to measure the result with."""
    return F.col(review_id) % 5 != 0


def resolve_company_organizations(spark: SparkSession, root: str) -> DataFrame:
    """The organization that each listed company most likely is, with a confidence."""
    companies = read_company_nodes(spark, root).select(F.col("_id").alias("company_id"), "title", country_alpha3(F.col("country")).alias("country_code"))
    reviews = read_table(spark, root, "match_reviews", "review_id", "company_title", "org_name", "is_match")
    return resolve_companies(companies, read_organizations(spark, root), reviews.where(_learned_from("review_id")))
