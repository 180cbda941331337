"""Which offers will influence whom: a saved model of past receipts, for every customer and offer."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.ml.features import is_test_row
from promolens.session import cut_lineage

SEGMENT = ["gender", "age_group", "income_range", "member_type", "membership_year"]
OFFER = ["offer_key", "offer_type", "difficulty", "reward", "duration"]
# Each offer has an effect of its own in every segment, so that customers get different rankings.
FORMULA = "influenced ~ " + " + ".join(SEGMENT + OFFER + [f"offer_key:{c}" for c in SEGMENT[:4]])


def segments(people: DataFrame) -> DataFrame:
    """People with their segment columns as text; a missing bin is a value of its own."""
    return people.select("person", *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for c in SEGMENT])


def catalogue(offers: DataFrame) -> DataFrame:
    return offers.select(F.col("id").alias("offer_key"), "offer_type",
                         *[F.col(c).cast("double").alias(c) for c in OFFER[2:]])


def receipts_to_learn(funnel: DataFrame, people: DataFrame, offers: DataFrame) -> DataFrame:
    """Receipts outside the test fold, counted by segment, offer and outcome.

    Receipts of one segment and offer look alike to the model, so it fits on as many
    rows as there are segments and offers, weighted by ``n``, however long the log is.
    """
    known = funnel.where(~is_test_row(F.col("receipt_id"))).join(segments(people), "person")
    return known.groupBy(*SEGMENT, "offer_key", F.col("influenced").cast("double").alias("influenced")).agg(
        F.count("*").cast("double").alias("n")).join(catalogue(offers), "offer_key")


def train_influence(receipts: DataFrame, penalty: float = 1.0) -> PipelineModel:
    """Logistic regression on segment, offer and their interactions; ``penalty`` is that of the summed loss."""
    receipts = cut_lineage(receipts)
    total = receipts.agg(F.sum("n")).first()[0]
    if not total:
        raise ValueError("no receipts to learn from")
    return Pipeline(stages=[
        RFormula(formula=FORMULA, handleInvalid="keep"),
        LogisticRegression(weightCol="n", regParam=penalty / total, standardization=False)]).fit(receipts)


def predict_influence(model: PipelineModel, people: DataFrame, offers: DataFrame) -> DataFrame:
    """Every customer with every offer: p_influenced, and the offer's position for the customer.

    Each segment is scored once and its ranked offers are then handed to its customers.
    """
    people = segments(people)
    # Segments and offers are both few, whatever the number of customers.
    pairs = people.select(*SEGMENT).distinct().crossJoin(catalogue(offers))
    p = vector_to_array(F.col("probability"))[1]
    ranked = model.transform(pairs).groupBy(*SEGMENT).agg(F.sort_array(F.collect_list(
        F.struct((-p).alias("order"), "offer_key", p.alias("p_influenced")))).alias("ranked"))
    return people.join(ranked, SEGMENT).select("person", F.posexplode("ranked").alias("at", "x")).select(
        "person", "x.offer_key", "x.p_influenced", (F.col("at") + 1).alias("position"))
