"""Point-of-compromise detection: terminals where cards were used shortly before their first fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.functions.times import DAY
from cardhouse.plans.fraud.holders import join_cards
from cardhouse.runtime.scratch import materialize
from cardhouse.sources.dataset import open_tables
from cardhouse.tables import FACT_TRANSACTIONS


def compromised_terminals(
    spark: SparkSession, location: str, days: int = 14, min_victims: int = 2
) -> DataFrame:
    """Find terminal-weeks used by at least `min_victims` cards within `days` before their first confirmed fraud.

    `cards_at_risk` counts cards used there that week with no fraud yet. `lift` is the terminal's victim rate
    divided by that week's rate across all terminals. Transactions from a card's first fraud onward are excluded.
    """
    facts = (
        open_tables(spark, location)
        .read(FACT_TRANSACTIONS)
        .dropna(subset=["card_num", "trans_date"])
    )
    frauds = materialize(
        facts.where("fraud_label")
        .groupBy("card_num")
        .agg(F.min("trans_date").alias("fraud_time"))
    )
    week_start = F.expr("date_sub(date(trans_date), weekday(trans_date)) AS week_start")
    visits = materialize(
        join_cards(facts.where("terminal IS NOT NULL"), frauds)
        .where("fraud_time IS NULL OR trans_date < fraud_time")
        .groupBy("terminal", week_start, "card_num")
        .agg(
            F.bool_or(F.col("fraud_time") - F.col("trans_date") <= days * DAY).alias(
                "is_victim"
            )
        )
    )
    weekly_cards = visits.groupBy("week_start", "card_num").agg(
        F.bool_or("is_victim").alias("is_victim")
    )
    weekly_baseline = weekly_cards.groupBy("week_start").agg(
        (F.count_if("is_victim") / F.count("*")).alias("usual")
    )
    return (
        visits.groupBy("terminal", "week_start")
        .agg(
            F.count("*").alias("card_count"),
            F.count_if("is_victim").alias("victim_count"),
            F.count_if(F.isnull("is_victim")).alias("cards_at_risk"),
        )
        .where(F.col("victim_count") >= min_victims)
        .join(F.broadcast(weekly_baseline), "week_start")
        .withColumn(
            "lift", F.try_divide(F.col("victim_count") / F.col("card_count"), "usual")
        )
        .select(
            "terminal",
            "week_start",
            "card_count",
            "victim_count",
            "cards_at_risk",
            "lift",
        )
    )
