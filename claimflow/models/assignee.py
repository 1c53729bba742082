"""Suggest the team to assign an alert to, based on the words in past alert notes.

Each word votes for the team assigned the most alerts containing it. The model is a table with one
row per word, so training is an aggregation and scoring is a lookup join.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.alerts.summaries import normalized_team_name
from claimflow.functions.dates import timestamp
from claimflow.operators.joins import lookup_join
from claimflow.operators.sequences import last_per_key
from claimflow.sources.scratch import Result, stage_with_counters
from claimflow.sources.warehouse import Warehouse

TRAIN_BEFORE = datetime(2021, 12, 1)

# A vote's weight is the team's share of the word's alerts raised to this power, so one discriminative
# word, such as a status code, outweighs several words common to all teams.
VOTE_EXPONENT = 3


def _tokenize_note() -> Column:
    """Explode a note into distinct words, plus an empty token that falls back to the most frequent team."""
    return F.explode(
        F.array_union(F.split(F.lower("note"), r"\s+"), F.array(F.lit("")))
    ).alias("word")


def train(alerts: DataFrame) -> DataFrame:
    """Compute each ``word``'s top ``team`` and vote ``weight`` from alerts that have a note and a team."""
    word_counts = (
        alerts.select("team", _tokenize_note())
        .groupBy("word", "team")
        .agg(F.count("*").alias("alerts"))
    )
    # Smoothing: adding one to the denominator down-weights words seen only once or twice.
    votes = word_counts.groupBy("word").agg(
        F.expr("min(struct(-alerts, team))").alias("favorite"),
        F.expr(f"pow(max(alerts) / (sum(alerts) + 1), {VOTE_EXPONENT})").alias(
            "weight"
        ),
    )
    # The empty token has zero weight, so it only wins if no other word is known. Decimal sums are order-independent.
    return votes.selectExpr(
        "word",
        "favorite.team",
        "CAST(if(word = '', 0, weight) AS decimal(18,17)) AS weight",
    )


def suggest_team(notes: DataFrame, model: DataFrame) -> DataFrame:
    """Return the team with the highest total vote weight for each distinct ``note``."""
    words = notes.select("note").distinct().select("note", _tokenize_note())
    votes = (
        lookup_join(words, model, ["word"], "inner")
        .groupBy("note", "team")
        .agg(F.sum("weight").alias("votes"))
    )
    return last_per_key(votes, ["note"], ["votes", "team"]).selectExpr(
        "note", "team AS suggested_team"
    )


def run_assignee_model(
    warehouse: Warehouse, train_before: datetime = TRAIN_BEFORE
) -> Result:
    """Train and save the assignee model, then suggest teams for alerts created on or after ``train_before``."""
    alerts = (
        warehouse.table("alerts")
        .dropna(subset=["pm_sk", "note", "created_at"])
        .withColumn("team", normalized_team_name())
    )
    is_training = F.col("created_at") < timestamp(train_before)
    model = warehouse.publish(
        "models/assignee", train(alerts.filter(is_training).dropna(subset="team"))
    ).rows
    test_df = alerts.filter(~is_training)
    suggestions = (
        lookup_join(test_df, suggest_team(test_df, model), ["note"])
        .groupBy("pm_sk", "note", "suggested_team")
        .agg(
            F.count("team").alias("assigned"),
            F.expr("count_if(team = suggested_team)").alias("right"),
        )
    )
    scored = stage_with_counters(
        suggestions, {"accuracy": F.try_divide(F.sum("right"), F.sum("assigned"))}
    )
    published = warehouse.publish(
        "suggested_assignees", scored.rows.drop("assigned", "right")
    )
    return Result(published.rows, scored.counts)
