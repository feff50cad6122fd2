"""Elo ratings of accounts from their teams' results, updated once a week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    signum,
    struct,
    unix_date,
    zeroifnull,
)

from matchlog.functions.clock import utc_week
from matchlog.functions.game import is_radiant
from matchlog.operators.latest import filter_not_null
from matchlog.operators.rosters import with_match_totals
from matchlog.sources.scratch import materialize, new_scratch_path
from matchlog.sources.tables import TableLayout, Table

INITIAL_RATING = 1500
K_FACTOR = 32
# The rating difference that corresponds to 10:1 odds of winning.
RATING_SCALE = 400
# Above this many games in a week, the rating update is scaled down to this many games' worth.
FULL_WEIGHT_GAMES = 10

_MATCH_HEADER_COLUMNS = ("event_id", "timestamp", "radiant_win")
_RATINGS_SCHEMA = "account_id BIGINT, games BIGINT, wins BIGINT, rating DOUBLE"


def _select_rated_games(events: DataFrame) -> DataFrame:
    """Select the rows of known accounts in matches with a timestamp, a winner and both teams.

    ``pull`` is the row's coefficient in Radiant's mean rating minus Dire's. Anonymous players
    affect only this coefficient, since their rating is fixed at the initial value.
    """
    players = events.select(
        "match_id", "account_id", *_MATCH_HEADER_COLUMNS, is_radiant().alias("radiant")
    )
    with_totals = with_match_totals(
        players,
        last=F.max(struct(*_MATCH_HEADER_COLUMNS)),
        radiants=count_if("radiant"),
        dires=count_if(~col("radiant")),
    )
    rated = filter_not_null(
        with_totals, "account_id", "last.timestamp", "last.radiant_win"
    )
    return rated.filter("radiants > 0 AND dires > 0").select(
        unix_date(utc_week("last.timestamp")).alias("week"),
        "match_id",
        "account_id",
        expr("if(radiant, 1 / radiants, -1 / dires)").alias("pull"),
        expr("bigint(radiant = last.radiant_win)").alias("won"),
    )


def _update_weekly_ratings(ratings: DataFrame, games: DataFrame) -> DataFrame:
    rating_offset = zeroifnull(col("rating") - INITIAL_RATING)
    rated = games.join(ratings.select("account_id", "rating"), "account_id", "left")
    expected_score = 1 / (
        1 + F.pow(10.0, -signum("pull") * col("radiant_lead") / RATING_SCALE)
    )
    results = with_match_totals(
        rated, radiant_lead=F.sum(col("pull") * rating_offset)
    ).select(
        "account_id",
        lit(1).alias("games"),
        col("won").alias("wins"),
        (col("won") - expected_score).alias("surprise"),
    )
    rating_delta = f"{K_FACTOR} * sum(surprise) / greatest(1, count(surprise) / {FULL_WEIGHT_GAMES})"
    return (
        ratings.unionByName(results, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            F.sum("games").alias("games"),
            F.sum("wins").alias("wins"),
            expr(
                f"coalesce(max(rating), {INITIAL_RATING}) + coalesce({rating_delta}, 0)"
            ).alias("rating"),
        )
    )


def player_skill_ratings(events: DataFrame) -> DataFrame:
    """Compute each account's rated games, wins and final Elo rating from the current events.

    All matches in a week use the ratings from the start of that week, so they run in parallel.
    Games are first written partitioned by week, so each update reads only its own partition.
    """
    spark = events.sparkSession
    games = _select_rated_games(events)
    games_by_week = Table(
        spark,
        new_scratch_path(spark, "weeks"),
        TableLayout(games.schema, partition_by="week"),
    )
    ratings = spark.read.schema(_RATINGS_SCHEMA).parquet()
    for week in sorted(games_by_week.append(games), key=int):
        ratings = materialize(
            _update_weekly_ratings(ratings, games_by_week.read([week])),
            "ratings",
            ratings,
        )
    return ratings
