"""SQL access to the batch layer's tables, and the standard reports on them."""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from matchlog.functions.game import WIN
from matchlog.plans.batch import WAREHOUSE_TABLES
from matchlog.plans.stores import Stores
from matchlog.sources.files import Folder

DEFAULT_DATABASE = "matchlog"

# SQL expressions for the number of events and wins that one row of each table represents.
_AUDIT_EXPRESSIONS = {
    "match_events": ("1", f"int(result = '{WIN}')"),
    "hero_stats": ("total_picks", "total_wins"),
    "player_performance": ("games_played", "wins"),
}

STANDARD_REPORTS_SQL = """
WITH top_heroes AS (
  SELECT * FROM {database}.hero_stats
  ORDER BY total_picks DESC, hero_id NULLS LAST, hero_name NULLS LAST
  LIMIT {k}
), top_players AS (
  SELECT * FROM {database}.player_performance
  ORDER BY avg_kda DESC, account_id NULLS LAST, player_name NULLS LAST
  LIMIT {k}
)
SELECT 'top_heroes' AS report,
       row_number() OVER (
         ORDER BY total_picks DESC, hero_id NULLS LAST, hero_name NULLS LAST) AS place,
       bigint(hero_id) AS entity_id, hero_name AS entity_name, total_picks AS games, win_rate,
       double(NULL) AS avg_kda, double(NULL) AS avg_duration
FROM top_heroes
UNION ALL
SELECT 'top_players',
       row_number() OVER (ORDER BY avg_kda DESC, account_id NULLS LAST, player_name NULLS LAST),
       account_id, player_name, games_played, win_rate, avg_kda, NULL
FROM top_players
UNION ALL
SELECT 'avg_duration', 1, NULL, NULL, NULL, NULL, NULL, avg(duration)
FROM {database}.match_events
WHERE match_id IS NOT NULL
"""


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"not a database name: {name!r}")
    return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_tables(
    spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
) -> None:
    """Register the warehouse under ``root`` as external Parquet tables in ``database``.

    Schemas are inferred from the files. Registration is idempotent, and an existing table with the
    same name has its location updated. Tables that have not been built yet are skipped.
    """
    warehouse = Folder(spark, Stores(root).warehouse)
    database = _validate_identifier(database)
    database_location = _quote_literal(f"{warehouse.path}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_location}")
    for name in filter(warehouse.has, WAREHOUSE_TABLES):
        location = f"{warehouse.path}/{name}"
        qualified_name = f"{database}.{name}"
        if spark.catalog.tableExists(qualified_name):
            spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_quote_literal(location)}"
            )
        else:
            spark.catalog.createTable(qualified_name, location, "parquet")


def audit_warehouse(
    spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return each table's row, event and win counts per ``reader``: by path and by catalog name.

    The counts reconcile unless a build was interrupted. A table never written reports zeros.
    """
    warehouse = Folder(spark, Stores(root).warehouse)
    summaries = []
    for name, (events_sql, wins_sql) in _AUDIT_EXPRESSIONS.items():
        qualified_name = f"{_validate_identifier(database)}.{name}"
        readers = {
            "path": warehouse.has(name)
            and spark.read.parquet(f"{warehouse.path}/{name}"),
            "sql": spark.catalog.tableExists(qualified_name)
            and spark.table(qualified_name),
        }
        for reader, table in readers.items():
            df = (
                table.selectExpr(events_sql, wins_sql)
                if table
                else spark.range(0).select("id", "id")
            )
            summaries.append(
                df.toDF("events", "wins").selectExpr(
                    f"'{name}' AS table_name",
                    f"'{reader}' AS reader",
                    "count(*) AS row_count",
                    "zeroifnull(sum(events)) AS events",
                    "zeroifnull(sum(wins)) AS wins",
                )
            )
    return reduce(DataFrame.union, summaries)


def standard_reports(
    spark: SparkSession, database: str = DEFAULT_DATABASE, k: int = 10
) -> DataFrame:
    """Return the top ``k`` heroes, the top ``k`` players and the mean duration in one DataFrame."""
    return spark.sql(
        STANDARD_REPORTS_SQL.format(database=_validate_identifier(database), k=int(k))
    )
