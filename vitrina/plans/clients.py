"""Jobs over clients, with the SQL that the exact one must agree with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clients
from ..session import new_run_folder
from ..sources.tables import load_shop
from .reports import _CLIENT_LINES
from .sqlparts import cents_sql, ratio2_sql


def client_spend_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    return clients.client_spend_ranks(load_shop(spark, root))


def clients_per_period_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts from the monthly summaries, which are written first and can be counted from again."""
    folder = new_run_folder(spark, "monthly-clients")
    clients.monthly_clients(load_shop(spark, root)).write.parquet(folder)
    return clients.clients_per_period(spark.read.parquet(folder))


CLIENT_SPEND_RANKS_SQL = f"""
WITH spent AS (
    SELECT user_id, fio AS client, SUM(amount) AS total_spent FROM ({_CLIENT_LINES}) GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (ORDER BY total_spent DESC) AS spend_rank,
           SUM(total_spent) OVER (ORDER BY total_spent DESC) AS cumulative_spent,
           SUM(total_spent) OVER () AS total
    FROM spent
)
SELECT user_id, client, CAST(total_spent AS DECIMAL(38,2)) AS total_spent, CAST(spend_rank AS BIGINT) AS spend_rank,
       CAST(cumulative_spent AS DECIMAL(38,2)) AS cumulative_spent,
       {ratio2_sql('100 * ' + cents_sql('cumulative_spent'), cents_sql('total'))} AS revenue_pct
FROM ranked
"""
