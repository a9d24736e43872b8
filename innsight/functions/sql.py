"""The business rules as SQL functions, for analysts who query the tables with Spark SQL.

``register_sql_functions`` defines temporary SQL functions in a session. They
are SQL expressions (``RETURN CASE ...``), so Catalyst inlines them into the
query plan like any built-in expression; no Python runs per row. Their
results equal the Column builders in ``innsight.functions.rules``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    "tier_from_spending": """
        CREATE OR REPLACE TEMPORARY FUNCTION tier_from_spending(spending DECIMAL(15,2))
        RETURNS STRING
        RETURN CASE WHEN coalesce(spending, 0) >= 50000 THEN 'Platinum'
                    WHEN coalesce(spending, 0) >= 20000 THEN 'Gold'
                    WHEN coalesce(spending, 0) >= 5000 THEN 'Silver'
                    ELSE 'Bronze' END""",
    "tier_discount_rate": """
        CREATE OR REPLACE TEMPORARY FUNCTION tier_discount_rate(tier STRING, amount DECIMAL(12,2))
        RETURNS DECIMAL(5,2)
        RETURN CAST(CASE tier WHEN 'Platinum' THEN 15 WHEN 'Gold' THEN 10 WHEN 'Silver' THEN 5 ELSE 0 END
                    + CASE WHEN amount >= 1000 THEN 2 ELSE 0 END AS DECIMAL(5,2))""",
    "loyalty_points": """
        CREATE OR REPLACE TEMPORARY FUNCTION loyalty_points(amount DECIMAL(10,2), tier STRING)
        RETURNS INT
        RETURN CAST(floor(floor(amount / 10) * CASE tier WHEN 'Platinum' THEN 2.0 WHEN 'Gold' THEN 1.5
                                                     WHEN 'Silver' THEN 1.25 ELSE 1.0 END)
                    + CASE WHEN amount >= 1000 THEN 100 WHEN amount >= 500 THEN 50 ELSE 0 END AS INT)""",
    "sla_status": """
        CREATE OR REPLACE TEMPORARY FUNCTION sla_status(priority STRING, status STRING, hours BIGINT)
        RETURNS STRING
        RETURN CASE WHEN status = 'Completed' THEN 'Completed'
                    WHEN coalesce((priority = 'Critical' AND hours > 4) OR (priority = 'High' AND hours > 12)
                                  OR (priority = 'Medium' AND hours > 24) OR (priority = 'Low' AND hours > 48),
                                  false) THEN 'SLA Breached'
                    WHEN coalesce((priority = 'Critical' AND hours > 2) OR (priority = 'High' AND hours > 8),
                                  false) THEN 'At Risk'
                    ELSE 'On Track' END""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Define the rule functions in the session; returns their names."""
    for statement in SQL_FUNCTIONS.values():
        spark.sql(statement)
    return list(SQL_FUNCTIONS)
