"""spendscope: purchase-order spend analytics on Spark.

Nested purchase-order documents are flattened into a typed line table, and
every report (spend KPIs, breakdowns, savings against best prices, supplier
risk, price volatility and demand forecasts) is a function from DataFrames to
a DataFrame, so Catalyst plans and distributes the whole job.
"""

__version__ = "0.1.0"
