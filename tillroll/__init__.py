"""tillroll: a Spark-native sales warehouse and mining toolkit for an online shop.

Raw invoice lines are cleaned and validated, loaded into a star schema
(dim_date, dim_customer, dim_product, fact_sales_line), and mined for
customer segments (RFM scores and k-means), market-basket rules and a
revenue trend forecast.  Every step is a DataFrame-in, DataFrame-out
operator (``tillroll.operators``); ``tillroll.plans`` wires them into jobs
that read a folder of tables, and ``tillroll.streaming`` runs the ingest
and running reports as Structured Streaming queries.
"""

__version__ = "0.1.0"
