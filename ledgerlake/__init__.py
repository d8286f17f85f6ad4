"""Payment-transaction lake on Spark.

Raw transaction rows and FX rate documents are typed and pseudonymised into
silver tables, joined into a USD-converted fact, and summarised into fraud,
finance and operations reports.  Every step is a function from DataFrames to
a DataFrame, so Catalyst plans each table build as one job.
"""

__all__ = ["settings"]
