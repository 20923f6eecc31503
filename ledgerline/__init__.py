"""ledgerline: customer and text analytics on Apache Spark.

Monthly new-relationship cohorts and cross-sell reports, referral payouts with
capped ledgers, cross-reference workbook loads, post ingestion and sentiment,
review text mining, shopper loyalty and body-measurement models — each written
as DataFrame, Structured Streaming or MLlib jobs that run distributed.

Layout:
    sources    readers and writers (Parquet tables, CSV/TSV, JDBC, workbooks,
               partitioned history tables, report files)
    functions  Column -> Column helpers (keys, dates, text normalisation)
    operators  DataFrame -> DataFrame building blocks (relational, cleaning,
               statistics, sampling, features, text, models, evaluation)
    plans      the business queries, each a function of (spark, data_dir)
    streaming  Structured Streaming ingestion, filtering and scoring
"""

__all__ = ["session"]
