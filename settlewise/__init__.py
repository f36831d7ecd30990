"""Payment reconciliation on Spark.

settlewise cleans general-ledger, payment-gateway, transaction-log and
card-management (CMS) settlement exports, reports control totals and
exceptions per feed, and matches payment references across the feeds in two
ways: a presence-and-amount matrix over all feeds, and a chain of left joins
that follows each ledger line through the other systems.

Every operator is a plain DataFrame transformation built from Spark's native
expressions, so Catalyst prunes columns, pushes filters into the scans and
plans partial aggregation; only workbook ingestion runs Python on executors.

Packages:

- ``settlewise.functions``: column expressions (trimming, numbers, dates, keys).
- ``settlewise.operators``: feed cleaners, reports, presence match, chain match.
- ``settlewise.sources``: feed tables, export-file readers, report bundles.
- ``settlewise.plans``: the named jobs, each taking ``(spark, data_dir)``.
- ``settlewise.streaming``: incremental versions of the daily, payment and
  presence reports, and the export-file landing stream.
"""

MONEY = "decimal(20,4)"
