"""martforge: a retail star-schema warehouse built as Spark jobs.

Raw retail tables (catalog, regions, customers, invoices, invoice lines and
two change feeds) are turned into an audited stage layer, a calendar, two
history-keeping (SCD Type 2) dimensions and a line-level sales fact, and from
there into analytic reports and data-quality checks.  Every step is a plain
DataFrame job with explicit parameters (cutoff time, as-of date, batch id), so
runs are repeatable and scale with the cluster.
"""

__version__ = "0.1.0"
