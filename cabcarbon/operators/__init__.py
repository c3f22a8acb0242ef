"""DataFrame -> DataFrame operators: conforming, cleaning, auditing,
enrichment, bucket statistics, totals and reports."""
