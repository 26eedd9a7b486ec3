"""DataFrame-to-DataFrame operators: quality rules, cleaning, enrichment,
profiles, reports, trends, approximate summaries and models."""
