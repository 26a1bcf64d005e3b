"""Table-to-table operators: staging, mart, reports, quality, ingestion."""
