"""Read source data and publish tables, histories and reports."""
