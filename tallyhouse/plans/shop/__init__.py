"""Web shop analytics over the clean rows of the operational tables. Rows are not deduplicated."""
