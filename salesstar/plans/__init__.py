"""The warehouse: silver and gold layers, analyses, reports, quality checks, loads and named queries."""
