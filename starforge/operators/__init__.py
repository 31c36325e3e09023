"""DataFrame-to-DataFrame operators used by the table pipelines and reports."""
