"""Composed pipelines: the cleaned tables, the two star schemas and the reports over them."""
