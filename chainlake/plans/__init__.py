"""The warehouse models: bronze text tables, silver facts and dimensions, gold marts,
the star schema, data-quality checks, loader work lists and layer runs."""
