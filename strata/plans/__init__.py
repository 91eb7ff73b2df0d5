"""The warehouse: silver cleansing, gold star schema, checks, reports and loaders."""
