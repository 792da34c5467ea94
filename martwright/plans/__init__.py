"""The shop project: models, materializations, data quality checks and analytics."""
