"""Jobs of the warehouse: stage, dimensions, fact, pipelines, reports, checks."""
