"""Late-departure models: feature stages, classifiers, metrics, persistence."""
