"""MLlib training, evaluation, scoring and the model registry."""
