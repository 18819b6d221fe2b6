"""Models trained on the features. Spark scans the data; each model has a few hundred parameters."""
