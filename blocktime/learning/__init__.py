"""MLlib models trained on the feature table: delay risk, delay minutes and airport profiles."""
