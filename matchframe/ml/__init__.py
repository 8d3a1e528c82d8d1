"""Outcome models: feature preparation, four classifiers, model selection and saved model bundles."""
