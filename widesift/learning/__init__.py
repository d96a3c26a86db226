"""Fitting, evaluating, explaining and saving binary classifiers."""
