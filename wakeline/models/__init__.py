"""Gear classifiers on MLlib: cross-validation, early stopping, stacking and hyperparameter search."""
