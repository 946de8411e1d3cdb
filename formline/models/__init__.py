"""Classifiers fitted on the training table, and the experiments that compare them."""
