"""Predictive models trained on a star schema. Training, scoring and the fitted models are all distributed."""
