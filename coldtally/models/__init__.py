"""Modelling jobs: prediction, forecasting, segmentation and rate adjustment."""
