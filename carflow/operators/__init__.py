"""Batch building blocks: DataFrame -> DataFrame functions."""
