"""Distributed dataset, training and evaluation jobs on Spark DataFrames."""
