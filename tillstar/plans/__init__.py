"""Batch jobs and reports. Each takes a SparkSession and the directory that holds the shop's tables."""
