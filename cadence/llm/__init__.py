"""Preparing text corpora and conversations for language-model training, on Spark."""
