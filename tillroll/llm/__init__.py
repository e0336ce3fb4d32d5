"""Preparation of text corpora for training language models: cleaning, removing copies,
scoring, tokenising and formatting, each as a Spark job."""
