"""Operators and jobs that prepare text corpora and embeddings for model training."""
