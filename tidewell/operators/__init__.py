"""Batch and streaming ``DataFrame -> DataFrame`` operators."""
