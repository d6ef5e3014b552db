"""Visitor models: train/test splitting, lookup and decision tree training, and evaluation."""
