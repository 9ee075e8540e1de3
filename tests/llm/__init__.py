"""Tests for the training data preparation operators."""
