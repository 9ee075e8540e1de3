"""Similarity of images, packages and vulnerabilities: duplicates, base images and outliers."""
