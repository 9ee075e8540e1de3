"""The image catalog: merging crawled listings and prioritizing images for scanning."""
