"""End-to-end jobs assembled from operators; each returns a lazy DataFrame."""
