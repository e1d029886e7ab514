"""Training-data preparation: deduplication, filtering, mixing, packing and sharding of text corpora."""
