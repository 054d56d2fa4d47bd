"""Training-data operators on text corpora: de-duplication, filtering, sharding, packing, scoring."""
