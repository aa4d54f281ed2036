"""Column functions: seeded hashes, text and path keys, logits and image kernels."""
