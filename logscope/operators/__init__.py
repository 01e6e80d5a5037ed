"""Table operators: log parsing, traffic questions, n-grams, sketches, store and Merkle tree."""
