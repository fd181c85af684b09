"""Column expressions for text cleaning, hashing, timestamps, similarity measures and signatures."""
