"""DataFrame operators: indexes, searches, similarity joins, rankings and sketches."""
