"""DataFrame operators of the two jobs: numbers, words, runs and bounded-memory sketches."""
