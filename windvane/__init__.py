"""windvane: sliding temperature statistics, word counts and feed export on Spark."""
