"""Draft-prospect analytics on Spark: roll box scores up to player-seasons, link draft picks by name, fit
and test a logistic draft model, and serve ratings, distributions, comparisons and exports for whole
tables of players and requests."""

__version__ = "0.1.0"
