"""Stochastic-gradient methods on logistic and quadratic problems, and the analysis of their logged runs."""
