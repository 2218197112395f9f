"""Coin prices: feed polling, tick history and dip detection."""
