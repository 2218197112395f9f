"""Offline reinforcement learning: episode reports, Q-tables, Q-networks and action selection."""
