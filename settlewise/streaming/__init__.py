"""Restartable streaming versions of the gateway, presence and landing jobs."""
