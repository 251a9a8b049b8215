"""Restartable batch jobs that combine operators and write tables."""
