"""Restartable batch jobs that read a source and store their results."""
