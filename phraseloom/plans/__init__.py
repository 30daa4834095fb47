"""Batch jobs that compose operators, write their results and can be rerun after an interruption."""
