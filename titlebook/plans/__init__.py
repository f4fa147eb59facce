"""Batch jobs that compose sources, operators and sinks into pipelines."""
