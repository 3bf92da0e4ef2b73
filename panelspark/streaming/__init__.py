"""Structured Streaming jobs: continuous weather ingestion, demand curation and panel refresh.

Each job reads a folder where files keep arriving, keeps its progress in a checkpoint
folder, and writes every micro-batch idempotently (a replayed batch overwrites its own
output or is recognised as merged), so stops and restarts neither repeat nor skip input.
"""
