"""Warehouse workflows: source file loads, the end-to-end monthly pipeline, and named analyses and models."""
