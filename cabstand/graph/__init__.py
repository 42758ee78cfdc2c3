"""Graph algorithms with zones as nodes and routes as edges.

Trips are scanned once and aggregated to one edge per route. The algorithms then run iterative joins
over those edges, checkpointing their state to shared storage.
"""
