"""Warehouse tables: setup, safe writes, reads by period and maintenance."""
