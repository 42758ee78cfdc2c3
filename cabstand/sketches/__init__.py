"""Bounded-size summaries and samples for answering queries without rescanning or sorting all trips."""
