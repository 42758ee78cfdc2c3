"""Readers for monthly trip files, the zone lookup and directories of input tables."""
