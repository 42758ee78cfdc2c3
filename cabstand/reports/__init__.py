"""The reporting layer: ten trip datasets feeding sixteen charts, grouped into four reports."""
