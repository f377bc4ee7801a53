"""The sales warehouse: extraction, star schema, incremental loads and cubes.

This package drops incomplete rows, whereas ``orderloom.quality`` repairs them, so
totals from the two packages differ.
"""
