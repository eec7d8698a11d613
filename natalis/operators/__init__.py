"""Generic distributed operators, independent of the birth data domain.

All operators assume the data may be skewed: one key or group can hold a large share of the rows.
"""
