"""Decoding and live aggregation of the accident event stream."""
