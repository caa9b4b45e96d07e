"""Intermediate tables in the cluster's shared checkpoint folder."""

from crashlens.session import stored

__all__ = ["stored"]
