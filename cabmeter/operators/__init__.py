"""DataFrame operators over raw and cleaned trips."""
