"""Readers for landing zone files, unpacked line tables and the outputs of previous runs."""
