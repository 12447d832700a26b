"""Readers and writers for the raw layer, the fetch log, landing files and the remote service."""
