"""Readers and writers for raw feed responses, CSV lists, snapshots and stored tables."""
