"""Readers and writers for files, the warehouse, the weather service and synthetic shipments."""
