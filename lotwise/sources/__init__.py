"""Schemas, table readers, CSV exchange files and the versioned output store."""
