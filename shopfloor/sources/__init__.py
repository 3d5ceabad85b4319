"""Typed scans, ingestion, versioned snapshots and table builders."""
